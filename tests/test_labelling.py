"""Test labelling with files on disk. All conversations, labels and replies are synthetic."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from sessionmill.plans.labelling import digests, labels, prompts, queries, replies, run
from sessionmill.plans.labelling.model import cue_model, dry_run_model
from sessionmill.sources import labelling_files
from sessionmill.sources.datasets import read_datasets
from sessionmill.sources.outputs import get_current_run
from tests.support import (
    make_df,
    make_raw_df,
    make_record,
    make_records_df,
    collect_rows,
    collect_column,
    write_lines,
)

TRANSCRIPT_TEXT = "user: " + "please look at the failing build " * 2


def make_digests_df(spark, count: int):
    rows = [(f"s{i:02d}", "shop", None, 1, TRANSCRIPT_TEXT) for i in range(count)]
    return make_df(spark, rows, labelling_files.DIGEST_COLUMNS)


def read_prompt_texts(spark, prompts_dir: Path) -> list[str]:
    run_dir = Path(get_current_run(spark, str(prompts_dir)).removeprefix("file:"))
    return [path.read_text(encoding="utf-8") for path in sorted(run_dir.rglob("*.txt"))]


def test_prompts_preserve_file_order_and_rerun_skips_labelled_sessions(spark, tmp_path):
    session_ids = [f"s{i}" for i in range(41, 0, -1)]
    digest_records = [
        {"session_id": session_id, "user_msgs": 2, "conversation": TRANSCRIPT_TEXT}
        for session_id in session_ids
    ]
    digest_records[-1] |= {"project": "shop", "summary": "Fix it"}
    digest_records.insert(3, {"session_id": "short", "conversation": "x" * 50})
    write_lines(tmp_path / "digests.json", json.dumps(digest_records, indent=1))
    paths = [
        str(tmp_path / name) for name in ("digests.json", "labels.jsonl", "prompts")
    ]

    batches_df = prompts.prepare_prompts(spark, *paths)
    assert collect_column(batches_df, "session_ids", "batch_id") == [
        session_ids[:20],
        session_ids[20:40],
        ["s1"],
    ]
    assert read_prompt_texts(spark, tmp_path / "prompts")[2] == (
        f"{prompts.INSTRUCTIONS}=== SESSION s1 ===\n"
        f"Project: shop\nSummary: Fix it\nUser messages: 2\n{TRANSCRIPT_TEXT}\n\n"
    )

    write_lines(
        tmp_path / "labels.jsonl",
        "",
        "{broken",
        *[{"session_id": session_id} for session_id in session_ids[1:]],
    )
    assert collect_column(prompts.prepare_prompts(spark, *paths), "session_ids") == [
        ["s41"]
    ]
    assert len(read_prompt_texts(spark, tmp_path / "prompts")) == 1

    write_lines(
        tmp_path / "labels.jsonl",
        *[{"session_id": session_id} for session_id in session_ids],
    )
    assert prompts.prepare_prompts(spark, *paths).isEmpty()
    assert read_prompt_texts(spark, tmp_path / "prompts") == []
    assert labelling_files.read_prompt_files(spark, paths[2]).isEmpty()
    prompts.prepare_prompts(spark, *paths[:2], str(tmp_path / "unused"))
    assert not (tmp_path / "unused").exists()


def test_instructions_request_all_nine_fields():
    assert all(
        f'"{name}"' in prompts.INSTRUCTIONS
        for name in ("session_id", *labels.LABEL_FIELDS)
    )


def test_prepares_prompts_from_exported_digests(spark, tmp_path):
    raw_df = make_raw_df(
        spark,
        make_record("assistant", "u0", None, message={"content": "undated"}),
        make_record(
            "assistant", "u1", "2024-01-08T11:00:00Z", message={"content": "later"}
        ),
        make_record("user", "u2", message={"content": TRANSCRIPT_TEXT}),
        {"type": "summary", "summary": "Build"},
    )
    digests.export_digests(raw_df, str(tmp_path / "digests"))
    paths = [str(tmp_path / name) for name in ("digests", "no log", "prompts")]
    assert collect_column(prompts.prepare_prompts(spark, *paths), "body") == [
        "=== SESSION s1 ===\nProject: shop\nSummary: Build\nUser messages: 1\n"
        f"user: {TRANSCRIPT_TEXT}\nassistant: later\nassistant: undated\n\n"
    ]


def test_manifest_lists_numbered_batch_files_including_empty_files(spark, tmp_path):
    write_lines(
        tmp_path / "batch_000.txt",
        "=== SESSION a ===",
        " === SESSION b",
        "=== SESSIONS",
    )
    write_lines(tmp_path / "batch_012.txt", end="")
    write_lines(tmp_path / "notes.txt", "=== SESSION c ===")
    manifest_df = prompts.batch_manifest(
        labelling_files.read_prompt_files(spark, str(tmp_path))
    )
    assert sorted(collect_rows(manifest_df)) == [(0, 2, 2), (12, 0, 2)]


def test_appended_labels_take_precedence_over_existing_log(spark, tmp_path, database):
    existing_labels = [{"session_id": "a", "remarkable": False}, {"session_id": "b"}]
    write_lines(tmp_path / "old.jsonl", *existing_labels)
    table = labels.open_classification_table(spark, database)
    labels.load_label_log(table, labelling_files.read_label_log(spark, str(tmp_path)))
    line = '{"session_id":"a","remarkable":true}'
    new_labels_df = labels.parse_label_lines(make_df(spark, [(1, line)], "label_log"))
    labels.store_labels(new_labels_df, table, str(tmp_path))
    for _ in range(2):
        assert collect_column(table.current(), "remarkable", "session_id") == [
            True,
            None,
        ]
        labels.load_label_log(
            table, labelling_files.read_label_log(spark, str(tmp_path))
        )


def test_merge_reply_labels_is_idempotent(spark, sample_dir, tmp_path):
    table = queries.stored_classification(spark, sample_dir)
    input_dfs = read_datasets(spark, sample_dir, "model_replies", "prompt_files")
    first, second = (
        set(
            collect_rows(
                replies.merge_reply_labels(*input_dfs, table, str(tmp_path)).drop(
                    "action"
                )
            )
        )
        for _ in range(2)
    )
    assert first == second


def test_run_drops_out_of_batch_ids_tolerates_failures_and_resumes(
    spark, tmp_path, database
):
    def unreliable_model(prompt: str) -> str:
        if "s20" in prompt:
            raise TimeoutError
        return f'```json\n{dry_run_model(prompt)}\n{{"session_id": "s21"}}\n```'

    table = labels.open_classification_table(spark, database)
    digests_df = make_digests_df(spark, 45)
    session_ids = collect_column(digests_df, "session_id")
    first_run_df = run.label_sessions(
        digests_df, unreliable_model, table, str(tmp_path), batches_per_wave=2
    )
    assert (
        collect_column(first_run_df, "session_id")
        == session_ids[:20] + session_ids[40:]
    )
    second_run_df = run.label_sessions(digests_df, dry_run_model, table, str(tmp_path))
    assert collect_column(second_run_df, "session_id") == session_ids[20:40]
    assert run.label_sessions(digests_df, dry_run_model, table, str(tmp_path)).isEmpty()

    log_df = labelling_files.read_label_log(spark, str(tmp_path / "label_log"))
    assert collect_column(labels.parse_label_lines(log_df), "session_id") == session_ids
    assert collect_column(table.current(), "session_id") == session_ids


def test_rerun_reuses_replies_persisted_before_interruption(
    spark, tmp_path, database, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    table = labels.open_classification_table(spark, database)
    digests_df = make_digests_df(spark, 3)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(run, "store_labels", raise_interrupt)
        run.label_sessions(digests_df, dry_run_model, table, str(tmp_path))
    run.label_sessions(digests_df, lambda prompt: None, table, str(tmp_path))
    assert table.current().count() == 3


def test_session_spanning_many_slices_yields_one_ordered_digest_and_one_label(
    spark, tmp_path, database, many_pieces
):
    timestamps = [f"2024-01-08T{i // 3:02d}:00:00Z" for i in range(60)] + [None] * 20
    entries = [
        make_record(
            "user", f"u{i:02d}", timestamp, message={"content": f"{TRANSCRIPT_TEXT}{i}"}
        )
        for i, timestamp in enumerate(timestamps)
    ]
    records_df = make_records_df(
        spark, *reversed(entries), make_record("user", "mute", "2024-01-08T22:00:00Z")
    )
    expected_transcript = "\n".join(f"user: {TRANSCRIPT_TEXT}{i}" for i in range(80))
    assert collect_rows(digests.build_digests(records_df)) == [
        ("s1", "shop", None, 81, expected_transcript)
    ]

    table = labels.open_classification_table(spark, database)
    run.label_records(records_df, cue_model, table, str(tmp_path))
    log_df = labels.parse_label_lines(
        labelling_files.read_label_log(spark, str(tmp_path / "label_log"))
    )
    assert (
        collect_column(table.history(), "session_id")
        == collect_column(log_df, "session_id")
        == ["s1"]
    )


def test_oversized_text_raises_with_session_id_unless_already_labelled(
    spark, tmp_path, database, monkeypatch
):
    for module in (digests, prompts):
        monkeypatch.setattr(module, "LONGEST_TEXT_BYTES", 1000)
    oversized_record = make_record(
        "user", "u", sessionId="bot", message={"content": TRANSCRIPT_TEXT * 20}
    )
    records_df = make_records_df(
        spark,
        oversized_record,
        make_record("user", "u", message={"content": TRANSCRIPT_TEXT}),
    )
    table = labels.open_classification_table(spark, database)
    with pytest.raises(ValueError, match="session bot"):
        digests.build_digests(records_df)
    with pytest.raises(Exception, match="session s19 makes its prompt too long"):
        prompts.render_batches(
            make_digests_df(spark, 20), table.current(), "session_id"
        ).collect()

    labels.load_label_log(
        table, make_df(spark, [(1, '{"session_id": "bot"}')], "label_log")
    )
    labelled_df = run.label_records(records_df, cue_model, table, str(tmp_path))
    assert collect_column(labelled_df, "session_id") == ["s1"]


def test_unavailable_model_aborts_run_after_one_failed_wave_and_keeps_earlier_labels(
    spark, tmp_path, database
):
    def failing_model(prompt: str) -> str:
        if "s20" in prompt:
            raise ConnectionError
        return dry_run_model(prompt)

    table = labels.open_classification_table(spark, database)
    digests_df = make_digests_df(spark, 45)
    with pytest.raises(run.ModelUnavailableError):
        run.label_sessions(
            digests_df, failing_model, table, str(tmp_path), batches_per_wave=1
        )
    assert (
        collect_column(table.current(), "session_id")
        == collect_column(digests_df, "session_id")[:20]
    )


def test_digest_without_session_id_raises(spark, tmp_path):
    write_lines(
        tmp_path / "digests.json", json.dumps([{"conversation": TRANSCRIPT_TEXT}])
    )
    with pytest.raises(Exception, match="digests.json has no session_id"):
        labelling_files.read_digests(spark, str(tmp_path / "digests.json")).collect()


def test_merge_digests_combines_distinct_conversations_per_session(spark):
    rows = [
        (i, "s", f"p{i}", None, 1, conversation) for i, conversation in enumerate("aba")
    ]
    merged_df = digests.merge_digests(make_df(spark, rows, "session_digests"))
    assert collect_rows(merged_df) == [("s", "p2", None, 1, "b\na")]


def test_cue_model_classifies_each_session_independently():
    prompt = f"{prompts.INSTRUCTIONS}=== SESSION a ===\nMy mistake.\n=== SESSION b ===\nDone.\n"
    predictions = [json.loads(line) for line in cue_model(prompt).split("\n")]
    true_flags = [
        [flag for flag in labels.FLAGS if prediction[flag]]
        for prediction in predictions
    ]
    assert true_flags == [["user_corrected_agent"], []]


def test_classification_labels_every_pending_session_with_reasons(spark, sample_dir):
    digests_df, log_df = read_datasets(
        spark, sample_dir, "session_digests", "label_log"
    )
    eligible_ids = {
        row.session_id
        for row in digests_df.collect()
        if len(row.conversation or "") > 50
    }
    result = queries.classify_sessions_with_model(spark, sample_dir).collect()
    labelled_ids = set(collect_column(labels.labelled_ids(log_df), "session_id"))
    assert sorted(row.session_id for row in result) == sorted(
        eligible_ids - labelled_ids
    )
    for flag, reason in labels.FLAG_REASONS.items():
        assert {(row[flag], bool(row[reason])) for row in result} == {
            (True, True),
            (False, False),
        }
