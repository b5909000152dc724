"""End-to-end tests from digests to the shared export. All dialogue and secrets are synthetic."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from sessionmill.plans.labelling import digests, labels, prompts, replies
from sessionmill.plans.labelling.model import query_model, cue_model
from sessionmill.plans.sessions import sharing
from tests.support import make_df, make_raw_df, make_record, collect_rows


def read_all_files(directory: Path) -> str:
    return "".join(file.read_text() for file in directory.rglob("*") if file.is_file())


def make_labels_df(spark, **sensitive_flags: bool):
    lines = [
        json.dumps({"session_id": session_id, "sensitive_info": flag})
        for session_id, flag in sensitive_flags.items()
    ]
    return labels.latest_labels(make_df(spark, enumerate(lines), "label_log"))


def test_secret_anywhere_in_long_session_blocks_export(
    spark, tmp_path, database, many_pieces
):
    def make_session(session_id: str, **overrides: str) -> list[dict]:
        texts = [
            overrides.get(f"at_{index}", f"step {index} of {session_id}")
            for index in range(24)
        ]
        return [
            make_record(
                "user",
                "u",
                f"2024-01-08T{hour:02d}:00Z",
                sessionId=session_id,
                message={"content": text},
            )
            for hour, text in enumerate(texts)
        ]

    sensitive_records = make_session("middle", at_11="my api key") + make_session(
        "last", at_23="password is x"
    )
    raw_df = make_raw_df(spark, *sensitive_records, *make_session("clean"))
    digests_dir, log_dir, prompts_dir, export_dir = (
        str(tmp_path / name) for name in ("d", "log", "p", "shared")
    )
    digests.export_digests(raw_df, digests_dir)
    batches_df = prompts.prepare_prompts(spark, digests_dir, log_dir, prompts_dir)
    replies_df = query_model(batches_df, cue_model).selectExpr(
        "batch_id AS reply_id", "batch_id", "reply"
    )
    table = labels.open_classification_table(spark, database)
    replies.merge_reply_labels(replies_df, batches_df, table, log_dir)
    assert sorted(
        collect_rows(
            sharing.export_shareable_sessions(raw_df, table.current(), export_dir)
        )
    ) == [
        ("clean", "exported", 24, 24),
        ("last", "sensitive", 24, 0),
        ("middle", "sensitive", 24, 0),
    ]
    assert read_all_files(Path(export_dir)).count('"content"') == 24


def test_rerun_removes_sessions_that_are_no_longer_shareable(
    spark, tmp_path, monkeypatch
):
    raw_df = make_raw_df(
        spark, *[make_record("user", f"u{n}", sessionId=f"s{n % 2}") for n in range(20)]
    )
    with monkeypatch.context() as patch:
        patch.setattr(sharing, "_RECORDS_PER_FILE", 5)
        sharing.export_shareable_sessions(
            raw_df, make_labels_df(spark, s0=False, s1=False), str(tmp_path)
        )
    (tmp_path / "sessions/notes.txt").write_text("not ours")
    assert read_all_files(tmp_path).count('"s1"') == 10

    sharing.export_shareable_sessions(
        raw_df, make_labels_df(spark, s0=False, s1=True), str(tmp_path)
    )
    assert [read_all_files(tmp_path).count(text) for text in ('"s0"', '"s1"')] == [
        10,
        0,
    ]
    sharing.export_shareable_sessions(raw_df, make_labels_df(spark), str(tmp_path))
    assert "sessionId" not in read_all_files(tmp_path) and "not ours" in read_all_files(
        tmp_path
    )


def test_export_rejects_unmanaged_directory(spark, tmp_path):
    (tmp_path / "sessions").mkdir()
    (tmp_path / "sessions/part-000000.jsonl").write_text("not ours")
    with pytest.raises(FileExistsError):
        sharing.export_shareable_sessions(
            make_raw_df(spark), make_labels_df(spark), str(tmp_path)
        )
    assert read_all_files(tmp_path) == "not ours"
