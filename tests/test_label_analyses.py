"""Test label analyses against hand-computed results. All labels and conversations are synthetic."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from sessionmill.plans.ingest.raw_table import import_rows, open_raw_table
from sessionmill.plans.ingest.scans import parse_loadable_rows
from sessionmill.plans.labelling import labels, rates, replies
from sessionmill.plans.labelling.requeue import merge_and_requeue
from sessionmill.plans.sessions.browsing import flagged_sessions
from sessionmill.sources.labelling_files import read_digests
from tests.support import (
    SESSION_FILE,
    as_line,
    assert_same_rows,
    make_df,
    make_raw_df,
    make_record,
    make_records_df,
    collect_rows,
    collect_column,
)


def make_label_line(session_id: str, **fields) -> str:
    return json.dumps({"session_id": session_id} | fields)


def make_label_log_df(spark, *lines: str):
    return make_df(spark, enumerate(lines), "label_log")


def test_rates_use_latest_digest_and_do_not_count_null_flags_as_true(spark):
    session_projects = [("a", "old"), ("a", "shop"), ("b", "shop"), ("c", None)]
    digests_df = make_df(
        spark,
        [(i, *pair, None, 1, "") for i, pair in enumerate(session_projects)],
        "session_digests",
    )
    log_df = make_label_log_df(
        spark,
        make_label_line("a", user_corrected_agent=True),
        make_label_line("b"),
        make_label_line("no digest"),
    )
    assert_same_rows(
        collect_rows(rates.rates_by_project(digests_df, labels.latest_labels(log_df))),
        [("shop", 2, 2, 0, 1, 0, 0, 0.5), (None, 1, 0, 0, 0, 0, 0, None)],
    )


def test_rates_by_model_break_ties_by_lowest_model_name(spark):
    session_models = [
        ("s1", "a"),
        ("s1", "B"),
        ("s1", "<synthetic>"),
        ("s2", "B"),
        ("s2", "a"),
        ("s2", "a"),
    ]
    entries = [
        make_record(
            "assistant", f"u{i}", sessionId=session_id, message={"model": model}
        )
        for i, (session_id, model) in enumerate(session_models)
    ]
    labels_df = labels.latest_labels(
        make_label_log_df(spark, make_label_line("s1", agent_was_right=True))
    )
    assert_same_rows(
        collect_rows(rates.rates_by_model(make_records_df(spark, *entries), labels_df)),
        [("B", 1, 1, 0, 1, 0.0), ("a", 1, 0, 0, 0, None)],
    )


def test_agreement_pairs_only_consecutive_labels_with_non_null_flags(spark):
    lines = [
        make_label_line("a", remarkable=value)
        for value in (False, False, True, None, False)
    ]
    agreement_df = rates.label_agreement(
        make_label_log_df(spark, *lines, make_label_line("b", remarkable=True))
    )
    unpaired = [(flag, 0, 0, 0, None) for flag in labels.FLAGS[1:]]
    assert collect_rows(agreement_df) == [("remarkable", 2, 1, 0, 0.5), *unpaired]


def test_flagged_session_uses_attributes_of_last_ingested_record(spark):
    moved_entry = "/logs/projects/new/s1.jsonl", make_record(
        "progress", "b", "2024-01-01T00:00:00Z"
    )
    label_fields = {
        "remarkable": True,
        "remarkable_reason": "why",
        "sensitive_info": False,
    }
    labels_df = labels.latest_labels(
        make_label_log_df(
            spark,
            make_label_line("s1", **label_fields),
            make_label_line("no records", **label_fields),
        )
    )
    flagged_df = flagged_sessions(
        make_records_df(spark, make_record("user", "a"), moved_entry), labels_df
    )
    assert collect_rows(flagged_df) == [
        ("s1", "remarkable", "why", "", "", "new", datetime(2024, 1, 8, 10))
    ]


def test_unanswered_sessions_report_reason(spark):
    prompt_rows = enumerate(
        "".join(f"=== SESSION {session_id} ===\n" for session_id in ids)
        for ids in ("ab", "ac", "de")
    )
    reply_rows = [
        (1, 0, f"{make_label_line('a')}\n{make_label_line('c')}"),
        (2, 1, None),
        (3, 1, "I cannot help"),
    ]
    unanswered_df = replies.unanswered_sessions(
        make_df(spark, prompt_rows, "prompt_files"),
        make_df(spark, reply_rows, "model_replies"),
        make_label_log_df(spark, make_label_line("e")),
    )
    expected = [(0, "b", "omitted"), (1, "c", "unusable_reply"), (2, "d", "no_reply")]
    assert sorted(collect_rows(unanswered_df)) == expected


def test_changed_conversation_invalidates_label_and_stays_queued_until_labelled(
    spark, tmp_path, database, monkeypatch
):
    def make_user_record(session_id: str, text: str, **fields) -> dict:
        return make_record(
            "user", "u", sessionId=session_id, message={"content": text}, **fields
        )

    def merge_scan(scan_id: int, *entries: dict) -> list[tuple]:
        scans_df = make_df(spark, [(scan_id, "/logs", None, None)], "log_scans")
        lines = [
            (scan_id, SESSION_FILE, i, as_line(entry))
            for i, entry in enumerate(entries)
        ]
        parsed_df = parse_loadable_rows(scans_df, make_df(spark, lines, "log_lines"))
        return sorted(
            collect_rows(
                merge_and_requeue(raw_table, parsed_df, label_table, str(tmp_path))
            )
        )

    def raise_interrupt(_):
        raise KeyboardInterrupt

    raw_table = open_raw_table(spark, database)
    label_table = labels.open_classification_table(spark, database)
    import_rows(
        raw_table,
        make_raw_df(
            spark, make_user_record("edited", "old"), make_user_record("same", "old")
        ),
    )
    labels.load_label_log(
        label_table,
        make_label_log_df(
            spark,
            make_label_line("edited", sensitive_info=False),
            make_label_line("same"),
        ),
    )
    scanned_entries = (
        make_user_record("edited", "x" * 45),
        make_user_record("same", "old", version="2"),
        make_user_record("short", "x" * 44),
    )
    assert merge_scan(1, *scanned_entries) == [
        ("edited", 9, 51, True, True, True),
        ("short", 0, 50, False, False, False),
    ]
    assert merge_scan(1, *scanned_entries) == []
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(raw_table, "upsert", raise_interrupt)
        merge_scan(2, make_user_record("later", "y" * 45))
    assert merge_scan(2, make_user_record("later", "y" * 45)) == [
        ("later", 0, 51, True, False, False)
    ]
    assert collect_column(read_digests(spark, str(tmp_path)), "session_id") == [
        "edited",
        "later",
    ]
    assert collect_column(label_table.current(), "session_id") == ["same"]
