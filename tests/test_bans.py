"""Tests for erasing sessions from a table ingested from log files. All dialogue is synthetic."""

from __future__ import annotations

from sessionmill.cli import main
from sessionmill.plans.ingest.bans import erase_sensitive_sessions
from sessionmill.plans.ingest.raw_table import import_rows, open_raw_table
from tests.support import (
    as_line,
    make_df,
    make_raw_df,
    make_record,
    collect_column,
    write_lines,
)

PROMPT = make_record(
    "user", "u1", "2024-01-08T10:00:20Z", message={"content": "open the vault"}
)
PROMPT_MS = 1_704_708_020_000


def make_history_entry(offset_ms: int, display: str = "open the vault") -> dict:
    return {"timestamp": PROMPT_MS + offset_ms, "display": display}


def test_erase_deletes_session_records_and_retains_unrelated_rows(spark, database):
    other_path = "/logs/projects/shop/not-s1.jsonl"
    history_path = "/logs/history.jsonl"
    replacement = PROMPT | {"message": {"content": "never mind"}}
    erased = [
        PROMPT,
        (other_path, replacement),
        {"type": "summary", "summary": "Vault"},
        "torn {",
    ]
    erased += [
        (history_path, make_history_entry(offset_ms))
        for offset_ms in (-60_000, 0, 39_999, 60_000)
    ]
    retained = [
        (history_path, make_history_entry(offset_ms)) for offset_ms in (-60_001, 60_001)
    ]
    retained += [
        (history_path, make_history_entry(0, "open the vault ")),
        (history_path, {"display": "open the vault"}),
    ]
    retained += [(other_path, PROMPT | {"sessionId": "s2"})] * 2 + [
        (other_path, "torn {"),
        ("/.jsonl", {}),
    ]
    raw_table = open_raw_table(spark, database)
    import_rows(raw_table, make_raw_df(spark, *erased, *retained), keep_unreadable=True)
    flags_df = make_df(
        spark, [("s1", 1), ("s2", 0), ("", 1)], "session_id string, flag bigint"
    )
    labels_df = flags_df.withColumn("sensitive_info", flags_df.flag == 1)

    for run_count in (1, 2):
        assert len(erase_sensitive_sessions(raw_table, labels_df)) == run_count
        assert collect_column(raw_table.history(), "data", "arrival") == [
            as_line(data) for _, data in retained
        ]
    ban_rows = spark.table(f"{database}.raw_bans_history_1").collect()
    assert len(ban_rows) == 3 and "vault" not in str(ban_rows)


def test_reingestion_does_not_restore_erased_session(spark, tmp_path, database):
    def run_cli(*args) -> list[str]:
        main(["--database", database, *map(str, args)])
        return collect_column(open_raw_table(spark, database).current(), "display")

    log_dir = tmp_path / "logs"
    write_lines(log_dir / "projects/shop/s1.jsonl", PROMPT)
    write_lines(
        log_dir / "history.jsonl",
        make_history_entry(0),
        make_history_entry(1, "harmless"),
    )
    write_lines(tmp_path / "labels.jsonl", {"session_id": "s1", "sensitive_info": True})
    run_cli("ingest", log_dir)
    assert run_cli("load-labels", tmp_path / "labels.jsonl") == [
        "",
        "harmless",
        "open the vault",
    ]
    assert run_cli("erase") == ["harmless"]

    next_prompt = PROMPT | {"uuid": "u2", "message": {"content": "and the safe"}}
    write_lines(log_dir / "projects/shop/s1.jsonl", next_prompt)
    write_lines(
        log_dir / "history.jsonl",
        make_history_entry(0),
        make_history_entry(1, "harmless"),
        make_history_entry(2, "and the safe"),
    )
    assert (
        run_cli("watch", log_dir, "--once")
        == run_cli("ingest", log_dir)
        == ["harmless"]
    )
    assert (
        len(run_cli("ingest", log_dir, "--metadata", '{"user": "someone else"}')) == 2
    )
