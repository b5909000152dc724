"""Test type conversion and deduplication on synthetic records."""

from __future__ import annotations

from datetime import datetime

import pytest

from sessionmill.plans.records import storage
from sessionmill.plans.records.census import json_path_census
from sessionmill.plans.records.typed import typed_records
from sessionmill.plans.reports.standard import shell_commands
from tests.support import (
    make_raw_df,
    make_record,
    make_records_df,
    collect_rows,
    collect_column,
)


def test_parses_timestamps_from_iso_strings_and_epoch_milliseconds(spark):
    cases = [
        ("2024-01-08T01:00:00.123999+02:00", datetime(2024, 1, 7, 23, 0, 0, 123000)),
        ("2024-01-08T10:00:00", datetime(2024, 1, 8, 10)),
        ("2024-01-08T10:30-0100", datetime(2024, 1, 8, 11, 30)),
        ("2024-01-08", datetime(2024, 1, 8)),
        (1704671998900, datetime(2024, 1, 7, 23, 59, 58, 900000)),
        ("2024", datetime(1970, 1, 1, 0, 0, 2, 24000)),
        *[
            (invalid, None)
            for invalid in (None, "", "now", "10:00", "2024-02-30", -5, 10**30)
        ],
    ]
    entries = [make_record("user", f"u{n}", ts) for n, (ts, _) in enumerate(cases)]
    records_df = make_records_df(spark, *entries)
    assert collect_column(records_df, "ts", "arrival") == [
        expected for _, expected in cases
    ]


def test_numeric_fields_accept_integers_or_digit_strings_and_default_to_zero(spark):
    cases = [(7, 7), (-7, -7), ("007", 7), (2**63 - 1, 2**63 - 1)]
    cases += [
        (invalid, 0)
        for invalid in ("-7", " 7", "7\n", "٧", 7.0, 7.5, True, None, [7], 2**63)
    ]
    entries = [
        make_record("system", f"u{n}", durationMs=value)
        for n, (value, _) in enumerate(cases)
    ]
    durations = collect_column(
        make_records_df(spark, *entries), "duration_ms", "arrival"
    )
    assert durations == [expected for _, expected in cases]


def test_extracts_text_from_string_or_text_blocks(spark):
    blocks = [{"type": "text", "text": text} for text in ("a", "", None, " b")]
    blocks_json = '[{"type":"text","text":"a"}]'
    cases = [
        ([*blocks, {"type": "thinking", "text": "c"}, "stray"], "a\n b"),
        (blocks_json, blocks_json),
        *[(content, "") for content in ([], None, 5, {"type": "text", "text": "a"})],
    ]
    entries = [
        make_record("user", f"u{n}", message={"content": c})
        for n, (c, _) in enumerate(cases)
    ]
    assert collect_column(make_records_df(spark, *entries), "text", "arrival") == [
        text for _, text in cases
    ]


def test_unknown_field_error_includes_field_name(spark):
    with pytest.raises(ValueError, match="no field 'colour'"):
        typed_records(make_raw_df(spark), ["colour"])


def test_project_is_last_directory_directly_under_projects(spark):
    cases = {
        "/projects/a/x/projects/b/s.jsonl": "b",
        "/r/projects/projects/s.jsonl": "projects",
        "/r/projects/projects/id/subagents/s.jsonl": "id",
        "/r/projects/s.jsonl": "/r/projects/s.jsonl",
        "/r/my-projects/a/s.jsonl": "/r/my-projects/a/s.jsonl",
    }
    records_df = make_records_df(
        spark, *[(path, make_record("user", path)) for path in cases]
    )
    assert dict(collect_rows(records_df.select("path", "project"))) == cases


def test_deduplication_keeps_latest_record_across_files(spark):
    records_df = make_records_df(
        spark,
        make_record("user", "u1"),
        ("/other.jsonl", make_record("progress", "u1")),
        make_record("user", "u1", "2024-01-08T10:00:00+00:00"),
    )
    assert dict(collect_rows(records_df.select("arrival", "type"))) == {
        1: "progress",
        2: "user",
    }


def test_keyless_records_are_deduplicated_by_path_and_text_unless_collapsed(spark):
    first_line = '{"summary":"one"}'
    second_line = '{"summary":"two"}'
    raw_df = make_raw_df(
        spark, first_line, f" {first_line}\r", second_line, ("/other.jsonl", first_line)
    )
    assert collect_column(typed_records(raw_df), "arrival") == [1, 2, 3]
    assert collect_column(typed_records(raw_df, collapse_keyless=True), "arrival") == [
        3
    ]


def test_compaction_preserves_full_rows_and_rerun_removes_nothing(spark, tmp_path):
    raw_df = make_raw_df(
        spark,
        make_record("user", "u1"),
        make_record("user", "u1", extra=[1]),
        "broken",
        "{}",
    )
    compacted_df = storage.compact(raw_df, str(tmp_path))
    recompacted_df = storage.compact(
        compacted_df.select(*raw_df.columns), str(tmp_path)
    )
    expected_rows = [row for row in collect_rows(raw_df) if row[0] in (1, 3)]
    assert sorted(collect_rows(recompacted_df.select(*raw_df.columns))) == expected_rows
    assert collect_column(compacted_df, "copies") == [1, 2]
    assert collect_column(recompacted_df, "copies") == [1, 1]


def test_typed_table_supports_sql_and_reports_and_refreshes_on_rerun(
    spark, tmp_path, database
):
    message = {
        "content": [{"type": "tool_use", "name": "Bash", "input": {"command": "ls"}}]
    }
    entries = [make_record("assistant", uuid, message=message) for uuid in ("u1", "u2")]
    for count in (1, 2):
        storage.write_typed_table(
            make_raw_df(spark, *entries[:count]), str(tmp_path), database
        )
        assert collect_rows(shell_commands(spark.table(f"{database}.records"))) == [
            ("ls", "", count)
        ]
    storage.write_typed_table(make_raw_df(spark, *entries), str(tmp_path))
    assert collect_rows(
        spark.sql("SELECT count(*) FROM records WHERE day = '2024-01-08'")
    ) == [(2,)]


def test_json_path_census_handles_json_syntax_in_keys_and_strings(spark):
    json_line = r'{"type":"t", "k1\":" : "\": 5, \\", "é":[-1e-3,"7",[null],{"2":true}],"d":1,"d":{}}'
    escaped_record = {"type": "t", "d": "\n" * 200_000}
    path_counts_df = json_path_census(make_raw_df(spark, json_line, escaped_record))
    assert sorted(collect_rows(path_counts_df.drop("record_type"))) == [
        ("d", "object", 1, 1),
        ("d", "string", 1, 1),
        ('k1":', "string", 1, 1),
        ("type", "string", 2, 2),
        ("é", "array", 1, 1),
        ("é[]", "array", 1, 1),
        ("é[]", "number", 1, 1),
        ("é[]", "object", 1, 1),
        ("é[]", "string", 1, 1),
        ("é[].2", "boolean", 1, 1),
        ("é[][]", "null", 1, 1),
    ]


def test_parses_uncommon_timestamp_formats_and_json_edge_cases(spark):
    timestamps = [
        "20260112T100000Z",
        "2026-01-12T10:00:00,5Z",
        "20260112T1130+0130",
        "2026-01-12T10:0",
    ]
    deep_json, too_deep_json = (
        '{"uuid": "v", "message": {"content": ' + "[" * depth + "]" * depth + "}}"
        for depth in (900, 5000)
    )
    large_number_json = '{"uuid": "w", "durationMs": ' + "9" * 1200 + "}"
    entries = [make_record("user", f"u{n}", ts) for n, ts in enumerate(timestamps)]
    base_ts = datetime(2026, 1, 12, 10)
    expected = [
        base_ts,
        base_ts.replace(microsecond=500_000),
        base_ts,
        None,
        None,
        None,
    ]
    records_df = make_records_df(
        spark, *entries, deep_json, large_number_json, too_deep_json
    )
    assert [row.ts for row in records_df.orderBy("uuid").collect()] == expected
    unparseable_df = storage.get_unparseable_rows(
        make_raw_df(spark, deep_json, large_number_json, too_deep_json)
    )
    assert collect_column(unparseable_df, "data") == [too_deep_json]
