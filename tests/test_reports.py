"""Test the standard reports against hand-computed results for a synthetic session."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from sessionmill.plans.ingest.raw_table import import_rows, open_raw_table
from sessionmill.plans.reports import incremental, publishing, standard
from tests.support import (
    as_line,
    make_df,
    make_raw_df,
    make_record,
    make_records_df,
    collect_rows,
    collect_column,
)

QUESTION = "Why is the build red?"
QUESTION_TIME = datetime(2024, 1, 7, 23, 59, 58, 900000)
ANSWER_TIME = datetime(2024, 1, 8, 0, 0, 1, 100000)
ANSWER_MESSAGE = {
    "model": "model-0",
    "usage": {
        "input_tokens": 10,
        "output_tokens": 40,
        "cache_read_input_tokens": 1,
        "cache_creation_input_tokens": 15,
    },
    "content": [
        {"type": "tool_use", "name": "Bash", "input": {"command": "make test"}}
    ],
}
SESSION_RECORDS = [
    make_record(
        "user",
        "u1",
        "2024-01-07T23:59:58.900Z",
        version="1.0",
        message={"content": QUESTION},
    ),
    make_record(
        "assistant",
        "u2",
        "2024-01-08T00:00:01.100Z",
        parentUuid="u1",
        message=ANSWER_MESSAGE,
    ),
    make_record("progress", "u3"),
    make_record("system", "u4", subtype="turn_duration", durationMs=4100),
    {"type": "summary", "summary": "Fix the build"},
    (
        "/logs/history.jsonl",
        {"timestamp": 1704671998900, "project": "/src", "display": QUESTION},
    ),
]
EXPECTED = {
    standard.overview: [(6, 1, 1, 1, 2, 2)],
    standard.daily_activity: [
        (date(2024, 1, 7), 1, 0, 1, 0),
        (date(2024, 1, 8), 0, 1, 1, 40),
    ],
    standard.longest_sessions: [
        ("s1", "shop", QUESTION_TIME, ANSWER_TIME, 3, 1, 1, 40)
    ],
    standard.first_questions: [("s1", "shop", QUESTION_TIME, QUESTION)],
    standard.turn_duration_by_project: [("shop", 4.1, 4.1, 1)],
    standard.weekly_tokens: [(date(2024, 1, 8), 10, 40, 1, 15)],
    standard.session_summaries: [("Fix the build", "shop")],
    standard.client_versions: [("1.0", QUESTION_TIME, QUESTION_TIME, 1)],
    standard.cache_hit_ratio: [(date(2024, 1, 8), 1, 15, 6.2)],
    standard.shell_commands: [("make test", "", 1)],
    standard.prompt_history: [(datetime(2024, 1, 7, 23, 59, 58), "/src", QUESTION)],
}


def calls(tool: str, *inputs: dict) -> dict:
    blocks = [
        {"type": "tool_use", "name": tool, "input": tool_input} for tool_input in inputs
    ]
    return make_record("assistant", "u1", message={"content": blocks})


@pytest.mark.parametrize("report", EXPECTED)
def test_report_returns_expected_rows_for_single_session(spark, report):
    assert (
        collect_rows(report(make_records_df(spark, *SESSION_RECORDS)))
        == EXPECTED[report]
    )


def test_missing_usage_counts_as_zero_and_per_model_stats_exclude_synthetic_messages(
    spark,
):
    records_df = make_records_df(
        spark,
        make_record(
            "assistant", "u1", message={"model": "m", "usage": {"output_tokens": 10}}
        ),
        make_record("assistant", "u2", message={"model": "m"}),
        make_record(
            "assistant",
            "u3",
            message={"model": "<synthetic>", "usage": {"output_tokens": 3}},
        ),
    )
    assert collect_rows(standard.tokens_per_turn(records_df)) == [
        ("m", 2, 5.0, 0.0, 10, 0.0)
    ]
    assert collect_column(standard.weekly_tokens(records_df), "output_tokens") == [13]


def test_non_string_first_question_is_serialized_as_sorted_compact_json(spark):
    contents = [[{"type": "text", "text": "é"}], [], "", None, "é" * 200]
    entries = [
        make_record("user", f"u{n}", message={"content": c})
        for n, c in enumerate(contents)
    ]
    questions = collect_column(
        standard.first_questions(make_records_df(spark, *entries)), "question"
    )
    assert questions == ["[]", '[{"text":"é","type":"text"}]', "é" * 150]


def test_top_n_tie_breaking_is_independent_of_partitioning(spark):
    commands = [f"cmd-{n:02d}" for n in range(31)]
    entries = [
        calls("Bash", {"command": cmd}) | {"uuid": cmd} for cmd in reversed(commands)
    ]
    top_commands_df = standard.shell_commands(
        make_records_df(spark, *entries).repartition(5)
    )
    assert [row.cmd for row in top_commands_df.collect()] == commands[:30]


def test_subagent_tasks_are_grouped_by_prompt_prefix(spark):
    task_record = calls(
        "Task", {"prompt": "x" * 100 + "a"}, {"prompt": "x" * 100 + "b"}
    )
    assert collect_rows(
        standard.subagent_usage(make_records_df(spark, task_record))
    ) == [("", "x" * 100, 2)]


def test_refresh_overwrites_all_published_reports(spark, tmp_path):
    output_dir = str(tmp_path)
    publishing.refresh_reports(make_raw_df(spark, *SESSION_RECORDS), output_dir)
    counts = dict(
        collect_rows(
            publishing.refresh_reports(
                make_raw_df(spark, SESSION_RECORDS[0]), output_dir
            )
        )
    )
    assert (len(counts), counts["daily_activity"], counts["shell_commands"]) == (
        23,
        1,
        0,
    )
    assert collect_rows(publishing.read_report(spark, output_dir, "overview")) == [
        (1, 1, 0, 0, 1, 1)
    ]
    assert (
        collect_rows(publishing.read_report(spark, output_dir, "shell_commands")) == []
    )


def test_daily_report_refresh_updates_only_affected_days(spark, database):
    daily_entries = [
        make_record("user", "u1", f"2024-01-0{day}T10:00:00Z") for day in (1, 2, 3)
    ]
    raw_table = open_raw_table(spark, database)
    import_rows(raw_table, make_raw_df(spark, *daily_entries))
    report_table = incremental.open_daily_report(raw_table)
    updates = [
        daily_entries[1] | {"type": "progress"},
        daily_entries[2] | {"uuid": "u2"},
    ]
    scans_df = make_df(spark, [(1, "/r", QUESTION_TIME, None)], "log_scans")
    lines = [
        (1, "/r/projects/p/s.jsonl", n, as_line(entry))
        for n, entry in enumerate(updates)
    ]
    scan_dfs = scans_df, make_df(spark, lines, "log_lines")
    for _ in range(2):
        revision = incremental.refresh_daily_report(report_table, raw_table, *scan_dfs)
        assert sorted(collect_rows(report_table.current())) == [
            (date(2024, 1, 1), 1, 0, 1, 0, 0),
            (date(2024, 1, 3), 2, 0, 1, 0, revision),
        ]
