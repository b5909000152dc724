"""Test insight tie-breaking and boundaries using synthetic records and hand-computed results."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from sessionmill.plans.insights import attribution, delegation, tools, usage, waste
from sessionmill.plans.sessions import browsing
from tests.support import (
    assert_same_rows,
    make_raw_df,
    make_record,
    make_records_df,
    collect_rows,
)

MONDAY = datetime(2024, 1, 8)
SUBAGENTS = "/logs/projects/shop/s1/subagents"


def timestamp_at(seconds: float) -> datetime:
    return MONDAY + timedelta(seconds=seconds)


def make_message(
    kind: str, uuid: str, seconds: float | None, content="", session="s1", **usage
) -> dict:
    timestamp = None if seconds is None else f"{timestamp_at(seconds).isoformat()}Z"
    body = {"content": content, "model": "m", "usage": usage}
    return make_record(kind, uuid, timestamp, sessionId=session, message=body)


def user_message(*args, **kwargs) -> dict:
    return make_message("user", *args, **kwargs)


def assistant_message(*args, **kwargs) -> dict:
    return make_message("assistant", *args, **kwargs)


def tool_use_block(name: str, call_id: str = "", **tool_input) -> dict:
    return {"type": "tool_use", "id": call_id, "name": name, "input": tool_input}


def tool_result_blocks(**error_flags: object) -> list[dict]:
    return [
        {"type": "tool_result", "tool_use_id": call_id, "is_error": is_error}
        for call_id, is_error in error_flags.items()
    ]


def assert_result_rows(result_df, *expected: tuple) -> None:
    assert_same_rows(collect_rows(result_df), expected)


def test_multi_user_session_counts_once_per_team(spark):
    entries = [assistant_message(name, 0, output_tokens=5) for name in ("ann", "bob")]
    records_df = make_records_df(
        spark, *entries, assistant_message("bob", 1, session=""), user_message("cat", 0)
    )
    assert_result_rows(
        usage.usage_by_team(records_df.withColumn("user_name", F.col("uuid"))),
        ("user", "", "ann", 1, 1, 0, 5, 0, 0),
        ("user", "", "bob", 2, 1, 0, 5, 0, 0),
        ("team", "", None, 3, 1, 0, 10, 0, 0),
        ("all", None, None, 3, 1, 0, 10, 0, 0),
    )


def test_only_files_directly_in_subagent_dir_count_as_subagent_usage(spark):
    records_df = make_records_df(
        spark,
        (f"{SUBAGENTS}/a.jsonl", assistant_message("a", 0, output_tokens=1)),
        (f"{SUBAGENTS}/deeper/b.jsonl", assistant_message("b", 0, output_tokens=3)),
        ("/logs/projects/idle/s.jsonl", assistant_message("c", 0)),
    )
    assert_result_rows(
        usage.subagent_share(records_df),
        ("shop", 1, 3, 1, 0.25),
        ("idle", 0, 0, 0, 0.0),
    )


def test_version_adoption_ends_weeks_on_sunday_and_breaks_ties_by_latest_row(spark):
    version_events = [("z", 0, "2"), ("a", 0, "3"), ("b", -0.001, "1"), ("c", 5, "")]
    entries = [
        user_message(uuid, seconds) | {"version": version}
        for uuid, seconds, version in version_events
    ]
    assert_result_rows(
        usage.version_adoption(
            make_records_df(spark, *entries).withColumn("user_name", F.lit("ann"))
        ),
        (date(2024, 1, 1), "1", 1, 1.0),
        (date(2024, 1, 8), "3", 1, 1.0),
    )


def test_concurrent_sessions_include_endpoints_and_idle_days(spark):
    seconds_per_day = 86_400
    spans = {
        "a": (10, 20),
        "b": (20, 2 * seconds_per_day),
        "c": (2 * seconds_per_day + 0.001,),
    }
    entries = [
        user_message("u", offset, session=session_id)
        for session_id, offsets in spans.items()
        for offset in offsets
    ]
    assert_result_rows(
        usage.concurrent_sessions(make_records_df(spark, *entries)),
        (date(2024, 1, 8), 2, 2, timestamp_at(20)),
        (date(2024, 1, 9), 1, 1, timestamp_at(seconds_per_day)),
        (date(2024, 1, 10), 2, 1, timestamp_at(2 * seconds_per_day)),
    )


def test_latency_uses_earliest_result_and_only_json_true_counts_as_error(spark):
    records_df = make_records_df(
        spark,
        assistant_message(
            "a",
            10,
            [
                tool_use_block("Bash", "x"),
                tool_use_block("Bash", "early"),
                tool_use_block("Read", "other"),
            ],
        ),
        user_message("b", 12, tool_result_blocks(x=False)),
        user_message("c", 15, tool_result_blocks(x=True)),
        user_message("d", 9, tool_result_blocks(early="true")),
        user_message("e", 11, tool_result_blocks(other=True), session="s2"),
    )
    assert_result_rows(
        tools.tool_outcomes(records_df),
        ("Bash", 2, 2, 1, 2000.0, 2000),
        ("Read", 1, 0, 0, None, None),
    )


def test_transitions_break_ties_by_uuid_and_block_position_within_each_file(spark):
    records_df = make_records_df(
        spark,
        assistant_message("b", 0, [tool_use_block("Read"), tool_use_block("Edit")]),
        assistant_message("a", 0, [tool_use_block("Read")]),
        assistant_message("c", None, [tool_use_block("Bash")]),
        (f"{SUBAGENTS}/a.jsonl", assistant_message("d", 1, [tool_use_block("Grep")])),
    )
    assert_result_rows(
        tools.tool_transitions(records_df),
        ("Read", "Read", 1, 0.5),
        ("Read", "Edit", 1, 0.5),
    )


def test_co_edited_files_require_two_shared_sessions(spark):
    edited_files = {"s1": "aBBc", "s2": "aB", "s3": "a", "": "ac"}
    entries = [
        assistant_message(
            "u",
            0,
            [
                *[tool_use_block("Edit", file_path=path) for path in files],
                tool_use_block("Read", file_path="c"),
            ],
            session_id,
        )
        for session_id, files in edited_files.items()
    ]
    assert_result_rows(
        tools.co_edited_files(make_records_df(spark, *entries)), ("B", "a", 2, 2 / 3)
    )


def test_response_is_attributed_to_latest_prompt_at_or_before_its_timestamp(spark):
    records_df = make_records_df(
        spark,
        assistant_message("same time", 5, [tool_use_block("Read")], output_tokens=1),
        user_message("z", 5, "first"),
        user_message("a", 5, "second"),
        (f"{SUBAGENTS}/a.jsonl", user_message("brief", 6, "no prompt")),
        (f"{SUBAGENTS}/a.jsonl", assistant_message("sub", 7, output_tokens=10)),
        assistant_message("too early", 4, output_tokens=100),
    )
    assert_result_rows(
        attribution.prompt_costs(records_df),
        (1, "s1", timestamp_at(5), 0, 0, 0, 0),
        (2, "s1", timestamp_at(5), 2, 1, 11, 0),
    )


def test_session_is_fully_attributed_once_per_pull_request(spark):
    links = [
        make_message("pr-link", "", seconds, session=session_id)
        | {"prRepository": "r", "prNumber": pr_number}
        for session_id, seconds, pr_number in [
            ("s1", 2, 1),
            ("s1", 1, 1),
            ("s1", None, 2),
            ("s2", 3, 1),
            ("s1", 4, 0),
        ]
    ]
    records_df = make_records_df(
        spark, *links, user_message("u", 9), assistant_message("a", 9, output_tokens=7)
    )
    assert_result_rows(
        attribution.pr_effort(records_df),
        ("r", 1, timestamp_at(1), 2, 1, 7),
        ("r", 2, None, 1, 1, 7),
    )


def test_history_matches_within_one_minute_and_breaks_ties_by_lowest_session_id(spark):
    user_inputs = [(100, "go"), (170, "go"), (170.001, "go"), (101, "Go")]
    history = [
        (
            "/logs/history.jsonl",
            {"timestamp": f"{timestamp_at(seconds).isoformat()}Z", "display": text},
        )
        for seconds, text in user_inputs
    ]
    records_df = make_records_df(
        spark,
        *history,
        user_message("u", 90, "go", "b"),
        user_message("u", 110, "go", "a"),
    )
    matched_df = attribution.history_to_sessions(records_df)
    assert_result_rows(
        matched_df, (0, "a", 10_000), (1, "a", 60_000), (2, None, None), (3, None, None)
    )


def test_search_ignores_ascii_case_matches_exact_whitespace_and_skips_tool_input(spark):
    raw_df = make_raw_df(
        spark,
        user_message("a", 1, "scROLL BACKwards, roll back"),
        assistant_message("b", None, [{"type": "text", "text": "Roll back"}]),
        assistant_message("c", 3, [tool_use_block("Bash", command="roll back")]),
        user_message("d", 4, "roll  back"),
    )
    assert_result_rows(
        browsing.search_sessions(raw_df, "roll back"),
        ("s1", 1, 1, timestamp_at(1), timestamp_at(1)),
    )


def test_idle_buckets_include_lower_bound_and_recreated_tokens_are_clamped(spark):
    turns = [
        (0, 0, 100),
        (59.999, 150, 10),
        (119.999, 100, 20),
        (419.999, 0, 500),
        (4019.999, 0, 0),
    ]
    entries = [
        assistant_message(
            "u",
            seconds,
            cache_read_input_tokens=read,
            cache_creation_input_tokens=created,
        )
        for seconds, read, created in turns
    ]
    assert_result_rows(
        waste.cache_misses_after_idle(make_records_df(spark, *entries)),
        ("m", "first", 1, 1, 0, 100, 0, 0.0),
        ("m", "under_1m", 1, 0, 150, 10, 0, 0.0),
        ("m", "1m_to_5m", 1, 0, 100, 20, 20, 20.0),
        ("m", "5m_to_1h", 1, 1, 0, 500, 120, 120.0),
        ("m", "1h_or_more", 1, 0, 0, 0, 0, 0.0),
    )


def test_retry_loop_ends_at_first_non_failing_call(spark):
    def bash_call(call_id: str, **kwargs) -> dict:
        return tool_use_block("Bash", call_id, command="make", timeout=5, **kwargs)

    records_df = make_records_df(
        spark,
        assistant_message(
            "a",
            1,
            [{"type": "text"}, bash_call("c1"), bash_call("c2", description="again")],
            output_tokens=1,
        ),
        assistant_message(
            "b",
            2,
            [tool_use_block("Bash", "other", command="make", timeout="5")],
            output_tokens=1000,
        ),
        assistant_message(
            "c",
            3,
            [tool_use_block("Bash", "c3", timeout=5, command="make"), bash_call("c4")],
            output_tokens=10,
        ),
        assistant_message(
            "d", 4, [bash_call("c5"), bash_call("c6")], output_tokens=100
        ),
        user_message(
            "e",
            5,
            tool_result_blocks(
                c1=True, c2=True, other=True, c3=False, c4=True, c6=True
            ),
        ),
    )
    assert_result_rows(
        waste.retry_loops(records_df),
        (
            0,
            1,
            "s1",
            "Bash",
            timestamp_at(1),
            timestamp_at(3),
            3,
            "recovered",
            0,
            11,
            0,
            0,
        ),
        (
            2,
            1,
            "s1",
            "Bash",
            timestamp_at(3),
            timestamp_at(4),
            2,
            "unanswered",
            0,
            110,
            0,
            0,
        ),
    )


def test_subagent_run_matches_nearest_call_from_another_file(spark, many_pieces):
    def task_call(call_id: str) -> dict:
        return tool_use_block("Task", call_id, prompt="look", subagent_type="explore")

    nested_path, late_path, unmatched_path = (
        f"{SUBAGENTS}/{name}.jsonl" for name in ("nested", "late", "lost")
    )
    records_df = make_records_df(
        spark,
        assistant_message("a", 15, [task_call("after")]),
        assistant_message("b", 5, [task_call("before"), task_call("second block")]),
        (nested_path, user_message("c", 10, "look")),
        (nested_path, assistant_message("d", 9, [task_call("own 1")], output_tokens=3)),
        (nested_path, assistant_message("e", 10, [task_call("own 2")])),
        (late_path, user_message("f", 99, "look")),
        (unmatched_path, user_message("g", 5, "look again")),
        user_message("h", 20, tool_result_blocks(before=True)),
    )
    assert_result_rows(
        delegation.subagent_runs(records_df),
        (
            "s1",
            nested_path,
            timestamp_at(9),
            timestamp_at(10),
            2,
            3,
            "before",
            "explore",
            True,
        ),
        (
            "s1",
            late_path,
            timestamp_at(99),
            timestamp_at(99),
            0,
            0,
            "after",
            "explore",
            False,
        ),
        (
            "s1",
            unmatched_path,
            timestamp_at(5),
            timestamp_at(5),
            0,
            0,
            None,
            None,
            None,
        ),
    )
