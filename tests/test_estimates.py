"""Compare sketch-based estimates with exact results."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sessionmill.plain_sql import build_statement
from sessionmill.plans.insights import estimates, queries
from sessionmill.plans.records.typed import typed_records
from tests.support import collect_rows, run_sql


def select(data_dir: str, columns: str, source: str) -> list[tuple]:
    return run_sql(data_dir, f"SELECT {columns} FROM ({build_statement(source)})")[1]


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_active_sessions_are_within_five_percent(spark, data_dir):
    messages = select(data_dir, "ts::DATE, session_id, user_name", "messages")
    distinct_rows = {row for row in messages if row[0]}
    windows = [(1, 1), (1, 7), (1, 28), (2, 28)]
    result = collect_rows(queries.approx_active_sessions(spark, data_dir))
    assert sorted(row[0] for row in result) == sorted({row[0] for row in distinct_rows})
    for day, *counts in result:
        for estimate, (column, days) in zip(counts, windows, strict=True):
            exact = len(
                {
                    row[column]
                    for row in distinct_rows
                    if 0 <= (day - row[0]).days < days
                }
                - {""}
            )
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_percentiles_are_observed_durations_within_rank_error(spark, data_dir):
    durations = defaultdict(list)
    for project, duration in select(data_dir, "project, duration_ms", "timed_turns"):
        durations[project].append(duration)
    result = collect_rows(queries.approx_turn_percentiles(spark, data_dir))
    assert sorted(row[0] for row in result) == sorted(durations)
    for project, turn_count, *quantiles in result:
        observed = durations[project]
        assert turn_count == len(observed) and quantiles == sorted(quantiles)
        for value, level in zip(quantiles, (0.5, 0.9, 0.99), strict=True):
            assert value in observed
            assert (
                sum(item <= value for item in observed)
                >= (level - 0.005) * turn_count - 1
            )
            assert (
                sum(item < value for item in observed)
                <= (level + 0.005) * turn_count + 1
            )


def assert_frequent_items_accurate(estimated: dict, exact: Counter) -> None:
    total = exact.total()
    assert {name for name, count in exact.items() if count >= 0.005 * total} <= set(
        estimated
    )
    for name, count in estimated.items():
        assert (
            exact[name] >= 0.004 * total and abs(count - exact[name]) <= 0.001 * total
        )


def test_frequent_commands(spark, data_dir):
    calls = select(data_dir, "tool, command", "calls")
    exact = Counter(command for tool, command in calls if tool == "Bash" and command)
    assert_frequent_items_accurate(
        dict(collect_rows(queries.approx_frequent_commands(spark, data_dir))), exact
    )


def test_frequent_commands_when_cardinality_exceeds_sketch_capacity(spark):
    # Generate synthetic tool calls.
    bucket = F.col("id") % 1000
    command = (
        F.when(bucket < 5, "at the limit")
        .when(bucket < 8, "below it")
        .when(bucket < 300, "common")
    )
    template = (
        '{"uuid":"%s","type":"assistant","message":{"content":'
        '[{"type":"tool_use","name":"Bash","input":{"command":"%s"}}]}}'
    )
    data = F.format_string(
        template, "id", command.otherwise(F.col("id").cast("string"))
    )
    raw_df = spark.range(200_000).select("id", F.lit(""), data, F.lit("{}"))
    records_df = typed_records(raw_df.toDF("arrival", "path", "data", "metadata"))
    result_df = estimates.frequent_commands(records_df)
    exact = Counter({"at the limit": 1000, "below it": 600, "common": 58_400})
    exact.update(str(i) for i in range(200_000) if i % 1000 >= 300)
    assert_frequent_items_accurate(dict(collect_rows(result_df)), exact)
