"""Check analyses that break ties by `arrival` against SQL, using the raw table's struct `arrival`."""

from __future__ import annotations

import pytest

from sessionmill.plain_sql import build_statement
from sessionmill.plans.ingest.queries import create_populated_raw_table
from sessionmill.plans.insights import attribution, tools, usage
from sessionmill.plans.labelling.digests import build_digests
from sessionmill.plans.records.storage import write_typed_table
from sessionmill.plans.threads import links
from tests.support import assert_same_rows, collect_rows, run_sql

ANALYSES = [
    attribution.history_to_sessions,
    attribution.prompt_costs,
    build_digests,
    links.abandoned_branches,
    tools.tool_transitions,
    usage.version_adoption,
]


@pytest.fixture(scope="module")
def records(spark, awkward_dir, tmp_path_factory):
    raw_table = create_populated_raw_table(spark, awkward_dir)
    return write_typed_table(
        raw_table.history(), str(tmp_path_factory.mktemp("records"))
    )


@pytest.mark.parametrize("analysis", ANALYSES)
def test_analysis_on_stored_typed_table_matches_sql(
    records, awkward_dir, many_pieces, analysis
):
    result_df = analysis(records)
    if "arrival" in result_df.columns:
        result_df = result_df.withColumn("insert_no", result_df["arrival.line_no"])
    columns, expected_rows = run_sql(awkward_dir, build_statement(analysis.__name__))
    assert_same_rows(collect_rows(result_df.select(*columns)), expected_rows)
