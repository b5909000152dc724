"""Test the physical plan properties that determine how the jobs scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from sessionmill.plans.ingest.raw_table import import_rows, open_raw_table
from sessionmill.plans.insights import attribution, estimates, tools
from sessionmill.plans.labelling.queries import load_labels
from sessionmill.plans.records.queries import load_raw, load_records, run_analysis
from sessionmill.plans.records.typed import get_records_for_analyses, typed_records
from sessionmill.plans.reports import standard
from sessionmill.plans.sessions import browsing
from tests.support import make_raw_df, make_record, collect_rows, collect_column


@pytest.fixture
def plan_of(spark, capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.mark.parametrize("report", standard.REPORTS)
def test_report_scans_once_stays_in_jvm_and_partially_deduplicates_before_shuffle(
    spark, sample_dir, plan_of, report
):
    plan = plan_of(run_analysis(report, spark, sample_dir))
    read_schemas = re.findall("ReadSchema: (.*)", plan)
    assert read_schemas == ["struct<insert_no:bigint,path:string,data:string>"]
    assert not re.search("Python|InPandas|InArrow|Join|Cartesian", plan)
    assert "row_number(), 1, Partial" in plan
    assert plan.count("transform(array(from_json(") == 1


def test_report_parses_only_required_json_fields(spark, sample_dir, plan_of):
    plan = plan_of(run_analysis(standard.hourly_activity, spark, sample_dir))
    parsed_fields = set(re.findall(r"StructField\(([a-zA-Z]\w*)", plan))
    assert parsed_fields == {"sessionId", "timestamp", "uuid", "type"}


def test_top_n_avoids_global_sort(spark, sample_dir, plan_of):
    plan = plan_of(standard.longest_sessions(load_records(spark, sample_dir)))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_raw_table_prunes_day_partitions_and_serves_reports_without_parsing_json(
    spark, sample_dir, database, plan_of
):
    raw_table = open_raw_table(spark, database)
    import_rows(raw_table, load_raw(spark, sample_dir))
    plan = plan_of(
        spark.sql(f"SELECT uuid FROM {database}.raw WHERE day = DATE '2025-12-01'")
    )
    assert re.search(r"PartitionFilters: .*day#\d+ = 2025-12-01", plan)
    plan = plan_of(
        standard.model_usage(
            typed_records(raw_table.history(), standard.model_usage.fields)
        )
    )
    assert "data:string" not in plan and "from_json" not in plan


def test_transcript_page_uses_partition_pruning_and_predicate_pushdown(
    spark, sample_dir, tmp_path, plan_of
):
    transcripts_df = browsing.write_transcripts(
        load_records(spark, sample_dir), str(tmp_path)
    )
    max_seq_row = transcripts_df.orderBy(transcripts_df["seq"].desc()).first()
    page_df = browsing.read_transcript(
        spark, str(tmp_path), max_seq_row.session_id, first=11, count=5
    )
    assert collect_column(page_df, "seq") == [11, 12, 13, 14, 15]
    plan = plan_of(page_df)
    assert re.search(r"PartitionFilters: .*shard#\d+ = \d+", plan)
    assert f"EqualTo(session_id,{max_seq_row.session_id})" in plan


@pytest.mark.parametrize(
    "analysis",
    [
        standard.shell_commands,
        standard.files_touched,
        standard.search_patterns,
        standard.subagent_usage,
        estimates.frequent_commands,
        tools.co_edited_files,
        attribution.history_to_sessions,
        browsing.session_index,
        browsing.search_sessions,
    ],
)
def test_wide_columns_are_pruned_before_deduplication_shuffle(
    spark, sample_dir, plan_of, monkeypatch, analysis
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args):
        plans.append(plan_of(writer._df))
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    if analysis is browsing.search_sessions:
        result_df = analysis(load_raw(spark, sample_dir), "phrase")
    else:
        label_args = (
            [load_labels(spark, sample_dir)]
            if analysis is browsing.session_index
            else []
        )
        result_df = run_analysis(analysis, spark, sample_dir, *label_args)
    dedup_exchange_pattern = (
        r"Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning\(uuid"
    )
    shuffle_inputs = re.findall(
        dedup_exchange_pattern, "".join([*plans, plan_of(result_df)])
    )
    assert shuffle_inputs and not re.search(
        r"\b(text|tool_calls|display|data)#", "".join(shuffle_inputs)
    )


def test_filters_match_only_latest_version_of_record(spark):
    def make_assistant_record(tool: str, text: str) -> dict:
        tool_call = {"type": "tool_use", "name": tool, "input": {"command": "ls"}}
        return make_record(
            "assistant",
            "u",
            message={"content": [tool_call, {"type": "text", "text": text}]},
        )

    matching = make_assistant_record("Bash", "roll back")
    non_matching = make_assistant_record("Read", "carry on")
    for versions, expected_count in (
        ((matching, non_matching), 0),
        ((non_matching, matching), 1),
    ):
        raw_df = make_raw_df(spark, *versions)
        commands_df = standard.shell_commands(
            get_records_for_analyses(raw_df, standard.shell_commands)
        )
        assert collect_rows(commands_df) == [("ls", "", 1)] * expected_count
        assert browsing.search_sessions(raw_df, "roll back").count() == expected_count
