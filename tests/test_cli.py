"""End-to-end CLI test, from log ingestion to export. All dialogue is synthetic."""

from __future__ import annotations

import json

from sessionmill.cli import main
from tests.support import make_record, collect_column, write_lines


def test_cli_ingests_reports_labels_and_exports_non_sensitive_sessions(
    spark, tmp_path, database, capsys
):
    def run_cli(*args) -> str:
        main(["--database", database, *map(str, args)])
        return capsys.readouterr().out.replace(" ", "")

    def read_exported_records() -> list[dict]:
        files = (tmp_path / "export").rglob("*.jsonl")
        return [
            json.loads(line) for file in files for line in file.read_text().splitlines()
        ]

    prompt = "Please find out why the nightly build has been red all week. "
    safe_record = make_record(
        "user", "u1", sessionId="safe", message={"content": prompt}
    )
    # The API key is a test placeholder, not a real credential.
    sensitive_record = make_record(
        "user",
        "u2",
        sessionId="secret",
        message={"content": prompt + "My API key is x"},
    )
    write_lines(
        tmp_path / "logs/projects/shop/a.jsonl",
        safe_record,
        sensitive_record,
        {"type": "summary"},
    )

    run_cli("ingest", tmp_path / "logs", "--metadata", '{"user": "ann"}')
    run_cli("watch", tmp_path / "logs", "--once")
    machine_config = {"log_root": str(tmp_path / "logs"), "metadata": {"user": "bob"}}
    write_lines(tmp_path / "roots.jsonl", machine_config)
    run_cli("fleet", tmp_path / "roots.jsonl", "--once")
    assert collect_column(spark.table(f"{database}.raw"), "user_name") == ["bob"] * 3
    for _ in range(2):
        run_cli("live", "live_session_totals", "--once")
        assert collect_column(
            spark.table(f"{database}.live_session_totals"), "user_msgs"
        ) == [1, 1]
        run_cli("compact")
    assert "|shop|2|0|2|0|" in run_cli("report", "project_activity")
    run_cli("records", tmp_path / "typed")
    assert "|shop|2|0|2|0|" in run_cli(
        "report", "project_activity", "--records", tmp_path / "typed"
    )
    run_cli("reports", tmp_path / "reports")
    assert collect_column(
        spark.table(f"{database}.report_project_activity"), "project"
    ) == ["shop"]

    run_cli("digests", tmp_path / "digests")
    run_cli(
        "prompts", tmp_path / "digests", tmp_path / "no labels", tmp_path / "prompts"
    )
    assert "|0|2|1|" in run_cli("manifest", tmp_path / "prompts")

    run_cli(
        "label", "sessionmill.plans.labelling.model:cue_model", tmp_path / "labelling"
    )
    assert "|sensitive|1|" in run_cli("export", tmp_path / "export")
    assert read_exported_records() == [safe_record]

    write_lines(
        tmp_path / "second look.jsonl", {"session_id": "safe", "sensitive_info": True}
    )
    run_cli("load-labels", tmp_path / "second look.jsonl")
    run_cli("export", tmp_path / "export")
    assert read_exported_records() == []
