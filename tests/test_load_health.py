"""Test ingest lag and silent machine detection on synthetic data with hand-computed results."""

from __future__ import annotations

from datetime import datetime, timedelta

from sessionmill.plans.ingest.quality import ingest_lag
from sessionmill.plans.ingest.silence import find_silent_machines
from tests.support import (
    SESSION_FILE,
    as_line,
    make_df,
    make_raw_df,
    make_record,
    collect_rows,
)

NOW = datetime(2024, 1, 8, 10, 10)


def test_lag_uses_first_scan_of_new_records_and_ten_minutes_is_not_late(spark):
    times = {
        "exact": "10:00:00",
        "late": "09:59:59.5",
        "ahead": "10:10:00.5",
        "known": "01:00:00",
    }
    entries = [
        make_record("user", uuid, f"2024-01-08T{time}Z") for uuid, time in times.items()
    ]
    lines = [
        (scan, SESSION_FILE, n, as_line(entry))
        for scan in (1, 2)
        for n, entry in enumerate(entries)
    ]
    scans = [(1, "/logs", NOW, None), (2, "/logs", NOW + timedelta(hours=1), None)]
    scan_dfs = make_df(spark, scans, "log_scans"), make_df(spark, lines, "log_lines")
    lag_df = ingest_lag(make_raw_df(spark, entries[-1]), *scan_dfs)
    assert collect_rows(lag_df) == [("/logs", 3, 400.0, 600.5, 1)]


def test_machine_is_silent_only_after_exceeding_threshold(spark):
    cutoff = NOW - timedelta(hours=24)
    before_cutoff = cutoff - timedelta(milliseconds=500)
    scan_rows = [
        ("just in time", cutoff, None),
        ("stopped", before_cutoff, '{"user": "ann"}'),
        ("stopped", before_cutoff, None),
        ("broken", before_cutoff, '{"user": "bob", "team": null}'),
        ("broken", before_cutoff, "{"),
        ("broken", NOW, ""),
        ("never", before_cutoff, "{"),
    ]
    scans_df = make_df(
        spark, [(scan_no, *row) for scan_no, row in enumerate(scan_rows)], "log_scans"
    )
    assert sorted(collect_rows(find_silent_machines(scans_df))) == [
        ("broken", "rejected", NOW, 0.0, before_cutoff, 1, "bob", ""),
        ("never", "rejected", before_cutoff, 86_400.5, None, 1, None, None),
        ("stopped", "stopped", before_cutoff, 86_400.5, before_cutoff, 0, "", ""),
    ]
