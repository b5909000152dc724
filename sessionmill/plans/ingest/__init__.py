"""Ingestion of JSONL logs into the raw table, and ingestion monitoring.

Lines are read directly from files, as a full load (`loader`) or an incremental load across machines
(`fleet`), or from scans that collectors deliver as tables (`scans`). All sources share the same
parsing into raw rows (`raw_table`). `quality` and `silence` report on data quality and freshness.
"""
