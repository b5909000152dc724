"""Spark jobs that ingest, report on and label coding agent session logs."""

__version__ = "0.1.0"
