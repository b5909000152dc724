"""Versioned job outputs that a rerun replaces atomically.

Each run writes to its own numbered subfolder of the output folder, then adds a completion marker.
The current output is the highest-numbered complete run. Readers therefore never see partial
results or stale files from a larger run, a failed run leaves the previous output current, and no
job has to delete anything. `list_superseded_runs` returns what a retention policy may remove.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from sessionmill.sources import filesystem

_COMPLETE_MARKER = "_COMPLETE"
_RUN_NUMBER_DIGITS = 8


def _list_numbered_paths(
    spark: SparkSession, prefix: str, suffix: str = ""
) -> list[str]:
    pattern = f"{filesystem.escape_glob(prefix)}-{'[0-9]' * _RUN_NUMBER_DIGITS}{suffix}"
    return sorted(
        path.removesuffix(suffix)
        for path in filesystem.list_glob_matches(spark, pattern)
    )


def run_number(run: str) -> int:
    """Parse the run number from a run folder path. Later runs have higher numbers."""
    return int(run[-_RUN_NUMBER_DIGITS:])


def next_numbered_path(spark: SparkSession, prefix: str) -> str:
    """Return the path `<prefix>-<number>`, numbered one above the highest existing path."""
    next_number = (
        max(map(run_number, _list_numbered_paths(spark, prefix)), default=0) + 1
    )
    return f"{prefix}-{next_number:0{_RUN_NUMBER_DIGITS}d}"


@contextmanager
def new_run(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the path for the next run, which becomes current if the block exits without error."""
    run_path = next_numbered_path(spark, f"{folder}/run")
    yield run_path
    filesystem.touch(spark, f"{run_path}/{_COMPLETE_MARKER}")


def get_current_run(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest complete run, or None if there is none."""
    return max(
        _list_numbered_paths(spark, f"{folder}/run", f"/{_COMPLETE_MARKER}"),
        default=None,
    )


def list_superseded_runs(spark: SparkSession, folder: str) -> list[str]:
    """List the run folders older than the current one, complete or not. No job reads them again."""
    current_run = get_current_run(spark, folder)
    return [
        run
        for run in _list_numbered_paths(spark, f"{folder}/run")
        if current_run and run < current_run
    ]


def publish(rows: DataFrame, folder: str, partition: str | None = None) -> DataFrame:
    """Write `rows` as the current Parquet output in `folder` and read them back."""
    spark = rows.sparkSession
    with new_run(spark, folder) as run_path:
        rows.write.parquet(run_path, partitionBy=partition)
    return spark.read.schema(rows.schema).parquet(filesystem.escape_glob(run_path))


def read_published(spark: SparkSession, folder: str, subfolder: str = "") -> DataFrame:
    """Read the current Parquet output in `folder`, or one of its subfolders."""
    run_path = get_current_run(spark, folder)
    if run_path is None:
        raise FileNotFoundError(f"nothing has been published in {folder}")
    return spark.read.parquet(filesystem.escape_glob(f"{run_path}/{subfolder}"))
