"""Scratch storage in the cluster's shared checkpoint folder, which survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sessionmill.session import get_checkpoint_folder, is_local
from sessionmill.sources import catalog, filesystem


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave that unset."""
    sc = spark.sparkContext
    folder = get_checkpoint_folder(spark)
    if folder:
        return folder
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sessionmill-"))
    return sc.getCheckpointDir()


@cache
def _workspace(spark: SparkSession) -> str:
    return filesystem.make_temp_folder(spark, get_shared_folder(spark))


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path for data that is needed only while this application runs."""
    return f"{_workspace(spark)}/{uuid.uuid4().hex}"


def create_scratch_database(spark: SparkSession) -> str:
    """Create an empty database in a scratch folder and return its name."""
    name = f"sessionmill_scratch_{uuid.uuid4().hex}"
    catalog.create_database(spark, name, new_scratch_path(spark))
    return name


def materialize(rows: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Write `rows` to a scratch folder and read them back, by default with the same schema.

    This truncates the lineage, so multiple consumers share one evaluation and executor loss
    causes no recomputation. It also gives the optimizer accurate size statistics, whereas the
    estimates that `checkpoint()` preserves would multiply with every join in a loop.
    """
    return _write_and_read_back(rows, new_scratch_path(rows.sparkSession), schema)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` and delete the files on exit, so streaming jobs do not accumulate them."""
    spark = rows.sparkSession
    with filesystem.temporary_folder(spark, get_shared_folder(spark)) as folder:
        yield _write_and_read_back(rows, f"{folder}/rows")


def iterate_until(
    rows: DataFrame,
    step_fn: Callable[[DataFrame], DataFrame],
    is_done: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply `step_fn` until `is_done`, materializing each result and deleting the previous one."""
    spark = rows.sparkSession
    folder = filesystem.ManagedFolder(spark, _workspace(spark))
    rows = _write_and_read_back(rows, f"{folder.path}/rows")
    while not is_done(rows):
        previous_folder = folder
        folder = filesystem.ManagedFolder(spark, _workspace(spark))
        rows = _write_and_read_back(step_fn(rows), f"{folder.path}/rows")
        previous_folder.remove()
    return rows


def _write_and_read_back(
    rows: DataFrame, folder: str, schema: StructType | None = None
) -> DataFrame:
    rows.write.parquet(folder)
    reader = rows.sparkSession.read.schema(schema or rows.schema)
    return reader.parquet(filesystem.escape_glob(folder))
