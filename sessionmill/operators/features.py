"""Sparse feature vectors with one dimension per distinct feature name."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sessionmill.operators.joins import skew_join_aggregate
from sessionmill.operators.ordered import RunningTotal, with_window_columns
from sessionmill.sources.scratch import materialize


def build_sparse_vectors(entries: DataFrame) -> DataFrame:
    """Build one `features` vector per `example` from rows of `example`, `name` and `value`.

    Names must be non-null and unique within an example. Feature indices are assigned by a
    distributed sort, so rare features are kept and indices never collide.
    """
    names = entries.select("name").distinct()
    vocabulary = materialize(
        with_window_columns(names, [], [F.col("name")], nth=RunningTotal(F.lit(1)))
    )
    elements = F.sort_array(
        F.collect_list(F.struct((F.col("nth") - 1).alias("index"), "value"))
    )
    # Match the Parquet layout of a sparse vector, so it reads back as one without a Python UDF.
    vector_struct = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(vocabulary.count()).alias("size"),
        elements["index"].cast("array<int>").alias("indices"),
        elements["value"].cast("array<double>").alias("values"),
    )
    examples = skew_join_aggregate(entries, vocabulary, ["name"]).groupBy("example")
    schema = StructType([entries.schema["example"]]).add("features", VectorUDT())
    return materialize(examples.agg(vector_struct.alias("features")), schema)
