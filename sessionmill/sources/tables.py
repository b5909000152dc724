"""Catalog tables with merge-on-read upserts: the latest row for each key wins.

Parquet has no MERGE, and overwriting partitions is impractical: a growing log is re-read in full,
so even a small load touches most daily partitions. An upsert therefore appends to a history table,
and readers query a view of the latest row per key. Write cost depends only on the rows written,
and retrying an interrupted write is idempotent for readers. `compact` removes superseded rows.
Each table expects one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionmill.operators.joins import skew_join_aggregate
from sessionmill.operators.ranking import latest_per_key
from sessionmill.sources import catalog, filesystem, outputs

# Maximum number of cluster column values to push down to the Parquet page indexes. More values
# would touch most pages anyway.
MAX_PUSHDOWN_VALUES = 512
# Maximum number of 8-byte key hashes to broadcast as a filter; larger sets use a shuffle join.
MAX_BROADCAST_KEYS = 5_000_000


@dataclass(frozen=True)
class TableSpec:
    """The schema and storage layout of a keyed table.

    Attributes:
        columns: the schema, as DDL.
        key: the primary key columns. They include the partition column, so that partition
            pruning works through the view.
        order: the column whose highest value marks a key's current row.
        partition: the column that the files are partitioned by.
        cluster: a key column that each file is sorted by, to speed up point lookups.
        present: a SQL predicate; a key whose latest row fails it is treated as deleted.
    """

    columns: str
    key: tuple[str, ...]
    order: str = "revision"
    partition: str | None = None
    cluster: str | None = None
    present: str = "true"


class ConcurrentWriteError(RuntimeError):
    """Raised when a write and a compaction overlap. The failed operation must be retried."""


class KeyedTable:
    """The keyed table `database.name`. Opening it creates the database and table if missing."""

    def __init__(
        self, spark: SparkSession, database: str, name: str, layout: TableSpec
    ) -> None:
        self.spark = spark
        self.database = database
        self.name = name
        self.layout = layout
        self.folder = f"{catalog.open_database(spark, database)}/{name.lower()}"
        if outputs.get_current_run(spark, self.folder) is None:
            with outputs.new_run(spark, self.folder):
                pass
        self._attach()

    def _attach(self) -> None:
        spark = self.spark
        layout = self.layout
        table_prefix = f"{self.name}_history"
        self._run = outputs.get_current_run(spark, self.folder)
        self._history = catalog.register_run_table(
            spark,
            self.database,
            table_prefix,
            layout.columns,
            self._run,
            layout.partition,
        )
        view_sql = f"""
            SELECT * EXCEPT (recency)
            FROM (
                SELECT *, row_number() OVER (
                    PARTITION BY {", ".join(layout.key)} ORDER BY {layout.order} DESC
                ) AS recency
                FROM {self._history}
            )
            WHERE recency = 1 AND {layout.present}
        """
        catalog.replace_view(spark, self.database, self.name, view_sql)

    def _has_moved(self) -> bool:
        """Return whether another writer has compacted the table since this instance attached."""
        return outputs.get_current_run(self.spark, self.folder) != self._run

    def current(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        return self.spark.table(catalog.quote_identifier(self.database, self.name))

    def history(self) -> DataFrame:
        """Return all rows written since the last compaction, including superseded ones."""
        return self.spark.table(self._history)

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the history rows that match a row of `keys_df` on all of its columns.

        Only the partitions and pages that may contain matches are read. The join key is a hash,
        so a collision may include another key, in which case all of its rows are returned.
        """
        layout, df = self.layout, self.history()
        if layout.partition in keys_df.columns:
            key_counts = dict(keys_df.groupBy(layout.partition).count().collect())
            df = df.filter(self.in_partitions(key_counts))
            num_keys = sum(key_counts.values())
        else:
            num_keys = keys_df.count()
        if layout.cluster in keys_df.columns:
            cluster_values = (
                keys_df.select(layout.cluster)
                .distinct()
                .limit(MAX_PUSHDOWN_VALUES + 1)
                .toArrow()
            )
            if 0 < len(cluster_values) <= MAX_PUSHDOWN_VALUES:
                df = df.filter(
                    _equals_any(F.col(layout.cluster), cluster_values[0].to_pylist())
                )
        key_hash = F.xxhash64(*keys_df.columns)
        hashed_df = df.withColumn("_hash", key_hash)
        key_hashes_df = keys_df.select(key_hash.alias("_hash")).distinct()
        if num_keys <= MAX_BROADCAST_KEYS:
            return hashed_df.join(
                F.broadcast(key_hashes_df), "_hash", "left_semi"
            ).drop("_hash")
        return skew_join_aggregate(
            hashed_df, key_hashes_df, ["_hash"], "left_semi"
        ).drop("_hash")

    def upsert(self, rows: DataFrame) -> None:
        """Upsert rows. Each supersedes rows with the same key and a lower `order` column value."""
        if self._has_moved():
            self._attach()
        self._in_file_order(rows).write.insertInto(self._history)
        self.spark.catalog.refreshTable(self._history)
        if self._has_moved():
            raise ConcurrentWriteError(
                f"{self.name} was compacted during a write; write again"
            )

    def upsert_revision(self, rows: DataFrame, revision: int | None = None) -> int:
        """Upsert rows with a revision number, by default the next one, and return that number."""
        if revision is None:
            revision = (
                self.history()
                .agg(F.coalesce(F.max("revision") + 1, F.lit(0)))
                .first()[0]
            )
        self.upsert(rows.withColumn("revision", F.lit(revision)))
        return revision

    def resolved(self, history_df: DataFrame) -> DataFrame:
        """Deduplicate a subset of the history to the latest row per key, excluding deleted keys."""
        layout = self.layout
        return latest_per_key(history_df, layout.key, layout.order).filter(
            layout.present
        )

    def compact(self, predicate: Column | str = "true") -> None:
        """Filter the history by `predicate` and rewrite its current rows to a new run folder."""
        self.rewrite(lambda history_df: self.resolved(history_df.filter(predicate)))

    def rewrite(self, transform_fn: Callable[[DataFrame], DataFrame]) -> None:
        """Write the transformed history to a new run folder and switch to it atomically."""
        old_run_path = outputs.get_current_run(self.spark, self.folder)
        initial_file_count = filesystem.count_files(self.spark, old_run_path)
        self._attach()
        df = self._in_file_order(transform_fn(self.history()))
        with outputs.new_run(self.spark, self.folder) as run_path:
            writer = df.write.options(**catalog.PARQUET_OPTIONS)
            writer.parquet(run_path, partitionBy=self.layout.partition)
            if filesystem.count_files(self.spark, old_run_path) != initial_file_count:
                raise ConcurrentWriteError(
                    f"{self.name} was written to, so it stays as it was"
                )
        self._attach()

    def in_partitions(self, values: Collection) -> Column:
        """Build a predicate that selects the given partitions; None selects the null partition."""
        column = F.col(self.layout.partition)
        predicate = column.isin([value for value in values if value is not None])
        return predicate | column.isNull() if None in values else predicate

    def _in_file_order(self, rows: DataFrame) -> DataFrame:
        partition = self.layout.partition
        cluster = self.layout.cluster
        rows = rows.select(*self.history().columns)
        # Rebalancing writes one file for a small partition and splits a skewed one across tasks.
        rows = rows.hint("rebalance", partition) if partition else rows
        return (
            rows.sortWithinPartitions(*filter(None, [partition, cluster]))
            if cluster
            else rows
        )


def _equals_any(column: Column, values: Sequence) -> Column:
    """Build a balanced OR tree of equalities, as page indexes use only a long IN list's min/max."""
    if len(values) == 1:
        return column.eqNullSafe(values[0])
    return _equals_any(column, values[::2]) | _equals_any(column, values[1::2])
