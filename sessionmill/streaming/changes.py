"""Convert a stream of raw rows into a signed changelog that updates reports incrementally.

Rows can arrive weeks late and supersede earlier versions, so a watermark would drop data and a
plain streaming aggregation could not retract old versions. Each micro-batch is instead compared
with a narrow state table of the records seen so far. A newer version is emitted with `sign` +1
and the version it supersedes with -1. Only the state partitions and pages a batch touches are read.

Every table is written with the batch ID as its revision and read as of the revisions before it.
Replaying an interrupted batch is therefore idempotent, and nothing is double-counted.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence
from contextlib import ExitStack
from dataclasses import replace
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionmill.operators.ranking import latest_per_key
from sessionmill.plans.ingest.raw_table import ARRIVAL_TYPE, stream_raw_table
from sessionmill.plans.records.typed import DEDUP_KEY, typed_copies
from sessionmill.sources.datasets import create_empty_df, repartition_small_scan
from sessionmill.sources.filesystem import escape_glob, list_glob_matches, touch
from sessionmill.sources.scratch import materialized
from sessionmill.sources.tables import KeyedTable, TableSpec
from sessionmill.streaming.runner import Schedule, run_foreach_batch

# DDL placeholder for the arrival order column. Its type comes from the report's source stream.
ARRIVAL = "arrival <type>"
_OWNER_MARKER_PREFIX = "_FED_BY_"


class MicroBatchContext(ExitStack):
    """Table access scoped to one micro-batch. Materialized data is deleted on exit."""

    def __init__(self, number: int) -> None:
        super().__init__()
        self.number = number

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame that the batch uses more than once."""
        return self.enter_context(materialized(df))

    def is_earlier(self) -> Column:
        """Build a predicate for earlier revisions, excluding failed attempts at this batch."""
        return F.col("revision") < self.number

    def stored(self, table: KeyedTable, keys_df: DataFrame) -> DataFrame:
        """Return the table's rows `matching` the keys, as of the start of this batch."""
        if self.number == 0:
            return create_empty_df(table.spark, table.layout.columns).drop("revision")
        return table.resolved(table.matching(keys_df).filter(self.is_earlier())).drop(
            "revision"
        )

    def write(self, table: KeyedTable, df: DataFrame) -> None:
        """Upsert rows with this batch's ID as their revision."""
        table.upsert_revision(df, self.number)

    def added_to(
        self, table: KeyedTable, deltas_df: DataFrame, lookup_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return the table's totals plus `deltas_df`, with the old totals in the `before` struct.

        If `lookup_cols` is given, all rows that match a delta on those key columns are included.
        """
        key_cols = table.layout.key
        measures = [name for name in deltas_df.columns if name not in key_cols]
        existing_df = self.stored(
            table, deltas_df.select(*(lookup_cols or key_cols))
        ).withColumn("old", F.lit(True))
        is_old = F.col("old")
        old_totals = [
            F.sum(F.when(is_old, F.col(name)).otherwise(0)).alias(name)
            for name in measures
        ]
        return (
            deltas_df.unionByName(existing_df, allowMissingColumns=True)
            .groupBy(*key_cols)
            .agg(
                *[F.sum(name).alias(name) for name in measures],
                F.struct(*old_totals).alias("before"),
            )
        )


def signed_sum(value: Column) -> Column:
    """Aggregate the net change in the sum of `value`, or in the count of a boolean condition."""
    return F.sum(F.col("sign") * value.cast("bigint"))


class LiveReport(ABC):
    """Base class for a report that a `ChangeFeed` maintains in the table `database.<name>`.

    Subclasses declare, as DDL, the typed `fields` they need besides the record key and timestamp,
    and implement `update` to apply signed changes. They may store finer-grained state in a
    `detail` table, and may read the feed's `records`.
    """

    name: ClassVar[str]
    fields: ClassVar[tuple[str, ...]]
    layout: ClassVar[TableSpec]
    detail_layout: ClassVar[TableSpec | None] = None

    def __init__(
        self, open_table: Callable[[str, TableSpec], KeyedTable], records: KeyedTable
    ) -> None:
        self.table = open_table(self.name, self.layout)
        self.detail = self.detail_layout and open_table(
            f"{self.name}_detail", self.detail_layout
        )
        self.records = records

    @abstractmethod
    def update(self, changes_df: DataFrame, batch: MicroBatchContext) -> None:
        """Upsert the report rows affected by the changes."""

    def rows(self) -> DataFrame:
        """Return the current rows of the report."""
        return self.table.current().drop("revision")


class ChangeFeed:
    """Updates `reports` incrementally, sharing one parsing pass, state table and changelog.

    A report's revisions are its feed's batch IDs, so it cannot move to another set of reports.
    """

    # Each batch adds small files and superseded rows. With a ten-minute trigger, this is weekly.
    batches_per_compaction = 1008

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        report_types: Iterable[type[LiveReport]],
        arrival_type: str = "bigint",
    ) -> None:
        def open_table(name: str, layout: TableSpec) -> KeyedTable:
            columns = layout.columns.replace(ARRIVAL, f"arrival {arrival_type}")
            return KeyedTable(spark, database, name, replace(layout, columns=columns))

        report_types = sorted(set(report_types), key=lambda report: report.name)
        feed_name = "live_" + "_".join(
            report.name.removeprefix("live_") for report in report_types
        )
        self._fields = list(
            dict.fromkeys(field for report in report_types for field in report.fields)
        )
        key_fields = [f"{column} string" for column in DEDUP_KEY]
        record_fields = [
            *key_fields,
            ARRIVAL,
            "ts timestamp",
            *self._fields,
            "revision bigint",
            "day date",
        ]
        records_spec = TableSpec(
            ", ".join(record_fields),
            (*DEDUP_KEY, "day"),
            partition="day",
            cluster="session_id",
        )
        self.records = open_table(f"{feed_name}_records", records_spec)
        self.reports = [
            report_type(open_table, self.records) for report_type in report_types
        ]
        _claim_tables([report.table for report in self.reports], feed_name)

    @classmethod
    def follow_table(
        cls,
        raw_table: KeyedTable,
        report_types: Iterable[type[LiveReport]],
        schedule: Schedule | None = None,
    ) -> Self:
        """Stream the rows loaded into `raw_table` to update reports in the same database."""
        feed = cls(raw_table.spark, raw_table.database, report_types, ARRIVAL_TYPE)
        feed.follow(feed._narrowed(stream_raw_table(raw_table)), schedule)
        return feed

    def follow(self, raw_df: DataFrame, schedule: Schedule | None = None) -> None:
        """Update the reports from a stream of raw rows."""
        run_foreach_batch(self.reports[0].table, raw_df, self.absorb, schedule)

    def absorb(self, raw_df: DataFrame, number: int) -> None:
        """Process micro-batch `number`. IDs start at 0 and only the latest may be replayed."""
        parsed_df = self._narrowed(repartition_small_scan(raw_df, "arrival"))
        with MicroBatchContext(number) as batch:
            if number and number % self.batches_per_compaction == 0:
                report_tables = [
                    table
                    for report in self.reports
                    for table in (report.table, report.detail)
                ]
                for table in filter(None, [self.records, *report_tables]):
                    table.compact(batch.is_earlier())
            incoming_df = batch.keep(latest_per_key(parsed_df, DEDUP_KEY, "arrival"))
            existing_df = batch.stored(
                self.records, incoming_df.select(*self.records.layout.key)
            )
            changes_df = _compute_changelog(incoming_df, existing_df)
            changes_df = batch.keep(changes_df) if number else changes_df
            for report in self.reports:
                report.update(changes_df, batch)
            batch.write(self.records, changes_df.filter(F.col("sign") > 0))

    def _narrowed(self, raw_df: DataFrame) -> DataFrame:
        fields = [field.split()[0] for field in self._fields]
        return typed_copies(raw_df, fields).select(
            *DEDUP_KEY, "arrival", "ts", "day", *fields
        )


def _claim_tables(tables: Sequence[KeyedTable], feed_name: str) -> None:
    """Mark the tables as owned by this feed. Raise ValueError if another feed owns any of them."""
    for table in tables:
        for marker in list_glob_matches(
            table.spark, f"{escape_glob(table.folder)}/{_OWNER_MARKER_PREFIX}*"
        ):
            if (owner := marker.rpartition(_OWNER_MARKER_PREFIX)[2]) != feed_name:
                raise ValueError(
                    f"{table.name} is kept by {owner}; name the same reports as then"
                )
    for table in tables:
        touch(table.spark, f"{table.folder}/{_OWNER_MARKER_PREFIX}{feed_name}")


def _compute_changelog(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    def pack_with_sign(df: DataFrame, alias: str, sign: int) -> DataFrame:
        row_struct = F.struct(*incoming_df.columns, F.lit(sign).alias("sign"))
        return df.select(*DEDUP_KEY, row_struct.alias(alias))

    joined_df = pack_with_sign(incoming_df, "new", 1).join(
        pack_with_sign(existing_df, "old", -1), list(DEDUP_KEY), "left"
    )
    upserts_df = joined_df.filter(
        F.col("old").isNull() | (F.col("old.arrival") < F.col("new.arrival"))
    )
    return upserts_df.select(F.inline(F.array("new", "old"))).filter(
        F.col("sign").isNotNull()
    )
