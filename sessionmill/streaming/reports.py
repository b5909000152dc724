"""Incrementally maintained reports that stay exact as new, late and updated records arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionmill.functions.times import millis_between, time_bucket
from sessionmill.operators.joins import skew_join_aggregate
from sessionmill.plans.records.kinds import (
    TOKEN_COLUMNS,
    has_timestamp,
    has_session_id,
    is_assistant,
    is_message,
    is_model_response,
    is_user,
    sum_columns,
    time_span,
)
from sessionmill.plans.records.typed import DEDUP_KEY
from sessionmill.plans.reports.incremental import DAILY_ACTIVITY
from sessionmill.sources.tables import TableSpec
from sessionmill.streaming.changes import (
    ARRIVAL,
    LiveReport,
    MicroBatchContext,
    signed_sum,
)

_ACTIVITY_METRICS = ("user_msgs", "assistant_msgs", "output_tokens")
_ACTIVITY_COLUMNS = ", ".join(f"{name} bigint" for name in _ACTIVITY_METRICS)
_TOKEN_FIELDS = tuple(f"{name} bigint" for name in TOKEN_COLUMNS)


def _activity_deltas() -> list[Column]:
    values = (is_user(), is_assistant(), F.col("output_tokens"))
    return [
        signed_sum(value).alias(name) for name, value in zip(_ACTIVITY_METRICS, values)
    ]


class DailyActivity(LiveReport):
    """Messages, sessions and output tokens per day.

    A distinct count cannot be updated from deltas alone, so totals are also stored per day and
    session. A day's session count changes when a session's message count moves from or to zero.
    """

    name = "live_daily_activity"
    fields = ("type string", "output_tokens bigint")
    layout = DAILY_ACTIVITY
    detail_layout = TableSpec(
        f"session_id string, {_ACTIVITY_COLUMNS}, revision bigint, day date",
        key=("session_id", "day"),
        partition="day",
        cluster="session_id",
    )

    def update(self, changes: DataFrame, batch: MicroBatchContext) -> None:
        deltas = (
            changes.filter(is_message())
            .groupBy("session_id", "day")
            .agg(*_activity_deltas())
        )
        session_totals = batch.keep(batch.added_to(self.detail, deltas))
        is_active = F.col("user_msgs") + F.col("assistant_msgs") > 0
        was_active = F.col("before.user_msgs") + F.col("before.assistant_msgs") > 0
        daily_deltas = session_totals.groupBy("day").agg(
            (F.count_if(is_active) - F.count_if(was_active)).alias("sessions"),
            *[
                F.sum(F.col(name) - F.col("before")[name]).alias(name)
                for name in _ACTIVITY_METRICS
            ],
        )
        batch.write(self.table, batch.added_to(self.table, daily_deltas))
        batch.write(self.detail, session_totals)


class HourlyTokens(LiveReport):
    """Messages and tokens per clock hour and model, excluding synthetic responses."""

    name = "live_hourly_tokens"
    fields = ("type string", "model string", *_TOKEN_FIELDS)
    layout = TableSpec(
        f"hour_start timestamp, model string, messages bigint, {', '.join(_TOKEN_FIELDS)}, "
        "revision bigint",
        key=("hour_start", "model"),
        cluster="hour_start",
        present="messages > 0",
    )

    def update(self, changes: DataFrame, batch: MicroBatchContext) -> None:
        deltas = (
            changes.filter(is_model_response() & has_timestamp())
            .groupBy(F.date_trunc("hour", "ts").alias("hour_start"), "model")
            .agg(
                F.sum("sign").alias("messages"),
                *[signed_sum(F.col(name)).alias(name) for name in TOKEN_COLUMNS],
            )
        )
        batch.write(self.table, batch.added_to(self.table, deltas))


class SessionTotals(LiveReport):
    """Time span, message counts, output tokens and latest branch per session.

    An updated record has the same timestamp as the version it replaces, so min and max values can
    normally be merged with the stored ones. A session is recomputed from its records only when its
    first, last or latest-branch message is retracted without an equivalent replacement.
    """

    name = "live_session_totals"
    fields = ("type string", "output_tokens bigint", "git_branch string")
    layout = TableSpec(
        f"session_id string, started timestamp, ended timestamp, {_ACTIVITY_COLUMNS}, "
        f"branch struct<ts timestamp, {ARRIVAL}, git_branch string>, revision bigint",
        key=("session_id",),
        cluster="session_id",
        present="user_msgs + assistant_msgs > 0",
    )

    def update(self, changes: DataFrame, batch: MicroBatchContext) -> None:
        deltas = self._summed(changes)
        stored = batch.stored(self.table, deltas.select("session_id"))
        merged = batch.keep(
            deltas.unionByName(stored, allowMissingColumns=True)
            .groupBy("session_id")
            .agg(
                *sum_columns(*_ACTIVITY_METRICS),
                F.min("started").alias("started"),
                *[F.max(name).alias(name) for name in ("ended", "branch", "lost")],
            )
        )
        retraction_checks = [
            F.col("lost")[name] == F.col(name)
            for name in ("started", "ended", "branch")
        ]
        is_stale = F.greatest(*retraction_checks).eqNullSafe(True)
        stale_sessions = merged.filter(is_stale).select("session_id")
        if not stale_sessions.isEmpty():
            stored_records = batch.stored(self.records, stale_sessions).withColumn(
                "sign", F.lit(1)
            )
            version_key = [*DEDUP_KEY, "arrival"]
            retracted = changes.filter(F.col("sign") < 0).select(*version_key)
            current_records = stored_records.unionByName(changes).join(
                retracted, version_key, "left_anti"
            )
            recomputed = self._summed(
                current_records.join(stale_sessions, "session_id", "left_semi")
            )
            merged = merged.filter(~is_stale).unionByName(recomputed)
        batch.write(self.table, merged)

    def rows(self) -> DataFrame:
        return (
            super()
            .rows()
            .withColumn("last_branch", F.col("branch.git_branch"))
            .drop("branch")
        )

    @staticmethod
    def _summed(changes: DataFrame) -> DataFrame:
        """Aggregate net totals and the min/max values of inserted rows per session.

        The `lost` struct holds the min/max values that occur only in retracted rows.
        """
        has_branch = has_timestamp() & (F.col("git_branch") != "")
        extrema = {
            "started": (F.min, F.col("ts")),
            "ended": (F.max, F.col("ts")),
            "branch": (
                F.max,
                F.when(has_branch, F.struct("ts", "arrival", "git_branch")),
            ),
        }
        inserted_aggs, retracted_aggs = [], []
        for name, (agg_fn, value) in extrema.items():
            inserted = agg_fn(F.when(F.col("sign") > 0, value))
            inserted_aggs.append(inserted.alias(name))
            retracted_aggs.append(
                F.when(~agg_fn(value).eqNullSafe(inserted), agg_fn(value)).alias(name)
            )
        by_session = changes.filter(is_message() & has_session_id()).groupBy(
            "session_id"
        )
        return by_session.agg(
            *_activity_deltas(), *inserted_aggs, F.struct(*retracted_aggs).alias("lost")
        )


class WorkPeriods(LiveReport):
    """Work periods per session, split at inactivity gaps of more than 30 minutes.

    New records are pre-aggregated into 30-minute buckets, which cannot contain such a gap, and
    then merged with the session's stored periods. However skewed a session is, it contributes at
    most two rows per half hour to the window.
    """

    name = "live_work_periods"
    fields = ()
    layout = TableSpec(
        "session_id string, started timestamp, ended timestamp, records bigint, revision bigint",
        key=("session_id", "started"),
        cluster="session_id",
        present="records > 0",
    )
    longest_pause_ms = 30 * 60_000

    def update(self, changes: DataFrame, batch: MicroBatchContext) -> None:
        buckets = (
            changes.filter(has_session_id() & has_timestamp())
            .groupBy(
                "session_id", time_bucket("ts", self.longest_pause_ms).alias("slot")
            )
            .agg(*time_span(), F.sum("sign").alias("records"))
            .filter(F.col("records") > 0)
            .drop("slot")
        )
        stored = batch.stored(self.table, buckets.select("session_id"))
        window = Window.partitionBy("session_id").orderBy("started", "ended")
        prev_max_end = F.max("ended").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_period = millis_between(prev_max_end, "started") > self.longest_pause_ms
        periods = (
            buckets.unionByName(stored)
            .withColumn("after_pause", is_new_period)
            .withColumn("period", F.count_if("after_pause").over(window))
            .groupBy("session_id", "period")
            .agg(
                F.min("started").alias("started"),
                F.max("ended").alias("ended"),
                *sum_columns("records"),
            )
            .drop("period")
        )
        # A stored period that was merged into an earlier one gets a tombstone (records = 0).
        with_tombstones = periods.unionByName(stored.withColumn("records", F.lit(0)))
        by_start = with_tombstones.groupBy("session_id", "started")
        batch.write(
            self.table,
            by_start.agg(F.max("ended").alias("ended"), *sum_columns("records")),
        )


class UnansweredCalls(LiveReport):
    """Tool calls that have no result within ten minutes.

    Calls and results are counted in a detail table, partitioned by the day of the related call.
    Each micro-batch re-evaluates only the call ids it contains.
    """

    name = "live_unanswered_calls"
    fields = (
        "tool_events array<struct<is_call: boolean, call_id: string, tool_name: string, "
        "failed: boolean>>",
    )
    _CALL = (
        "session_id string, uuid string, ts timestamp, call_id string, tool_name string"
    )
    layout = TableSpec(
        f"{_CALL}, copies bigint, revision bigint",
        key=("call_id", "session_id", "uuid", "ts", "tool_name"),
        cluster="session_id",
        present="copies > 0",
    )
    detail_layout = TableSpec(
        f"{_CALL}, is_call boolean, copies bigint, revision bigint, day date",
        key=(*layout.key, "is_call", "day"),
        partition="day",
        cluster="session_id",
        present="copies > 0",
    )
    patience_ms = 10 * 60_000

    def update(self, changes: DataFrame, batch: MicroBatchContext) -> None:
        earliest_call_ts = F.timestamp_millis(F.unix_millis("ts") - self.patience_ms)
        earliest_call_day = F.when(F.col("is_call"), F.col("day")).otherwise(
            F.to_date(earliest_call_ts)
        )
        deltas = (
            changes.filter(has_session_id() & has_timestamp())
            .select("*", F.inline("tool_events"))
            .filter(F.col("call_id") != "")
            .withColumn(
                "day", F.explode(F.array_distinct(F.array("day", earliest_call_day)))
            )
            .select(*self.detail.layout.key, F.col("sign").alias("copies"))
        )
        lookup_keys = ("call_id", "session_id", "day")
        events = batch.keep(batch.added_to(self.detail, deltas, lookup_keys))
        unanswered = self._unanswered(events.filter(F.col("copies") > 0))
        # A previously reported call that is no longer unanswered gets a tombstone (copies = 0).
        reported = batch.stored(
            self.table, events.filter("is_call").select(*self.layout.key)
        )
        rechecked = reported.join(
            events.filter("is_call"), list(self.layout.key), "left_semi"
        )
        with_tombstones = unanswered.unionByName(
            rechecked.withColumn("copies", F.lit(0))
        )
        batch.write(
            self.table,
            with_tombstones.groupBy(*self.layout.key).agg(*sum_columns("copies")),
        )
        batch.write(
            self.detail, events.filter(F.col("copies") != F.col("before.copies"))
        )

    def rows(self) -> DataFrame:
        copy_index = F.explode(F.sequence(F.lit(1), "copies"))
        return super().rows().withColumn("copies", copy_index).drop("copies")

    def _unanswered(self, events: DataFrame) -> DataFrame:
        """Return unanswered calls, avoiding a many-to-many join on heavily repeated call ids.

        Events are grouped into time buckets as wide as the timeout, so each call only needs to be
        compared with the last result in its own bucket and the first result in the next.
        """
        bucketed = events.withColumn("slot", time_bucket("ts", self.patience_ms))
        bucket_offset = F.col("ahead")
        results = (
            bucketed.filter(~F.col("is_call"))
            .withColumn("ahead", F.explode(F.lit([0, 1])))
            .groupBy(
                "call_id", "session_id", (F.col("slot") - bucket_offset).alias("slot")
            )
            .agg(
                F.max(F.when(bucket_offset == 0, F.col("ts"))).alias("last_here"),
                F.min(F.when(bucket_offset == 1, F.col("ts"))).alias("first_next"),
            )
        )
        is_answered = (F.col("last_here") >= F.col("ts")) | (
            millis_between("ts", "first_next") <= self.patience_ms
        )
        join_keys = ["call_id", "session_id", "slot"]
        calls = skew_join_aggregate(
            bucketed.filter("is_call"), results, join_keys, "left"
        )
        return calls.filter(~is_answered.eqNullSafe(True)).select(
            *self.layout.key, "copies"
        )


LIVE_REPORTS = (
    DailyActivity,
    HourlyTokens,
    SessionTotals,
    WorkPeriods,
    UnansweredCalls,
)
