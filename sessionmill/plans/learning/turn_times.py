"""Predict a turn's duration from its workload, to help identify slow turns.

Durations span several orders of magnitude, so the model regresses log duration on log-transformed
workload features.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionmill.operators.features import build_sparse_vectors
from sessionmill.operators.ordered import NextNonNull, with_window_columns
from sessionmill.plans.learning.holdout import assign_split
from sessionmill.plans.records.kinds import (
    has_timestamp,
    has_session_id,
    is_assistant,
    is_prompt,
    is_turn_timing,
)
from sessionmill.plans.records.typed import requires_fields
from sessionmill.sources.scratch import materialize

# Fallback prediction when the training set is empty.
_DEFAULT_DURATION_MS = 10_000.0


@requires_fields(
    "type",
    "subtype",
    "has_text",
    "by_subagent",
    "duration_ms",
    "model",
    "output_tokens",
    "tools",
)
def expected_durations(records: DataFrame) -> DataFrame:
    """Return each timed turn with its `split` and `expected_ms`, fitted on 'train' turns only.

    Features come from the assistant records since the previous prompt or turn: message count,
    output tokens (total and per model) and tool calls (total and per tool).
    """
    turn_features = materialize(_extract_turn_features(records))
    log_features = turn_features.dropna(subset="kind").select(
        "turn", "kind", F.log1p("amount")
    )
    activity_indicator = turn_features.groupBy("turn").agg(
        F.lit("any work"), F.sign(F.count("kind"))
    )
    examples = build_sparse_vectors(
        log_features.union(activity_indicator).toDF("example", "name", "value")
    )
    split = assign_split("example.session_id").alias("split")
    return _with_predicted_duration(
        examples.select("example.*", split, "features")
    ).drop("features")


def _extract_turn_features(records: DataFrame) -> DataFrame:
    """Return rows of `turn`, `kind` and `amount`. Every turn also has a row with a null `kind`."""
    phase = F.when(is_prompt(), 0).when(is_assistant(), 1).when(is_turn_timing(), 2)
    duration = F.when(is_turn_timing(), F.col("duration_ms")).alias("duration_ms")
    events = records.filter(
        has_session_id() & has_timestamp() & phase.isNotNull()
    ).select(
        *["session_id", "ts", "arrival", "model", "output_tokens", "tools"],
        phase.alias("phase"),
        F.when(~is_assistant(), F.struct("arrival", "session_id", duration)).alias(
            "boundary"
        ),
    )
    order = [F.col("ts"), F.col("phase"), F.col("arrival")]
    events_with_boundary = with_window_columns(
        events, ["session_id"], order, next_boundary=NextNonNull(F.col("boundary"))
    )

    def make_feature(kind: Column, amount: Column) -> Column:
        return F.struct(kind.alias("kind"), amount.cast("double").alias("amount"))

    tokens = F.greatest("output_tokens", F.lit(0))
    features = F.concat(
        F.array(
            make_feature(F.lit("messages"), F.lit(1)),
            make_feature(F.lit("tokens"), tokens),
            make_feature(F.lit("calls"), F.size("tools")),
            make_feature(F.concat(F.lit("tokens of "), "model"), tokens),
        ),
        F.transform(
            "tools",
            lambda tool: make_feature(F.concat(F.lit("calls of "), tool), F.lit(1)),
        ),
    )
    return (
        events_with_boundary.withColumn("turn", F.coalesce("boundary", "next_boundary"))
        .filter(F.col("turn.duration_ms") > 0)
        .select("turn", F.inline_outer(F.when(F.col("boundary").isNull(), features)))
        .groupBy("turn", "kind")
        .agg(F.sum("amount").alias("amount"))
    )


def _with_predicted_duration(turns: DataFrame) -> DataFrame:
    """Add `expected_ms`, clipped to the range of durations in the training set."""
    training = turns.filter(F.col("split") == "train").withColumn(
        "label", F.log("duration_ms")
    )
    min_duration, max_duration = training.agg(
        F.min("duration_ms"), F.max("duration_ms")
    ).first()
    if min_duration == max_duration:
        return turns.withColumn(
            "expected_ms", F.lit(float(min_duration or _DEFAULT_DURATION_MS))
        )
    model = LinearRegression(regParam=0.01, predictionCol="expected_ms").fit(training)
    prediction = F.least(
        F.greatest(F.exp("expected_ms"), F.lit(min_duration)), F.lit(max_duration)
    )
    return model.transform(turns).withColumn("expected_ms", prediction)
