"""Rank sessions by an unsupervised outlier score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionmill.functions.numbers import safe_ratio
from sessionmill.functions.times import seconds_between
from sessionmill.operators.joins import skew_join_aggregate
from sessionmill.operators.ordered import RunningTotal, with_window_columns
from sessionmill.plans.records.kinds import (
    has_session_id,
    is_message,
    sum_columns,
    time_span,
)
from sessionmill.plans.records.typed import requires_fields
from sessionmill.sources.scratch import materialize

# Z-score of the 90th percentile of a normal distribution.
_TOP_DECILE_Z_SCORE = 1.282
# Floor on the spread, so a near-constant feature does not turn tiny differences into outliers.
_MIN_SPREAD = 0.1
# Smooth rates with this many ordinary pseudo-calls per session, so one call has little effect.
_PRIOR_CALL_COUNT = 5


@requires_fields("type", "output_tokens", "tool_events")
def unusual_sessions(records: DataFrame) -> DataFrame:
    """Return each session's features with an outlier `score`, a 1-based `rank` and a `reason`.

    Each feature is converted to a one-sided robust z-score above its median, so outliers do not
    distort the scale and very short sessions do not dominate the ranking. The score is the L2 norm
    of the z-scores, and the reason is the feature with the largest one.
    """
    sessions = materialize(_compute_session_features(records))
    calls = F.col("tool_calls")
    features = {
        "messages": F.log1p("messages"),
        "duration": F.log1p("duration_sec"),
        "tokens": F.log1p(F.greatest("output_tokens", F.lit(0))),
        "failures": F.col("failed_calls") / (calls + _PRIOR_CALL_COUNT),
        "tool_mix": F.col("tool_divergence") * calls / (calls + _PRIOR_CALL_COUNT),
    }
    quantiles = sessions.agg(
        *[
            F.percentile_approx(feature, [0.5, 0.9]).alias(name)
            for name, feature in features.items()
        ]
    ).first()
    z_scores = {
        name: _deviation_score(feature, quantiles[name])
        for name, feature in features.items()
    }
    z_score_structs = [
        F.struct(z_score.alias("far"), F.lit(name).alias("trait"))
        for name, z_score in z_scores.items()
    ]
    score = F.sqrt(sum(z_score**2 for z_score in z_scores.values()))
    reason = F.when(score > 0, F.greatest(*z_score_structs)["trait"]).otherwise("none")
    scored = sessions.withColumns({"score": score, "reason": reason})
    order = [-F.col("score"), F.col("session_id")]
    return with_window_columns(scored, [], order, rank=RunningTotal(F.lit(1)))


def _compute_session_features(records: DataFrame) -> DataFrame:
    """Compute each session's size, duration, failed calls and divergence from the global tool mix."""
    events = records.filter(is_message() & has_session_id()).select(
        "session_id",
        "ts",
        "output_tokens",
        F.posexplode_outer("tool_events").alias("pos", "event"),
    )
    is_first_message_row = F.coalesce("pos", F.lit(0)) == 0
    tool = F.when(F.col("event.is_call"), F.col("event.tool_name")).alias("tool")
    per_tool = materialize(
        events.groupBy("session_id", tool).agg(
            *time_span(),
            F.count_if(is_first_message_row).alias("messages"),
            F.sum(F.when(is_first_message_row, F.col("output_tokens"))).alias(
                "output_tokens"
            ),
            F.count_if("event.is_call").alias("tool_calls"),
            F.count_if("event.failed").alias("failed_calls"),
        )
    )
    calls = F.col("tool_calls")
    global_calls = per_tool.select(F.sum(calls)).scalar()
    global_shares = per_tool.groupBy("tool").agg(
        F.try_divide(F.sum(calls), global_calls).alias("usual_share")
    )
    # Kullback-Leibler divergence of the session's tool shares, rearranged to need one aggregation.
    session_calls = F.sum(calls)
    kl_numerator = F.sum(
        calls * F.log(calls / F.col("usual_share"))
    ) - session_calls * F.log(session_calls)
    return (
        skew_join_aggregate(per_tool, global_shares, ["tool"], "left")
        .groupBy("session_id")
        .agg(
            *sum_columns("messages", "output_tokens", "tool_calls", "failed_calls"),
            seconds_between(F.min("started"), F.max("ended")).alias("duration_sec"),
            F.round(safe_ratio(kl_numerator, session_calls), 6).alias(
                "tool_divergence"
            ),
        )
        .fillna(0)
    )


def _deviation_score(feature: Column, quantiles: list[float] | None) -> Column:
    median, p90 = quantiles or (0.0, 0.0)
    spread = max((p90 - median) / _TOP_DECILE_Z_SCORE, _MIN_SPREAD)
    return F.greatest(feature - median, F.lit(0.0)) / spread
