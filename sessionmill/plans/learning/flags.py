"""Predict the four session flags from labelled conversations, to prioritize sessions for review.

The model is naive Bayes over binary word features, with chi-squared feature selection. It needs
only counts, so all four flags are trained in one aggregation, whereas an iterative algorithm would
scan the text dozens of times per flag.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionmill.functions.text import distinct_words
from sessionmill.operators.joins import skew_join_aggregate
from sessionmill.plans.labelling.digests import latest_digests, meaningful
from sessionmill.plans.labelling.labels import FLAGS
from sessionmill.plans.learning.holdout import assign_split
from sessionmill.sources.scratch import materialize

# Chi-squared critical value for p = 0.001 with one degree of freedom.
_CHI_SQUARE_THRESHOLD = 10.83
_SMOOTHING = 0.5
# Weights are fixed-point integers, so their sum does not depend on summation order.
_FIXED_POINT_SCALE = 1_000_000
# Appended to every conversation. Its counts are the class totals and its weight is the prior.
_BIAS_TERM = ""


def score_flags(digests: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the `split`, `label` and a `score` from 0 to 1 for each non-trivial session and flag.

    The model is fitted on 'train' rows only. Unlabelled rows have the split 'new'. Use the scores
    for ranking: naive Bayes probabilities are poorly calibrated and tend towards 0 and 1.
    """
    words = F.array_append(distinct_words("conversation"), _BIAS_TERM)
    sessions = materialize(
        meaningful(latest_digests(digests))
        .join(labels, "session_id", "left")
        .select("session_id", *FLAGS, words.alias("words"))
    )
    terms = sessions.withColumn("word", F.explode("words")).withColumn(
        "term", F.xxhash64("word")
    )
    weights = _train(terms.filter(assign_split("session_id") == "train"))
    scored = (
        skew_join_aggregate(terms, materialize(weights), ["term"], "left")
        .groupBy("session_id", *FLAGS)
        .agg(F.array(*map(_prediction_struct, FLAGS)).alias("verdicts"))
    )
    return scored.select("session_id", F.inline("verdicts"))


def _train(terms: DataFrame) -> DataFrame:
    """Return one row per selected `term`, with its log odds ratio for each flag."""
    class_count_cols = [
        F.struct(
            F.count_if(flag).alias("yes"), F.count_if(~F.col(flag)).alias("no")
        ).alias(flag)
        for flag in FLAGS
    ]
    counts = materialize(terms.groupBy("term").agg(*class_count_cols))
    is_prior = F.col("term") == F.xxhash64(F.lit(_BIAS_TERM))
    totals = counts.filter(is_prior).first()

    weights, chi_squares = [], []
    for flag in FLAGS:
        total_pos, total_neg = map(float, totals[flag]) if totals else (0.0, 0.0)
        pos, neg = F.col(flag)["yes"], F.col(flag)["no"]
        chi_square = F.try_divide(
            (total_pos + total_neg) * (pos * total_neg - neg * total_pos) ** 2,
            total_pos * total_neg * (pos + neg) * (total_pos + total_neg - pos - neg),
        )
        log_odds_ratio = _log_odds(pos, total_pos - pos) - _log_odds(
            neg, total_neg - neg
        )
        weight = F.when(is_prior, _log_odds(pos, neg)).when(
            chi_square >= _CHI_SQUARE_THRESHOLD, log_odds_ratio
        )
        weights.append(
            (weight * _FIXED_POINT_SCALE).cast("bigint").alias(f"{flag}_weight")
        )
        chi_squares.append(chi_square)
    selected_terms = counts.filter(
        is_prior | (F.greatest(*chi_squares) >= _CHI_SQUARE_THRESHOLD)
    )
    return selected_terms.select("term", *weights)


def _log_odds(successes: Column, failures: Column) -> Column:
    return F.log((successes + _SMOOTHING) / (failures + _SMOOTHING))


def _prediction_struct(flag: str) -> Column:
    log_odds = F.coalesce(F.sum(f"{flag}_weight"), F.lit(0)) / _FIXED_POINT_SCALE
    return F.struct(
        F.lit(flag).alias("flag"),
        F.when(F.col(flag).isNull(), "new")
        .otherwise(assign_split("session_id"))
        .alias("split"),
        F.col(flag).alias("label"),
        (1 / (1 + F.exp(-log_odds))).alias("score"),
    )
