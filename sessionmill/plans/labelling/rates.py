"""Label rates by project and model, and agreement between successive labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionmill.operators.ordered import PreviousNonNull, with_window_columns
from sessionmill.operators.ranking import first_per_key
from sessionmill.plans.labelling.digests import latest_digests
from sessionmill.plans.labelling.labels import FLAGS, parse_label_lines
from sessionmill.plans.records.kinds import has_session_id, is_model_response
from sessionmill.plans.records.typed import requires_fields


def rates_by_project(digests: DataFrame, labels: DataFrame) -> DataFrame:
    """Return total, labelled and per-flag session counts and the correction rate by project."""
    return _aggregate_label_rates(
        latest_digests(digests), labels, "project", {flag: flag for flag in FLAGS}
    )


@requires_fields("type", "model")
def rates_by_model(records: DataFrame, labels: DataFrame) -> DataFrame:
    """Return how often each model was corrected or was right.

    Each session is attributed to the model with the most responses in it.
    """
    response_counts = (
        records.filter(is_model_response() & has_session_id())
        .groupBy("session_id", "model")
        .count()
    )
    primary_models = first_per_key(
        response_counts, ["session_id"], F.desc("count"), F.asc("model")
    )
    flags_by_alias = {
        "corrected": "user_corrected_agent",
        "agent_right": "agent_was_right",
    }
    return _aggregate_label_rates(primary_models, labels, "model", flags_by_alias)


def _aggregate_label_rates(
    sessions: DataFrame,
    labels: DataFrame,
    group_col: str,
    flags_by_alias: dict[str, str],
) -> DataFrame:
    labels_with_indicator = labels.withColumn("has_label", F.lit(True))
    labelled_count = F.count("has_label")
    return (
        sessions.join(labels_with_indicator, "session_id", "left")
        .groupBy(group_col)
        .agg(
            F.count("*").alias("sessions"),
            labelled_count.alias("labelled"),
            *[F.count_if(flag).alias(name) for name, flag in flags_by_alias.items()],
            F.try_divide(F.count_if("user_corrected_agent"), labelled_count).alias(
                "correction_rate"
            ),
        )
    )


def label_agreement(log: DataFrame) -> DataFrame:
    """Return how often each flag changed between consecutive labels of the same session."""
    labels = parse_label_lines(log).select(
        "session_id", "line_no", F.struct(*FLAGS).alias("now")
    )
    transitions = with_window_columns(
        labels, ["session_id"], [F.col("line_no")], was=PreviousNonNull(F.col("now"))
    )

    def compute_agreement(flag: str) -> Column:
        previous = F.col("was")[flag]
        current = F.col("now")[flag]
        return F.struct(
            F.lit(flag).alias("flag"),
            F.count(previous == current).alias("pairs"),
            F.count_if(~previous & current).alias("turned_on"),
            F.count_if(previous & ~current).alias("turned_off"),
            F.avg((previous == current).cast("int")).alias("agreement"),
        )

    return transitions.agg(
        F.array(*map(compute_agreement, FLAGS)).alias("flags")
    ).select(F.inline("flags"))
