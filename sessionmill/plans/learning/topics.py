"""Cluster sessions by the topic of their first question."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionmill.functions.text import distinct_words
from sessionmill.operators.features import build_sparse_vectors
from sessionmill.operators.joins import skew_join_aggregate
from sessionmill.plans.records.kinds import first_question, has_session_id, is_user
from sessionmill.plans.records.typed import requires_fields
from sessionmill.sources.scratch import materialize

# K-means always converges, so stop on its tolerance rather than an iteration limit.
_UNLIMITED = 2**31 - 1


@requires_fields("type", "text")
def question_topics(records: DataFrame, topics: int = 8, seed: int = 0) -> DataFrame:
    """Return each session's full first `question` and its zero-based `topic`.

    Topics are k-means clusters, using cosine distance on IDF-weighted vectors of all the words.
    """
    user_messages = records.filter(is_user() & has_session_id() & (F.col("text") != ""))
    questions = materialize(
        user_messages.groupBy("session_id").agg(first_question(F.col("text")))
    )
    question_count = questions.count()
    if not question_count:
        return questions.withColumn("topic", F.lit(0))
    words = questions.select(
        "session_id", F.explode(distinct_words("question")).alias("word")
    )
    idf = words.groupBy("word").agg(
        F.log((question_count + 1) / (F.count("*") + 1)).alias("rarity")
    )
    weighted_words = skew_join_aggregate(words, idf, ["word"]).select(
        "session_id", "word", "rarity"
    )
    # Cosine distance is undefined for zero vectors, so add a tiny constant for wordless questions.
    constant_feature = questions.select("session_id", F.lit(""), F.lit(1e-3))
    vectors = build_sparse_vectors(
        weighted_words.union(constant_feature).toDF("example", "name", "value")
    )
    model = KMeans(
        k=topics, distanceMeasure="cosine", maxIter=_UNLIMITED, seed=seed
    ).fit(vectors)
    clustered = model.transform(vectors).select("example", "prediction")
    return questions.join(clustered.toDF("session_id", "topic"), "session_id")
