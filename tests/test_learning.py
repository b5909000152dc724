"""Evaluate the ML models on held-out sessions. Hand-built records are synthetic."""

from __future__ import annotations

import re
from collections import Counter
from itertools import product
from string import ascii_lowercase

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sessionmill.plain_sql import build_statement
from sessionmill.plans.labelling.labels import FLAGS
from sessionmill.plans.labelling.queries import load_labels
from sessionmill.plans.learning import flags, outliers, queries, topics, turn_times
from sessionmill.plans.learning.holdout import assign_split
from sessionmill.plans.records.queries import load_records
from sessionmill.sources.datasets import read_dataset
from tests.support import (
    assert_same_rows,
    make_df,
    make_record,
    make_records_df,
    collect_rows,
    run_sql,
)

ML_QUERIES = [
    queries.learn_session_flags,
    queries.predict_turn_duration,
    queries.question_topics,
    queries.unusual_sessions,
]


def roc_auc(scores: pd.DataFrame) -> float:
    is_positive = scores["label"].astype(bool)
    return (
        scores["score"].rank()[is_positive].mean() - (is_positive.sum() + 1) / 2
    ) / (~is_positive).sum()


def test_flag_scores_exceed_auc_threshold_on_held_out_sessions(spark, large_dir):
    scores = queries.learn_session_flags(spark, large_dir).toPandas()
    digests = pd.read_parquet(f"{large_dir}/session_digests.parquet").sort_values(
        "digest_no"
    )
    eligible_digests = digests.drop_duplicates("session_id", keep="last")
    eligible_digests = eligible_digests[eligible_digests["conversation"].str.len() > 50]
    assert Counter(scores["session_id"]) == dict.fromkeys(
        eligible_digests["session_id"], 4
    )
    assert scores["score"].between(0, 1).all()
    assert (scores["label"].isna() == (scores["split"] == "new")).all()
    assert (
        scores.merge(eligible_digests)
        .groupby(["conversation", "flag"])["score"]
        .nunique()
        .max()
        == 1
    )
    for _, held_out in scores[scores["split"] == "test"].groupby("flag"):
        assert roc_auc(held_out) > 0.85


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir):
    digests_df = read_dataset(spark, sample_dir, "session_digests")
    labels_df = load_labels(spark, sample_dir)
    is_held_out = assign_split("session_id") == "test"
    flipped_df = labels_df.withColumns(
        {flag: F.col(flag) != is_held_out for flag in FLAGS}
    )
    original_scores_df, flipped_scores_df = (
        flags.score_flags(digests_df, df).drop("label")
        for df in (labels_df, flipped_df)
    )
    assert_same_rows(collect_rows(original_scores_df), collect_rows(flipped_scores_df))


def test_predicted_durations_beat_median_baseline_on_held_out_turns(spark, large_dir):
    turns = queries.predict_turn_duration(spark, large_dir).toPandas()
    turns_sql = f"SELECT insert_no, session_id, duration_ms FROM ({build_statement('timed_turns')})"
    valid_turn_filter = "session_id <> '' AND duration_ms > 0 AND ts IS NOT NULL"
    expected = run_sql(large_dir, f"{turns_sql} WHERE {valid_turn_filter}")
    assert_same_rows(turns[expected[0]].itertuples(index=False), expected[1])
    assert np.isfinite(turns["expected_ms"]).all() and (turns["expected_ms"] > 0).all()
    train, test = (turns[turns["split"] == split] for split in ("train", "test"))
    model_error = np.log(test["expected_ms"] / test["duration_ms"]).abs().mean()
    baseline_error = (
        np.log(train["duration_ms"].median() / test["duration_ms"]).abs().mean()
    )
    assert model_error < 0.6 * baseline_error


def test_held_out_durations_do_not_leak_into_predictions(spark, sample_dir):
    records_df = load_records(spark, sample_dir)
    factor = F.when(assign_split("session_id") == "test", 50).otherwise(1)
    scaled_df = records_df.withColumn("duration_ms", F.col("duration_ms") * factor)
    original_predictions, scaled_predictions = (
        turn_times.expected_durations(df).orderBy("arrival").toPandas()["expected_ms"]
        for df in (records_df, scaled_df)
    )
    assert np.allclose(original_predictions, scaled_predictions)


def test_weakest_predictive_word_in_large_vocabulary_affects_score(spark):
    predictive_text = " ".join(map("".join, product("abc", *[ascii_lowercase] * 3)))
    conversations = {f"yes{i}f": predictive_text + " weak" * (i > 0) for i in range(10)}
    conversations |= {f"no{i}f": "plain " * 10 for i in range(10)}
    conversations |= {"with": "other " * 10 + "weak", "without": "other " * 10}
    digests_df = make_df(
        spark,
        [
            (1, session_id, "", "", 1, text)
            for session_id, text in conversations.items()
        ],
        "session_digests",
    )
    labelled_ids_df = digests_df.where(F.col("session_id").endswith("f")).select(
        "session_id"
    )
    labels_df = labelled_ids_df.withColumns(
        dict.fromkeys(FLAGS, F.col("session_id").startswith("yes"))
    )
    scores = {
        row.session_id: row.score
        for row in flags.score_flags(digests_df, labels_df).collect()
    }
    assert scores["with"] > 0.9 and scores["without"] == 0.5


def test_rarest_of_many_tools_affects_predicted_duration(spark):
    def make_turn(session_id: str, tool: str, duration_ms: int) -> list[dict]:
        call = {"content": [{"type": "tool_use", "name": tool}]}
        timing = {"subtype": "turn_duration", "durationMs": duration_ms}
        return [
            make_record("assistant", "a", sessionId=session_id, message=call),
            make_record("system", "b", sessionId=session_id, **timing),
        ]

    baseline_entries = [
        entry for i in range(180) for entry in make_turn(f"{i}f", f"tool{i % 60}", 1000)
    ]
    predictions_df = turn_times.expected_durations(
        make_records_df(spark, *baseline_entries, *make_turn("rare", "zip", 60_000))
    )
    slowest, second_slowest = predictions_df.orderBy(F.desc("expected_ms")).take(2)
    assert (
        slowest.session_id == "rare"
        and slowest.expected_ms > 30 * second_slowest.expected_ms
    )


def sum_pairwise_similarity(questions: pd.Series) -> tuple[float, int]:
    """Return the word-set cosine similarity sum and count of ordered pairs, excluding self-pairs."""
    word_sets = [set(re.findall("[a-z]+", question.lower())) for question in questions]
    vector_sum = Counter()
    for words in word_sets:
        vector_sum.update({word: len(words) ** -0.5 for word in words})
    self_similarity = sum(map(bool, word_sets))
    count = len(questions)
    return sum(x * x for x in vector_sum.values()) - self_similarity, count * (
        count - 1
    )


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_topics_are_balanced_and_cluster_similar_questions(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assignments = queries.question_topics(spark, data_dir).toPandas()
    index_sql = f"SELECT session_id, question FROM ({build_statement('session_index')})"
    _, expected_questions = run_sql(data_dir, f"{index_sql} WHERE question IS NOT NULL")
    assert_same_rows(
        zip(assignments["session_id"], assignments["question"].str[:150]),
        expected_questions,
    )
    assert assignments["topic"].between(0, 7).all()
    assert assignments.groupby("question")["topic"].nunique().max() == 1
    assert assignments["topic"].value_counts(normalize=True).max() < 0.4
    groups = assignments.groupby("topic")["question"]
    within_topic = np.sum(
        [sum_pairwise_similarity(questions) for _, questions in groups], axis=0
    )
    overall = sum_pairwise_similarity(assignments["question"])
    assert within_topic[0] / within_topic[1] > 1.3 * overall[0] / overall[1]


def test_clustering_handles_fewer_questions_than_topics_and_punctuation_only_text(
    spark,
):
    texts = ["?!", "?!", "fix it"]
    entries = [
        make_record("user", "u", sessionId=f"s{i}", message={"content": text})
        for i, text in enumerate(texts)
    ]
    rows = (
        topics.question_topics(make_records_df(spark, *entries))
        .orderBy("session_id")
        .collect()
    )
    assert [row.question for row in rows] == texts and rows[0].topic == rows[1].topic


def test_outlier_sessions_rank_first_with_reasons(spark):
    def make_session(
        session_id: str, tokens: int = 100, tool: str = "Read", failed: bool = False
    ) -> list:
        calls = [{"type": "tool_use", "name": tool}] * 10
        results = [{"type": "tool_result", "is_error": failed}] * 10
        response = {"usage": {"output_tokens": tokens}, "content": calls}
        return [
            make_record("assistant", "a", sessionId=session_id, message=response),
            make_record(
                "user", "b", sessionId=session_id, message={"content": results}
            ),
        ]

    baseline_entries = [
        entry for i in range(60) for entry in make_session(f"s{i}", 100 + i)
    ]
    outlier_entries = make_session("wordy", tokens=10**6) + make_session(
        "failing", failed=True
    )
    outlier_entries += make_session("web", tool="Fetch")
    ranked = (
        outliers.unusual_sessions(
            make_records_df(spark, *baseline_entries, *outlier_entries)
        )
        .orderBy("rank")
        .collect()
    )
    assert [row.rank for row in ranked] == list(range(1, 64))
    reasons = {row.session_id: row.reason for row in ranked[:3]}
    assert reasons == {"wordy": "tokens", "failing": "failures", "web": "tool_mix"}


@pytest.mark.parametrize("query", ML_QUERIES)
def test_handles_edge_case_and_empty_logs(spark, awkward_dir, empty_dir, query):
    result = query(spark, awkward_dir).drop("label").toPandas()
    assert len(result) and result.notna().all(axis=None)
    assert query(spark, empty_dir).isEmpty()
