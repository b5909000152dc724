from __future__ import annotations

import re

import numpy as np
import pyarrow.compute as pc

from sessionmill.llm import quality, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    find_repeated_positions,
    make_documents_df,
    generate_text,
    read_rows,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, collect_rows


def reference_counts(text: str | None) -> tuple[int, ...]:
    words = words_of(text)
    lines = list(filter(words_of, (text or "").split("\n")))
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(find_repeated_positions([words], 3)[0]),
    )


def test_quality_metrics_for_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b",
        "c a b",
        "c",
        "x\nx\n\n \n \nx\r\nx",
        generate_text(1, 200_000) * 2,
    ]
    metrics_df = make_documents_df(spark, texts).select(
        "doc_id", quality.quality_metrics("text").alias("counts")
    )
    expected = [(doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)]
    assert_same_rows(collect_rows(metrics_df.select("doc_id", "counts.*")), expected)


def test_each_rule_rejects_just_past_its_threshold(spark):
    expected_rule_by_text = {
        generate_text(1, 50): None,
        generate_text(1, 49): "too_short",
        generate_text(2, 50) + " again" * 50: None,
        generate_text(2, 50) + " again" * 51: "repetitive",
        generate_text(3, 100) + "#" * 10: None,
        generate_text(3, 100) + "#" * 11: "too_many_symbols",
        generate_text(4, 60) + "\nmenu" * 3: None,
        generate_text(4, 60) + "\nmenu" * 4: "duplicate_lines",
        " ".join(map(str, range(100, 160))): None,
        " ".join(map(str, range(99, 160))): "odd_word_length",
    }
    result_df = quality.apply_quality_rules(
        make_documents_df(spark, list(expected_rule_by_text))
    )
    assert {
        row.text: row.rejected_by for row in result_df.collect()
    } == expected_rule_by_text


def test_cascade_orders_rules_by_rejections_per_cost_on_remaining_rows(spark):
    def cheap_rule(texts):
        return pc.starts_with(texts, "a").to_numpy(zero_copy_only=False)

    def expensive_redundant_rule(texts):
        sum(range(300_000))
        return cheap_rule(texts)

    def expensive_disjoint_rule(texts):
        sum(range(900_000))
        return pc.starts_with(texts, "b").to_numpy(zero_copy_only=False)

    docs_df = make_documents_df(spark, list("aabc" * 25))
    cascade = quality.plan_cascade(
        docs_df, [expensive_redundant_rule, expensive_disjoint_rule, cheap_rule]
    )
    assert [step.rule for step in cascade] == [
        cheap_rule,
        expensive_disjoint_rule,
        expensive_redundant_rule,
    ]
    assert [step.selectivity for step in cascade] == [0.5, 0.5, 0]


def test_cascade_short_circuits_after_first_failed_rule(spark):
    def raise_on_short_text(texts):
        if pc.min(pc.binary_length(texts)).as_py() < 100:
            raise AssertionError("a short text got through")
        return np.zeros(len(texts), bool)

    cascade = [
        quality.Step(rule, 1, 0) for rule in (quality.too_short, raise_on_short_text)
    ]
    docs_df = make_documents_df(spark, ["short", generate_text(1, 60)]).coalesce(1)
    assert collect_rows(docs_df.select(quality.first_failed_rule("text", cascade))) == [
        ("too_short",),
        (None,),
    ]


def test_drop_low_quality_preserves_duplicates_null_ids_and_other_columns(spark):
    good_text = generate_text(1, 80)
    docs_df = make_documents_df(
        spark,
        [good_text] * 3 + EDGE_CASE_TEXTS,
        [1, 1, None, *range(2, 2 + len(EDGE_CASE_TEXTS))],
    )
    actual = check_and_drop_conflicting_columns(
        quality.drop_low_quality(with_conflicting_columns(docs_df))
    )
    assert_same_rows(actual, [(1, good_text), (1, good_text), (None, good_text)])


def test_sample_corpus_metrics_match_reference_and_verdicts_match_labels(
    spark, sample_dir
):
    verdicts = {
        row.doc_id: row for row in queries.quality_verdicts(spark, sample_dir).collect()
    }
    for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text"):
        row = verdicts[doc_id]
        assert row[1:6] == reference_counts(text)
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    for doc_id, quality_label in read_rows(sample_dir, "labels", "doc_id", "quality"):
        assert verdicts[doc_id].base_failed or verdicts[doc_id].kept == bool(
            quality_label
        )
