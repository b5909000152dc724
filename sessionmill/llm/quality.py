"""Quality rules, run as a cascade in which a document meets no rule after the first it fails.

The rules are timed on a sample and ordered by the documents they reject per second of work. The
order changes the cost and which rule gets the blame, never whether a document is kept.

Every row is judged alone and whole, however long, so repeated rows get the same verdict. A null
text is an empty one: all its measures are 0, and the default rules reject it as too short. Other
columns pass through, except that the result's columns replace any of the same name.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from sessionmill.llm.columns import apply_text_udf
from sessionmill.llm.words import (
    Words,
    count_per_segment,
    dense_codes,
    is_space,
    slice_by_size,
    text_bytes,
)
from sessionmill.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# The characters of markup and decoration that count as symbols.
SYMBOLS = b"#*$%&|<>"


def n_words(texts: pa.Array) -> np.ndarray:
    return Words(texts).counts


def word_chars(texts: pa.Array) -> np.ndarray:
    """The code points in words."""
    data, bounds = text_bytes(texts)
    continues_a_character = (data & 0xC0) == 0x80
    return np.diff(bounds) - count_per_segment(
        is_space(data) | continues_a_character, bounds
    )


def n_symbols(texts: pa.Array) -> np.ndarray:
    data, bounds = text_bytes(texts)
    return count_per_segment(
        np.logical_or.reduce([data == symbol for symbol in SYMBOLS]), bounds
    )


def n_dup_lines(texts: pa.Array) -> np.ndarray:
    """The lines with a word that equal an earlier line of their text."""
    lines, distinct = _count_lines(texts)
    return lines - distinct


def n_repeat_words(texts: pa.Array, length: int = 3) -> np.ndarray:
    """The words in runs of `length` words that their text holds twice or more."""
    words = Words(texts)
    vocabulary = dense_codes(words.array())
    kind, first = words.windows(length)
    for step in range(length):
        kind = dense_codes(kind * len(vocabulary) + vocabulary[first + step])
    covered = np.zeros(len(vocabulary), bool)
    covered[first[np.bincount(kind)[kind] > 1, None] + np.arange(length)] = True
    return count_per_segment(covered, words.first)


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per text, all lines with a word and the distinct ones among them."""
    split = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    worded = n_words(split.flatten()) > 0
    owner = pc.list_parent_indices(split).to_numpy()[worded]
    distinct = np.unique(
        dense_codes(split.flatten())[worded] * len(texts) + owner
    ) % len(texts)
    return np.bincount(owner, minlength=len(texts)), np.bincount(
        distinct, minlength=len(texts)
    )


METRICS = (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)

MIN_WORDS = 50
MAX_REPEATED_WORDS_PERCENT = 50
MAX_DUPLICATE_LINES_PERCENT = 50
MAX_SYMBOLS_PER_100_WORDS = 10
MEAN_WORD_LENGTH_RANGE = (3, 12)

# A rule takes some texts and marks those that it rejects. It is known by its `__name__`.
Rule = Callable[[pa.Array], np.ndarray]


def repetitive(texts: pa.Array) -> np.ndarray:
    return 100 * n_repeat_words(texts) > MAX_REPEATED_WORDS_PERCENT * n_words(texts)


def duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines, distinct = _count_lines(texts)
    return 100 * (lines - distinct) > MAX_DUPLICATE_LINES_PERCENT * lines


def odd_word_length(texts: pa.Array) -> np.ndarray:
    characters = word_chars(texts)
    words = n_words(texts)
    shortest, longest = MEAN_WORD_LENGTH_RANGE
    return (characters < shortest * words) | (characters > longest * words)


def too_many_symbols(texts: pa.Array) -> np.ndarray:
    return 100 * n_symbols(texts) > MAX_SYMBOLS_PER_100_WORDS * n_words(texts)


def too_short(texts: pa.Array) -> np.ndarray:
    return n_words(texts) < MIN_WORDS


DEFAULT_RULES = (
    repetitive,
    duplicate_lines,
    odd_word_length,
    too_many_symbols,
    too_short,
)


@dataclass(frozen=True)
class Step:
    """A rule with its CPU seconds per document and the share it rejects of what reaches it."""

    rule: Rule
    cost: float
    selectivity: float


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    sample_size: int = 2000,
    text: str = "text",
) -> list[Step]:
    """Order the rules by rejections per cost, measured on about `sample_size` random documents.

    Each place goes to the best rule for the documents that the earlier ones let through, so a rule
    that only repeats another's verdicts moves to the back.
    """
    rules = list(rules)

    def try_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            part for batch in batches for part in slice_by_size(batch.column(0))
        ):
            seconds, verdicts = zip(*[_time_rule(rule, texts) for rule in rules])
            outcomes = np.transpose(verdicts).tolist()
            yield pa.RecordBatch.from_pylist(
                [{"seconds": seconds, "outcomes": outcomes}]
            )

    sample = docs.select(text).sample(
        min(1.0, sample_size / max(docs.count(), 1)), seed=0
    )
    # Gathering the sample makes its batches as large as those that the rules will really meet.
    trials = (
        sample.repartition(1)
        .mapInArrow(try_rules, "seconds array<double>, outcomes array<array<boolean>>")
        .collect()
    )
    outcomes = [outcome for trial in trials for outcome in trial.outcomes]
    rejects = np.array(outcomes, bool).reshape(-1, len(rules))
    seconds = np.reshape([trial.seconds for trial in trials], (-1, len(rules))).sum(
        axis=0
    )
    costs = np.maximum(seconds / max(len(rejects), 1), 1e-12)

    steps, waiting = [], list(range(len(rules)))
    while waiting:
        shares = rejects.sum(axis=0) / max(len(rejects), 1)
        best = max(
            waiting, key=lambda index: (shares[index] / costs[index], -costs[index])
        )
        steps.append(Step(rules[best], float(costs[best]), float(shares[best])))
        waiting.remove(best)
        rejects = rejects[~rejects[:, best]]
    return steps


def _time_rule(rule: Rule, texts: pa.Array) -> tuple[float, np.ndarray]:
    rule(texts[:1])  # A first call pays for imports and caches.
    started = time.thread_time()
    verdicts = rule(texts)
    return time.thread_time() - started, verdicts


def first_failed_rule(text: Column | str, cascade: Sequence[Step]) -> Column:
    """The name of the cascade's first rule that rejects a text, or null."""

    def run(texts: pa.Array) -> pa.Array:
        blamed = np.full(len(texts), None, object)
        alive = np.arange(len(texts))
        for step in cascade:
            if len(alive):
                rejected = step.rule(texts.take(alive))
                blamed[alive[rejected]] = step.rule.__name__
                alive = alive[~rejected]
        return pa.array(blamed, pa.string())

    return apply_text_udf(text, lambda: run, "string")


def apply_quality_rules(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, text: str = "text"
) -> DataFrame:
    """Add `rejected_by`: the name of a rule that the document fails, or null if it passes all."""
    cascade = plan_cascade(docs, rules, text=text)
    return docs.withColumn("rejected_by", first_failed_rule(text, cascade))


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, text: str = "text"
) -> DataFrame:
    """The documents that pass all rules, unchanged."""
    return docs.filter(
        first_failed_rule(text, plan_cascade(docs, rules, text=text)).isNull()
    )


def quality_metrics(text: Column | str) -> Column:
    """A struct of all that the default rules count, for explaining verdicts and tuning limits."""
    names = [measure.__name__ for measure in METRICS]

    def count(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            [measure(texts) for measure in METRICS], names
        )

    return apply_text_udf(
        text, lambda: count, ", ".join(f"{name} bigint" for name in names)
    )
