"""Secret detection and redaction: broad regexes find candidates, a random forest classifies them.

The forest is trained on labelled findings and compiled to a single SQL expression. Scanning is one
pass of built-in functions over the full text, with no shuffle and no Python on the executors.

Null and empty texts have no candidates and are left unchanged; a null path is treated as empty.
Each row, including duplicates, is scanned independently and in full, and a tied vote counts as a
secret. Empty input produces empty output. Other columns pass through, except that output columns
overwrite input columns of the same name.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionmill.llm.columns import unique_column_name
from sessionmill.llm.secret_features import (
    DICTIONARY,
    SECRET_KEYWORD_PATTERN,
    extract_features,
)
from sessionmill.sources.scratch import materialize

CANDIDATE_PATTERN = "|".join(
    (
        # An ASCII-armoured private key, possibly truncated.
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY[A-Z ]{0,6}-----"
        r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]{1,40}-----|(?:\s*+[\w+/=\\]{16,}+)*+)",
        # The value after a credential keyword. The first lookbehind is only an optimization.
        r"""(?<=[:="']|[:=rs] )"""
        rf"""(?<=(?i:{SECRET_KEYWORD_PATTERN})[a-zA-Z]{{0,3}}(?:["']? ?[:=] ?| is )["']?|Bearer )"""
        r"""[^\s"'`,;]{6,}+""",
        # The password in a URL.
        r"(?<=:)(?<=://[^\s:/@]{1,64}:)(?!\d+/)[^\s@]{4,}+(?=@)",
        # A JWT, or any long run of token characters.
        r"(?<![\w+/-])(?:eyJ[\w-]{8,}+\.[\w-]++\.[\w-]*+|[\w+/-]{16,}+(?:==?+(?![\"']?\w))?)",
    )
)
_PREFIX_SUM_BLOCK_SIZE = 256


@dataclass(frozen=True)
class SecretForest:
    """A trained random forest for classifying candidate secrets.

    `score` is a SQL expression over a feature struct `x` that returns the fraction of trees
    predicting a secret.
    """

    score: str
    dictionary: Sequence[str]

    @classmethod
    def train(
        cls,
        findings: DataFrame,
        dictionary: Sequence[str] = DICTIONARY,
        n_trees: int = 25,
        max_depth: int = 9,
        max_findings: int = 200_000,
    ) -> SecretForest:
        """Fit on rows with `candidate`, `before`, `after`, `path` and a non-null `is_secret`.

        Larger inputs are randomly downsampled to approximately `max_findings` rows.
        """
        findings = findings.filter(F.col("is_secret").isNotNull())
        label_counts = dict(findings.groupBy("is_secret").count().collect())
        if len(label_counts) < 2:
            raise ValueError("training needs both true and false findings")
        sample_df = findings.sample(
            min(1.0, max_findings / sum(label_counts.values())), seed=0
        )
        features = extract_features(
            *map(F.col, ("candidate", "before", "after", "path")), dictionary
        )
        label = F.col("is_secret").cast("double").alias("label")
        features_df = materialize(sample_df.select(label, *_alias_columns(features)))
        training_df = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(features_df)
        classifier = RandomForestClassifier(
            numTrees=n_trees, maxDepth=max_depth, featureSubsetStrategy="0.4", seed=0
        )
        return cls(
            _forest_to_sql(classifier.fit(training_df).toDebugString, list(features)),
            tuple(dictionary),
        )


def _forest_to_sql(debug_string: str, feature_names: Sequence[str]) -> str:
    """Convert a forest's `toDebugString` to a SQL expression for its trees' mean prediction."""

    def parse_node(lines: Iterator[str]) -> str:
        line = next(lines)
        if leaf := re.search(r"Predict: (\d)", line):
            return leaf[1]
        feature_index, threshold = re.search(
            r"If \(feature (\d+) <= (\S+)\)", line
        ).groups()
        left_sql = parse_node(lines)
        next(lines)
        return f"IF(x.{feature_names[int(feature_index)]} <= {threshold}D, {left_sql}, {parse_node(lines)})"

    trees = re.split(r" *Tree \d+ .*\n", debug_string)[1:]
    return f"({' + '.join(parse_node(iter(tree.splitlines())) for tree in trees)}) / {len(trees)}D"


def redact_secrets(
    docs: DataFrame,
    forest: SecretForest,
    text: str = "text",
    path: str | None = None,
    threshold: float = 0.5,
    replacement: str = "[REDACTED]",
    report: str | None = None,
) -> DataFrame:
    """Replace each candidate that scores at least `threshold`, leaving all other text unchanged.

    If set, `report` names an extra output column: an array with each candidate's `start` (zero-based
    character offset in the input), `length`, `score` and `is_secret`. It never contains the secret
    values.
    """
    segments_col = unique_column_name(docs, "pieces")
    scores_col = unique_column_name(docs, "scores")
    file_path = F.col(path).cast("string") if path else F.lit("")

    def build_segments(gaps: Column, matches: Column) -> Column:
        """Pair each gap with the next candidate and its features. The last gap has no candidate."""

        def build_segment(gap: Column, index: Column) -> Column:
            prev_match, candidate, next_match = (
                F.get(matches, index + offset) for offset in (-1, 0, 1)
            )
            before = F.concat_ws("", prev_match, gap)
            after = F.concat_ws("", F.get(gaps, index + 1), next_match)
            features = extract_features(
                candidate, before, after, file_path, forest.dictionary
            )
            feature_struct = F.when(
                candidate.isNotNull(), F.struct(*_alias_columns(features))
            )
            return F.struct(
                gap.alias("gap"),
                candidate.alias("candidate"),
                feature_struct.alias("x"),
            )

        return F.transform(gaps, build_segment)

    def segment_text(gaps: Column) -> Column:
        candidates = F.when(
            F.size(gaps) > 1, F.regexp_extract_all(text, F.lit(CANDIDATE_PATTERN), 0)
        )
        return _let(candidates, lambda matches: build_segments(gaps, matches))

    def redact_segment(segment: Column, score: Column) -> Column:
        output_value = F.when(score >= threshold, F.lit(replacement)).otherwise(
            segment.candidate
        )
        return F.concat_ws("", segment.gap, output_value)

    scored_df = docs.withColumn(
        segments_col, _let(F.split(text, CANDIDATE_PATTERN), segment_text)
    ).withColumn(
        scores_col,
        F.expr(
            f"transform({segments_col}.x, x -> IF(x IS NULL, NULL, {forest.score}))"
        ),
    )
    redacted_text = F.array_join(
        F.zip_with(segments_col, scores_col, redact_segment), ""
    )
    output_columns = {text: F.when(F.col(text).isNotNull(), redacted_text)}
    if report:
        output_columns[report] = _build_findings(
            F.col(segments_col), F.col(scores_col), threshold
        )
    return scored_df.withColumns(output_columns).drop(segments_col, scores_col)


def _build_findings(segments: Column, scores: Column, threshold: float) -> Column:
    def to_finding(row: Column) -> Column:
        length = F.length(row.piece.candidate)
        return F.struct(
            (row.stop - length).alias("start"),
            length.alias("length"),
            row.score.alias("score"),
            (row.score >= threshold).alias("is_secret"),
        )

    lengths = F.transform(
        segments,
        lambda segment: F.length(F.concat_ws("", segment.gap, segment.candidate)),
    )
    end_offsets = _let(lengths, _prefix_sums)
    rows = F.arrays_zip(
        segments.alias("piece"), scores.alias("score"), end_offsets.alias("stop")
    )
    findings = F.transform(
        F.filter(rows, lambda row: row.score.isNotNull()), to_finding
    )
    return F.coalesce(findings, F.array())


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums in blocks; a full sum per element would be quadratic on huge key files."""

    def sum_slice(numbers: Column, offset: Column, count: Column) -> Column:
        return F.aggregate(
            F.slice(numbers, offset + 1, count), F.lit(0), lambda acc, x: acc + x
        )

    def prefix_sum_at(block_sums: Column, index: Column) -> Column:
        index_in_block = index % _PREFIX_SUM_BLOCK_SIZE
        preceding_sum = sum_slice(
            block_sums, F.lit(0), (index / _PREFIX_SUM_BLOCK_SIZE).cast("int")
        )
        return preceding_sum + sum_slice(
            values, index - index_in_block, index_in_block + 1
        )

    block_starts = F.sequence(F.lit(0), F.size(values), F.lit(_PREFIX_SUM_BLOCK_SIZE))
    sums = F.transform(
        block_starts,
        lambda start: sum_slice(values, start, F.lit(_PREFIX_SUM_BLOCK_SIZE)),
    )
    return _let(
        sums,
        lambda block_sums: F.transform(
            values, lambda _, index: prefix_sum_at(block_sums, index)
        ),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
