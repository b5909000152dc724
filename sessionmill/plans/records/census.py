"""Schema discovery for raw JSON records.

Records vary far more in their values than in their structure, so each is first normalized to its
shape: the same JSON with string values emptied and numbers set to 0. Only shapes are shuffled and
counted, and each distinct shape is traversed once.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionmill.operators.ranking import latest_per_key
from sessionmill.operators.shipping import register_pickle_by_value
from sessionmill.plans.records.kinds import sum_columns
from sessionmill.plans.records.typed import DEDUP_KEY, typed_copies

register_pickle_by_value(__name__)

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
# Capture object keys in full to preserve them; for string values, capture only the quotes.
_NAME_OR_STRING = rf'("{_STRING_BODY}"\s*+:)|("){_STRING_BODY}(")'
# Anchor each match to the end of the previous one so that digits inside keys are skipped.
_NEXT_NUMBER_PATTERN = rf'\G((?:"{_STRING_BODY}"|[^"0-9-]++)*+)[0-9-][0-9.eE+-]*+'

_JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    bool: "boolean",
    type(None): "null",
}
_PATH_KEY = ("record_type", "json_path", "kind")


def json_path_census(raw_df: DataFrame) -> DataFrame:
    """Count `occurrences` and matching `records` per record type, JSON path and value type.

    Paths use dot notation for nested fields and `[]` for array elements, at any depth.
    """
    normalized_df = typed_copies(raw_df, ["type"]).withColumn(
        "shape", _normalize_json(F.col("data"))
    )
    shape_counts = (
        latest_per_key(normalized_df, DEDUP_KEY, "arrival")
        .groupBy("type", "shape")
        .count()
    )
    path_counts = shape_counts.mapInPandas(
        _count_json_paths,
        "record_type string, json_path string, kind string, occurrences bigint, records bigint",
    )
    return path_counts.groupBy(*_PATH_KEY).agg(*sum_columns("occurrences", "records"))


def _normalize_json(data: Column) -> Column:
    without_strings = F.regexp_replace(data, _NAME_OR_STRING, "$1$2$3")
    return F.regexp_replace(without_strings, _NEXT_NUMBER_PATTERN, "$1 0")


def _count_json_paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        occurrences, record_counts = Counter(), Counter()
        for record_type, shape, shape_count in batch.itertuples(index=False):
            for (path, json_type), path_count in Counter(
                _walk_json(json.loads(shape))
            ).items():
                occurrences[record_type, path, json_type] += path_count * shape_count
                record_counts[record_type, path, json_type] += shape_count
        rows = [(*key, total, record_counts[key]) for key, total in occurrences.items()]
        yield pd.DataFrame(rows, columns=[*_PATH_KEY, "occurrences", "records"])


def _walk_json(record: dict) -> Iterator[tuple[str, str]]:
    stack = list(record.items())
    while stack:
        path, value = stack.pop()
        yield path, _JSON_TYPE_NAMES[type(value)]
        if isinstance(value, dict):
            stack.extend((f"{path}.{name}", child) for name, child in value.items())
        elif isinstance(value, list):
            stack.extend((f"{path}[]", element) for element in value)
