"""Small test corpora and brute-force reference implementations of the operators."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Synthetic cases: null, empty and blank text, whitespace variants, mixed scripts, a control token.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    " two\x0bwords\x0c",
    "no\xa0break   wide\x85 \x1c 　\nspace  ",
    "Ünïcode ΣΑΣ İ 漢字 🙂🙂 \x00 it's 12,5% I'LL",
    "<|endoftext|> a\r\nb\n\n\n c",
]
# Names that could collide with the operators' internal columns, or that need quoting.
CONFLICTING_COLUMNS = (
    "_key _KEY_ _block _cut _row _run _rank _share _spans _pieces _scores _place _stays _listed "
    "first node leader count size owner x runs original block a.b"
).split()


def table(spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def make_documents_df(
    spark: SparkSession, texts: Sequence, ids: Sequence | None = None
) -> DataFrame:
    return table(
        spark, zip(ids or range(len(texts)), texts), "doc_id bigint, text string"
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def check_and_drop_conflicting_columns(result: DataFrame) -> list:
    """Assert that the conflicting columns are unchanged and return the rows without them."""
    rows = result.collect()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    columns = [name for name in result.columns if name not in CONFLICTING_COLUMNS]
    return [tuple(row[name] for name in columns) for row in rows]


def read_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        os.path.join(data_dir, f"{name}.parquet"), columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def generate_text(seed: int, n_words: int) -> str:
    """Generate text from random words that are unlikely to repeat."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioulmnrst", k=rng.randint(4, 8))) for _ in range(n_words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_repeated_positions(
    docs: Sequence[Sequence[str]], ngram_size: int
) -> list[set[int]]:
    """Return each document's word positions covered by an n-gram that repeats in the corpus."""
    ngrams_by_doc = [
        list(zip(*(words[offset:] for offset in range(ngram_size)))) for words in docs
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    return [
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(ngram_size)
        }
        for ngrams in ngrams_by_doc
    ]


def reference_connected_components(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list:
    """Return the minimum id in each row's connected component. Edges are pairs of row indices."""
    parent = list(range(len(ids)))

    def find_root(row: int) -> int:
        while parent[row] != row:
            row = parent[row]
        return row

    for left, right in edges:
        low, high = sorted((find_root(left), find_root(right)))
        parent[high] = low
    ids_by_root = defaultdict(list)
    for row, row_id in enumerate(ids):
        ids_by_root[find_root(row)] += [] if row_id is None else [row_id]
    return [min(ids_by_root[find_root(row)], default=None) for row in range(len(ids))]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
