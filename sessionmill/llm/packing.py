"""Pack tokenized documents into training sequences, splitting only those that exceed the capacity.

The packing plan is built from the corpus-wide histogram of piece lengths (see `packing_plan`). The
n-th piece of a given length is then assigned to the plan's n-th slot for that length.

A null or empty text becomes a single piece containing only the end-of-text id. Duplicate rows and
rows with null or duplicate ids are each packed once, like any other row. Slot assignment among
pieces of equal length is arbitrary. Empty input produces empty output. Other columns pass through,
but output columns overwrite input columns of the same name.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sessionmill.llm.columns import apply_text_udf, unique_column_name
from sessionmill.llm.encoders import (
    is_plain_byte_level,
    make_text_encoder,
    make_word_encoder,
)
from sessionmill.llm.packing_plan import PackingPattern, plan_sequences
from sessionmill.llm.tokens import ID_TYPE, Encoder
from sessionmill.operators.shipping import register_pickle_by_value
from sessionmill.sources.scratch import materialize

register_pickle_by_value(__name__)

# `monotonically_increasing_id` stores the partition id above this many low-order bits.
_ROW_BITS = 33


def token_ids(text: Column | str, tokenizer_path: str | Path) -> Column:
    """Encode text as binary token ids using a `tokenizers` file.

    Special token strings in the input are encoded as ordinary text.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    is_byte_level = is_plain_byte_level(tokenizer_json)

    def make_encoder() -> Encoder:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode = (
            make_word_encoder(tokenizer)
            if is_byte_level
            else make_text_encoder(tokenizer)
        )
        return lambda texts: encode(texts).cast(pa.binary())

    return apply_text_udf(text, make_encoder, "binary")


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    capacity: int = 2048,
    end_id: int = 0,
    text: str = "text",
) -> DataFrame:
    """Replace the text with one row per piece: `piece` (0-based), `start`, `length` and `ids`.

    Each document is tokenized and terminated with `end_id`. If it exceeds `capacity`, it is split
    so that the first piece holds the remainder and all later pieces are full.
    """
    id_bytes = ID_TYPE.itemsize
    ids = F.concat(
        token_ids(text, tokenizer_path), F.lit(end_id.to_bytes(id_bytes, "little"))
    )
    n_tokens = (F.length("ids") / id_bytes).cast("bigint")
    last_index = F.floor((n_tokens - 1) / capacity)

    def build_piece(index: Column) -> Column:
        stop = n_tokens - (last_index - index) * capacity
        start = F.greatest(stop - capacity, F.lit(0))
        return F.struct(
            index.cast("int").alias("piece"),
            start.alias("start"),
            (stop - start).alias("length"),
            F.substring("ids", start * id_bytes + 1, (stop - start) * id_bytes).alias(
                "ids"
            ),
        )

    piece_col = unique_column_name(docs, "cut")
    pieces = (
        docs.withColumn("ids", ids)
        .drop(text)
        .withColumn(
            piece_col,
            F.explode(F.transform(F.sequence(F.lit(0), last_index), build_piece)),
        )
    )
    fields = {
        name: F.col(piece_col)[name] for name in ("piece", "start", "length", "ids")
    }
    return pieces.withColumns(fields).drop(piece_col)


def pack_sequences(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `length` from 1 to `capacity`.

    Sequences are numbered from 0 and filled from offset 0 without gaps.
    """
    spark = pieces.sparkSession
    row_col, bucket_col, rank_col, run_col = (
        unique_column_name(pieces, name) for name in ("row", "share", "rank", "run")
    )
    # Lengths can be heavily skewed, so rank each length within buckets based on input partition.
    indexed = materialize(pieces.withColumn(row_col, F.monotonically_increasing_id()))
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    indexed = indexed.withColumn(
        bucket_col, F.shiftright(row_col, _ROW_BITS) % n_buckets
    )

    counts = dict(indexed.groupBy("length").count().limit(capacity + 1).collect())
    runs = pa.Table.from_pylist(
        list(_iter_runs(plan_sequences(counts, capacity))), _RUN_SCHEMA
    )
    # Safe to broadcast: the plan has a few patterns per length, regardless of the piece count.
    plan = F.broadcast(spark.createDataFrame(runs).select(F.struct("*").alias(run_col)))

    length_window = Window.partitionBy("length").orderBy(bucket_col)
    preceding_count = F.sum(F.count("*")).over(length_window) - F.count("*")
    base_ranks = indexed.groupBy("length", bucket_col).agg(
        preceding_count.alias(rank_col)
    )
    local_rank = (
        F.row_number().over(Window.partitionBy("length", bucket_col).orderBy(row_col))
        - 1
    )
    ranked = indexed.join(base_ranks, ["length", bucket_col]).withColumn(
        rank_col, F.col(rank_col) + local_rank
    )

    run = F.col(run_col)
    slot = F.col(rank_col) - run.first_rank
    in_run = (F.col("length") == run.size) & slot.between(
        0, run.uses * run.sequences - 1
    )
    placement = {
        "sequence_id": run.first_sequence + F.floor(slot / run.uses),
        "offset": run.first_offset + slot % run.uses * run.size,
    }
    return (
        ranked.join(plan, in_run)
        .withColumns(placement)
        .drop(row_col, bucket_col, rank_col, run_col)
    )


# A run is the set of slots that one pattern allocates to one piece length.
_RUN_FIELDS = (
    "size",
    "first_rank",
    "uses",
    "sequences",
    "first_sequence",
    "first_offset",
)
_RUN_SCHEMA = pa.schema([(name, pa.int64()) for name in _RUN_FIELDS])


def _iter_runs(patterns: Sequence[PackingPattern]) -> Iterator[dict[str, int]]:
    next_rank: Counter[int] = Counter()
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, uses in pattern.pieces.items():
            values = (
                length,
                next_rank[length],
                uses,
                pattern.sequences,
                sequence_id,
                offset,
            )
            yield dict(zip(_RUN_FIELDS, values))
            next_rank[length] += uses * pattern.sequences
            offset += uses * length
        sequence_id += pattern.sequences


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids` and the `offsets` where attention must reset."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(pieces.ids, F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
            "ids"
        ),
        pieces.offset.alias("offsets"),
    )
