"""Format conversations as training examples with rendered text, token ids and a loss mask.

Each conversation is rendered in full and tokenized once with character offsets. The spans of the
turns to train on are then mapped to tokens by binary search. Control tokens delimit every message,
so no token crosses a turn boundary and the mask covers those messages exactly.

Null roles and texts are treated as empty strings. Rows are ordered by turn number, nulls first,
with ties broken by role and text; duplicates are kept. Rows with a null id form one conversation.
Long texts are never truncated. Empty input produces empty output. All other columns are ignored,
regardless of their names.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from sessionmill.llm import encoders
from sessionmill.llm.words import lengths_to_bounds
from sessionmill.operators.ordered import RunningTotal, with_window_columns
from sessionmill.operators.shipping import register_pickle_by_value
from sessionmill.sources.scratch import materialize

register_pickle_by_value(__name__)

_EXAMPLE_SCHEMA = "text string, input_ids array<int>, loss_mask array<boolean>"
_AUDIT_SCHEMA = (
    "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, n_tokens bigint, loss_tokens bigint"
)
_ROWS_PER_BATCH = 256
_CHARS_PER_BATCH = 2**20


def escape(text: str) -> str:
    """Insert an extra backslash between each `<` and `|` to prevent control token injection."""
    return re.sub(r"<(?=\\*\|)", r"<\\", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(?=\\*\|)", "<", text)


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as `start`, role, `separator`, text, `end`. Control tokens have the form `<|...|>`."""

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    learned_roles: frozenset[str] = frozenset({"assistant"})
    learn_to_stop: bool = False

    def __post_init__(self) -> None:
        if not all(
            re.fullmatch(r"<\|\w+\|>", token) for token in self.control_tokens()
        ):
            raise ValueError("only control tokens of the form <|name|> can be escaped")

    def control_tokens(self) -> list[str]:
        return [self.start, self.separator, self.end]

    def render(self, turns: Iterable[tuple[str, str]]) -> tuple[str, np.ndarray]:
        """Return the rendered text and sorted loss spans, which include `end` if `learn_to_stop` is set."""
        parts, loss_spans, position = [], [], 0
        for role, text in turns:
            header = self.start + escape(role) + self.separator
            body = escape(text)
            body_start = position + len(header)
            position = body_start + len(body) + len(self.end)
            if role in self.learned_roles:
                loss_spans.append(
                    (
                        body_start,
                        position if self.learn_to_stop else body_start + len(body),
                    )
                )
            parts += header, body, self.end
        return "".join(parts), np.array(loss_spans, np.int64).reshape(-1, 2)

    def parse(self, text: str) -> list[tuple[str, str]]:
        """Parse rendered text back into (role, text) turns."""
        turns = (turn.removeprefix(self.start) for turn in text.split(self.end)[:-1])
        pairs = (turn.split(self.separator) for turn in turns)
        return [(unescape(role), unescape(body)) for role, body in pairs]

    def tokenizer(self, tokenizer_json: str) -> Tokenizer:
        """Load a tokenizer from its JSON definition and add any missing control tokens."""
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.add_special_tokens(self.control_tokens())
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # A post-processor might trim whitespace from the offsets.
        tokenizer.post_processor = None
        return tokenizer


def span_mask(token_spans: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Return a mask of the tokens that overlap any span. Both inputs are sorted (start, stop) rows."""
    spans = spans[spans[:, 0] < spans[:, 1]]
    deltas = np.zeros(len(token_spans) + 1, np.int64)
    np.add.at(deltas, np.searchsorted(token_spans[:, 1], spans[:, 0], "right"), 1)
    np.add.at(deltas, np.searchsorted(token_spans[:, 0], spans[:, 1], "left"), -1)
    return np.cumsum(deltas[:-1]) > 0


def format_conversations(
    turns_df: DataFrame,
    tokenizer_path: str | Path,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 4096,
) -> DataFrame:
    """Convert `conv_id`, `turn`, `role` and `text` into `text`, `input_ids` and `loss_mask`.

    Each conversation becomes one row with `whole` set to true. To limit skew, conversations with
    more than `turns_per_row` turns are split across rows, regardless of how the turns are numbered.
    Concatenating those rows in `part` order gives exactly the unsplit result.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    can_encode_by_word = encoders.is_plain_byte_level(tokenizer_json)
    make_encoder = (
        encoders.word_offset_encoder
        if can_encode_by_word
        else encoders.text_offset_encoder
    )

    def build_examples(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = None
        for batch in batches:
            encode = encode or make_encoder(template.tokenizer(tokenizer_json))
            _, roles, bodies = batch.flatten().flatten()
            pairs = list(zip(roles.to_pylist(), bodies.to_pylist()))
            turn_ranges = pairwise(lengths_to_bounds(batch.value_lengths().to_numpy()))
            rendered = [
                template.render(pairs[start:stop]) for start, stop in turn_ranges
            ]
            end_offsets = np.cumsum([len(text) for text, _ in rendered])
            batch_starts = np.flatnonzero(
                np.diff(end_offsets // _CHARS_PER_BATCH, prepend=-1)
            )
            for start, stop in pairwise([*batch_starts, len(rendered)]):
                yield _build_masked_examples(*zip(*rendered[start:stop]), encode)

    message_cols = [
        F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")
    ]
    turns_df = turns_df.select("conv_id", F.struct("turn", *message_cols).alias("said"))
    return (
        _collect_turns(turns_df, turns_per_row)
        .withColumn("example", F.arrow_udf(build_examples, _EXAMPLE_SCHEMA)("turns"))
        .select("conv_id", "part", "whole", "example.*")
    )


def _build_masked_examples(
    texts: Sequence[str], spans: Sequence[np.ndarray], encode: encoders.OffsetEncoder
) -> pa.Array:
    """Build examples from rendered texts, using batch-wide offsets so one binary search covers all."""
    tokens = encode(texts)
    text_offsets = lengths_to_bounds(list(map(len, texts)))
    loss_spans = np.concatenate(
        [text_spans + offset for text_spans, offset in zip(spans, text_offsets)]
    )
    token_columns = tokens.ids.astype(np.int32), span_mask(tokens.spans, loss_spans)
    list_arrays = [
        pa.ListArray.from_arrays(tokens.bounds, values) for values in token_columns
    ]
    return pa.StructArray.from_arrays(
        [pa.array(texts), *list_arrays], ["text", "input_ids", "loss_mask"]
    )


def _collect_turns(turns_df: DataFrame, max_turns: int) -> DataFrame:
    """Collect up to `max_turns` sorted `turns` per `conv_id` and `part`; `whole` flags unsplit rows."""

    def collect_unsplit(df: DataFrame) -> DataFrame:
        grouped_df = df.groupBy("conv_id").agg(
            F.sort_array(F.collect_list("said")).alias("turns")
        )
        return grouped_df.withColumns(
            {"part": F.lit(0).cast("bigint"), "whole": F.lit(True)}
        )

    counts_df = turns_df.groupBy("conv_id").count()
    long_ids_df = materialize(
        counts_df.where(F.col("count") > max_turns).select(
            F.struct("conv_id").alias("long")
        )
    )
    if long_ids_df.isEmpty():
        return collect_unsplit(turns_df)
    is_long = F.struct("conv_id") == F.col("long")
    parts_df = _split_into_parts(
        turns_df.join(long_ids_df, is_long, "left_semi"), max_turns
    )
    return collect_unsplit(
        turns_df.join(long_ids_df, is_long, "left_anti")
    ).unionByName(parts_df)


def _split_into_parts(turns_df: DataFrame, max_turns: int) -> DataFrame:
    """Split conversations into parts of at most `max_turns` turns.

    Turns are numbered using range partitions. Duplicates are shuffled as one row with a `copies` count.
    """
    distinct_df = turns_df.groupBy("conv_id", "said").agg(F.count("*").alias("copies"))
    copies = F.col("copies")
    stop = F.col("stop")
    part = F.col("part")
    numbered_df = with_window_columns(
        distinct_df, ["conv_id"], [F.col("said")], stop=RunningTotal(copies)
    )
    part_indices = F.sequence(
        F.floor((stop - copies) / max_turns), F.floor((stop - 1) / max_turns)
    )
    copies_in_part = F.least(stop, (part + 1) * max_turns) - F.greatest(
        stop - copies, part * max_turns
    )
    runs = F.sort_array(
        F.collect_list(F.struct("said", copies_in_part.cast("int").alias("copies")))
    )
    expanded_turns = F.flatten(
        F.transform(runs, lambda run: F.array_repeat(run.said, run.copies))
    )
    return (
        numbered_df.withColumn("part", F.explode(part_indices))
        .groupBy("conv_id", "part")
        .agg(expanded_turns.alias("turns"))
        .withColumn("whole", F.lit(False))
    )


def audit_examples(
    examples_df: DataFrame,
    tokenizer_path: str | Path,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Parse the examples back and return one row of counts and checksums per conversation.

    `turns_sha256` hashes each turn's role and text, each followed by a newline. `loss_chars` and
    `loss_sha256` are computed from the decoded, unescaped tokens selected by the loss mask.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    schema = StructType(
        [examples_df.schema["conv_id"], *StructType.fromDDL(_AUDIT_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = template.tokenizer(tokenizer_json)
        rows = (row for batch in batches for row in batch.to_struct_array())
        audit_rows = (
            dict(
                zip(
                    schema.names,
                    (conv_id, *_audit_conversation(parts, template, tokenizer)),
                )
            )
            for conv_id, parts in groupby(rows, lambda row: row["conv_id"].as_py())
        )
        for audit_batch in batched(audit_rows, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(audit_batch, arrow_schema)

    # Hashing needs a split conversation's parts in order, but can stream them one at a time.
    split_df = examples_df.where("NOT whole")
    sorted_parts_df = split_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return (
        examples_df.where("whole")
        .union(sorted_parts_df)
        .mapInArrow(audit_partition, schema)
    )


def _audit_conversation(
    parts: Iterable[pa.StructScalar], template: ChatTemplate, tokenizer: Tokenizer
) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_tokens = loss_tokens = 0
    for part in parts:
        text = part["text"].as_py()
        ids = part["input_ids"].values.to_numpy()
        mask = part["loss_mask"].values.to_numpy(zero_copy_only=False)
        for role, body in template.parse(text):
            turns_hash.update(f"{role}\n{body}\n".encode())
            n_turns += 1
        mask_boundaries = np.flatnonzero(np.diff(mask, prepend=False))
        for loss_ids in np.split(ids, mask_boundaries)[1::2]:
            loss_text = unescape(
                tokenizer.decode(loss_ids.tolist(), skip_special_tokens=False)
            )
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
        formatted_chars += len(text)
        n_tokens += len(ids)
        loss_tokens += int(mask.sum())
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        n_tokens,
        loss_tokens,
    )
