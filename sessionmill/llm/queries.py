"""Queries that run each operator on a full corpus table and reduce large outputs to digests.

The digests allow results to be compared across corpus versions or with another implementation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionmill.llm import bpe, embeddings, packing, quality, simhash, substrings, warc
from sessionmill.llm.corpus import read_corpus
from sessionmill.llm.secret_examples import generate_training_examples
from sessionmill.llm.secret_scan import SecretForest, redact_secrets
from sessionmill.llm.tokens import ID_TYPE, resolve_tokenizer_path
from sessionmill.sources.scratch import materialize, new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and its group at Hamming distance <= 4."""
    groups = simhash.simhash_groups(read_corpus(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and group within its label, at cosine similarity >= 0.93."""
    return embeddings.embedding_groups(read_corpus(spark, data_dir, "embeddings"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's finding counts, `start+length` secret spans and redacted text hash."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text", "source")
    forest = SecretForest.train(generate_training_examples(spark))
    secrets = F.filter("findings", lambda finding: finding.is_secret)
    spans = F.transform(
        secrets, lambda secret: F.concat_ws("+", secret.start, secret.length)
    )
    return redact_secrets(docs, forest, path="source", report="findings").select(
        "doc_id",
        F.size("findings").cast("bigint").alias("n_candidates"),
        F.size(secrets).cast("bigint").alias("n_secrets"),
        F.array_join(spans, " ").alias("secret_spans"),
        F.sha2("text", 256).alias("redacted_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to deduplicated WARC archives, then read back and list their records."""
    archive_dir = new_scratch_path(spark)
    warc.write_archives(
        warc.html_to_captures(read_corpus(spark, data_dir, "pages")), archive_dir
    )
    payload_size = F.length("payload").cast("bigint").alias("payload_bytes")
    records = warc.read_archives(spark, archive_dir)
    headers = materialize(
        records.select("page_id", payload_size, "payload_digest", "record_type")
    )
    return warc.resolve_revisits(headers, "payload_bytes").drop("resolved")


def removed_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word spans and return each document's word counts and kept text digest."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    normalized_text = F.trim(F.regexp_replace("text", r"[\x09-\x0D]\s*| \s+", " "))
    digest = F.sha2(F.coalesce(normalized_text, F.lit("")), 256).alias("kept_sha256")
    return substrings.remove_repeats(docs, report="counts").select(
        "doc_id", "counts.*", digest
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's sequence id and offset after packing into 2,048-token sequences."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    pieces = packing.chunk_documents(
        docs, resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    )
    piece_cols = ["doc_id", "piece", "start", "length"]
    packed = packing.pack_sequences(
        pieces.select(*piece_cols, F.crc32("ids").alias("ids_crc32"))
    )
    return packed.select(*piece_cols, "ids_crc32", "sequence_id", "offset")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, `base_failed` (too short or repetitive) and `kept` flags."""
    flagged = quality.apply_quality_rules(read_corpus(spark, data_dir, "documents"))
    metrics = flagged.select(
        "doc_id", quality.quality_metrics("text").alias("counts"), "rejected_by"
    )
    n_words = F.col("counts.n_words")
    n_repeat_words = F.col("counts.n_repeat_words")
    is_repetitive = 100 * n_repeat_words > quality.MAX_REPEATED_WORDS_PERCENT * n_words
    return metrics.select(
        "doc_id",
        "counts.*",
        ((n_words < quality.MIN_WORDS) | is_repetitive).alias("base_failed"),
        F.col("rejected_by").isNull().alias("kept"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.read(resolve_tokenizer_path(RANKS_FILE, tokenizer_dir))
    docs = read_corpus(spark, data_dir, "documents")
    return docs.select(
        "doc_id", bpe.round_trip("text", vocabulary).alias("trip")
    ).select(
        "doc_id",
        (F.length("trip.ids") / ID_TYPE.itemsize).cast("bigint").alias("n_tokens"),
        F.sha2("trip.ids", 256).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )
