"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. The first four preserve the document
schema and only modify `text` and its length, `n_chars`. Stage one filters out null, empty and very
short texts, and stage two removes duplicate rows. Each stage also handles these inputs, and an
empty DataFrame, when run standalone; see its operator's module for the exact behaviour.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionmill.llm.corpus import read_corpus
from sessionmill.llm.packing import chunk_documents, pack_sequences
from sessionmill.llm.quality import drop_low_quality
from sessionmill.llm.queries import TOKENIZER_FILE
from sessionmill.llm.secret_examples import generate_training_examples
from sessionmill.llm.secret_scan import SecretForest, redact_secrets
from sessionmill.llm.simhash import drop_near_duplicates
from sessionmill.llm.substrings import remove_repeats
from sessionmill.llm.tokens import resolve_tokenizer_path
from sessionmill.session import build_session, configure
from sessionmill.sources.scratch import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    configure(spark)
    return drop_low_quality(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each cluster."""
    configure(spark)
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every duplicated 35-word span. This may leave a document empty."""
    configure(spark)
    return _update_char_counts(remove_repeats(docs, min_words=35))


def secret_scans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, using the `source` column as each document's path."""
    forest = SecretForest.train(generate_training_examples(configure(spark)))
    return _update_char_counts(redact_secrets(docs, forest, path="source"))


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and offset in a 2,048-token sequence."""
    configure(spark)
    packed_df = pack_sequences(
        chunk_documents(
            docs.select("doc_id", "text"), resolve_tokenizer_path(TOKENIZER_FILE)
        )
    )
    chunk_cols = [
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
    ]
    return packed_df.select(*chunk_cols, "sequence_id", "offset", "ids")


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_near_dedup", simhash_near_dedup),
    ("substring_dedup", substring_dedup),
    ("secret_scans", secret_scans),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _update_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


if __name__ == "__main__":
    data_dir, output_dir = sys.argv[1:]
    run(build_session("corpus_pipeline"), data_dir).write.parquet(output_dir)
