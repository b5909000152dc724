from __future__ import annotations

import hashlib

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from sessionmill.llm.corpus import SCHEMAS
from sessionmill.llm.queries import TOKENIZER_FILE
from sessionmill.llm.tokens import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)


def make_corpus_df(spark, rows):
    full_rows = [
        (doc_id, text, None, None, text and len(text) or None) for doc_id, text in rows
    ]
    return with_conflicting_columns(table(spark, full_rows, SCHEMAS["documents"]))


def test_pipeline_applies_every_stage(spark, tmp_path):
    # The secret is a fake token generated for this test.
    fake_secret = hashlib.sha1(b"made up").hexdigest()
    shared_text = generate_text(0, 60)
    long_text = generate_text(1, 5000)
    texts = {
        1: long_text,
        2: long_text + " and a little more",
        3: "too short",
        4: f"{generate_text(2, 60)}\n{shared_text}",
        5: f"{shared_text} {generate_text(3, 60)}",
        6: f'{generate_text(4, 60)} token = "{fake_secret}"',
        7: f" {generate_text(5, 30)}\n\n{generate_text(6, 30)} ",
        8: None,
    }
    make_corpus_df(spark, [*texts.items(), (7, texts[7])]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    tokens_by_doc: dict[int, list[int]] = {}
    for row in sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()):
        tokens_by_doc.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.ids, "<u4").tolist()
        )
    decode = Tokenizer.from_file(str(resolve_tokenizer_path(TOKENIZER_FILE))).decode
    assert {
        doc_id: decode(tokens[:-1]) for doc_id, tokens in tokens_by_doc.items()
    } == {
        1: long_text,
        4: generate_text(2, 60),
        5: generate_text(3, 60),
        6: texts[6].replace(fake_secret, "[REDACTED]"),
        7: texts[7],
    }


def test_each_stage_handles_edge_case_rows_in_isolation(spark):
    duplicate_row = (None, generate_text(1, 60))
    docs = make_corpus_df(
        spark, [*enumerate(EDGE_CASE_TEXTS), duplicate_row, duplicate_row]
    )
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    row_counts = {}
    for name, stage in cleaning_stages:
        result = stage(spark, docs, "")
        rows = check_and_drop_conflicting_columns(result)
        assert result.dtypes == docs.dtypes
        assert all(len(text or "") == (n_chars or 0) for _, text, _, _, n_chars in rows)
        row_counts[name] = len(rows)
    assert row_counts == {
        "quality_rules": 2,
        "simhash_near_dedup": 7,
        "substring_dedup": 10,
        "secret_scans": 10,
    }
    assert packing_stage(spark, docs, "").count() == 10


def test_empty_corpus_returns_empty_output(spark, tmp_path):
    make_corpus_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
