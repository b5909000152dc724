"""All credentials in these tests are fake and grant no access."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from sessionmill.llm import queries
from sessionmill.llm.secret_examples import generate_training_examples
from sessionmill.llm.secret_scan import SecretForest, redact_secrets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_executed_plan,
    generate_text,
    read_rows,
    table,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from tests.support import assert_same_rows, collect_column

HEX_TOKEN = hashlib.sha1(b"made up").hexdigest()
ALPHANUMERIC_TOKEN = "q7ZpL2xV9mKd4TnB8wRc1YhF6sJg3UaE5oNi"
PRIVATE_KEY_BLOCK = f"-----BEGIN RSA PRIVATE KEY-----\n{ALPHANUMERIC_TOKEN}\n{ALPHANUMERIC_TOKEN}==\n-----END RSA PRIVATE KEY-----"


@pytest.fixture(scope="module")
def forest(spark):
    return SecretForest.train(generate_training_examples(spark))


def test_redacts_secrets_without_false_positives(spark, forest):
    secrets = [
        ('prose token = "{}" prose', HEX_TOKEN),
        ('LOUD!! TOKEN = "{}"!! PROSE', HEX_TOKEN.upper()),
        ("🙂 export STRIPE_KEY={}\nnext line", ALPHANUMERIC_TOKEN),
        ("I pasted {} by mistake", f"ghp_{ALPHANUMERIC_TOKEN}"),
        ("id {}.", "AKIA" + ALPHANUMERIC_TOKEN[:16].upper()),
        (
            "curl -H 'Authorization: Bearer {}'",
            f"eyJ{ALPHANUMERIC_TOKEN}.eyJ{ALPHANUMERIC_TOKEN}.{ALPHANUMERIC_TOKEN}",
        ),
        ("password: {}\n", "x7$Kq!9zR2#m"),
        ('password = "{}"', f"{ALPHANUMERIC_TOKEN}!{ALPHANUMERIC_TOKEN[:9]}"),
        ("mysql://root:{}@localhost/db", "r4Xv9Qm2Lp"),
        ("before\n{}\nafter", PRIVATE_KEY_BLOCK),
    ]
    non_secrets = [
        f"fixed in commit {HEX_TOKEN} last week",
        f'sha256 = "{HEX_TOKEN}{HEX_TOKEN[:24]}"',
        'api_key = "your_api_key_here"',
        "token = request.headers.get_access_token",
        "password: xxxxxxxxxxxxxxxxxxxx",
        "new AbstractConnectionFactoryProvider()",
        "Donaudampfschifffahrtsgesellschaft and order 4845168114407329",
        "see src/main/resources/application-config for the key",
    ]
    texts = [template.format(value) for template, value in secrets] + non_secrets
    expected = [template.format("[REDACTED]") for template, _ in secrets] + non_secrets
    assert (
        collect_column(
            redact_secrets(make_documents_df(spark, texts), forest), "text", "doc_id"
        )
        == expected
    )


def test_file_path_affects_classification(spark, forest):
    paths = ["prod/.env", "web/package-lock.json", None]
    files_df = table(
        spark,
        [(path, f"value: {ALPHANUMERIC_TOKEN}") for path in paths],
        "file string, text string",
    )
    rows = redact_secrets(files_df, forest, path="file").collect()
    assert [row.file for row in rows if ALPHANUMERIC_TOKEN not in row.text] == [
        "prod/.env"
    ]


def test_precision_and_recall_on_held_out_examples_in_prose(spark, forest):
    text_col = F.concat(
        F.lit("Some words. "), "before", "candidate", "after", F.lit(" More words.")
    )
    docs_df = generate_training_examples(spark, 1500, seed=1).withColumn(
        "text", text_col
    )
    rows = redact_secrets(
        spark.createDataFrame(docs_df.toArrow()), forest, path="path"
    ).collect()
    redacted_labels = [row.is_secret for row in rows if row.candidate not in row.text]
    assert sum(redacted_labels) >= 0.97 * len(redacted_labels)
    assert sum(redacted_labels) >= 0.95 * sum(row.is_secret for row in rows)


def test_forest_learns_from_labels_and_requires_both_classes(spark):
    examples_df = generate_training_examples(spark, 600)
    inverted_forest = SecretForest.train(
        examples_df.withColumn("is_secret", ~F.col("is_secret")), n_trees=5
    )
    docs_df = make_documents_df(
        spark, [f'token = "{HEX_TOKEN}"', f"commit {HEX_TOKEN}"]
    )
    assert collect_column(
        redact_secrets(docs_df, inverted_forest), "text", "doc_id"
    ) == [
        f'token = "{HEX_TOKEN}"',
        "commit [REDACTED]",
    ]
    with pytest.raises(ValueError, match="both true and false"):
        SecretForest.train(examples_df.where("is_secret"))


def test_redaction_preserves_edge_case_rows_and_other_columns(spark, forest):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", "a" * 300_000]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts, [None] * len(texts))
    )
    result_df = redact_secrets(docs_df, forest)
    assert result_df.columns == docs_df.columns
    assert_same_rows(
        check_and_drop_conflicting_columns(result_df), [(None, text) for text in texts]
    )


def test_locates_and_redacts_every_secret_in_long_text(spark, forest):
    lines = [
        f'é🙂 {generate_text(seed, 30)} token = "{HEX_TOKEN}"' for seed in range(3000)
    ]
    text = "\n".join(lines)
    null_text_row, row = sorted(
        redact_secrets(
            make_documents_df(spark, [None, text]), forest, report="found"
        ).collect()
    )
    assert [
        text[finding.start : finding.start + finding.length]
        for finding in row.found
        if finding.is_secret
    ] == [HEX_TOKEN] * 3000
    assert (
        row.text == text.replace(HEX_TOKEN, "[REDACTED]") and null_text_row.found == []
    )


def test_redacts_only_secret_tokens_in_sample_corpus(spark, sample_dir):
    result_df = queries.secret_findings(spark, sample_dir)
    expected = []
    for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text"):
        redacted, count = re.subn(r'(?i)(?<=token = ")[0-9a-f]{40}', "[REDACTED]", text)
        expected.append((doc_id, count, hashlib.sha256(redacted.encode()).hexdigest()))
    actual = [
        (row.doc_id, row.n_secrets, row.redacted_sha256) for row in result_df.collect()
    ]
    assert_same_rows(actual, expected)
    assert not re.search("Python|Pandas|Arrow|UDF", get_executed_plan(result_df))
