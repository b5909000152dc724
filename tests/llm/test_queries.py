from __future__ import annotations

import duckdb
import pytest

from sessionmill import plain_sql
from sessionmill.llm import queries
from sessionmill.llm.corpus import SCHEMAS
from tests.llm.support import table
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, schema in SCHEMAS.items():
        table(spark, [], schema).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("query", [queries.archived_pages, queries.removed_substrings])
def test_query_matches_reference_sql(spark, sample_dir, query):
    result_df = query(spark, sample_dir)
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(plain_sql.build_statement(query.__name__))
        assert result_df.columns == expected.columns
        assert_same_rows(collect_rows(result_df), expected.fetchall())


@pytest.mark.parametrize(
    "query",
    [
        queries.simhash_components,
        queries.embedding_components,
        queries.secret_findings,
        queries.archived_pages,
        queries.removed_substrings,
        queries.packed_pieces,
        queries.quality_verdicts,
        queries.bpe_round_trip,
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
