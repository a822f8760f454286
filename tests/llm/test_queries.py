"""Tests for the built-in queries against reference SQL, where available, and on edge-case and empty corpora."""

from functools import partial

import pytest

from riskloom.llm import queries, queries_sql
from riskloom.session import run_concurrently
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_sql,
    generate_overlapping_texts,
    write_corpus,
)
from tests.support import assert_same_rows, collect_records

REFERENCE_SQL_BY_QUERY = {
    queries.line_dedup: queries_sql.LINE_DEDUP,
    queries.quality_rules: queries_sql.TEXT_STATISTICS,
    queries.substring_dedup: queries_sql.SUBSTRING_DEDUP,
    queries.near_dedup: queries_sql.NEAR_DUPLICATE_GROUPS,
}
QUERIES_WITHOUT_SQL = [
    queries.license_scan,
    queries.quality_classifier,
    queries.token_counts,
    queries.html_extraction,
    queries.decontamination,
    queries.piece_encoding,
]


@pytest.fixture(scope="module")
def tangled_dir(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("tangled"), generate_overlapping_texts()
    )


def run_all(spark, corpus_dir, query_fns):
    return run_concurrently(
        spark,
        *(
            partial(lambda query: collect_records(query(spark, corpus_dir)), query)
            for query in query_fns
        )
    )


@pytest.mark.parametrize("corpus", ["smallest_dir", "tangled_dir"])
def test_queries_match_reference_sql(spark, request, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    for rows, sql in zip(
        run_all(spark, corpus_dir, REFERENCE_SQL_BY_QUERY),
        REFERENCE_SQL_BY_QUERY.values(),
        strict=True,
    ):
        expected = run_sql(sql, corpus_dir)
        assert_same_rows(
            [dict(list(row.items())[: len(expected[0])]) for row in rows], expected
        )


def test_queries_preserve_row_count_with_edge_case_texts_and_labels(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path,
        EDGE_CASE_TEXTS,
        labels=[
            {"doc_id": 0, "quality": 1},
            {"doc_id": 9, "quality": 0},
            {"doc_id": 1},
            {"quality": 0},
        ]
        * 2,
        benchmark=[{"text": text} for text in EDGE_CASE_TEXTS],
        pages=[
            {"page_id": page_id, "html": text}
            for page_id, text in enumerate(EDGE_CASE_TEXTS)
        ],
    )
    assert [len(rows) for rows in run_all(spark, corpus_dir, QUERIES_WITHOUT_SQL)] == [
        len(EDGE_CASE_TEXTS)
    ] * len(QUERIES_WITHOUT_SQL)


def test_queries_return_no_rows_for_empty_corpus(spark, tmp_path):
    assert not any(
        run_all(
            spark,
            write_corpus(tmp_path),
            [*REFERENCE_SQL_BY_QUERY, *QUERIES_WITHOUT_SQL],
        )
    )
