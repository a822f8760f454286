"""Contract tests for how every operator handles null IDs, duplicate rows, invalid UTF-8 and extra columns."""

import random
from functools import partial

import pytest
from pyspark.sql import functions as F

from riskloom.llm.decision_list import DecisionList
from riskloom.llm.decontamination import drop_contaminated
from riskloom.llm.html_extraction import extract_main_text, train_extractor
from riskloom.llm.licenses import scan_licenses, train_license_classifier
from riskloom.llm.line_dedup import dedup_lines
from riskloom.llm.near_dedup import drop_near_duplicates
from riskloom.llm.piece_encoding import encode_pieces
from riskloom.llm.piece_model import PieceModel
from riskloom.llm.quality_classifier import SubwordModel, TrainingConfig, score_quality
from riskloom.llm.quality_rules import apply_quality_rules
from riskloom.llm.substring_dedup import remove_repeated_passages
from riskloom.llm.token_counts import count_tokens
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    collect_column,
    generate_text,
    write_corpus,
)
from tests.support import create_df

TEXT = generate_text(random.Random(1), 60)
LEAK = generate_text(random.Random(2), 30)
ROWS = [
    (1, TEXT),
    (1, TEXT),
    (2, TEXT),
    (2, TEXT),
    (3, None),
    (4, LEAK),
    (None, TEXT),
    (None, None),
]
CONFLICTING_COLUMNS = [
    "n_words",
    "N_LINES",
    "score",
    "kept",
    "n_tokens",
    "ids",
    "license",
    "notices",
    "n_blocks",
    "repeats",
]
EXTRA_COLUMNS = [
    "findings",
    "a.b `c`",
    "column_0",
    "shard",
    "pivot",
    "item_id",
    "spans",
]


def without_leaks(docs):
    benchmark_df = create_df(
        docs.sparkSession,
        "item_id bigint, question string, answer string",
        [(None, LEAK, None)] * 2,
    )
    return drop_contaminated(docs, benchmark_df)


def main_text(docs):
    untrained_model = train_extractor(
        create_df(docs.sparkSession, "html string, main_text string", [])
    )
    return extract_main_text(docs, untrained_model, "text")


def token_counts(docs):
    counts_df = count_tokens(docs, PieceModel.load().as_unigram())
    return counts_df.withColumn("n_tokens", F.sign("n_tokens"))


def piece_ids(docs):
    return encode_pieces(docs, PieceModel.load()).withColumn("ids", F.size("ids") > 2)


# Each case is (operator, output column, expected values for IDs 1 to 5 and for the text with a null ID).
CASES = {
    "lines": (dedup_lines, "n_dropped", [0, 1, 0, 0, 0, 0]),
    "uncached lines": (
        partial(dedup_lines, cache_bytes=0),
        "n_dropped",
        [0, 1, 0, 0, 0, 0],
    ),
    "passages": (remove_repeated_passages, "n_removed", [0, 60, 0, 0, 0, 0]),
    "near copies": (
        drop_near_duplicates,
        "shard",
        ["mine", None, "mine", "mine", "mine", "mine"],
    ),
    "leaks": (without_leaks, "shard", ["mine", "mine", "mine", None, "mine", "mine"]),
    "rules": (
        partial(apply_quality_rules, rules=DecisionList()),
        "kept",
        [True, True, False, True, False, True],
    ),
    "scores": (
        partial(score_quality, model=SubwordModel.untrained(TrainingConfig())),
        "score",
        [0.5] * 6,
    ),
    "licences": (
        lambda docs: scan_licenses(docs, train_license_classifier(docs)),
        "license",
        ["unknown"] * 6,
    ),
    "pages": (main_text, "n_blocks", [1, 1, 0, 1, 1, 1]),
    "counts": (token_counts, "n_tokens", [1, 1, 0, 1, 1, 1]),
    "pieces": (piece_ids, "ids", [True, True, False, True, True, True]),
}


@pytest.mark.parametrize("case", CASES)
def test_handles_edge_case_rows_and_conflicting_columns(spark, case):
    operator, output_column, expected = CASES[case]
    # The text for ID 5 is a synthetic byte sequence that is not valid UTF-8.
    docs = create_df(spark, DOCUMENTS_SCHEMA, ROWS).union(
        spark.sql("SELECT 5L, string(x'61ff20e296')")
    )
    docs = docs.selectExpr("*", "coalesce(doc_id, if(text IS NULL, 7, 6)) AS place")
    result_df = operator(
        docs.withColumns(
            dict.fromkeys([*CONFLICTING_COLUMNS, *EXTRA_COLUMNS], F.lit("mine"))
        )
    )

    rows = result_df.collect()
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    assert {row[name] for row in rows for name in EXTRA_COLUMNS} == {"mine"}
    for position, value in enumerate(expected, start=1):
        expected_count = 0 if value is None else 2 if position <= 2 else 1
        assert [row[output_column] for row in rows if row.place == position] == [
            value
        ] * expected_count


LONG_DOC_WORD_COUNT = 500_000

# Each case is (operator, SQL expression on its output, expected values for two copies of a long document).
LONG_DOC_CASES = {
    "passages": (
        remove_repeated_passages,
        f"n_removed > {LONG_DOC_WORD_COUNT}",
        [False, True],
    ),
    "near copies": (drop_near_duplicates, "doc_id", [0]),
    "leaks": (without_leaks, "doc_id", []),
    "rules": (CASES["rules"][0], "n_words", [LONG_DOC_WORD_COUNT + 30] * 2),
    "scores": (CASES["scores"][0], "score", [0.5] * 2),
    "licences": (CASES["licences"][0], "license", ["unknown"] * 2),
    "pages": (main_text, "n_blocks", [1] * 2),
    "counts": (
        lambda docs: count_tokens(docs, PieceModel.load().as_unigram()),
        f"n_tokens BETWEEN {LONG_DOC_WORD_COUNT} AND octet_length(text)",
        [True] * 2,
    ),
    "pieces": (
        lambda docs: encode_pieces(docs, PieceModel.load()),
        "array_max(ends) = octet_length(text)",
        [True] * 2,
    ),
}


@pytest.fixture(scope="module")
def long_dir(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("long"),
        [f"{generate_text(random.Random(3), LONG_DOC_WORD_COUNT)} {LEAK}"] * 2,
    )


@pytest.mark.parametrize("case", LONG_DOC_CASES)
def test_handles_multi_megabyte_documents(spark, long_dir, case):
    operator, result_expr, expected = LONG_DOC_CASES[case]
    result_df = operator(spark.read.parquet(f"{long_dir}/documents.parquet"))
    assert (
        collect_column(result_df.withColumn("result", F.expr(result_expr)), "result")
        == expected
    )
