"""Tests for benchmark decontamination, using synthetic benchmark items and contaminated documents."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm.block_max import InvertedIndex
from riskloom.llm.decontamination import (
    find_leaks,
    flag_contaminated,
    split_question_and_answer,
)
from riskloom.llm.queries import decontamination, read_table
from tests.llm.support import (
    collect_column,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support import assert_same_rows, create_df, collect_records

ITEMS_SCHEMA = "item_id bigint, question string, answer string"


@pytest.mark.parametrize("block", [1, 4, 64])
def test_block_max_wand_matches_exhaustive_scoring(block):
    rng = np.random.default_rng(block)
    impacts = rng.random((30, 400)) ** 4 * (rng.random((30, 400)) < rng.random((30, 1)))
    terms, items = np.nonzero(impacts)
    index = InvertedIndex(terms.astype(np.uint64), items, impacts[terms, items], block)
    for threshold in (0.1, 1.0, 2.0, 50.0):
        query = rng.choice(np.unique(terms), 10, replace=False)
        expected = {
            item: score
            for item, score in enumerate(impacts[query].sum(axis=0))
            if score >= threshold
        }
        assert dict(
            index.search(index.terms.find(query.astype(np.uint64))[1], threshold)
        ) == pytest.approx(expected)


def test_flags_edited_and_reformatted_leaks_but_not_clean_texts(spark):
    rng = random.Random(4)
    question = generate_text(rng, 24)
    answer = generate_text(rng, 8)
    essay = generate_text(rng, 600)
    items_df = create_df(
        spark,
        ITEMS_SCHEMA,
        [(1, question, answer), (2, essay, None), (3, "Yes", None), (4, None, None)],
    )
    contaminated = [
        *(
            f"{generate_text(rng, offset)} {question} {answer} {generate_text(rng, 50)}"
            for offset in (0, 50, 120, 30_000)
        ),
        f"“{question.upper().replace(' ', ',\n')}?” — {answer}",
        apply_random_edits(rng, f"{question} {answer}", 2),
        f"{question} {generate_text(rng, 8)}",
        " ".join(
            [generate_text(rng, 60), *essay.split()[300:313], generate_text(rng, 60)]
        ),
    ]
    clean = [
        " ".join(rng.sample(f"{question} {answer}".split(), 32)),
        " ".join([*question.split()[:7], generate_text(rng, 40), answer]),
        f" {generate_text(rng, 300)} ".join(
            " ".join(question.split()[start : start + 6]) for start in range(0, 24, 6)
        ),
        "Yes",
        None,
    ]
    flags_df = flag_contaminated(documents(spark, contaminated + clean), items_df)
    assert collect_column(flags_df, "contaminated") == [True] * len(contaminated) + [
        False
    ] * len(clean)


def test_short_item_requires_nonempty_answer_near_question(spark):
    rows = [
        (1, "Who wrote the novel Moby Dick?", "Herman Melville"),
        (2, "Which is correct?", ""),
    ]
    items_df = create_df(
        spark, ITEMS_SCHEMA, [*rows, (3, "Is Rome or Milan the capital?", "Rome")]
    )
    expected_by_text = {
        "Who wrote the novel Moby Dick? Answer: Herman Melville.": True,
        "Q: Is Rome or Milan the capital? A: It is, of course, Rome.": True,
        "Is Rome or Milan the capital? Ask a friend.": False,
        f"Who wrote the novel Moby Dick? {generate_text(random.Random(1), 30)} Herman Melville": False,
        "Who wrote the novel Moby Dick?": False,
        "Herman Melville": False,
        "He said the total was nine, which is correct as far as I know.": False,
    }
    docs_df = create_df(
        spark, "doc_id int, text string", enumerate(expected_by_text)
    ).coalesce(1)
    assert collect_column(flag_contaminated(docs_df, items_df), "contaminated") == list(
        expected_by_text.values()
    )


def test_scores_match_bm25_and_are_independent_of_sharding(spark):
    items_df = create_df(
        spark,
        ITEMS_SCHEMA,
        [(1, "a b c d", "e f"), (2, "a b c x y", "z w v"), (3, "k l m", "n")],
    )
    docs_df = documents(spark, ["so a b c d e f", "k l m n; a b c x y z w v"])
    leaks = collect_records(find_leaks(docs_df, items_df))
    assert sorted((leak["doc_id"], leak["item_id"]) for leak in leaks) == [
        (0, 1),
        (1, 2),
        (1, 3),
    ]
    [first_leak] = (leak for leak in leaks if leak["doc_id"] == 0)
    assert first_leak["bm25"] == pytest.approx(
        math.log(1 + 1.5 / 2.5) + 3 * math.log(1 + 2.5 / 1.5)
    )
    assert (
        first_leak["question_overlap"],
        first_leak["answer_overlap"],
        first_leak["longest_run"],
    ) == (1, 1, 6)
    assert_same_rows(find_leaks(docs_df, items_df, terms_per_shard=3), leaks)


def trigrams(words):
    return list(zip(words, words[1:], words[2:], strict=False))


def reference_bm25_impacts(items):
    """Return the BM25 impact score of every term in each item, keyed by item id."""
    terms_by_item = {
        item_id: trigrams(f"{question} {answer}".split())
        for item_id, question, answer in items
    }
    doc_freqs = Counter(term for terms in terms_by_item.values() for term in set(terms))
    idf = {
        term: math.log1p((len(items) - doc_freq + 0.5) / (doc_freq + 0.5))
        for term, doc_freq in doc_freqs.items()
    }
    avg_length = sum(map(len, terms_by_item.values())) / len(items)
    return {
        item_id: {
            term: idf[term] * tf * 2.2 / (tf + 0.3 + 0.9 * len(terms) / avg_length)
            for term, tf in Counter(terms).items()
        }
        for item_id, terms in terms_by_item.items()
    }


def score_confirmed_leaks(text, question, answer, impacts):
    """Yield the BM25 score of each passage that meets the item's retrieval threshold and is confirmed as a leak."""
    doc_terms = trigrams(text.split())
    item_terms = trigrams(f"{question} {answer}".split())
    question_length = len(question.split())
    threshold = 0.4 * min(1, 11 / len(item_terms)) * sum(impacts.values())
    for start in range(0, len(doc_terms), 64):
        score = sum(
            impacts.get(term, 0) for term in set(doc_terms[start : start + 128])
        )
        context_terms = set(
            doc_terms[max(start - len(item_terms), 0) : start + 128 + len(item_terms)]
        )
        term_mask = "".join(
            "x" if term in context_terms else " " for term in item_terms
        )
        word_mask = [
            "x" in term_mask[max(index - 2, 0) : index + 1]
            for index in range(len(item_terms) + 2)
        ]
        leaked_counts = [
            sum(part)
            for part in (word_mask[:question_length], word_mask[question_length:])
            if sum(part) / len(part) >= 0.7
        ]
        if score >= threshold and (
            len(leaked_counts) == 2
            or max(leaked_counts, default=0) >= 10
            or "x" * 11 in term_mask
        ):
            yield score


@pytest.mark.parametrize("terms_per_shard", [10**6, 200])
def test_find_leaks_matches_brute_force_in_single_scan(spark, terms_per_shard):
    rng = random.Random(8)
    items = [
        (
            item_id,
            generate_text(rng, rng.randint(5, 30)),
            generate_text(rng, rng.randint(3, 9)),
        )
        for item_id in range(25)
    ]
    quotes = (
        apply_random_edits(rng, " ".join(rng.choice(items)[1:]), rng.randrange(8))
        for _ in range(80)
    )
    texts = [
        f"{generate_text(rng, rng.randrange(200))} {quote} {generate_text(rng, rng.randrange(99))}"
        for quote in quotes
    ] + [""]
    impacts = reference_bm25_impacts(items)
    expected = {
        (doc_id, item_id): max(scores)
        for doc_id, text in enumerate(texts)
        for item_id, question, answer in items
        if (
            scores := list(
                score_confirmed_leaks(text, question, answer, impacts[item_id])
            )
        )
    }
    rows_scanned = spark.sparkContext.accumulator(0)
    docs_df = documents(spark, texts).withColumn(
        "text", F.udf(lambda text: rows_scanned.add(1) or text)("text")
    )
    leaks = find_leaks(
        docs_df, create_df(spark, ITEMS_SCHEMA, items), terms_per_shard=terms_per_shard
    ).collect()
    assert {(leak.doc_id, leak.item_id): leak.bm25 for leak in leaks} == pytest.approx(
        expected
    )
    assert 20 < len(expected) < 75 and rows_scanned.value == len(texts)


def test_splits_item_at_last_question_mark_or_two_thirds(spark):
    items_df = create_df(
        spark,
        "item_id bigint, text string",
        [(1, "Who? Why not? Because."), (2, "a b\nc"), (3, None)],
    )
    expected = [(1, "Who? Why not?", "Because."), (2, "a b", "c"), (3, "", "")]
    assert sorted(split_question_and_answer(items_df).collect()) == expected


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    items = [row.text for row in read_table(spark, sample_dir, "benchmark").collect()]
    texts = collect_column(read_table(spark, sample_dir, "documents"), "text")
    expected = [any(item in text for item in items) for text in texts]
    assert collect_column(
        decontamination(spark, sample_dir), "contaminated"
    ) == expected and any(expected)
