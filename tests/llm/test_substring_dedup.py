import random

import pytest

from riskloom.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import collect_column, documents, generate_text
from tests.support import get_final_plan, new_session_with_conf


def brute_force_dedup(texts, window):
    seen, deduplicated = set(), []
    for text in texts:
        words = text.split()
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        duplicate_indices = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        deduplicated.append(
            " ".join(word for i, word in enumerate(words) if i not in duplicate_indices)
        )
        seen.update(ngrams)
    return deduplicated


@pytest.mark.parametrize(
    ("window", "max_group"), [(2, 10**6), (13, 10**6), (14, 25), (14, 1)]
)
def test_matches_brute_force_on_two_word_vocabulary(spark, window, max_group):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(120))) for _ in range(150)]
    deduplicated_df = remove_repeated_passages(
        documents(spark, texts), window, max_group
    )
    assert collect_column(deduplicated_df, "kept_text") == brute_force_dedup(
        texts, window
    )


@pytest.mark.parametrize("max_group", [1, 10**6])
def test_matches_brute_force_on_periodic_texts(spark, max_group):
    rng = random.Random(17)
    session = new_session_with_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    texts = [
        f"{generate_text(rng, 9)} {rng.choice(['a ', 'a b ', 'a a b c d ']) * rng.randrange(150)}"
        for _ in range(24)
    ]
    deduplicated_df = remove_repeated_passages(
        documents(session, texts), max_group=max_group
    )
    assert collect_column(deduplicated_df, "kept_text") == brute_force_dedup(texts, 50)


def test_frequent_passage_is_kept_only_in_first_document(spark):
    rng = random.Random(3)
    passage = generate_text(rng, 70)
    texts = [
        f"{generate_text(rng, 20)} {passage * (i % 3 == 1)} {generate_text(rng, 20)}"
        for i in range(1800)
    ]
    assert collect_column(
        remove_repeated_passages(documents(spark, texts)), "kept_text"
    ) == brute_force_dedup(texts, 50)


def test_repeats_are_maximal_spans_with_original_byte_offsets(spark):
    texts = [
        "ça va très bien merci",
        "très bien merci et vous",
        "Oui,  ça va\ntrès bien merci et vous ? ça va très",
    ]
    repeats = collect_column(
        remove_repeated_passages(documents(spark, texts), window=3), "repeats"
    )[2]
    assert [(span.word_start, span.word_end) for span in repeats] == [(1, 8), (9, 12)]
    passages = [
        texts[2].encode()[span.byte_start : span.byte_end].decode() for span in repeats
    ]
    assert passages == ["ça va\ntrès bien merci et vous", "ça va très"]


def test_texts_are_shuffled_once(spark, smallest_dir):
    session = new_session_with_conf(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    docs = session.read.parquet(f"{smallest_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    assert "ReusedExchange [doc_id" in get_final_plan(remove_repeated_passages(docs))
