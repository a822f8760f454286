"""Tests for the array helpers, checked against pure-Python results."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.batches import (
    ARROW_BATCH_BYTES,
    ARROW_BATCH_BYTES_CONF,
    sample_by_hash,
    flat_map_batches,
    map_groups,
)
from riskloom.llm.perfect_hash import PerfectHash
from riskloom.llm.words import Words
from tests.support import new_session_with_conf


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("aaaaaaaaé😀\x00  \n\t", max_size=40), min_size=1),
    st.integers(1, 5),
)
def test_ngram_hashes_match_iff_words_match(texts, n):
    words = Words.split(pa.array(["skipped", *texts])[1:])
    expected = [re.findall(r"[^ \t-\r]+", text) for text in texts]
    assert words.joined(np.arange(len(words))).to_pylist() == [
        " ".join(tokens) for tokens in expected
    ]
    ngrams = [
        tuple(tokens[start : start + n])
        for tokens in expected
        for start in range(len(tokens) - n + 1)
    ]
    hashes = words.ngrams(n)[words.ngram_starts(n)].tolist()
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


@pytest.mark.parametrize("size", [1, 2, 63, 50_000])
def test_perfect_hash_is_minimal_and_compact(size):
    high, low = np.random.default_rng(size).integers(
        0, 2**64, (2, size), dtype=np.uint64
    )
    high[: size // 2] = 7
    perfect_hash = PerfectHash.build(high, low)
    assert sorted(perfect_hash.slots(high, low)) == list(range(size))
    assert perfect_hash.slots(low, high).max() < size
    assert 64 * len(perfect_hash.bits) < 3.5 * size + 500


def test_map_groups_reassembles_groups_split_across_batches(spark):
    session = new_session_with_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    )
    df = session.range(100).selectExpr("floor(sqrt(id)) AS key")

    def count_by_key(batch):
        return dict(
            zip(
                ("key", "size"),
                np.unique(batch["key"], return_counts=True),
                strict=True,
            )
        )

    actual = map_groups(df, "key", [], count_by_key, "key long, size long").collect()
    assert sorted(actual) == [(key, 2 * key + 1) for key in range(10)]


@pytest.mark.parametrize(
    ("conf", "limit"),
    [({}, ARROW_BATCH_BYTES), ({ARROW_BATCH_BYTES_CONF: "500000"}, 500_000)],
)
def test_arrow_batches_respect_byte_limit_for_long_texts(spark, conf, limit):
    texts_df = (
        new_session_with_conf(spark, conf)
        .range(120, numPartitions=1)
        .selectExpr("rpad(string(id), 100000, 'x') AS text")
    )
    sizes_df = flat_map_batches(
        texts_df,
        lambda batch: {"size": [batch.num_rows]},
        "size long",
        slice_bytes=1 << 30,
    )
    sizes = [row["size"] for row in sizes_df.collect()]
    assert sum(sizes) == 120 and max(sizes) <= limit // 100_000 + 1


def test_sample_by_hash_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        sample_by_hash(
            spark.range(5000, numPartitions=num_partitions), 40, "id"
        ).collect()
        for num_partitions in (1, 5)
    ]
    assert len(samples[0]) == 40 and samples[0] == samples[1]
