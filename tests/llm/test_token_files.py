"""Test patched blocks and token files with exact round trips and against the tokenizers library."""

import json
import random
import re
import struct
import zlib
from itertools import accumulate, pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskloom.llm import patched_blocks, queries, text_encoder
from riskloom.llm.patched_blocks import BLOCK_SIZE
from riskloom.llm.text_encoder import TextEncoder, read_tokenizer
from riskloom.llm.token_files import TokenFiles, write_ids, write_texts
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import get_final_plan, create_df, new_session_with_conf

MAX_UINT32 = 2**32 - 1
FRAGMENTS = [*" \n\t\v\x1c\x85\xa0\u1680\u2003\u2028\u3000aésqzxßЖªー語×\u03017'!."]
FRAGMENTS += ["  ", "'ll", "'re", "<|endoftext|>"]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(read_tokenizer())


@pytest.fixture(scope="module")
def unmerged(spark):
    return new_session_with_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 40) | st.integers(0, MAX_UINT32), max_size=400),
    st.sampled_from([0.1, 50, 90, 100]),
)
def test_blocks_round_trip_arbitrary_values(values, percentile):
    data, offsets = patched_blocks.encode(np.array(values * 3, np.uint32), percentile)
    assert (
        patched_blocks.decode(data, offsets)[: 3 * len(values)].tolist() == values * 3
    )


def test_block_uses_percentile_bit_width_and_patches_exceptions():
    values = np.array([1000 + i % 8 for i in range(BLOCK_SIZE)], np.uint32)
    values[[5, 77]] = 1000 + (3 << 3) + 1, 1000 + (1000 << 3) + 6
    data, _ = patched_blocks.encode(values)
    assert struct.unpack("<IBBB", data[:7]) == (1000, 3, 2, 10)
    low_bits = int.from_bytes(data[7:55], "little")
    exception_indices = data[55:57]
    high_bits = int.from_bytes(data[57:], "little")
    assert [low_bits >> 3 * i & 7 for i in range(BLOCK_SIZE)] == (
        (values - 1000) % 8
    ).tolist()
    assert (list(exception_indices), high_bits, len(data)) == (
        [5, 77],
        3 | 1000 << 10,
        60,
    )


def test_blocks_decode_independently_and_constant_block_is_header_only():
    values = np.concatenate(
        [
            np.random.default_rng(0).integers(0, MAX_UINT32, 3 * BLOCK_SIZE),
            np.full(BLOCK_SIZE, MAX_UINT32),
        ]
    )
    data, offsets = patched_blocks.encode(values)
    assert len(data) - offsets[3] == 7
    assert (
        patched_blocks.decode(data, offsets[[3, 1]])
        == values.reshape(4, BLOCK_SIZE)[[3, 1]].ravel()
    ).all()


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_segmented_encoding_matches_reference_tokenizer(encoder, library, texts):
    assert encode_texts(encoder, texts) == list(map(library, texts))


def test_all_fragment_triples_match_reference_tokenizer(encoder, library):
    texts = [
        prefix + "".join(triple)
        for prefix in ("", "\n")
        for triple in product(FRAGMENTS[:-1], repeat=3)
    ]
    assert encode_texts(encoder, texts) == list(map(library, texts))


def test_full_cache_does_not_change_token_ids(library, monkeypatch):
    monkeypatch.setattr(text_encoder, "CACHE_BYTES", 2000)
    small_cache_encoder = TextEncoder(read_tokenizer())
    texts = [generate_text(random.Random(seed), 200) for seed in range(3)]
    assert (
        encode_texts(small_cache_encoder, texts)
        == encode_texts(small_cache_encoder, texts)
        == list(map(library, texts))
    )


@pytest.mark.parametrize("prefix_space", [False, True])
def test_encoding_respects_added_tokens_and_prefix_space(prefix_space):
    tokenizer_config = json.loads(read_tokenizer())
    texts = ["", "new york", "in new york.", "one,two\nthree"]
    tokenizer_config["added_tokens"].append(
        tokenizer_config["added_tokens"][0] | {"id": 50257, "content": "new york"}
    )
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = prefix_space
    expected = [
        Tokenizer.from_str(json.dumps(tokenizer_config)).encode(text).ids
        for text in texts
    ]
    assert encode_texts(TextEncoder(json.dumps(tokenizer_config)), texts) == expected


def test_documents_round_trip_in_order_with_offsets(unmerged, library, tmp_path):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randrange(300)) for _ in range(80)),
        generate_text(rng, 2000) * 200,
        "last",
    ]
    files = write_texts(documents(unmerged, texts), str(tmp_path))
    expected_ids = [[*library(text), 0] for text in texts]
    offsets = accumulate(map(len, expected_ids), initial=0)
    expected_rows = [
        (doc_id, start, len(ids), ids)
        for doc_id, (ids, start) in enumerate(zip(expected_ids, offsets))
    ]
    assert (
        sorted(map(tuple, TokenFiles(unmerged, str(tmp_path)).documents().collect()))
        == expected_rows
    )
    frames = pq.read_table(tmp_path / "frames")
    assert frames.num_rows > len(set(frames["part"].to_pylist())) > 1

    sequence = [token for ids in expected_ids for token in ids]
    for start, stop in [
        (0, 1),
        (127, 129),
        (300, 40_000),
        (len(sequence) - 5, len(sequence) + 9),
        (7, 7),
    ]:
        chunks = sorted(files.between(start, stop).collect())
        assert [token for chunk in chunks for token in chunk.ids] == sequence[
            start:stop
        ]
        assert all(chunk.ids[0] == sequence[chunk.start] for chunk in chunks)


def test_keeps_null_and_duplicate_doc_ids_and_spreads_duplicates_across_partitions(
    unmerged, library, tmp_path
):
    rows = [(5, "copy", 0, 0)] * 400 + [
        (None, "nameless", 0, 0),
        (9, "one", 0, 0),
        (9, "another", 0, 0),
    ]
    docs = create_df(
        unmerged, "doc_id int, text string, content int, origin int", rows
    ).repartition(8)
    actual = sorted(
        write_texts(docs, str(tmp_path), end_id=50256).documents().collect(),
        key=lambda row: row.start,
    )
    assert [row.doc_id for row in actual] == [None, *[5] * 400, 9, 9]
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )
    assert sorted(row.ids for row in actual) == sorted(
        [*library(row[1]), 50256] for row in rows
    )
    assert pq.read_table(tmp_path / "parts").num_rows > 2


def test_write_ids_preserves_valid_ids_and_rejects_out_of_range(spark, tmp_path):
    schema = "doc_id bigint, ids array<bigint>"
    rows = [(1, None), (2, [MAX_UINT32, 0, 7]), (3, [])]
    actual = sorted(
        write_ids(create_df(spark, schema, rows), str(tmp_path / "good"))
        .documents(packed=True)
        .collect()
    )
    assert list(map(tuple, actual)) == [
        (1, 0, 0, b""),
        (2, 0, 3, struct.pack("<3I", MAX_UINT32, 0, 7)),
        (3, 3, 0, b""),
    ]
    with pytest.raises(Exception, match="not in range"):
        write_ids(create_df(spark, schema, [(1, [-1])]), str(tmp_path / "bad"))
    with pytest.raises(FileNotFoundError):
        TokenFiles(spark, str(tmp_path / "bad")).documents()


def test_empty_input_produces_empty_sequence(spark, tmp_path):
    files = write_texts(documents(spark, []), str(tmp_path))
    assert files.documents().collect() == files.between(0, 10).collect() == []


def test_token_export_matches_reference_tokenizer_on_sample_data(
    spark, library, smallest_dir
):
    docs = sorted(
        pq.read_table(f"{smallest_dir}/documents.parquet").to_pylist(),
        key=lambda row: row["doc_id"],
    )
    expected, start = [], 0
    for row in docs:
        ids = [*library(row["text"]), 0]
        expected.append(
            (
                row["doc_id"],
                start,
                len(ids),
                zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
            )
        )
        start += len(ids)
    assert (
        sorted(map(tuple, queries.token_export(spark, smallest_dir).collect()))
        == expected
    )


def test_range_reads_return_matching_documents_and_push_down_filters(spark, tmp_path):
    rng = random.Random(5)
    session = new_session_with_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    doc_ids = [None, None, 40, 40, *range(0, 400, 2)]
    rows = [
        (doc_id, [rng.randrange(50_000) for _ in range(rng.choice([0, 3, 300]))])
        for doc_id in doc_ids
    ]
    files = write_ids(
        create_df(session, "doc_id bigint, ids array<bigint>", rows), str(tmp_path)
    )
    docs_with_id = [
        row for row in files.documents().collect() if row.doc_id is not None
    ]
    for first, last in [
        (-5, 2),
        (40, 40),
        (41, 41),
        (90, 310),
        (398, 999),
        (500, 600),
        (60, 50),
    ]:
        expected = [row for row in docs_with_id if first <= row.doc_id <= last]
        assert sorted(files.documents_between(first, last).collect()) == sorted(
            expected
        )
    for range_df in (files.documents_between(398, 398), files.between(0, 5)):
        assert re.search(
            r"FileScan .*blocks.*PushedFilters: .*GreaterThanOrEqual\(part,",
            get_final_plan(range_df),
        )
