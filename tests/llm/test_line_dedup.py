import numpy as np
import pytest

from riskloom.llm.line_dedup import LineIndex, dedup_lines
from riskloom.llm.paged_files import (
    CACHE_BYTES,
    PAGE_WORDS,
    PagedArrayReader,
    create_array_folder,
    write_array,
)
from riskloom.llm.queries_sql import LINE_DEDUP
from tests.llm.support import (
    collect_column,
    documents,
    run_sql,
    generate_overlapping_texts,
    write_corpus,
)
from tests.support import assert_same_rows, get_final_plan


def test_preserves_short_lines_and_all_occurrences_in_first_document(spark):
    texts = [
        "Shared line here\nshort\nshared line here",
        "short\n  SHARED line here\r\nits own",
        "shared line here",
    ]
    assert collect_column(dedup_lines(documents(spark, texts)), "text") == [
        texts[0],
        "short\nits own",
        "",
    ]


def test_min_documents_sets_document_frequency_threshold(spark):
    texts = ["in two documents\nin three documents"] * 2 + ["in three documents"]
    assert collect_column(
        dedup_lines(documents(spark, texts), min_documents=3), "n_dropped"
    ) == [0, 1, 1]


@pytest.mark.parametrize("cache_bytes", [CACHE_BYTES, 0])
def test_sharded_index_matches_reference_sql_for_any_cache_size(
    spark, tmp_path, cache_bytes
):
    docs = documents(spark, generate_overlapping_texts())
    index = LineIndex.build(docs, lines_per_shard=1)
    assert index.n_shards > 5
    deduped_df = dedup_lines(docs, index, cache_bytes=cache_bytes)
    digests_df = deduped_df.selectExpr(
        "* EXCEPT (text)", "sha2(text, 256) AS kept_sha256"
    )
    assert_same_rows(
        digests_df,
        run_sql(LINE_DEDUP, write_corpus(tmp_path, generate_overlapping_texts())),
    )


def test_deduplicates_large_documents_when_index_exceeds_cache(spark):
    lines = [f"made-up line number {i}" for i in range(200_000)]
    docs = documents(spark, ["\n".join(lines[:150_000]), "\n".join(lines[50_000:])])
    index = LineIndex.build(docs, lines_per_shard=30_000)
    deduped_texts = collect_column(
        dedup_lines(docs, index, cache_bytes=index.n_bytes // 50), "text"
    )
    assert (
        deduped_texts == ["\n".join(lines[:150_000]), "\n".join(lines[150_000:])]
        and index.n_bytes < 28 * 100_000
    )


@pytest.mark.parametrize("lines_per_shard", [2, 250_000])
def test_index_lookup_requires_no_shuffle_or_join(spark, smallest_dir, lines_per_shard):
    docs = spark.read.parquet(f"{smallest_dir}/documents.parquet")
    index = LineIndex.build(docs, lines_per_shard=lines_per_shard)
    plan = get_final_plan(
        dedup_lines(docs, index, cache_bytes=0).where("n_dropped > 0")
    )
    assert (
        "Exchange" not in plan
        and "Join" not in plan
        and plan.count("ArrowEvalPython") == 1
    )


def test_reader_loads_only_requested_pages_and_raises_on_missing_array(spark):
    array_dir = create_array_folder(spark, "words")
    words = np.arange(100 * PAGE_WORDS + 1, dtype=np.uint64)
    for array_id in (0, 1, 1):
        write_array(array_dir, array_id, words + array_id)
    reader = PagedArrayReader(array_dir)
    array_ids = np.array([0, 1, 0, 0])
    offsets = np.array([3, 3, len(words) - 1, 4])
    for _ in range(2):
        assert (
            reader.read(array_ids, offsets).tolist() == (offsets + array_ids).tolist()
            and reader.pages_read == 3
        )
    with pytest.raises(FileNotFoundError):
        reader.read(np.array([2]), np.array([0]))
