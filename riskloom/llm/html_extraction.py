"""Extract the main text of web pages using a conditional random field (CRF) over their leaf blocks.

Each block is classified as article or boilerplate based on its ancestors, its text and adjacent blocks' labels.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.arrays import to_list_array, sizes_to_offsets, get_list_offsets
from riskloom.llm.batches import (
    Columns,
    sample_by_hash,
    flat_map_batches,
    sanitize_text,
    with_kernel_columns,
)
from riskloom.llm.chain_crf import ChainCrf
from riskloom.llm.html_blocks import Page, extract_block_features
from riskloom.llm.html_layouts import generate_seed_pages

MAX_PAGES = 2_000


def build_layout_examples(spark: SparkSession) -> DataFrame:
    """Return the built-in labelled pages as a DataFrame of ``(html, main_text)``."""
    sources, texts = zip(*generate_seed_pages(), strict=True)
    return spark.createDataFrame(pa.table({"html": sources, "main_text": texts}))


def train_extractor(labelled_df: DataFrame, max_pages: int = MAX_PAGES) -> ChainCrf:
    """Train the CRF on a hash-based sample of at most ``max_pages`` rows of ``(html, main_text)``.

    A block is labelled as article content if it matches a line of ``main_text``. A model trained on no examples
    extracts nothing.
    """

    def featurize_batch(batch: pa.RecordBatch) -> Columns:
        pages = [Page(source) for source in batch["html"].to_pylist()]
        labels = []
        for page, main_text in zip(pages, batch["main_text"].to_pylist(), strict=True):
            lines = {" ".join(line.split()) for line in main_text.split("\n")}
            labels += [block.text in lines for block in page.blocks]
        features = extract_block_features(pages).astype(bool)
        offsets = sizes_to_offsets([len(page.blocks) for page in pages])
        flat_features = to_list_array(features.ravel(), offsets * features.shape[1])
        return {
            "features": flat_features,
            "labels": to_list_array(np.array(labels, bool), offsets),
        }

    sanitized_df = labelled_df.select(
        *(sanitize_text(name).alias(name) for name in ("html", "main_text"))
    )
    sample_df = sample_by_hash(sanitized_df, max_pages, "html", "main_text")
    training_table = flat_map_batches(
        sample_df, featurize_batch, "features array<boolean>, labels array<boolean>"
    ).toArrow()
    features, labels = (
        training_table[name].combine_chunks() for name in ("features", "labels")
    )
    feature_matrix = np.asarray(features.flatten(), np.float32).reshape(
        -1, extract_block_features([]).shape[1]
    )
    return ChainCrf.fit(
        feature_matrix, np.asarray(labels.flatten(), np.int64), get_list_offsets(labels)
    )


def extract_main_text(
    pages_df: DataFrame, model: ChainCrf, column: str = "html"
) -> DataFrame:
    """Add ``text`` (the newline-joined article blocks), ``n_blocks`` and ``n_main_blocks`` columns.

    Character references are decoded, and whitespace within a block is collapsed to single spaces. Blocks are
    delimited by block-level and line break tags. Malformed HTML is parsed on a best-effort basis.

    Null or empty pages produce empty text. Pages are processed independently, so IDs may be null or duplicated.
    Existing columns with the output names are overwritten, and all others are preserved. Empty input returns an
    empty DataFrame. Each page is parsed in full by a single task, using about 2 KB of memory per block.
    """

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        pages = [Page(source) for source in batch["text"].to_pylist()]
        offsets = sizes_to_offsets([len(page.blocks) for page in pages])
        predictions = iter(
            model.decode(extract_block_features(pages), offsets).tolist()
        )
        main_blocks = [
            [block.text for block in page.blocks if next(predictions)] for page in pages
        ]
        return {
            "text": list(map("\n".join, main_blocks)),
            "n_blocks": np.diff(offsets),
            "n_main_blocks": list(map(len, main_blocks)),
        }

    return with_kernel_columns(
        pages_df,
        extract_batch,
        "text string, n_blocks long, n_main_blocks long",
        sanitize_text(column),
    )
