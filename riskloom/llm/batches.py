"""Helpers for applying vectorized kernels to size-limited Arrow batches and for drawing size-limited samples."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.llm.arrays import sizes_to_offsets, find_run_offsets

SLICE_BYTES = 1 << 20

# Just under 4 MB, because a batch includes the row that exceeds the limit and Arrow buffers grow by doubling.
ARROW_BATCH_BYTES = 15 << 18
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_ROW_BYTES = 64

Columns = Mapping[str, np.ndarray | pa.Array | list]
Kernel = Callable[[pa.RecordBatch], Columns]


def sanitize_text(column: str = "text") -> Column:
    """Return a column aliased as ``text``, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        "text"
    )


def id_and_text_columns() -> list[Column]:
    return [F.col("doc_id").cast("long").alias("doc_id"), sanitize_text()]


def with_kernel_columns(
    rows: DataFrame,
    kernel: Kernel,
    fields: str,
    *input_cols: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the ``fields`` that a kernel computes from ``input_cols``, replacing columns with the same names.

    Only the input columns are serialized to Python, so Spark can still prune the others.
    """
    _limit_arrow_batch_size(rows.sparkSession)
    output_schema = StructType.fromDDL(fields)
    arrow_schema = to_arrow_schema(output_schema)

    @F.arrow_udf(output_schema)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _slice_batches(
            map(pa.RecordBatch.from_struct_array, batches), slice_bytes
        ):
            yield _to_record_batch(kernel(batch), arrow_schema).to_struct_array()

    # The generator blocks predicate pushdown, so filtering on the result cannot make the kernel run twice.
    result_df = rows.select(
        "*", F.inline(F.array(process_batches(F.struct(*input_cols))))
    )
    names = result_df.columns
    replaced_names = {name.lower() for name in output_schema.names}
    first_new_index = len(names) - len(output_schema)
    selected_indices = [
        i
        for i, name in enumerate(names)
        if i >= first_new_index or name.lower() not in replaced_names
    ]
    positional_df = result_df.toDF(*(f"column_{i}" for i in range(len(names))))
    return positional_df.select(
        *(F.col(f"column_{i}").alias(names[i]) for i in selected_indices)
    )


def flat_map_batches(
    rows: DataFrame, kernel: Kernel, fields: str, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Apply a kernel to each batch, producing any number of output rows."""
    return _apply_kernel(
        rows, kernel, fields, lambda batches: _slice_batches(batches, slice_bytes)
    )


def map_groups(
    rows: DataFrame,
    key: str,
    order: Iterable[Column | str],
    kernel: Kernel,
    fields: str,
) -> DataFrame:
    """Like ``flat_map_batches``, but each batch holds complete, sorted groups. The caller must limit group size.

    Unlike ``applyInArrow``, this passes many small groups to the kernel in a single call.
    """
    partitioned_df = rows.repartition(key).sortWithinPartitions(key, *order)
    return _apply_kernel(
        partitioned_df,
        kernel,
        fields,
        lambda batches: _rebatch_by_group(_slice_batches(batches, SLICE_BYTES), key),
    )


def map_stream(
    rows: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    fields: str,
) -> DataFrame:
    """Like ``flat_map_batches``, but for a transform that keeps state across the batches of a partition."""
    _limit_arrow_batch_size(rows.sparkSession)
    output_schema = StructType.fromDDL(fields)
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in transform(_slice_batches(batches, SLICE_BYTES)):
            yield _to_record_batch(columns, arrow_schema)

    return rows.mapInArrow(process_batches, output_schema)


def sample_by_hash(rows: DataFrame, sample_size: int, *keys: str) -> DataFrame:
    """Sample up to ``sample_size`` rows with the lowest key hashes, independent of partitioning and row order."""
    normalized_hash = F.xxhash64(F.lit("sample"), *keys) / 2.0**64 + 0.5
    oversample_fraction = (2 * sample_size + 100) / max(rows.count(), 1)
    return (
        rows.where(normalized_hash <= oversample_fraction)
        .orderBy(normalized_hash, *keys)
        .limit(sample_size)
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, sample_size: int
) -> DataFrame:
    """Return ``(doc_id, text, label)`` for up to ``sample_size`` labelled ids, ignoring null ids and labels."""
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col(label_col).cast("int").alias("label")
    ).dropna()
    sampled_labels = F.broadcast(
        sample_by_hash(valid_labels, sample_size, "doc_id", "label")
    )
    return (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .select(*id_and_text_columns(), "label")
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the batches sent to Python to ``ARROW_BATCH_BYTES``, unless the session already sets a limit.

    A task holds several off-heap copies of each batch, and long texts reach Spark's default limit of 64 MB.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, ARROW_BATCH_BYTES)


def _apply_kernel(
    rows: DataFrame,
    kernel: Kernel,
    fields: str,
    rebatch: Callable[[Iterator], Iterator],
) -> DataFrame:
    _limit_arrow_batch_size(rows.sparkSession)
    output_schema = StructType.fromDDL(fields)
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches):
            yield _to_record_batch(kernel(batch), arrow_schema)

    return rows.mapInArrow(process_batches, output_schema)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema=schema
    )


def _slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices whose estimated size exceeds ``max_bytes`` by at most their last row."""
    for batch in batches:
        row_sizes = np.full(batch.num_rows, _ROW_BYTES)
        for column in batch.columns:
            if pa.types.is_list(column.type):
                row_sizes += 4 * column.value_lengths().fill_null(0).to_numpy()
            elif column.type in (
                pa.string(),
                pa.binary(),
                pa.large_string(),
                pa.large_binary(),
            ):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        for start, end in pairwise(
            find_run_offsets(sizes_to_offsets(row_sizes)[:-1] // max_bytes)
        ):
            yield batch.slice(start, end - start)
    _release_freed_memory()


def _release_freed_memory() -> None:
    """Return freed memory to the OS. Workers are reused, and what idle ones retain counts against executor memory."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no group spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        last_group_start = find_run_offsets(batch[key].to_numpy())[-2]
        if last_group_start or (pending and pending[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)
