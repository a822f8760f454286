"""Split large ordered groups into contiguous slices that can be processed in parallel.

Slice boundaries are estimated from a sample and only affect load balancing. No rows are dropped, and
results computed over the slices are exact regardless of where the boundaries fall.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.sql import is_in
from riskloom.operators.kernels import Kernel, make_slice_mapper
from riskloom.operators.search import SortedList
from riskloom.sources.checkpoints import checkpoint_with_metrics

SLICE_COLUMN = "_slice"

MIN_SLICE_ROWS_CONF = "spark.riskloom.minSliceRows"
MIN_SLICE_ROWS = 50_000

TASK_ROWS_CONF = "spark.riskloom.taskRows"
TASK_ROWS = 1_000_000

# Below this many minimum-size slices, a group runs faster in one task than with the extra pass slicing requires.
MIN_SLICES = 6

# Slice size scales with the table to cap the expected number of cut points at about half this value, and strings in
# cut points are truncated. This keeps the cut points, and tables with one row per slice, small enough to broadcast.
MAX_CUTS = 32_768
MAX_CUT_CHARS = 64
SAMPLED_ROWS_PER_SLICE = 32


class SlicedRows(NamedTuple):
    """A DataFrame, its partition columns and a SQL predicate matching the groups that were sliced.

    In sliced groups, ``SLICE_COLUMN`` is at most ``n_cuts``. ``tasks`` matches ``estimate_num_partitions`` for the
    DataFrame, but is at least one per core if any group was sliced.
    """

    rows: DataFrame
    partition: list[str]
    is_cut: str | None = None
    n_cuts: int = 0
    tasks: int | None = None

    def apply(self, kernel: Kernel, order_by: Sequence[str], schema: str) -> DataFrame:
        """Run a kernel on each slice sorted by ``order_by``. The output has the partition columns, then ``schema``."""
        key_fields = [
            f"{name} {data_type}"
            for name, data_type in self.rows.select(*self.partition).dtypes
        ]
        # Fix the partition count, since AQE would coalesce partitions by size rather than by compute cost.
        num_partitions = int(
            self.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        sorted_df = self.rows.repartition(
            num_partitions, *self.partition
        ).sortWithinPartitions(*self.partition, *order_by)
        return sorted_df.mapInArrow(
            make_slice_mapper(kernel, self.partition), ", ".join([*key_fields, schema])
        )


def find_skewed_keys(df: DataFrame, key: str, rows_each: int = 1) -> frozenset[int]:
    """Return the ``key`` values whose groups are too large for one task when each row expands to ``rows_each`` rows.

    Group sizes are estimated from a sample of the key column. Only the largest groups are returned; any group past
    that limit is no larger than a single slice.
    """
    threshold = get_skew_threshold(df) / rows_each
    fraction = min(SAMPLED_ROWS_PER_SLICE / threshold, 1.0)
    counts = (
        df.select(key)
        .dropna()
        .sample(fraction, seed=0)
        .groupBy(key)
        .count()
        .where(f"count >= {fraction * threshold}")
    )
    return frozenset(
        row[key]
        for row in counts.orderBy(F.desc("count"), key).limit(MAX_CUTS // 2).collect()
    )


def slice_skewed_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], row_cost: int = 1
) -> SlicedRows:
    """Checkpoint ``df`` and add ``SLICE_COLUMN`` if any group is too large for one task.

    The slice id increases with ``order_by`` in skewed groups and is constant in all others. Rows that tie on
    ``order_by`` share a slice, so heavy ties must be pre-aggregated or resolved with a tiebreaker column.
    ``row_cost`` is the per-row cost relative to a window function; slices shrink by that factor.
    """
    checkpointed_df, metrics = checkpoint_with_metrics(df)
    min_slice_rows = _get_min_slice_rows(df) // row_cost
    slice_rows = max(min_slice_rows, 2 * metrics["n"] // MAX_CUTS + 1)
    skew_threshold = max(MIN_SLICES * min_slice_rows, slice_rows)
    num_partitions = _tasks(df.sparkSession, metrics["n"])
    if metrics["n"] < skew_threshold:
        return SlicedRows(checkpointed_df, list(keys), tasks=num_partitions)

    group_hash = f"xxhash64({', '.join([*keys, '0'])})"
    sort_keys = [f"{group_hash} AS _group", *order_by]
    cuts = SortedList.of(
        _compute_cut_points(
            checkpointed_df.selectExpr(*sort_keys), order_by, slice_rows, skew_threshold
        )
    )
    if not cuts.items:
        return SlicedRows(checkpointed_df, list(keys), tasks=num_partitions)

    is_sliced = is_in(group_hash, sorted({cut["_group"] for cut in cuts.items}))
    ranked_df = cuts.with_rank(
        checkpointed_df, F.expr(f"struct({', '.join(sort_keys)})"), SLICE_COLUMN
    )
    sliced_df = ranked_df.withColumn(
        SLICE_COLUMN, F.expr(f"if({is_sliced}, {SLICE_COLUMN}, {group_hash})")
    )
    # AQE would otherwise coalesce the slices by compressed size, even down to a single task inside a union.
    num_partitions = num_partitions or df.sparkSession.sparkContext.defaultParallelism
    # Put the slice column first because Spark sorts fastest when the leading key has high cardinality.
    return SlicedRows(
        sliced_df, [SLICE_COLUMN, *keys], is_sliced, len(cuts.items), num_partitions
    )


def estimate_num_partitions(
    df: DataFrame, rows_each: int = 1, more_rows: int = 0
) -> int | None:
    """Return a partition count that bounds the rows per task, for ``df.count() * rows_each + more_rows`` rows.

    AQE sizes partitions by compressed bytes, which greatly understates the memory a sort or aggregation needs, and
    never exceeds ``spark.sql.shuffle.partitions``. Returns None if the data is small enough to leave sizing to AQE.
    """
    return _tasks(df.sparkSession, df.count() * rows_each + more_rows)


def _tasks(spark: SparkSession, n_rows: int) -> int | None:
    min_partitions = n_rows / int(spark.conf.get(TASK_ROWS_CONF, str(TASK_ROWS)))
    cores = spark.sparkContext.defaultParallelism
    return cores * math.ceil(min_partitions / cores) if min_partitions > cores else None


def repartition_by_keys(
    df: DataFrame, num_partitions: int | None, *keys: str
) -> DataFrame:
    """Repartition by ``keys``, using the partition count from ``estimate_num_partitions`` if there is one."""
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )


def get_skew_threshold(df: DataFrame) -> int:
    """Return the row count at which a group is too large for one task, based on the session config."""
    return MIN_SLICES * _get_min_slice_rows(df)


def _get_min_slice_rows(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(MIN_SLICE_ROWS_CONF, str(MIN_SLICE_ROWS)))


def _compute_cut_points(
    keys_df: DataFrame, order_by: Sequence[str], slice_rows: int, skew_threshold: int
) -> DataFrame:
    """Sample about one cut point per ``slice_rows`` rows from each group with at least ``skew_threshold`` rows."""
    stride = min(SAMPLED_ROWS_PER_SLICE, slice_rows)
    ordered_window = Window.partitionBy("_group").orderBy(*order_by)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        keys_df.sample(stride / slice_rows, seed=0)
        .withColumns(
            {
                "_place": F.row_number().over(ordered_window),
                "_sampled": F.count("*").over(full_window),
            }
        )
        .where(
            f"pmod(_place, {stride}) = 0 AND _sampled >= {skew_threshold * stride // slice_rows}"
        )
        .select(keys_df.columns)
        .withColumns(
            {
                name: F.substring(name, 1, MAX_CUT_CHARS)
                for name, dtype in keys_df.dtypes
                if dtype == "string"
            }
        )
    )
