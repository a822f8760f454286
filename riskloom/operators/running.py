"""Running aggregates over ordered groups of any size.

A plain window sends a whole group to one task, and here a single customer or model can account for a
third of all rows. Skewed groups are therefore split into consecutive slices of roughly equal size. Each
slice is its own window partition, and the totals of preceding slices are joined in from a table with one
row per slice. That table is broadcast, and its size is bounded by ``slices.MAX_CUTS``.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import named, is_in
from riskloom.operators.slices import (
    SLICE_COLUMN,
    SlicedRows,
    repartition_by_keys,
    slice_skewed_groups,
)

_MERGE_TEMPLATES = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "max": "greatest({0}, {1})",
    "min": "least({0}, {1})",
}


# Window frame pairs: (frame over the rows within a slice, frame over the per-slice totals).
_CUMULATIVE_FRAMES = (
    "UNBOUNDED PRECEDING AND CURRENT ROW",
    "UNBOUNDED PRECEDING AND 1 PRECEDING",
)
_WHOLE_GROUP_FRAMES = ("UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING",) * 2
_NEXT_ROW_FRAMES = ("1 FOLLOWING AND 1 FOLLOWING",) * 2


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate that can be merged from partial results. ``empty`` is its value when there are no rows."""

    function: str
    value: str
    span: tuple[str, str] = _CUMULATIVE_FRAMES
    empty: str = "NULL"

    @property
    def aggregate(self) -> str:
        return f"{self.function}({self.value})"

    def over(
        self,
        partition_cols: Sequence[str],
        order: Sequence[str],
        of_slices: bool = False,
    ) -> str:
        """Return the SQL window expression over rows, or over per-slice totals if ``of_slices`` is true."""
        partition_by = (
            f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
        )
        frame = f"ORDER BY {', '.join(order)} ROWS BETWEEN {self.span[of_slices]}"
        return f"{self.aggregate} OVER ({partition_by} {frame})"


def running_sum(value: str) -> MergeableAggregate:
    """Sum up to and including the current row; null until the first non-null value."""
    return MergeableAggregate("sum", value)


def running_count(condition: str = "true") -> MergeableAggregate:
    """Count the rows matching ``condition``, up to and including the current row."""
    return MergeableAggregate("sum", f"if({condition}, 1, 0)", empty="0")


def running_max(value: str) -> MergeableAggregate:
    return MergeableAggregate("max", value)


def running_min(value: str) -> MergeableAggregate:
    return MergeableAggregate("min", value)


def group_sum(value: str) -> MergeableAggregate:
    """Sum over the whole group, repeated on each of its rows."""
    return MergeableAggregate("sum", value, _WHOLE_GROUP_FRAMES)


def group_max(value: str) -> MergeableAggregate:
    return MergeableAggregate("max", value, _WHOLE_GROUP_FRAMES)


def lead_value(value: str) -> MergeableAggregate:
    """Take the next row's ``value``, which must be non-decreasing in window order; null on a group's last row."""
    return MergeableAggregate("min", value, _NEXT_ROW_FRAMES)


def in_set_predicate(key: str, large: Collection[int]) -> str:
    """Return a membership predicate that is never null. Both it and its negation support Parquet filter pushdown."""
    return f"({key} IS NOT NULL AND {is_in(key, sorted(large))})"


def with_window_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    folds: Mapping[str, MergeableAggregate],
    large: Collection[int] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add one column per window aggregate in ``folds``, partitioned by ``keys`` and sorted ascending by ``order``.

    If the skewed values of the first key are known, pass them as ``large`` so that all other rows skip the
    checkpoint needed for skew detection. Those rows use a plain window, with ``tasks`` partitions if given.
    """
    if large is None:
        return _aggregate_slices(
            slice_skewed_groups(df, keys, order), keys, order, folds
        )
    is_skewed = in_set_predicate(keys[0], large)
    non_skewed_df = df.where(f"NOT {is_skewed}")
    non_skewed_df = _aggregate_slices(
        SlicedRows(non_skewed_df, list(keys), tasks=tasks), keys, order, folds
    )
    return (
        non_skewed_df.unionByName(
            with_window_aggregates(df.where(is_skewed), keys, order, folds)
        )
        if large
        else non_skewed_df
    )


def merge_slice_totals(
    partial_df: DataFrame,
    skewed_df: DataFrame,
    keys: Sequence[str],
    folds: Mapping[str, MergeableAggregate],
) -> DataFrame:
    """Merge the per-slice aggregates in ``partial_df`` with the totals of each group's other slices.

    The totals are computed from ``skewed_df``, which must contain all rows of the sliced groups.
    """
    totals_df = skewed_df.groupBy(SLICE_COLUMN, *keys).agg(
        *named({name: agg.aggregate for name, agg in folds.items()})
    )
    cross_slice_exprs = {
        name: replace(agg, value=name).over(keys, [SLICE_COLUMN], of_slices=True)
        for name, agg in folds.items()
    }
    cross_slice_df = F.broadcast(
        totals_df.select(*keys, SLICE_COLUMN, *named(cross_slice_exprs))
    ).alias("carried")
    join_condition = " AND ".join(
        f"own.{column} <=> carried.{column}" for column in (SLICE_COLUMN, *keys)
    )
    merge_exprs = {
        name: (
            f"coalesce(carried.{name}, own.{name})"
            if agg.span == _WHOLE_GROUP_FRAMES
            else _MERGE_TEMPLATES[agg.function].format(f"carried.{name}", f"own.{name}")
        )
        for name, agg in folds.items()
    }
    return (
        partial_df.alias("own")
        .join(cross_slice_df, F.expr(join_condition), "left")
        .select(
            *(
                f"own.{column}"
                for column in partial_df.columns
                if column not in (SLICE_COLUMN, *folds)
            ),
            *named(merge_exprs),
        )
    )


def _aggregate_slices(
    slices: SlicedRows,
    keys: Sequence[str],
    order: Sequence[str],
    folds: Mapping[str, MergeableAggregate],
) -> DataFrame:
    sliced_df, partition_cols, is_sliced, _, num_partitions = slices
    df = (
        repartition_by_keys(sliced_df, num_partitions, *partition_cols)
        if num_partitions and partition_cols
        else sliced_df
    )
    partial_df = df.selectExpr(
        "*",
        *(
            f"{agg.over(partition_cols, order)} AS {name}"
            for name, agg in folds.items()
        ),
    )
    return (
        partial_df
        if is_sliced is None
        else merge_slice_totals(partial_df, sliced_df.where(is_sliced), keys, folds)
    )
