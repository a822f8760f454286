"""Point-in-time (as-of) aggregates over all events that precede each query point.

A range join pairs all of a customer's points with all of their events, which is quadratic for large
accounts. This module instead unions points and events into one timeline and evaluates cumulative
window aggregates at each point, so the work is linear in points plus events.

Any number of event types share the timeline, and therefore one shuffle and one sort. Each row is tagged with its
type and stores its columns in a struct. The types are aggregated in sequence and filtered out once aggregated,
so that millions of installments never pass through the contract aggregations.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import to_select_exprs
from riskloom.operators.running import (
    MergeableAggregate,
    merge_slice_totals,
    in_set_predicate,
)
from riskloom.operators.slices import repartition_by_keys, slice_skewed_groups
from riskloom.operators.tables import union_all

IS_EVENT = "_is_event"

# Points have tag 0, so they sort before events with the same timestamp and exclude them from their aggregates.
_TAG = "_tag"


@dataclass(frozen=True)
class Track:
    """Events of one type and the aggregates to compute over them at each point.

    The aggregates in ``folds`` reference the event columns, which are null on all other rows, and may use ``IS_EVENT``.
    ``aged`` maps output column names to an age in 24-hour days; each counts the events at least that old.
    """

    events: DataFrame
    folds: Mapping[str, MergeableAggregate]
    aged: Mapping[str, int] = field(default_factory=dict, kw_only=True)

    def where(self, condition: str) -> Self:
        return replace(self, events=self.events.where(condition))

    def in_plain_folds(self, keys: Sequence[str], time_col: str) -> list["Track"]:
        """Return equivalent tracks that replace the ``aged`` counts with cumulative sums of synthetic expiry events.

        This lets a later timeline slice account for events from earlier slices that leave its trailing windows.
        """
        if not self.aged:
            return [self]
        expiry_events = (
            self.events.groupBy(*keys, time_col)
            .count()
            .selectExpr(
                "*",
                f"explode(array({', '.join(map(str, sorted(set(self.aged.values()))))})) AS age",
            )
            .selectExpr(
                *keys,
                f"{time_col} + age * INTERVAL 1 DAY - INTERVAL 1 MICROSECOND AS {time_col}",
                "age",
                "count",
            )
        )
        aggregates = {
            name: MergeableAggregate("sum", f"if(age = {days}, count, 0)", empty="0")
            for name, days in self.aged.items()
        }
        return [Track(self.events, self.folds), Track(expiry_events, aggregates)]


def as_of_join(
    points: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggregates: Mapping[str, MergeableAggregate],
    large: Collection[int] | None = None,
) -> DataFrame:
    """Run ``as_of_join_tracks`` for a single event type."""
    return as_of_join_tracks(points, [Track(events, aggregates)], keys, time_col, large)


def as_of_join_tracks(
    points: DataFrame,
    tracks: Sequence[Track],
    keys: Sequence[str],
    time_col: str,
    large: Collection[int] | None = None,
    profiles: DataFrame | None = None,
    point_keys: DataFrame | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add each track's aggregates to every point, using only strictly earlier events in the same group.

    Points and events must have the ``keys`` and ``time_col`` columns, and the largest track should come first.
    Points keep their columns and may contain duplicates. Points and events with a null timestamp match nothing.
    ``large`` (the skewed keys) and ``num_partitions`` work as in ``with_window_aggregates``.

    ``profiles`` must have at most one row per group and is joined without reshuffling the points. If
    ``point_keys`` holds the distinct keys of the points, events of all other groups are dropped before the sort.
    """
    results = []
    if large is not None:
        not_skewed = f"NOT {in_set_predicate(keys[0], large)}"
        timeline = _build_timeline(
            points.where(not_skewed),
            [track.where(not_skewed) for track in tracks],
            keys,
            time_col,
        )
        # Spark would push a semi-join down into every track. If this inner join shuffles, the timeline reuses that shuffle.
        timeline = (
            timeline if point_keys is None else timeline.join(point_keys, list(keys))
        )
        result_df = _unpack_results(
            _aggregate_tracks(timeline, tracks, keys, time_col, num_partitions),
            points,
            tracks,
            [*keys, time_col],
        )
        results.append(
            result_df
            if profiles is None
            else result_df.join(profiles.hint("merge"), list(keys), "left")
        )
    if large is None or large:
        needs_slicing = "true" if large is None else in_set_predicate(keys[0], large)
        result_df = _as_of_join_sliced(
            points.where(needs_slicing),
            [track.where(needs_slicing) for track in tracks],
            keys,
            time_col,
        )
        if profiles is not None:
            # There is one row per skewed group, so the broadcast size is bounded by the list of skewed keys.
            result_df = result_df.join(
                F.broadcast(profiles.where(needs_slicing)) if large else profiles,
                list(keys),
                "left",
            )
        results.append(result_df)
    return union_all(results)


def _as_of_join_sliced(
    points: DataFrame, tracks: Sequence[Track], keys: Sequence[str], time_col: str
) -> DataFrame:
    """Run the as-of join for groups of any size by materializing their timelines and splitting them into slices."""
    cumulative_tracks = [
        subtrack
        for track in tracks
        for subtrack in track.in_plain_folds(keys, time_col)
    ]
    # The row ID breaks ties, so that many rows with the same timestamp can also be split across slices.
    timeline = _build_timeline(points, cumulative_tracks, keys, time_col).withColumn(
        "_serial", F.monotonically_increasing_id()
    )
    slices = slice_skewed_groups(timeline, keys, [time_col, _TAG, "_serial"])
    result_df = _aggregate_tracks(
        slices.rows.drop("_serial"),
        cumulative_tracks,
        slices.partition,
        time_col,
        slices.tasks,
    )
    if slices.is_cut is not None:
        # Struct aggregates need a sort. Spark's own would buffer every aggregate's input for a whole materialized partition.
        sliced_df = repartition_by_keys(
            slices.rows.where(slices.is_cut), slices.tasks, *slices.partition
        )
        inputs_df = sliced_df.sortWithinPartitions(*slices.partition)
        aggregates = {}
        for tag, track in enumerate(cumulative_tracks, 1):
            inputs_df = _project_track(
                inputs_df, tag, {name: agg.value for name, agg in track.folds.items()}
            )
            aggregates |= {
                name: replace(agg, value=name) for name, agg in track.folds.items()
            }
        result_df = merge_slice_totals(result_df, inputs_df, keys, aggregates)
    return _unpack_results(result_df, points, tracks, [*keys, time_col])


def _build_timeline(
    points: DataFrame, tracks: Sequence[Track], keys: Sequence[str], time_col: str
) -> DataFrame:
    def tag_rows(tag: int, df: DataFrame) -> DataFrame:
        payload_cols = [
            column for column in df.columns if column not in (*keys, time_col)
        ]
        struct_exprs = (
            [f"struct({', '.join(payload_cols)}) AS {_TAG}_{tag}"]
            if payload_cols
            else []
        )
        return df.selectExpr(*keys, time_col, f"{tag} AS {_TAG}", *struct_exprs)

    event_dfs = (track.events.where(f"{time_col} IS NOT NULL") for track in tracks)
    return union_all(tag_rows(tag, df) for tag, df in enumerate([points, *event_dfs]))


def _aggregate_tracks(
    timeline: DataFrame,
    tracks: Sequence[Track],
    partition_cols: Sequence[str],
    time_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return the point rows with every track's aggregates, computed over windows partitioned by ``partition_cols``."""
    # Repartition and sort explicitly, or Spark would compute the aggregate inputs first and shuffle them too.
    df = (
        repartition_by_keys(timeline, num_partitions, *partition_cols)
        if partition_cols
        else timeline.repartition(1)
    )
    df = df.sortWithinPartitions(*partition_cols, time_col, _TAG)
    partition_by = f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
    for tag, track in enumerate(tracks, 1):
        window_exprs = {
            name: agg.over(partition_cols, [time_col, _TAG])
            for name, agg in track.folds.items()
        }
        # Spark updates an expanding frame incrementally, but would recompute a sliding frame for every row.
        for name, days in track.aged.items():
            frame = (
                f"RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL {days} DAYS PRECEDING"
            )
            window_exprs[name] = (
                f"count_if({IS_EVENT}) OVER ({partition_by} ORDER BY {time_col} {frame})"
            )
        df = _project_track(df, tag, window_exprs).where(f"{_TAG} <> {tag}")
    return df


def _project_track(
    df: DataFrame, tag: int, expressions: Mapping[str, str]
) -> DataFrame:
    """Replace the struct column for ``tag`` with expressions over its fields."""
    schema, struct_col = df.schema, f"{_TAG}_{tag}"
    payload_cols = (
        schema[struct_col].dataType.names if struct_col in schema.names else []
    )
    flattened_df = df.selectExpr(
        "*",
        *(f"{struct_col}.{name}" for name in payload_cols),
        f"{_TAG} = {tag} AS {IS_EVENT}",
    )
    return flattened_df.selectExpr("*", *to_select_exprs(expressions)).drop(
        struct_col, *payload_cols, IS_EVENT
    )


def _unpack_results(
    result_df: DataFrame,
    points: DataFrame,
    tracks: Sequence[Track],
    top_level_cols: Sequence[str],
) -> DataFrame:
    point_cols = (
        column if column in top_level_cols else f"{_TAG}_0.{column}"
        for column in points.columns
    )
    return result_df.selectExpr(
        *point_cols, *(name for track in tracks for name in (*track.folds, *track.aged))
    )
