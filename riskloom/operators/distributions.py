"""Frequency tables and histograms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.sql import named
from riskloom.operators.running import group_sum, with_window_aggregates, running_count
from riskloom.operators.tables import Lookup, count_values_by_column, union_all
from riskloom.sources.checkpoints import checkpoint


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, percentage of all rows and frequency rank of each non-null value in each column.

    A free-text column can have as many distinct values as rows, so the ranking is distributed.
    """
    counts = count_values_by_column(df, columns, "string")
    aggregates = {
        "place": running_count("value IS NOT NULL"),
        "n_rows": group_sum("count"),
    }
    return (
        with_window_aggregates(
            counts.selectExpr("*", "-count AS rarity"),
            ["feature"],
            ["rarity", "value"],
            aggregates,
        )
        .where("value IS NOT NULL")
        .selectExpr(
            "feature AS coluna",
            "value AS category",
            "count AS n",
            "100 * count / n_rows AS pct",
            "int(place) AS place",
        )
    )


def compute_histogram(
    df: DataFrame, keys: Sequence[str], value_expr: str, num_bins: int
) -> DataFrame:
    """Compute an equal-width histogram between each group's minimum and maximum, including empty bins.

    Only the last bin includes its upper edge. A constant group uses its value +/- 0.5 as the range.
    """
    group_expr = f"struct({', '.join([*keys, '0 AS _all'])}) AS _group"
    values_df = checkpoint(
        df.selectExpr(group_expr, f"{value_expr} AS value").where("value IS NOT NULL")
    )
    padding = "if(min(value) = max(value), 0.5D, 0D)"
    bound_exprs = {"low": f"min(value) - {padding}", "high": f"max(value) + {padding}"}
    ranges = Lookup.of(values_df.groupBy("_group").agg(*named(bound_exprs)))

    bin_expr = f"int(least(floor(({num_bins} * (value - low)) / (high - low)) + 1, {num_bins}))"
    binned_df = values_df.join(ranges.for_join, "_group").selectExpr(
        "_group", "low", "high", f"{bin_expr} AS bin", "value"
    )
    all_bins_df = ranges.rows.selectExpr(
        "_group", "low", "high", f"explode(sequence(1, {num_bins})) AS bin"
    )
    return (
        union_all([binned_df, all_bins_df])
        .groupBy("_group", "low", "high", "bin")
        .agg(*named({"n": "count(value)"}))
        .selectExpr(
            *(f"_group.{key}" for key in keys),
            "bin",
            f"low + (bin - 1) * (high - low) / {num_bins} AS bin_low",
            f"low + bin * (high - low) / {num_bins} AS bin_high",
            "n",
        )
    )
