"""Exact quantiles per group, without collecting a group's values in one task as ``percentile`` does.

``compute_exact_quantiles`` uses a selection algorithm that sorts about 1% of the values per quantile level.
``compute_distribution`` ranks all distinct values, for reports that need more than a few quantiles.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from riskloom.functions.sql import literal, named
from riskloom.operators.running import group_sum, with_window_aggregates, running_sum
from riskloom.operators.slices import get_skew_threshold
from riskloom.operators.tables import (
    Lookup,
    cells,
    count_cells,
    join_groups,
    thinned_cells,
)
from riskloom.sources.checkpoints import checkpoint_with_metrics

# The sketch's rank error is at most 1 / accuracy. Each bracket extends twice that far on either side of its level.
SKETCH_ACCURACY = 500
BRACKET_MARGIN = 2 / SKETCH_ACCURACY

# Smaller groups are fully sorted, since the margin would cover only a few ranks.
MIN_BRACKETED_VALUES = 4 * SKETCH_ACCURACY

# Sampling interval used when sketching a large column.
SKETCH_STRIDE = 16

_NON_NULL_COUNT = "if(value IS NULL, 0, count)"


def ranked_values(
    counts: DataFrame, keys: Sequence[str], large: Collection[int] | None = None
) -> DataFrame:
    """Add the cumulative count used by ``quantile_expr`` to ``(keys, value, count)`` rows, one per distinct value.

    Also adds each group's non-null count, ``n_values``, and the sum of its values, ``total``.
    """
    window_aggs = {
        "through": running_sum(_NON_NULL_COUNT),
        "n_values": group_sum(_NON_NULL_COUNT),
        "total": group_sum("double(value) * count"),
    }
    return with_window_aggregates(counts, keys, ["value"], window_aggs, large)


def quantile_expr(level: float, value: str = "value") -> str:
    """Return a SQL aggregate over ``ranked_values`` that linearly interpolates at position ``level * (n - 1)``."""
    # Represent positions as exact fractions, because 0.7 * 90 is slightly less than 63 in floating point.
    numerator, denominator = Fraction(level).limit_denominator(10**6).as_integer_ratio()
    position = f"{numerator} * (n_values - 1)"
    lower = f"double(min({value}) FILTER (WHERE through * {denominator} > {position}))"
    upper = f"double(min({value}) FILTER (WHERE (through - 1) * {denominator} >= {position}))"
    fraction = f"pmod(max({position}), {denominator}) / {denominator}"
    return f"least({lower} + {fraction} * ({upper} - {lower}), {upper})"


def weighted_count_if(condition: str = "true") -> str:
    """Return a SQL aggregate over value counts that counts the original rows matching ``condition``."""
    return f"coalesce(sum(count) FILTER (WHERE {condition}), 0)"


def compute_exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    levels: Mapping[str, float],
    **aggregates: str,
) -> DataFrame:
    """Compute each group's non-null count ``n``, one quantile per named level and any ``aggregates`` of ``value``.

    The input is scanned twice. The first pass uses a sketch to bracket each quantile. The second shuffles and
    sorts only the distinct values inside the brackets and just counts the rest. If the counts show that a
    target rank fell outside its bracket, that group falls back to a full ranking.
    """
    values_df = rows.select(*keys, *named({"value": value}))
    unit_counts_df = values_df.selectExpr("*", "value AS lowest", "1 AS count")
    sketches_df = values_df.groupBy(*keys).agg(
        *named(
            {"n": "count(value)", "edges": _bracket_bounds_expr(levels), **aggregates}
        )
    )
    return _select_quantiles(
        values_df, sketches_df, keys, levels, aggregates, lambda _: unit_counts_df
    )


def compute_column_quantiles(
    table: DataFrame,
    columns: Sequence[str],
    levels: Mapping[str, float],
    **aggregates: str,
) -> DataFrame:
    """Like ``compute_exact_quantiles``, but for multiple numeric columns, keyed by column ``position``.

    Sketching is expensive per value, so it runs on a sample in a separate pass. The final pass counts all values.
    """

    def count_ranges(bounds_df: DataFrame) -> DataFrame:
        return count_cells(
            table, columns, dict(bounds_df.select("position", "edges").collect())
        )

    values_df = cells(table, columns, "double").select("position", "value")
    stats_df = values_df.groupBy("position").agg(
        *named({"n": "count(value)", **aggregates})
    )
    edges_df = (
        thinned_cells(table, columns, SKETCH_STRIDE)
        .groupBy("position")
        .agg(*named({"edges": _bracket_bounds_expr(levels)}))
    )
    # Spark and NumPy both sort NaN last, so a bracket from -Infinity to NaN covers every value.
    unbounded_edges = f"flatten(array_repeat(array(double('-Infinity'), double('NaN')), {len(levels)}))"
    edges_expr = f"coalesce(if(n >= {MIN_BRACKETED_VALUES * SKETCH_STRIDE}, edges, NULL), {unbounded_edges}) AS edges"
    sketches_df = stats_df.join(edges_df, "position", "left").selectExpr(
        "* EXCEPT (edges)", edges_expr
    )
    return _select_quantiles(
        values_df, sketches_df, ["position"], levels, aggregates, count_ranges
    )


def _bracket_bounds_expr(levels: Mapping[str, float]) -> str:
    """Return a SQL aggregate for the lower and upper bounds of the bracket around each level."""
    ranks = (
        min(max(level + sign * BRACKET_MARGIN, 0.0), 1.0)
        for level in levels.values()
        for sign in (-1, 1)
    )
    return f"percentile_approx(double(value), array({', '.join(map(literal, ranks))}), {SKETCH_ACCURACY})"


def _select_quantiles(
    values_df: DataFrame,
    sketches: DataFrame,
    keys: Sequence[str],
    levels: Mapping[str, float],
    aggregates: Mapping[str, str],
    count_ranges: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Select exact quantiles using the sketched brackets, fully ranking any group where a bracket misses.

    ``count_ranges`` takes the per-group ``sketches`` and returns a ``count`` per range from ``lowest`` to ``value``.
    """
    sketches = Lookup.of(
        sketches, n_large=f"count_if(n >= {get_skew_threshold(values_df)})"
    )
    groups_df = sketches.for_join
    skewed_keys = None if sketches.found["n_large"] else ()

    agg_exprs = {
        "n": "max(n_values)",
        **{name: quantile_expr(level) for name, level in levels.items()},
    }
    # The true quantile lies between those computed from the range minima and maxima, so it is exact if they agree.
    is_exact = " AND ".join(
        f"{quantile_expr(level)} <=> {quantile_expr(level, 'lowest')}"
        for level in levels.values()
    )
    bracketed_df = _count_by_bracket(
        join_groups(count_ranges(sketches.rows), groups_df, keys), keys, len(levels)
    )
    ranked_df = ranked_values(bracketed_df, keys, skewed_keys)
    quantiles_df, metrics = checkpoint_with_metrics(
        ranked_df.groupBy(*keys).agg(*named(agg_exprs | {"hit": is_exact})),
        missed="count_if(NOT hit)",
    )
    if metrics["missed"]:
        unresolved_df = join_groups(
            values_df,
            Lookup.of(quantiles_df.where("NOT hit").select(*keys)).for_join,
            keys,
            "left_semi",
        )
        fallback_df = (
            compute_distribution(unresolved_df, keys, "value")
            .groupBy(*keys)
            .agg(*named(agg_exprs))
        )
        quantiles_df = quantiles_df.where("hit").drop("hit").unionByName(fallback_df)
    if aggregates:
        quantiles_df = join_groups(
            quantiles_df, groups_df.select(*keys, *aggregates), keys
        )
    return quantiles_df.select(*keys, "n", *levels, *aggregates)


def _count_by_bracket(
    values_df: DataFrame, keys: Sequence[str], n_brackets: int
) -> DataFrame:
    """Count rows per distinct value inside the brackets, and per range from ``lowest`` to ``value`` outside them."""
    brackets = [
        (f"edges[{2 * index}]", f"edges[{2 * index + 1}]")
        for index in range(n_brackets)
    ]
    in_bracket = " OR ".join(
        f"value BETWEEN {low} AND {high}" for low, high in brackets
    )
    bucket_exprs = {
        "stretch": " + ".join(f"int(value > {high})" for _, high in brackets),
        "kept": f"if(n < {MIN_BRACKETED_VALUES} OR {in_bracket}, value, NULL)",
    }
    agg_exprs = {"lowest": "min(lowest)", "value": "max(value)", "count": "sum(count)"}
    return (
        values_df.groupBy(*keys, *named(bucket_exprs))
        .agg(*named(agg_exprs))
        .drop(*bucket_exprs)
    )


def compute_distribution(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute ``ranked_values`` for an expression. Equal values are pre-aggregated before the shuffle."""
    return ranked_values(rows.groupBy(*keys, *named({"value": value})).count(), keys)
