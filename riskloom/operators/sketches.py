"""Single-pass estimates from quantile sketches, for tables too large to rank in full.

A sample is summarized by its values at ``k`` evenly spaced ranks. The error in its CDF is then at most
``1 / (2 k)`` plus the sketch's rank error, regardless of ties and outliers. The error in the AUC or KS
between two samples is at most twice that. Only the sketches are shuffled.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import flag, inline_rows, literal, named
from riskloom.operators.metrics import AUC, KS, with_cumulative_counts
from riskloom.operators.tables import union_all

QUANTILE_ACCURACY = 10_000
RANKING_POINTS = 2_000
SHIFT_POINTS = 400


def estimate_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, levels: Mapping[str, float]
) -> DataFrame:
    """Estimate each group's quantiles with a rank error of at most 0.0001. The count ``n`` is exact."""
    levels_sql = ", ".join(map(literal, levels.values()))
    agg_exprs = {
        "n": f"count({value})",
        "found": f"percentile_approx({value}, array({levels_sql}), {QUANTILE_ACCURACY})",
    }
    quantile_exprs = {name: f"found[{index}]" for index, name in enumerate(levels)}
    return (
        df.groupBy(*keys)
        .agg(*named(agg_exprs))
        .select(*keys, "n", *named(quantile_exprs))
    )


def estimate_ranking_metrics(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate each group's ``auc`` and ``ks`` to within 0.001. The counts ``n`` and ``bads`` are exact."""
    sketches_df = scored_df.groupBy(*keys, *named({"side": flag("y = 1")})).agg(
        *named(_sketch_exprs("p", RANKING_POINTS))
    )
    return _compare_sketches(sketches_df, keys).selectExpr(
        *keys, "n_0 + n_1 AS n", "n_1 AS bads", "auc", "ks"
    )


def estimate_drift(
    baseline_df: DataFrame, current_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Estimate ``ks_stat`` to within 0.004 for each column with values in both tables. Non-null counts are exact."""
    combined_df = union_all(
        df.selectExpr(f"{side} AS side", *columns)
        for side, df in enumerate([baseline_df, current_df])
    )
    column_sketches_expr = inline_rows(
        {"feature": literal(name), **_sketch_exprs(f"double({name})", SHIFT_POINTS)}
        for name in columns
    )
    return (
        _compare_sketches(
            combined_df.groupBy("side").agg(F.expr(column_sketches_expr)), ["feature"]
        )
        .where("ks IS NOT NULL")
        .selectExpr("feature", "n_0 AS n_before", "n_1 AS n_after", "ks AS ks_stat")
    )


def _sketch_exprs(value: str, n_points: int) -> dict[str, str]:
    ranks = ", ".join(repr((index + 0.5) / n_points) for index in range(n_points))
    return {
        "size": f"count({value})",
        "points": f"percentile_approx({value}, cast(split('{ranks}', ', ') AS array<double>), {5 * n_points})",
    }


def _compare_sketches(sketches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute AUC and KS between each group's side 1 and side 0 sketches, along with both sample sizes."""
    size_exprs = {f"n_{side}": f"max(if(side = {side}, size, 0))" for side in (0, 1)}
    counts_df = (
        sketches_df.selectExpr(*keys, "side", "size", "explode(points) AS p")
        .groupBy(*keys, "p")
        .agg(
            *named(
                {
                    "bads": "count_if(side = 1)",
                    "goods": "count_if(side = 0)",
                    **size_exprs,
                }
            )
        )
    )
    agg_exprs = {**{name: f"max({name})" for name in size_exprs}, "auc": AUC, "ks": KS}
    return with_cumulative_counts(counts_df, keys).groupBy(*keys).agg(*named(agg_exprs))
