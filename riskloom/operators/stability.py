"""Population stability index (PSI): compare later populations with the training population, bin by bin.

A KS test detects whether a feature drifted. These tables also show where it shifted, account for missing values, and
give an index that does not grow with sample size. Only per-bin counts and values next to a bin edge are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.sql import flag, inline_rows, literal, map_lookup, named
from riskloom.operators.quantiles import compute_column_quantiles, weighted_count_if
from riskloom.operators.tables import count_cells, with_feature_names
from riskloom.sources.checkpoints import checkpoint

BINS = 10
MISSING_BIN = 0

# Bin shares are floored at this value to avoid log(0) for empty bins.
MIN_BIN_SHARE = 1e-4

# Standard PSI thresholds in credit scoring.
MODERATE_SHIFT, MAJOR_SHIFT = 0.1, 0.25


def compute_bin_shares(
    df: DataFrame,
    columns: Sequence[str],
    baseline: str,
    comparisons: Sequence[str],
    bins: int = BINS,
) -> DataFrame:
    """Return row counts and shares against the baseline for each numeric column, comparison ``population`` and ``bin``.

    ``df`` should already be materialized. Bins are 1-based and right-closed, with edges at the exact quantiles of the
    ``baseline`` population, so ties leave some bins empty. Nulls go to ``MISSING_BIN``. ``lowest`` and ``highest``
    are the baseline's minimum and maximum in the bin, and ``contribution`` is the bin's PSI term. Bins that are empty
    in both populations are omitted, as are empty populations. An empty baseline produces an empty result.
    """
    if bins < 2:
        raise ValueError(f"shares need at least two bins, got {bins}")
    quantiles = {f"edge_{i}": i / bins for i in range(1, bins)}
    # One row per column, so neither the broadcast nor the brackets grow with the table.
    edges_df = checkpoint(
        compute_column_quantiles(
            df.where(f"population = {literal(baseline)}"), columns, quantiles
        )
    )
    brackets = {
        row.position: [
            row[edge] for edge in quantiles for _ in range(2) if row[edge] is not None
        ]
        for row in edges_df.collect()
    }
    population_ids = {
        name: i for i, name in enumerate(dict.fromkeys([baseline, *comparisons]))
    }
    runs_df = count_cells(
        df,
        columns,
        brackets,
        side=f"coalesce({map_lookup('population', population_ids)}, -1)",
    )

    bin_expr = f"if(value IS NULL, {MISSING_BIN}, 1 + {' + '.join(flag(f'value > {edge}') for edge in quantiles)})"
    counts = {
        f"n_{i}": weighted_count_if(f"side = {population_ids[name]}")
        for i, name in enumerate([baseline, *comparisons])
    }
    bounds = {
        "lowest": "min(if(side = 0, lowest, NULL))",
        "highest": "max(if(side = 0, value, NULL))",
    }
    joined_df = runs_df.join(edges_df.hint("broadcast"), "position")
    bin_counts_df = joined_df.groupBy("position", *named({"bin": bin_expr})).agg(
        *named(counts | bounds)
    )

    shares = (
        f"try_divide({count}, sum({count}) OVER (PARTITION BY position)) AS share_{count}"
        for count in counts
    )
    population_rows = (
        {"population": literal(name), "n": f"n_{i}", "share": f"share_n_{i}"}
        for i, name in enumerate(comparisons, 1)
    )
    comparison_df = bin_counts_df.selectExpr("*", *shares).selectExpr(
        "position",
        "bin",
        *bounds,
        "n_0 AS n_baseline",
        "share_n_0 AS baseline_share",
        inline_rows(population_rows),
    )
    actual, expected = (
        f"greatest({share}, {literal(MIN_BIN_SHARE)})"
        for share in ("share", "baseline_share")
    )
    non_empty_df = with_feature_names(
        comparison_df.where("share IS NOT NULL AND n + n_baseline > 0"), columns
    )
    return non_empty_df.selectExpr(
        "*", f"({actual} - {expected}) * ln({actual} / {expected}) AS contribution"
    )


def compute_psi(shares_df: DataFrame) -> DataFrame:
    """Aggregate ``compute_bin_shares`` output into counts, ``psi`` and ``shift`` severity per feature and population.

    ``psi_missing`` is the contribution of the null rate, which points to a data feed issue rather than customer drift.
    """
    aggregates = {
        "n_baseline": "sum(n_baseline)",
        "n": "sum(n)",
        "psi": "sum(contribution)",
        "psi_missing": f"sum(if(bin = {MISSING_BIN}, contribution, 0))",
    }
    shift = f"CASE WHEN psi >= {MAJOR_SHIFT} THEN 'major' WHEN psi >= {MODERATE_SHIFT} THEN 'moderate' ELSE 'none' END"
    return (
        shares_df.groupBy("feature", "population")
        .agg(*named(aggregates))
        .selectExpr("*", f"{shift} AS shift")
    )
