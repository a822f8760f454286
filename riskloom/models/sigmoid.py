"""Platt scaling: fit a logistic curve to a score for any number of groups in one pass.

Spark aggregates each group to the moments of its scores in narrow bins. Within a bin the curve is
cubic up to rounding error, so the moments give the same loss as the raw rows, and the solver
iterates on a bounded-size summary instead of repeatedly scanning the data.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.probability import logit, sigmoid
from riskloom.functions.sql import inline_rows, literal, named
from riskloom.operators.kernels import logistic_curve
from riskloom.operators.slices import SlicedRows
from riskloom.operators.tables import Lookup

log = logging.getLogger(__name__)

# The L2 penalty is slope^2 / (2 C). A large C keeps the slope finite with negligible shrinkage.
PLATT_C = 1e6

# Input expression and C for the correct calibration (on log-odds) and the common mistake (on raw probabilities).
SIGMOID_VARIANTS = {"logit": (logit("p"), PLATT_C), "naive": ("p", 1.0)}

# Bins span 1/1024 in log-odds and are clipped where the curve saturates: at most 81,921 per group.
BINS_PER_UNIT = 1024
SATURATION_LOG_ODDS = 40

# Initial bins assume a slope of 1. A curve steeper than assumed by more than this factor is rebinned and refitted.
MAX_STEEPENING = 32
MAX_BINNINGS = 8


def fit_sigmoid(scored: DataFrame, keys: Sequence[str]) -> Lookup:
    """Fit ``slope`` and ``intercept`` on the log-odds of ``p`` for each group that has both classes."""
    rows = scored.selectExpr(
        *keys, "y", f"{logit('p')} AS x", f"{literal(PLATT_C)} AS c"
    )
    curves = _fit_curves(rows, keys)
    if n_inverted := curves.found["inverted"]:
        log.warning(
            "%d calibration curve(s) have a slope of 0 or less and do not keep the scores' order",
            n_inverted,
        )
    return curves


def calibration_expr(p: str, slope: str, intercept: str) -> str:
    """Return the SQL expression for a calibrated probability."""
    return sigmoid(f"{slope} * {logit(p)} + {intercept}")


def apply_sigmoid(scored: DataFrame, curves: Lookup, keys: Sequence[str]) -> DataFrame:
    """Add ``p_calibrated``, ``slope`` and ``intercept``, dropping rows whose group has no curve."""
    return scored.join(curves.for_join, list(keys)).selectExpr(
        *scored.columns,
        f"{calibration_expr('p', 'slope', 'intercept')} AS p_calibrated",
        "slope",
        "intercept",
    )


def compare_variants(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit each of ``SIGMOID_VARIANTS`` per group and report the correlation of its output with the raw score."""
    variants = inline_rows(
        {"variant": literal(name), "x": x, "c": literal(c)}
        for name, (x, c) in SIGMOID_VARIANTS.items()
    )
    rows = scored.selectExpr(*keys, "y", "p", variants)
    group_keys = [*keys, "variant"]
    pearson = "try_divide(covar_pop(p, fitted), stddev_pop(p) * stddev_pop(fitted))"
    correlation = (
        f"if(min(fitted) < max(fitted), greatest(-1D, least({pearson}, 1D)), NULL)"
    )
    return (
        rows.join(_fit_curves(rows, group_keys).for_join, group_keys)
        .selectExpr("*", f"{sigmoid('slope * x + intercept')} AS fitted")
        .groupBy(*group_keys, "slope", "intercept")
        .agg(*named({"correlation": correlation}))
        .selectExpr("*", "slope <= 0 AS inverted")
    )


def _fit_curves(rows: DataFrame, keys: Sequence[str]) -> Lookup:
    """Fit one curve per group on ``(x, y, c)`` rows and record the number of ``inverted`` curves."""
    rows_with_curve = rows.selectExpr("*", "1D AS slope", "0D AS intercept")
    for _ in range(MAX_BINNINGS):
        fitted = SlicedRows(_compute_moments(rows_with_curve, keys), list(keys)).apply(
            logistic_curve, ["bin"], "slope double, intercept double, binned_for double"
        )
        too_steep = f"count_if(abs(slope) > {MAX_STEEPENING} * binned_for)"
        curves = Lookup.of(fitted, too_steep=too_steep, inverted="count_if(slope <= 0)")
        if not curves.found["too_steep"]:
            return curves
        rows_with_curve = rows.join(curves.for_join, list(keys))
    raise ArithmeticError(
        f"a calibration curve was still steepening after {MAX_BINNINGS} passes"
    )


def _compute_moments(rows_with_curve: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute counts and moments of x per group and bin, binning on the log-odds from the provisional curve."""
    log_odds = "if(abs(slope) > 1, slope * x + intercept, x)"
    bin_expr = f"floor({BINS_PER_UNIT} * least(greatest({log_odds}, -{SATURATION_LOG_ODDS}), {SATURATION_LOG_ODDS}))"
    moments = {
        "n": "count(*)",
        "bads": "count_if(y = 1)",
        # Clamp means to the bin's range so that tied scores yield their exact value.
        "center": "least(greatest(avg(x), min(x)), max(x))",
        "bad_center": "least(greatest(avg(if(y = 1, x, NULL)), min(x)), max(x))",
        "deviation": "stddev_pop(x)",
        "asymmetry": "coalesce(skewness(x), 0D)",
        "c": "max(c)",
        "binned_for": "greatest(max(abs(slope)), 1D)",
    }
    return rows_with_curve.groupBy(*keys, *named({"bin": bin_expr})).agg(
        *named(moments)
    )
