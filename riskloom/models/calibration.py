"""Probability calibration: method comparison and a fitted calibrator that can be saved and loaded."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame

from riskloom.functions.sql import literal, is_in
from riskloom.models.isotonic import apply_isotonic, fit_isotonic
from riskloom.models.sigmoid import apply_sigmoid, calibration_expr, fit_sigmoid
from riskloom.operators.deciles import decile_summary, risk_groups
from riskloom.operators.metrics import compute_model_metrics
from riskloom.operators.splits import IS_HELD_OUT
from riskloom.operators.tables import Lookup, union_all
from riskloom.session import run_concurrently
from riskloom.sources.checkpoints import checkpoint
from riskloom.sources.outputs import Outputs

log = logging.getLogger(__name__)

UNCALIBRATED = "none"

_FIT_FUNCTIONS = {"sigmoid": fit_sigmoid, "isotonic": fit_isotonic}
_APPLY_FUNCTIONS = {"sigmoid": apply_sigmoid, "isotonic": apply_isotonic}


@dataclass(frozen=True)
class Calibrator:
    """The calibration method and fitted parameter table for a single model."""

    method: str
    parameters: Lookup | None = None

    @classmethod
    def fit(cls, scored_df: DataFrame, method: str) -> Self:
        """Fit on the val split, falling back to ``UNCALIBRATED`` if no fit is possible."""
        parameters = _FIT_FUNCTIONS[method](scored_df.where("split = 'val'"), ["split"])
        if parameters.found["n"] == 0:
            log.warning(
                "the validation split lacks good or bad loans, so the scores stay uncalibrated"
            )
            return cls(UNCALIBRATED)
        return cls(method, parameters)

    def transform(self, scored_df: DataFrame) -> DataFrame:
        """Calibrate the ``p`` column and add the result as ``p_calibrated``."""
        if self.method == UNCALIBRATED:
            return scored_df.selectExpr("*", "p AS p_calibrated")
        if self.method == "isotonic":
            return apply_isotonic(scored_df, self.parameters, [])
        [curve] = self.parameters.rows.collect()
        sigmoid_expr = calibration_expr(
            "p", literal(curve.slope), literal(curve.intercept)
        )
        return scored_df.selectExpr("*", f"{sigmoid_expr} AS p_calibrated")

    def save(self, folder: Outputs) -> None:
        if self.parameters:
            folder.write_table("calibration", self.parameters.rows)

    @classmethod
    def load(cls, folder: Outputs, method: str) -> Self:
        return cls(
            method,
            (
                None
                if method == UNCALIBRATED
                else Lookup.of(folder.read_table("calibration"))
            ),
        )


def use_calibrated_score(calibrated_df: DataFrame) -> DataFrame:
    """Replace ``p`` with ``p_calibrated`` so that the evaluation operators use the calibrated score."""
    return calibrated_df.drop("p").withColumnRenamed("p_calibrated", "p")


def cross_calibrate(
    scored_df: DataFrame,
    keys: Sequence[str],
    fit_splits: Sequence[str] = ("val", "test"),
) -> DataFrame:
    """Calibrate each held-out split once per ``method``, fitting on the other held-out split (``fitted_on``)."""
    group_cols = [*keys, "fitted_on"]
    held_out_df = scored_df.where(IS_HELD_OUT)
    fit_df = held_out_df.where(is_in("split", fit_splits)).withColumnRenamed(
        "split", "fitted_on"
    )
    eval_df = held_out_df.selectExpr(
        *keys, "if(split = 'val', 'test', 'val') AS fitted_on", "id", "y", "p"
    )

    def fit_and_apply(method: str) -> DataFrame:
        df = use_calibrated_score(
            _APPLY_FUNCTIONS[method](
                eval_df, _FIT_FUNCTIONS[method](fit_df, group_cols), group_cols
            )
        )
        return df.selectExpr(
            *keys, f"{literal(method)} AS method", "fitted_on", "id", "y", "p"
        )

    return checkpoint(
        union_all(
            run_concurrently(
                scored_df.sparkSession,
                *(partial(fit_and_apply, name) for name in _FIT_FUNCTIONS),
            )
        )
    )


def compare_methods(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute metrics and distinct deciles after ``cross_calibrate``, for groups with both classes in both splits."""
    calibrated_df = cross_calibrate(scored_df, keys)
    group_cols = [*keys, "method", "fitted_on"]
    metrics_df, deciles_df = run_concurrently(
        scored_df.sparkSession,
        lambda: compute_model_metrics(
            calibrated_df, group_cols, ["n", "auc", "ks", "brier", "log_loss"]
        ),
        lambda: decile_summary(
            risk_groups(calibrated_df, group_cols), group_cols
        ).select(*group_cols, "distinct_deciles"),
    )
    auc_count_expr = f"count(auc) OVER (PARTITION BY {', '.join(keys)}) AS judged"
    return (
        metrics_df.join(deciles_df, group_cols)
        .selectExpr("*", auc_count_expr)
        .where(f"judged = {2 * len(_FIT_FUNCTIONS)}")
        .drop("judged")
    )
