"""Test calibration methods against their optimality conditions and textbook formulas."""

import numpy as np
import pandas as pd
import pytest

from riskloom.models import isotonic
from riskloom.models.calibration import Calibrator
from riskloom.models.sigmoid import fit_sigmoid
from riskloom.operators.kernels import minimize_newton
from riskloom.operators.slices import MIN_SLICE_ROWS_CONF
from riskloom.plans import calibration
from tests.support import (
    assert_same_rows,
    index_by_key,
    create_df,
    pairwise_auc,
    collect_records,
    run_queries_concurrently,
    read_score_groups,
    new_session_with_conf,
)


@pytest.fixture(scope="module")
def results(spark, unruly_dir):
    return run_queries_concurrently(
        spark,
        unruly_dir,
        calibration.platt_calibration,
        calibration.isotonic_calibration,
        calibration.platt_variant_check,
        calibration.calibration_comparison,
        calibration.calibrated_score_histogram,
    )


@pytest.fixture(scope="module")
def groups(unruly_dir):
    return read_score_groups(unruly_dir, "model", "split")


def logit(p):
    clipped = np.clip(np.asarray(p), 1e-7, 1 - 1e-7)
    return np.log(clipped / (1 - clipped))


def sigmoid(z):
    return np.exp(-np.logaddexp(0, -z))


def root(increasing_fn, low, high):
    for _ in range(70):
        middle = (low + high) / 2
        low, high = (middle, high) if increasing_fn(middle) < 0 else (low, middle)
    return low


def reference_sigmoid_fit(x, y, c):
    """Fit an L2-regularized logistic regression on unbinned rows by nested bisection on the two gradients."""
    x, y = np.asarray(x), np.asarray(y)
    center = np.median(x)

    def solve_intercept(slope):
        return root(
            lambda intercept: np.sum(sigmoid(slope * (x - center) + intercept) - y),
            -1e6,
            1e6,
        )

    slope = root(
        lambda a: np.sum(
            (sigmoid(a * (x - center) + solve_intercept(a)) - y) * (x - center)
        )
        + a / c,
        -3e4,
        3e4,
    )
    return slope, solve_intercept(slope) - slope * center


def reference_isotonic_fit(fit_df, p):
    """Fit an isotonic regression with the min-max formula and interpolate it at ``p``."""
    points = fit_df.groupby("p").y.agg(["sum", "count"])
    cum_bads, cum_counts = (
        np.append(0, points[name].cumsum()) for name in ("sum", "count")
    )
    fitted = [
        (
            (cum_bads[None, i + 1 :] - cum_bads[: i + 1, None])
            / (cum_counts[None, i + 1 :] - cum_counts[: i + 1, None])
        )
        .min(1)
        .max()
        for i in range(len(points))
    ]
    return np.interp(p, points.index, fitted)


def fit_and_calibrate(method, fit_df, p):
    if method == "isotonic":
        return reference_isotonic_fit(fit_df, p)
    slope, intercept = reference_sigmoid_fit(logit(fit_df.p), fit_df.y, 1e6)
    return sigmoid(slope * logit(p) + intercept)


@pytest.mark.parametrize(
    ("query", "method", "classes"),
    [("platt", "sigmoid", 2), ("isotonic", "isotonic", 1)],
)
def test_all_splits_are_calibrated_with_validation_fit(
    results, groups, query, method, classes
):
    actual = pd.DataFrame(results[f"{query}_calibration"])
    fitted_models = {
        model
        for (model, split), group in groups.items()
        if split == "val" and group.y.nunique() >= classes
    }
    assert len(actual) == sum(
        len(group) for (model, _), group in groups.items() if model in fitted_models
    )
    for model, group in actual.groupby("model"):
        expected = fit_and_calibrate(method, groups[model, "val"], group.p)
        assert group.p_calibrated.tolist() == pytest.approx(expected, abs=1e-8)


def test_platt_variants_match_reference(results, groups):
    assert len(results["platt_variant_check"]) == 10
    for row in results["platt_variant_check"]:
        val_df = groups[row["model"], "val"]
        x, c = (val_df.p, 1) if row["variant"] == "naive" else (logit(val_df.p), 1e6)
        slope, intercept = reference_sigmoid_fit(x, val_df.y, c)
        assert [row["slope"], row["intercept"]] == pytest.approx(
            [slope, intercept], abs=1e-7
        )
        if row["model"] == "constant":
            assert (row["slope"], row["correlation"], row["inverted"]) == (
                0,
                None,
                True,
            )
        else:
            assert row["correlation"] == pytest.approx(
                np.corrcoef(val_df.p, sigmoid(slope * x + intercept))[0, 1]
            )
            assert row["inverted"] == (slope < 0)


def test_methods_are_evaluated_on_held_out_split(results, groups):
    assert len(results["calibration_comparison"]) == 20
    for row in results["calibration_comparison"]:
        eval_df = groups[row["model"], "test" if row["fitted_on"] == "val" else "val"]
        p = fit_and_calibrate(
            row["method"], groups[row["model"], row["fitted_on"]], eval_df.p
        )
        decile = np.maximum(1, np.ceil(10 * np.arange(len(p)) / (len(p) - 1)))
        assert row["n"] == len(eval_df)
        assert [row["auc"], row["brier"]] == pytest.approx(
            [pairwise_auc(p, eval_df.y), np.mean((p - eval_df.y) ** 2)]
        )
        assert (
            row["distinct_deciles"]
            == pd.Series(np.sort(p)).groupby(decile).mean().round(5).nunique()
        )


def test_histogram_counts_calibrated_test_scores(results, groups):
    bins = index_by_key(results["calibrated_score_histogram"], "model", "method", "bin")
    for method in ("sigmoid", "isotonic"):
        p = fit_and_calibrate(
            method, groups["narrow", "val"], groups["narrow", "test"].p
        )
        bin_indices = np.minimum(np.floor(60 * (p - p.min()) / np.ptp(p)), 59).astype(
            int
        )
        assert [
            bins["narrow", method, bin_number]["n"] for bin_number in range(1, 61)
        ] == np.bincount(bin_indices).tolist()


def test_isotonic_result_is_unchanged_when_sliced_and_not_inlined(
    spark, unruly_dir, results, monkeypatch
):
    monkeypatch.setattr(isotonic, "MAX_INLINE_STEPS", 0)
    monkeypatch.setattr(isotonic, "MERGED_SLICES", 4)
    session = new_session_with_conf(
        spark,
        {MIN_SLICE_ROWS_CONF: "8", "spark.sql.execution.arrow.maxRecordsPerBatch": "5"},
    )
    sliced_df = calibration.isotonic_calibration(session, unruly_dir)
    assert_same_rows(sliced_df, results["isotonic_calibration"], tolerance=0)


def test_sigmoid_matches_reference_for_clustered_steep_and_separable_scores(
    spark, caplog
):
    rng = np.random.default_rng(5)
    clustered_logits = rng.normal(-2, 0.05, 3000)
    narrow_logits = rng.normal(-5, 0.0005, 3000)
    samples = {
        "crowded": (
            sigmoid(clustered_logits),
            rng.random(3000) < sigmoid(20 * (clustered_logits + 2) - 1),
        ),
        "steep": (
            sigmoid(narrow_logits),
            rng.random(3000) < sigmoid(4000 * (narrow_logits + 5)),
        ),
        "separable": (np.array([0.0, 0.2, 0.3, 1.0]), np.array([0, 0, 1, 1])),
        "inverted": (np.array([0.1, 0.2, 0.3, 0.4]), np.array([1, 0, 1, 0])),
    }
    rows = [
        (name, float(p), int(y))
        for name, sample in samples.items()
        for p, y in zip(*sample)
    ]
    curves = index_by_key(
        fit_sigmoid(create_df(spark, "k string, p double, y int", rows), ["k"]).rows,
        "k",
    )
    for name, (p, y) in samples.items():
        expected = reference_sigmoid_fit(logit(p), y, 1e6)
        assert [curves[name]["slope"], curves[name]["intercept"]] == pytest.approx(
            expected, rel=1e-6
        )
    assert "1 calibration curve(s) have a slope of 0 or less" in caplog.text


def test_solvers_raise_on_non_convergence(spark, monkeypatch):
    with pytest.raises(ArithmeticError, match="did not converge"):
        minimize_newton(
            lambda weights: (-weights[0], -np.ones(1), np.eye(1)),
            np.zeros(1),
            np.zeros(1),
        )
    monkeypatch.setattr("riskloom.models.sigmoid.MAX_BINNINGS", 1)
    with pytest.raises(ArithmeticError, match="still steepening"):
        fit_sigmoid(
            create_df(spark, "k int, p double, y int", [(0, 0.49, 0), (0, 0.51, 1)]),
            ["k"],
        )


def test_calibration_is_skipped_when_validation_has_one_class(spark, caplog):
    scored_df = create_df(
        spark, "split string, p double, y int", [("val", 0.25, 0), ("test", 0.5, 1)]
    )
    calibrator = Calibrator.fit(scored_df, "sigmoid")
    assert calibrator.method == "none"
    assert [
        row["p_calibrated"] for row in collect_records(calibrator.transform(scored_df))
    ] == [0.25, 0.5]
    assert "stay uncalibrated" in caplog.text
