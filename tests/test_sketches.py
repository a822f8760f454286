"""Compare sketch-based estimates with exact results."""

import numpy as np
import pytest

from riskloom.operators.metrics import compute_model_metrics
from riskloom.operators.sketches import estimate_ranking_metrics
from riskloom.plans.evaluation import approx_ranking_metrics
from riskloom.plans.evaluation_sql import EVALUATION_REPORT
from riskloom.plans.intake import approx_column_profile
from riskloom.plans.intake_sql import FILLED_VALUES
from riskloom.plans.monitoring import approx_feature_drift
from riskloom.plans.monitoring_sql import EXACT_SHIFT_TO_APPLICANTS
from riskloom.plans.policy import approx_policy_thresholds
from tests.support import (
    index_by_key,
    run_sql,
    run_queries_concurrently,
    read_score_groups,
)


@pytest.fixture(scope="module", params=["sample_dir", "unruly_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, folder):
    queries = (
        approx_column_profile,
        approx_policy_thresholds,
        approx_ranking_metrics,
        approx_feature_drift,
    )
    return run_queries_concurrently(spark, folder, *queries)


def pair_by_key(estimates, exact, *keys):
    estimates, exact = index_by_key(estimates, *keys), index_by_key(exact, *keys)
    assert estimates.keys() == exact.keys()
    return [(row, exact[key]) for key, row in estimates.items()]


def assert_ranking_is_close(estimate, exact):
    assert (estimate["n"], estimate["bads"]) == (exact["n"], exact["bads"])
    assert [estimate["auc"], estimate["ks"]] == pytest.approx(
        [exact["auc"], exact["ks"]], abs=0.001
    )


def test_approx_distinct_counts_are_within_tolerance(results, folder):
    for estimate, exact in pair_by_key(
        results["approx_column_profile"],
        run_sql(FILLED_VALUES, folder),
        "base",
        "coluna",
    ):
        assert estimate["n_filled"] == exact["n_filled"] >= estimate["n_distinct"]
        assert estimate["n_distinct"] == pytest.approx(exact["n_distinct"], rel=0.03)


def test_approx_threshold_ranks_are_within_tolerance(results, folder):
    groups = read_score_groups(folder, "model", "split")
    thresholds = index_by_key(results["approx_policy_thresholds"], "model", "split")
    assert thresholds.keys() == groups.keys()
    for key, scores in groups.items():
        assert thresholds[key]["n"] == len(scores)
        for name, level in {"t_low": 0.70, "t_med": 0.90, "t_high": 0.97}.items():
            assert (
                np.sum(scores.p < thresholds[key][name])
                <= (level + 0.001) * len(scores) + 1
            )
            assert (
                np.sum(scores.p <= thresholds[key][name])
                >= (level - 0.001) * len(scores) - 1
            )


def test_approx_ranking_metrics_are_within_tolerance(results, folder):
    for pair in pair_by_key(
        results["approx_ranking_metrics"],
        run_sql(EVALUATION_REPORT, folder),
        "model",
        "split",
    ):
        assert_ranking_is_close(*pair)


def test_approx_feature_drift_is_within_tolerance(results, folder):
    exact_drift = run_sql(EXACT_SHIFT_TO_APPLICANTS, folder)
    for estimate, exact in pair_by_key(
        results["approx_feature_drift"], exact_drift, "feature"
    ):
        assert (estimate["n_train"], estimate["n_score"]) == (
            exact["n_earlier"],
            exact["n_later"],
        )
        assert estimate["ks_stat"] == pytest.approx(exact["ks_stat"], abs=0.004)
        assert estimate["shifted"] == (estimate["ks_stat"] > 0.1)


def test_approx_ranking_metrics_stay_accurate_beyond_sketch_capacity(spark):
    loans_df = spark.range(200_000, numPartitions=16).selectExpr(
        "rand(1) AS risk", "rand(2) AS luck"
    )
    scored_df = loans_df.selectExpr(
        "int(luck < risk / 5) AS y",
        "stack(2, 'narrow', 0.004 + risk / 1e9, 'tied', greatest(risk, 0.4D)) AS (k, p)",
    )
    for pair in pair_by_key(
        estimate_ranking_metrics(scored_df, ["k"]),
        compute_model_metrics(scored_df, ["k"]),
        "k",
    ):
        assert_ranking_is_close(*pair)
