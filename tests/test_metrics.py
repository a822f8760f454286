import numpy as np
import pytest
from riskloom.operators.distributions import compute_histogram
from riskloom.operators.metrics import compute_model_metrics
from tests.support import index_by_key, create_df, pairwise_auc


def test_metrics_match_reference_formulas(strained_spark):
    rng = np.random.default_rng(0)
    p = np.round(rng.random(300), 1)
    y = (rng.random(300) < p).astype(int)
    rows = [("mixed", *pair) for pair in zip(p.tolist(), y.tolist())] + [
        ("all good", 0.2, 0),
        ("all good", 0.4, 7),
    ]
    result = index_by_key(
        compute_model_metrics(
            create_df(strained_spark, "k string, p double, y int", rows), ["k"]
        ),
        "k",
    )

    clipped_p = np.clip(p, 1e-9, 1 - 1e-9)
    expected = {
        "auc": pairwise_auc(p, y),
        "ks": max(
            abs(np.mean(p[y == 1] <= threshold) - np.mean(p[y == 0] <= threshold))
            for threshold in p
        ),
        "ap": np.mean([y[p >= threshold].mean() for threshold in p[y == 1]]),
        "brier": np.mean((p - y) ** 2),
        "log_loss": -np.mean(np.log(np.where(y == 1, clipped_p, 1 - clipped_p))),
    }
    assert {name: result["mixed"][name] for name in expected} == pytest.approx(expected)
    assert result["all good"] == {
        "k": "all good",
        "n": 2,
        "bads": 0,
        "bad_rate": 0.0,
        **dict.fromkeys(expected),
    }


def test_histograms_match_numpy_and_widen_zero_width_range(spark):
    groups = {
        "spread": np.random.default_rng(1).random(200).tolist(),
        "constant": [0.25] * 3,
    }
    df = create_df(
        spark,
        "k string, v double",
        [(name, value) for name, values in groups.items() for value in values],
    )
    result = index_by_key(compute_histogram(df, ["k"], "v", 10), "k", "bin")
    for name, values in groups.items():
        counts, edges = np.histogram(values, 10)
        assert [
            result[name, bin_number]["n"] for bin_number in range(1, 11)
        ] == counts.tolist()
        assert [
            result[name, bin_number]["bin_high"] for bin_number in range(1, 11)
        ] == pytest.approx(edges[1:])
