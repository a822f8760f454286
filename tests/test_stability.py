"""Test baseline decile shares and the population stability index (PSI) against NumPy."""

import math

import numpy as np
import pytest

from riskloom.functions.sql import named
from riskloom.operators import quantiles
from riskloom.operators.stability import (
    MIN_BIN_SHARE,
    MISSING_BIN,
    compute_bin_shares,
    compute_psi,
)
from riskloom.operators.tables import cells, count_cells
from riskloom.sources.checkpoints import checkpoint
from tests.support import index_by_key, create_df


def reference_psi(baseline, current):
    edges = np.sort(baseline)[np.arange(1, 10) * (len(baseline) - 1) // 10]
    counts = (
        np.bincount(np.searchsorted(edges, sample), minlength=10)
        for sample in (baseline, current)
    )
    baseline_shares, current_shares = (
        np.maximum(bin_counts / bin_counts.sum(), MIN_BIN_SHARE)
        for bin_counts in counts
    )
    return (
        (current_shares - baseline_shares) * np.log(current_shares / baseline_shares)
    ).sum()


def test_psi_matches_reference_and_classifies_shift(spark):
    rng = np.random.default_rng(0)
    means = {"train": 0, "none": 0, "moderate": 0.4, "major": 5}
    samples = {
        name: rng.normal(mean, 1, 5_001).round(2) for name, mean in means.items()
    }
    rows = [(name, value) for name, values in samples.items() for value in values]
    df = checkpoint(create_df(spark, "population string, v double", rows))
    shares_df = compute_bin_shares(
        df, ["v"], "train", ["none", "moderate", "major", "absent"]
    )
    actual = index_by_key(compute_psi(shares_df), "population")
    assert actual.keys() == {"none", "moderate", "major"}
    for name, row in actual.items():
        assert (row["shift"], row["n"], row["n_baseline"], row["psi_missing"]) == (
            name,
            5_001,
            5_001,
            0,
        )
        assert row["psi"] == pytest.approx(
            reference_psi(samples["train"], samples[name])
        )


def test_constant_and_null_columns_have_well_defined_bins(spark):
    rows = [("train", 1, None)] * 4 + [
        ("new", 1, 7),
        ("new", 2, 7),
        ("new", None, 8),
        ("new", None, None),
    ]
    df = create_df(
        spark, "population string, constant int, unfilled int", [*rows, (None, 9, 9)]
    )
    actual = index_by_key(
        compute_bin_shares(df, ["constant", "unfilled"], "train", ["new"]),
        "feature",
        "bin",
    )
    assert {key: (row["n_baseline"], row["n"]) for key, row in actual.items()} == {
        ("constant", MISSING_BIN): (0, 2),
        ("constant", 1): (4, 1),
        ("constant", 10): (0, 1),
        ("unfilled", MISSING_BIN): (4, 1),
        ("unfilled", 1): (0, 3),
    }
    assert actual["unfilled", MISSING_BIN]["contribution"] == pytest.approx(
        0.75 * math.log(4)
    )
    with pytest.raises(ValueError, match="two bins"):
        compute_bin_shares(df, ["constant"], "train", ["new"], bins=1)


def test_count_cells_aggregates_each_column_into_value_ranges(spark):
    df = spark.range(6_000, numPartitions=1).selectExpr(
        "if(id < 5990, id, NULL) AS v", "id % 2 AS odd"
    )
    range_counts = (
        count_cells(df, ["v", "odd"], {0: [10, 11, 500, 500], 1: [0, 0]})
        .drop("side")
        .collect()
    )
    assert set(map(tuple, range_counts)) == {
        *(
            (0, low, high, high - low + 1)
            for low, high in [(0, 9), (10, 10), (11, 11), (12, 499), (500, 500)]
        ),
        (0, 501, 5989, 5489),
        (0, None, None, 10),
        (1, 0, 0, 3000),
        (1, 1, 1, 3000),
    }


@pytest.mark.parametrize("accuracy", [3, quantiles.SKETCH_ACCURACY])
def test_column_quantiles_match_exact_quantiles_of_unpivoted_values(
    spark, monkeypatch, accuracy
):
    monkeypatch.setattr(quantiles, "SKETCH_ACCURACY", accuracy)
    columns = {
        "spread": "hash(id) / 7",
        "tied": "if(id % 3 = 0, NULL, id % 5)",
        "rare": "if(id < 40, -id, NULL)",
        "unfilled": "double(NULL)",
        "extreme": "array(double('-inf'), -0D, 0D, id, double('inf'), double('NaN'))[int(id % 6)]",
    }
    df = spark.range(9_000, numPartitions=3).select(*named(columns))
    levels = {"low": 0.1, "mid": 0.55, "top": 1.0}
    actual_df = quantiles.compute_column_quantiles(df, list(columns), levels)
    expected_df = quantiles.compute_exact_quantiles(
        cells(df, list(columns), "double"), ["position"], "value", levels
    )
    assert (
        actual_df.count() == len(columns) and actual_df.exceptAll(expected_df).isEmpty()
    )
