"""Test the distributed bootstrap against standard resampling with replacement."""

import numpy as np
import pytest
from riskloom.plans import evaluation
from tests.support import (
    index_by_key,
    pairwise_auc,
    run_queries_concurrently,
    read_score_groups,
)


@pytest.fixture(scope="module")
def results(spark, unruly_dir):
    queries = (
        evaluation.bootstrap_auc,
        evaluation.bootstrap_auc_by_segment,
        evaluation.paired_bootstrap,
    )
    return run_queries_concurrently(
        spark, unruly_dir, *queries, evaluation.bootstrap_auc_histogram
    )


def plain_bootstrap(y, *scores):
    """Return each score vector's AUCs over the same 2,000 resamples, skipping those with a single class."""
    y = np.asarray(y)
    resamples = [
        indices
        for indices in np.random.default_rng(0).integers(0, len(y), (2000, len(y)))
        if len(set(y[indices])) == 2
    ]
    return [
        np.array([pairwise_auc(p[indices], y[indices]) for indices in resamples])
        for p in map(np.asarray, scores)
    ]


def reference_bootstrap(actual_interval, replicates):
    low, high = np.percentile(replicates, [2.5, 97.5])
    assert actual_interval == pytest.approx(
        [low, high], abs=0.15 * (high - low) + 1e-12
    )


def test_confidence_intervals_match_reference_and_flag_overlap(results, unruly_dir):
    actual = index_by_key(results["bootstrap_auc"], "model", "split")
    groups = read_score_groups(unruly_dir, "model", "split")
    assert set(actual) == {
        key
        for key, group in groups.items()
        if key[1] in ("val", "test") and group.y.nunique() == 2
    }
    for (model, split), row in actual.items():
        loans = groups[model, split]
        [aucs] = plain_bootstrap(loans.y, loans.p)
        assert (row["n"], row["bads"]) == (len(loans), loans.y.sum())
        assert row["auc"] == pytest.approx(pairwise_auc(loans.p, loans.y))
        assert row["auc_mean"] == pytest.approx(aucs.mean(), abs=0.01)
        reference_bootstrap([row["auc_low"], row["auc_high"]], aucs)
        other_split = actual.get((model, "test" if split == "val" else "val"))
        overlap = (
            other_split
            and row["auc_low"] < other_split["auc_high"]
            and other_split["auc_low"] < row["auc_high"]
        )
        assert row["intervals_overlap"] is overlap


def test_segment_confidence_intervals_match_reference(results, unruly_dir):
    actual = index_by_key(results["bootstrap_auc_by_segment"], "model", "segment")
    groups = read_score_groups(unruly_dir, "split", "model", "segment")
    assert set(actual) == {
        key[1:]
        for key, group in groups.items()
        if key[0] == "test" and group.y.nunique() == 2
    }
    for key, row in actual.items():
        loans = groups["test", *key]
        assert row["auc"] == pytest.approx(pairwise_auc(loans.p, loans.y))
        assert row["beats_chance"] is (row["auc_low"] > 0.5)
        if loans.y.value_counts().min() >= 8:
            reference_bootstrap(
                [row["auc_low"], row["auc_high"]], plain_bootstrap(loans.y, loans.p)[0]
            )


def test_paired_auc_differences_match_reference(results, unruly_dir):
    groups = read_score_groups(unruly_dir, "model", "split")
    actual = index_by_key(results["paired_bootstrap"], "model")
    assert set(actual) == {"narrow", "coarse", "constant", "inverted", "no_val"}
    for row in actual.values():
        pairs = groups[row["model"], "test"].merge(
            groups["champion", "test"], on="id", suffixes=("_other", "")
        )
        challenger_aucs, champion_aucs = plain_bootstrap(
            pairs.y, pairs.p_other, pairs.p
        )
        assert row["n"] == len(pairs)
        assert row["auc_diff"] == pytest.approx(
            pairwise_auc(pairs.p_other, pairs.y) - pairwise_auc(pairs.p, pairs.y)
        )
        assert row["p_better"] == pytest.approx(
            np.mean(challenger_aucs > champion_aucs), abs=0.05
        )
        reference_bootstrap(
            [row["diff_low"], row["diff_high"]], challenger_aucs - champion_aucs
        )


def test_histogram_counts_all_resamples_for_each_interval(results):
    histogram = index_by_key(
        results["bootstrap_auc_histogram"], "model", "split", "bin"
    )
    assert len(histogram) == 50 * len(results["bootstrap_auc"])
    for row in results["bootstrap_auc"]:
        bins = [
            histogram[row["model"], row["split"], bin_number]
            for bin_number in range(1, 51)
        ]
        assert sum(b["n"] for b in bins) == 1000
        assert sum(b["n"] for b in bins if b["bin_high"] < row["auc_low"]) <= 25
