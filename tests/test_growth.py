"""Compare the tree learner with Spark ML's and check how many Spark jobs it runs."""

import gc
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector

from riskloom.models import growth, histograms
from riskloom.models.boosting import BoostedTrees
from riskloom.models.forecast import BinnedSample
from riskloom.models.matrix import TrainingMatrix
from riskloom.settings import Boosting

BOOSTING = Boosting(
    max_rounds=12,
    learning_rate=0.1,
    max_depth=4,
    min_rows_per_leaf=60,
    early_stopping=False,
)


@pytest.fixture(scope="module")
def matrix(spark):
    rng, n = np.random.default_rng(3), 4000
    inputs = np.column_stack(
        [rng.normal(size=(n, 2)), rng.poisson(2, n), rng.random(n) < 0.2, np.ones(n)]
    )
    inputs[rng.random(n) < 0.4, 1] = 0
    is_bad = rng.random(n) < 1 / (
        1
        + np.exp(
            2 - np.abs(inputs[:, 0]) - inputs[:, 1] * inputs[:, 2] / 2 - inputs[:, 3]
        )
    )
    rows = [
        (i, "train" if i < 3200 else "val", int(is_bad[i]), inputs[i].tolist())
        for i in range(n)
    ]
    return TrainingMatrix.of(
        spark.createDataFrame(
            rows, "id bigint, split string, y int, features array<float>"
        ),
        5,
    )


def run_and_count_jobs(spark, job_group, action):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        return action(), len(sc.statusTracker().getJobIdsForGroup(job_group))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def test_trees_match_spark_ml_without_subsampling(matrix):
    train_df = matrix.rows.where("split = 'train'").withColumn(
        "features", array_to_vector("features")
    )
    spark_gbt = GBTClassifier(
        labelCol="y", maxIter=12, stepSize=0.1, maxDepth=4, minInstancesPerNode=60
    ).fit(train_df)
    models = BoostedTrees.fit(
        matrix, replace(BOOSTING, row_fraction=1, feature_fraction=1)
    ), BoostedTrees(spark_gbt)
    actual, expected = (
        [row.p for row in model.predict(matrix.rows).orderBy("id").collect()]
        for model in models
    )
    assert actual == pytest.approx(expected, abs=1e-6)
    assert models[0].importances() == pytest.approx(models[1].importances(), abs=1e-6)


def test_trees_are_invariant_to_draft_block_and_checkpoint_settings(
    matrix, monkeypatch
):
    expected = list(growth.grow(matrix, BOOSTING))
    monkeypatch.setattr(growth, "SPARE_DRAFTS", -BOOSTING.max_depth)
    monkeypatch.setattr(growth, "CACHE_ROUNDS", 2)
    monkeypatch.setattr(growth, "CHECKPOINT_ROUNDS", 4)
    monkeypatch.setattr(growth, "MAX_TALLIES_TO_DRIVER", 2)
    monkeypatch.setattr(histograms, "BLOCK_ROWS", 500)
    assert (
        list(growth.grow(replace(matrix, rows=matrix.rows.repartition(3)), BOOSTING))
        == expected
    )


def test_each_round_subsamples_rows_independently(matrix):
    sample_sizes = [
        tree.n
        for tree, _ in growth.grow(matrix, replace(BOOSTING, max_rounds=6, max_depth=0))
    ]
    assert len(set(sample_sizes)) > 3 and sample_sizes == pytest.approx(
        [0.7 * matrix.n] * 6, rel=0.05
    )


def test_fit_averages_under_two_jobs_per_round_and_unpersists_rdds(spark, matrix):
    params = replace(BOOSTING, max_rounds=40, learning_rate=0.03, max_depth=5)
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    model, jobs = run_and_count_jobs(
        spark, "deep trees", lambda: BoostedTrees.fit(matrix, params)
    )
    assert model.rounds == 40 and jobs < 2 * 40
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_early_stopping_respects_patience_without_refitting_rounds(spark, matrix):
    params = replace(
        BOOSTING, max_rounds=100, learning_rate=0.5, max_depth=2, min_rows_per_leaf=5
    )
    (model, losses), jobs = run_and_count_jobs(
        spark, "patience", lambda: BoostedTrees.grow_patiently(matrix, params, 7)
    )
    assert model.rounds == np.argmin(losses) + 8 < 100 and jobs < 2 * model.rounds + 15
    assert losses == pytest.approx(model.losses(matrix, "val"), rel=1e-9)


def test_early_stopped_and_full_models_share_one_training_run(spark, matrix):
    params = replace(
        BOOSTING, max_rounds=25, learning_rate=0.5, max_depth=2, min_rows_per_leaf=5
    )
    models, jobs = run_and_count_jobs(
        spark, "together", lambda: BoostedTrees.fit_stopped_and_whole(matrix, params)
    )
    variants = [replace(params, early_stopping=enabled) for enabled in (True, False)]
    ref_models, ref_jobs = run_and_count_jobs(
        spark, "apart", lambda: [BoostedTrees.fit(matrix, v) for v in variants]
    )
    assert (
        models[0].rounds < models[1].rounds == 25 and jobs < ref_jobs - models[0].rounds
    )
    for actual, expected in zip(models, ref_models, strict=True):
        assert (
            actual.predict(matrix.rows).collect()
            == expected.predict(matrix.rows).collect()
        )


def test_histogram_task_leaves_few_objects_for_gc_to_scan():
    block = {
        "is_train": False,
        "bundles": [],
        "y": np.ones(1, np.uint8),
        "log_odds": np.zeros(1),
    }
    n_tracked_before = len(gc.get_objects())
    try:
        histograms.tallied(block, [], [], np.zeros(1, int), 1.0)
        assert len(gc.get_objects()) < n_tracked_before / 100
    finally:
        gc.unfreeze()


def test_histogram_reuse_gives_same_trees_with_fewer_node_scans(matrix, monkeypatch):
    params = replace(BOOSTING, max_rounds=15, learning_rate=0.03, max_depth=5)
    slot_counts = []
    original = growth._tally

    def record_slot_counts(blocks, finalized_trees, drafts, splitter):
        slot_counts[-1].extend(draft["slots"].max() + 1 for draft in drafts)
        return original(blocks, finalized_trees, drafts, splitter)

    def fit_trees(fresh_draft_rows):
        slot_counts.append([])
        monkeypatch.setattr(growth, "FRESH_DRAFT_ROWS", fresh_draft_rows)
        return list(growth.grow(matrix, params))

    monkeypatch.setattr(growth, "_tally", record_slot_counts)
    assert fit_trees(matrix.n) == fit_trees(0)
    # The first tree scans its root, then both children, or only the smaller child if the root histogram is reused.
    assert slot_counts[0][:2] == [1, 2] and slot_counts[1][:2] == [1, 1]
    assert sum(slot_counts[1]) < sum(slot_counts[0])


@pytest.mark.parametrize("n", [1, 8, 1003])
def test_bit_plane_routing_assigns_rows_to_correct_leaves(n):
    bins = np.random.default_rng(n).integers(0, [[32], [2], [1], [5]], (4, n), np.uint8)
    route_to_leaves = histograms._make_block_router(
        {"y": np.zeros(n), "planes": histograms._to_bit_planes(bins)}
    )
    for threshold in range(31):
        splits = [
            (0, 0, threshold, 4),
            (1, 1, 0, 3),
            (4, 3, threshold, 8),
            (5, 2, 0, 7),
        ]
        expected = np.where(
            bins[0] <= threshold, 2 + bins[1], np.where(bins[3] <= threshold, 6, 8)
        )
        assert (
            route_to_leaves({"splits": splits, "steps": np.zeros(9)}).tolist()
            == expected.tolist()
        )


def test_task_count_is_capped_by_number_of_training_blocks(matrix, monkeypatch):
    tasks, original = [], growth._tally
    monkeypatch.setattr(
        growth,
        "_tally",
        lambda *args: tasks.append(args[0].getNumPartitions()) or original(*args),
    )
    monkeypatch.setattr(
        type(matrix.rows.sparkSession.sparkContext), "defaultParallelism", 3
    )
    repartitioned = replace(matrix, rows=matrix.rows.repartition(6))
    for block_rows, expected in ((4000, 1), (1600, 2), (500, 3)):
        monkeypatch.setattr(histograms, "BLOCK_ROWS", block_rows)
        list(growth.grow(repartitioned, replace(BOOSTING, max_rounds=1, max_depth=1)))
        assert tasks[-1] == expected


def test_forecast_from_full_sample_matches_recomputed_histograms():
    rng = np.random.default_rng(5)
    offsets = np.array([0, 31, 32, 32, 36])
    bins = rng.integers(0, [[32], [2], [1], [5]], (4, 600), np.uint8)
    slots = rng.integers(0, 3, 600)
    old_log_odds, new_log_odds = rng.normal(size=(2, 600))
    left_masks = [
        column <= threshold
        for column, size in zip(bins, np.diff(offsets))
        for threshold in range(size)
    ]
    masks = np.array([*left_masks, np.ones(600, bool)])

    def compute_histograms(log_odds):
        residuals = -histograms.RESIDUAL_SCALE / (1 + np.exp(-log_odds))
        slot_masks = (masks & (slots == slot) for slot in range(4))
        return np.array(
            [[mask.sum(axis=1), mask @ residuals] for mask in slot_masks]
        ).astype(np.int64)

    forecast = compute_histograms(old_log_odds)
    BinnedSample(bins, offsets).shift(list(forecast), slots, old_log_odds, new_log_odds)
    assert np.abs(forecast - compute_histograms(new_log_odds)).max() <= 3


def test_forecasts_reduce_jobs_and_do_not_change_trees_even_when_wrong(
    spark, matrix, monkeypatch
):
    params = replace(BOOSTING, max_rounds=25, learning_rate=0.03, max_depth=5)
    shift = BinnedSample.shift
    monkeypatch.setattr(growth, "FRESH_DRAFT_ROWS", 0)

    def fit(job_group, forecast_fn):
        monkeypatch.setattr(BinnedSample, "shift", forecast_fn)
        return run_and_count_jobs(
            spark, job_group, lambda: list(growth.grow(matrix, params))
        )

    trees, jobs = fit("forecasts", shift)
    baseline_trees, baseline_jobs = fit("no forecasts", lambda *_: None)
    wrong_forecast_trees, _ = fit(
        "wrong forecasts",
        lambda self, hists, slots, old, new: shift(self, hists, slots, new, old),
    )
    assert trees == baseline_trees == wrong_forecast_trees and jobs < baseline_jobs


def test_skewed_partitions_are_rebalanced_and_cached_deserialized(matrix, monkeypatch):
    partition_stats, original = [], growth._tally

    def record_partition_stats(blocks, *args):
        sizes = (
            blocks.map(lambda block: block["is_train"] * len(block["y"]))
            .glom()
            .map(sum)
            .collect()
        )
        partition_stats.append((sizes, blocks.getStorageLevel().deserialized))
        return original(blocks, *args)

    monkeypatch.setattr(growth, "_tally", record_partition_stats)
    monkeypatch.setattr(growth, "_tasks", lambda _: 2)
    skewed_df = (
        matrix.rows.where("id < 100")
        .coalesce(1)
        .union(matrix.rows.where("id >= 100").coalesce(1))
    )
    list(
        growth.grow(
            replace(matrix, rows=skewed_df),
            replace(BOOSTING, max_rounds=1, max_depth=1),
        )
    )
    sizes, is_deserialized = partition_stats[0]
    assert sum(sizes) == matrix.n and min(sizes) > matrix.n / 3 and is_deserialized


@pytest.mark.parametrize("width", [1, 7, 16])
def test_feature_bundles_packed_in_one_word_get_separate_histograms(width):
    rng, n = np.random.default_rng(width), 20_000
    rows = np.zeros(n, histograms._row_dtype(width))
    rows["y"], rows["bins"] = (
        rng.integers(0, 2, n),
        rng.integers(0, [32, 16] * 8, (n, 16))[:, :width],
    )
    sizes = rows["bins"].max(axis=0).astype(int)
    [block] = histograms.blocks([(True, rows.tobytes())], width)
    root = {"round": 0, "splits": [], "steps": np.zeros(1), "slots": np.zeros(1, int)}
    try:
        _, [histogram] = histograms.tallied(
            block, [], [root], np.cumsum([0, *sizes]), 1.0
        )
    finally:
        gc.unfreeze()
    left_masks = [
        column <= threshold
        for column, size in zip(rows["bins"].T, sizes)
        for threshold in range(size)
    ]
    masks = np.array([*left_masks, np.ones(n, bool)])
    residuals = (rows["y"] - 0.5) * histograms.RESIDUAL_SCALE
    assert histogram[:, 0].tolist() == [
        masks.sum(axis=1).tolist(),
        (masks @ residuals).tolist(),
    ]
    assert len(block["codes"]) <= 2
