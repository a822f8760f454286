"""Test feature contributions against a traversal of the tree debug strings, and the jobs that report them."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from riskloom.features.catalog import FeatureSet
from riskloom.jobs.explanation import (
    decision_reasons,
    explain_applicants,
    score_shift_by_feature,
)
from riskloom.models.attribution import Explainer, _make_path_explainer
from riskloom.models.default_model import TreeModel, fit_encoder
from riskloom.operators.policy import DECISION_COLUMNS
from riskloom.settings import Boosting
from riskloom.sources.checkpoints import checkpoint
from tests.support import index_by_key, get_final_plan, create_df, collect_records

FEATURES = FeatureSet(numeric=("debt", "gappy", "fixed"), categorical=("kind",))
SCHEMA = (
    "id_contrato bigint, split string, tipo_contrato string, target_fpd5 int, target_ever15mob03 int,"
    " debt double, gappy int, fixed double, kind string"
)


def logit(p):
    return math.log(p / (1 - p))


@pytest.fixture(scope="module")
def training(spark):
    """Build training data where risk rises with debt and for kind "b". Only debt drifts upward in the test split."""
    rng, rows = random.Random(5), []
    for contract_id, split in enumerate(
        ["train"] * 900 + ["val"] * 300 + ["test"] * 300
    ):
        debt = rng.gauss(split == "test")
        kind = "unseen" if contract_id == 1499 else rng.choice("abc")
        defaulted = rng.random() < 1 / (
            1 + math.exp(1.5 - 1.5 * debt - 1.5 * (kind == "b"))
        )
        rows.append(
            (
                contract_id,
                split,
                "Cash loans",
                int(defaulted),
                -1,
                debt,
                rng.choice([None, 1, 2, 3]),
                7.0,
                kind,
            )
        )
    return checkpoint(create_df(spark, SCHEMA, rows))


@pytest.fixture(scope="module")
def explainer(training):
    boosting = Boosting(
        max_rounds=6,
        learning_rate=0.2,
        max_depth=4,
        min_rows_per_leaf=40,
        early_stopping=False,
    )
    return Explainer.of(
        TreeModel.fit(training, fit_encoder(training, FEATURES), boosting)
    )


@pytest.fixture(scope="module")
def explained(training, explainer):
    return index_by_key(explainer.explain(training, training.columns), "id_contrato")


def features_on_path(debug_string, inputs, source_features):
    """Return the features on a row's decision path by parsing the tree's indented ``If`` and ``Else`` lines."""
    depth, path_features = 2, set()
    for indent, feature_index, operator, threshold in re.findall(
        r"( +)\w+ \(feature (\d+) (<=|>) (\S+)\)", debug_string
    ):
        if len(indent) < depth:
            break
        if len(indent) == depth and (
            inputs[int(feature_index)] <= float(threshold)
        ) == (operator == "<="):
            depth += 1
            path_features.add(source_features[int(feature_index)])
    return path_features


def test_base_value_and_contributions_sum_to_log_odds(explainer, explained):
    for row in explained.values():
        assert explainer.base_log_odds + sum(row["contributions"]) == pytest.approx(
            logit(row["p"]), abs=1e-9
        )


def test_nonzero_contributions_match_decision_path_features(
    training, explainer, explained
):
    model = explainer.model
    trees = [tree.toDebugString for tree in model.trees.ensemble.trees]
    source_features = [name.partition("=")[0] for name in model.encoder.names]
    for contract_id, inputs in model.inputs(training, ["id_contrato"]).collect():
        contributing_features = {
            name
            for name, value in zip(
                explainer.features, explained[contract_id]["contributions"]
            )
            if value
        }
        assert contributing_features == set().union(
            *(features_on_path(tree, inputs, source_features) for tree in trees)
        )


def test_reasons_are_top_positive_contributions_and_need_no_shuffle(
    training, explainer, explained
):
    reasons_df = explainer.reasons(training, ["id_contrato"], at_most=2)
    assert "Exchange" not in get_final_plan(reasons_df)
    reasons = {row.id_contrato: row.reasons for row in reasons_df.collect()}
    for contract_id, row in explained.items():
        ranked = sorted(
            (-contribution, name)
            for name, contribution in zip(explainer.features, row["contributions"])
            if contribution > 0
        )
        assert [
            (-reason.contribution, reason.feature) for reason in reasons[contract_id]
        ] == ranked[:2]
        for feature, value, _ in reasons[contract_id]:
            assert (
                value is None
                if row[feature] is None
                else type(row[feature])(value) == row[feature]
            )
    assert set(map(len, reasons.values())) == {0, 1, 2}


def test_shifts_sum_to_mean_log_odds_change_and_identify_drifted_feature(
    training, explainer, explained
):
    actual = index_by_key(explainer.shift(training, "split", "val"), "split", "feature")
    shifts = {name: actual["test", name]["shift"] for name in explainer.features}
    log_odds_sums = Counter()
    for row in explained.values():
        log_odds_sums[row["split"]] += logit(row["p"])
    assert sum(shifts.values()) == pytest.approx(
        (log_odds_sums["test"] - log_odds_sums["val"]) / 300
    )
    assert (
        shifts["debt"] > 0.8 * sum(map(abs, shifts.values())) and shifts["fixed"] == 0
    )
    assert {actual["val", name]["shift"] for name in explainer.features} == {0}


def test_handles_empty_input_missing_baseline_and_single_leaf_trees(
    training, explainer
):
    assert explainer.reasons(training.limit(0), ["id_contrato"]).isEmpty()
    assert {
        row["shift"]
        for row in collect_records(explainer.shift(training, "split", "absent"))
    } == {None}
    boosting = Boosting(max_rounds=2, min_rows_per_leaf=5000, early_stopping=False)
    single_leaf_explainer = Explainer.of(
        TreeModel.fit(training, explainer.model.encoder, boosting)
    )
    [(p, reasons)] = single_leaf_explainer.reasons(training, []).distinct().collect()
    assert reasons == [] and logit(p) == pytest.approx(
        single_leaf_explainer.base_log_odds
    )


def test_contributions_stop_accumulating_at_shallow_leaf():
    # Two trees: a single leaf, and one whose left subtree is a level deeper than its right.
    nodes = {
        "node": np.array([0, 0, 1, 2, 3, 4]),
        "position": np.array([-1, 2, 0, -1, -1, -1]),
        "threshold": np.array([np.nan, 0.5, 3.0, np.nan, np.nan, np.nan]),
        "left_child": np.array([-1, 1, 2, -1, -1, -1]),
        "right_child": np.array([-1, 4, 3, -1, -1, -1]),
    }
    compute_contributions = _make_path_explainer(
        nodes, np.array([9.0, 1.0, 2.0, 4.0, 8.0, -16.0]), np.array([0, 1, 1])
    )
    rows = pa.array(
        [[3, 0, 0], [4, 1, 0.5], [0, 0, 1], [np.nan, 0, 0]], pa.list_(pa.float32())
    )
    assert compute_contributions(rows).to_pylist() == [[2, 1], [6, 1], [0, -17], [6, 1]]
    assert compute_contributions(rows[:0]).to_pylist() == []
