"""Tests for the learned quality rules and the quality classifier, covering rule recovery and held-out accuracy."""

import random
import shutil
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskloom.llm import queries
from riskloom.llm.decision_list import DecisionList, _find_best_condition
from riskloom.llm.quality_classifier import (
    PRIOR_FEATURES,
    SubwordModel,
    TrainingConfig,
    score_quality,
    train_quality_classifier,
)
from riskloom.llm.quality_rules import apply_quality_rules, learn_quality_rules
from tests.llm.support import collect_column, documents, generate_text
from tests.support import create_df, pairwise_auc


def test_sequential_covering_recovers_two_rules_from_noisy_labels(spark):
    rng = np.random.default_rng(6)
    features = pd.DataFrame(rng.random((6000, 4)), columns=["a", "b", "c", "noise"])
    true_labels = (
        (features.a > 0.8) | (features.b <= 0.3) & (features.c > 0.5)
    ).to_numpy()
    noisy_labels = (true_labels ^ (rng.random(6000) < 0.03))[:4000]
    rules = DecisionList.learn(
        {name: features[name].to_numpy()[:4000] for name in features}, noisy_labels
    )
    assert 2 <= len(rules.rules) <= 4

    matched_rule = rules.first_match({name: F.col(name) for name in features})
    held_out = (
        spark.createDataFrame(features[4000:])
        .select(matched_rule.alias("rule"))
        .toPandas()
    )
    assert (held_out.rule.notna() == true_labels[4000:]).mean() > 0.98
    assert set(held_out.rule.dropna()) <= set(map(str, rules.rules))


def test_learned_rule_includes_all_required_conditions():
    features = dict(
        zip(
            "abcdef",
            np.random.default_rng(2).integers(0, 2, (6, 4000)).astype(float),
            strict=True,
        )
    )
    [rule] = DecisionList.learn(features, np.all(list(features.values()), axis=0)).rules
    assert (
        sorted(map(str, rule.conditions)) == [f"{name} > 0.5" for name in features]
        and rule.errors == 0
    )


@pytest.mark.parametrize("seed", range(5))
def test_best_condition_maximizes_gain(seed):
    rng = np.random.default_rng(seed)
    features = {name: rng.integers(0, 12, 90) / 4 for name in "abc"}
    target = rng.random(90) < 0.3

    def compute_gain(mask):
        return (
            target[mask].sum() * np.log(target[mask].mean() / target.mean())
            if target[mask].any()
            else 0
        )

    split_masks = [
        mask
        for values in features.values()
        for threshold in set(values)
        for mask in (values > threshold, values <= threshold)
    ]
    assert compute_gain(
        _find_best_condition(features, target).holds(features)
    ) == pytest.approx(max(map(compute_gain, split_masks)))


def test_random_or_single_class_labels_produce_no_rules():
    rng = np.random.default_rng(7)
    features = {"a": rng.random(5000), "tied": np.ones(5000)}
    for target in (rng.random(5000) < 0.1, np.zeros(5000, bool), np.ones(5000, bool)):
        assert DecisionList.learn(features, target).rules == ()


def test_learned_rules_generalize_to_held_out_split(spark, sample_dir):
    docs, labels = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs, labels.where("doc_id % 2 = 0"))
    predictions = (
        apply_quality_rules(docs, rules)
        .join(labels.where("doc_id % 2 = 1"), "doc_id")
        .toPandas()
    )
    assert not predictions.kept[predictions.base_failed].any()
    assert (predictions.kept == (predictions.quality == 1))[
        ~predictions.base_failed
    ].mean() > 0.97


def test_classifier_auc_and_accuracy_on_held_out_split(spark, sample_dir):
    scores = queries.quality_classifier(spark, sample_dir).toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores.doc_id
    ]
    assert scores.score.between(0, 1).all() and list(scores.predicted) == list(
        scores.score >= 0.3
    )
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(f"{sample_dir}/labels.parquet")
    )
    assert pairwise_auc(held_out.score, held_out.quality) > 0.9
    assert (held_out.predicted == held_out.quality).mean() > 0.93


def test_held_out_labels_do_not_affect_scores(spark, smallest_dir, tmp_path):
    labels = pd.read_parquet(f"{smallest_dir}/labels.parquet")
    is_held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    labels.assign(
        quality=labels.quality.mask(is_held_out, 1 - labels.quality)
    ).to_parquet(tmp_path / "labels.parquet")
    shutil.copy(f"{smallest_dir}/documents.parquet", tmp_path)
    baseline_scores, flipped_label_scores = (
        collect_column(queries.quality_classifier(spark, corpus_dir), "score")
        for corpus_dir in (smallest_dir, tmp_path)
    )
    assert is_held_out.any() and baseline_scores == flipped_label_scores


def test_score_is_softmax_of_projected_mean_embedding(spark):
    rng = np.random.default_rng(3)
    texts = ["", "one", "Ação e  reação\n😀", generate_text(random.Random(3), 500)]
    model = SubwordModel(
        *(rng.normal(size=shape).astype(np.float32) for shape in [(256, 4), (5, 2)])
    )
    expected = []
    for text in texts:
        vectors = [
            model.embeddings[bucket]
            for buckets, _ in model.features(pa.array([text]))
            for bucket in buckets
        ]
        exp_logits = np.exp(
            np.append(np.mean([*vectors, *np.zeros((PRIOR_FEATURES, 4))], axis=0), 1)
            @ model.output
        )
        expected.append(exp_logits[1] / exp_logits.sum())
    assert collect_column(
        score_quality(documents(spark, texts), model), "score"
    ) == pytest.approx(expected, abs=1e-6)


def test_subwords_generalize_to_unseen_words_and_training_is_deterministic(spark):
    rng = random.Random(9)

    def make_text(label):
        return " ".join(
            f"{rng.randrange(10**9)}{'ment' if label else 'xxz'}" for _ in range(40)
        )

    docs = documents(spark, [make_text(i % 2) for i in range(60)])
    config = TrainingConfig(shards=2, steps=200)
    labels = create_df(
        spark, "doc_id bigint, quality int", [(i, i % 2) for i in range(60)]
    )
    model, retrained_model = (
        train_quality_classifier(df, labels, training=config)
        for df in (docs, docs.coalesce(1))
    )
    np.testing.assert_array_equal(model.embeddings, retrained_model.embeddings)

    unseen_texts = [
        make_text(0),
        make_text(1),
        None,
        f"{make_text(1)} {generate_text(rng, 9)} "
        + " ".join(make_text(0) for _ in range(300)),
    ]
    bad_score, good_score, empty_score, mostly_bad_score = collect_column(
        score_quality(documents(spark, unseen_texts), model), "score"
    )
    assert max(bad_score, mostly_bad_score) < 0.1 < empty_score < 0.9 < good_score
