"""Test that feature table sorts scale their partition count with input size to keep task size bounded."""

import re

import pytest

from riskloom.features.catalog import FULL
from riskloom.operators.as_of import IS_EVENT, as_of_join
from riskloom.operators.running import (
    with_window_aggregates,
    running_count,
    running_min,
)
from riskloom.operators.slices import (
    MIN_SLICE_ROWS_CONF,
    TASK_ROWS_CONF,
    estimate_num_partitions,
)
from riskloom.portfolio import Portfolio
from tests.support import assert_same_rows, get_final_plan, new_session_with_conf


def test_partition_count_scales_with_rows_in_multiples_of_parallelism(spark):
    session = new_session_with_conf(spark, {TASK_ROWS_CONF: "10"})
    cores = spark.sparkContext.defaultParallelism
    assert [
        estimate_num_partitions(session.range(n * cores)) for n in (0, 10, 11, 600)
    ] == [None, None, 2 * cores, 60 * cores]
    assert (
        estimate_num_partitions(
            session.range(cores), rows_each=25, more_rows=10 * cores
        )
        == 4 * cores
    )


@pytest.mark.parametrize(
    "table", [Portfolio.scoring_features, Portfolio.training_features]
)
def test_repartitioning_ledger_modes_and_timelines_by_size_preserves_features(
    spark, unruly_dir, monkeypatch, table
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 3)
    baseline = Portfolio(spark, unruly_dir)
    rows_per_task = baseline.extract.stored("historico_parcelas").count() // 5
    portfolio = Portfolio(
        new_session_with_conf(spark, {TASK_ROWS_CONF: str(rows_per_task)}), unruly_dir
    )
    features_df = table(portfolio)
    plan, num_partitions = (
        re.sub(r"#\d+L?", "", get_final_plan(features_df)),
        portfolio.timeline_tasks,
    )
    for partitioning in (
        "id_contrato, 6",
        f"id_cliente, {num_partitions}",
        f"id_cliente, attribute, value, {num_partitions}",
    ):
        assert f"hashpartitioning({partitioning})" in plan
    assert_same_rows(features_df, table(baseline))


@pytest.fixture
def sliced_spark(spark, monkeypatch):
    """Return a session that splits a 900-row group into slices across nine partitions."""
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 3)
    return new_session_with_conf(
        spark, {TASK_ROWS_CONF: "100", MIN_SLICE_ROWS_CONF: "20"}
    )


def get_normalized_plan(df):
    return re.sub(r"#\d+L?", "", get_final_plan(df))


def test_skewed_window_slices_are_repartitioned_by_size(sliced_spark):
    df = sliced_spark.range(900).selectExpr("7L AS k", "id")
    counts_df = with_window_aggregates(
        df, ["k"], ["id"], {"n": running_count()}, large={7}
    )
    assert "hashpartitioning(_slice, k, 9)" in get_normalized_plan(counts_df)
    assert sorted((row.id, row.n) for row in counts_df.collect()) == [
        (i, i + 1) for i in range(900)
    ]


def test_skewed_as_of_join_slices_are_repartitioned_by_size(sliced_spark):
    df = sliced_spark.range(450).selectExpr("7L AS k", "id AS t")
    counts_df = as_of_join(
        df, df, ["k"], "t", {"n": running_count(IS_EVENT)}, large={7}
    )
    assert "hashpartitioning(_slice, k, 9)" in get_normalized_plan(counts_df)
    assert sorted((row.t, row.n) for row in counts_df.collect()) == [
        (i, i) for i in range(450)
    ]


def test_request_label_join_is_repartitioned_by_size(spark, unruly_dir, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 3)
    baseline = Portfolio(spark, unruly_dir)
    rows_per_task = baseline.extract.stored("historico_emprestimos").count() // 4
    portfolio = Portfolio(
        new_session_with_conf(spark, {TASK_ROWS_CONF: str(rows_per_task)}), unruly_dir
    )
    features_df = portfolio.training_features(features=FULL.categorical_only())
    assert (
        "hashpartitioning(id_contrato, id_cliente, ref_date, 9)"
        in get_normalized_plan(features_df)
    )
    assert_same_rows(
        features_df, baseline.training_features(features=FULL.categorical_only())
    )


def test_small_sliced_input_uses_one_partition_per_core(sliced_spark):
    df = sliced_spark.range(250).selectExpr("7L AS k", "id")
    counts_df = with_window_aggregates(
        df, ["k"], ["id"], {"n": running_count()}, large={7}
    )
    assert "hashpartitioning(_slice, k, 3)" in get_normalized_plan(counts_df)
    assert sorted((row.id, row.n) for row in counts_df.collect()) == [
        (i, i + 1) for i in range(250)
    ]


def test_skewed_as_of_join_repartitions_before_aggregating_slices(sliced_spark):
    df = sliced_spark.range(450, numPartitions=1).selectExpr("7L AS k", "id AS t")
    events_df = df.selectExpr("*", "struct(-t AS age) AS standing")
    actual_df = as_of_join(
        df, events_df, ["k"], "t", {"latest": running_min("standing")}, large={7}
    )
    aggregate_input_plan = get_normalized_plan(actual_df).split("partial_min")[1]
    assert (
        "hashpartitioning(_slice, k, 9)"
        in aggregate_input_plan.split("Scan ExistingRDD")[0]
    )
    expected = [(i, 1 - i if i else None) for i in range(450)]
    assert sorted(map(tuple, actual_df.select("t", "latest.age").collect())) == expected
