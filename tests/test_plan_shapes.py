"""Check the physical plan properties that queries need in order to scale."""

import re

import pytest

from riskloom.features.applicant import join_customer_registry
from riskloom.features.catalog import FULL
from riskloom.features.contract_history import build_contract_totals_history
from riskloom.operators import tables
from riskloom.operators.labels import build_first_payment_labels
from riskloom.operators.slices import MIN_SLICE_ROWS_CONF
from riskloom.operators.submission import get_rejected_rows
from riskloom.plans.labels_sql import TRAINING_APPLICATIONS
from riskloom.plans.policy import band_drilldown
from riskloom.portfolio import Portfolio
from tests.support import (
    assert_same_rows,
    get_final_plan,
    read_extract,
    run_sql,
    new_session_with_conf,
    write_extract,
)
from tests.unruly import SKEWED_CUSTOMER_ID

NO_AUTOMATIC_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "2000",
}
SMALL_SKEW_LIMITS = {
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def checkpoints(spark, monkeypatch):
    """Record the DataFrames checkpointed during a test."""
    checkpointed_dfs = []
    original = type(spark.range(0)).checkpoint

    def record_checkpoint(df):
        result_df = original(df)
        result_df.source_plan = df._jdf.queryExecution().executedPlan().toString()
        checkpointed_dfs.append(result_df)
        return result_df

    monkeypatch.setattr(type(spark.range(0)), "checkpoint", record_checkpoint)
    return checkpointed_dfs


def count_shuffles_per_scan(df, table_name):
    """Return the number of shuffles downstream of each scan of the table in the physical plan."""

    def walk(node, n_shuffles):
        if node.nodeName().startswith("Scan") and table_name in node.toString():
            yield n_shuffles
        for index in range(node.children().size()):
            yield from walk(
                node.children().apply(index),
                n_shuffles + (node.nodeName() == "Exchange"),
            )

    return list(walk(df._jdf.queryExecution().executedPlan().initialPlan(), 0))


def test_training_applications_shuffle_installments_once(spark, smallest_dir):
    portfolio = Portfolio(
        new_session_with_conf(spark, NO_AUTOMATIC_BROADCAST), smallest_dir
    )
    assert count_shuffles_per_scan(
        portfolio.training_applications(), "historico_parcelas"
    ) == [1]


def test_skewed_contract_is_partitioned_by_installment_without_changing_labels(
    spark, unruly_dir, tmp_path
):
    extract = read_extract(unruly_dir)
    contract_id = run_sql(TRAINING_APPLICATIONS, unruly_dir)[0]["id_contrato"]
    installments = [
        row
        for row in extract["historico_parcelas"]
        if row["id_contrato"] == contract_id
    ]
    extract["historico_parcelas"] += [
        row | {"numero_parcela": number}
        for row in installments
        for number in range(10, 1000)
    ]
    folder = write_extract(tmp_path, **extract)
    portfolio = Portfolio(
        new_session_with_conf(
            spark, NO_AUTOMATIC_BROADCAST | {MIN_SLICE_ROWS_CONF: "50"}
        ),
        folder,
    )
    assert re.search(
        r"hashpartitioning\(id_contrato#\d+L, numero_parcela",
        get_final_plan(portfolio.ledger),
    )
    assert_same_rows(
        portfolio.training_applications(), run_sql(TRAINING_APPLICATIONS, folder)
    )


def test_training_features_skip_checkpointing_without_skew(
    spark, smallest_dir, checkpoints
):
    plan = get_final_plan(
        Portfolio(
            new_session_with_conf(spark, NO_AUTOMATIC_BROADCAST), smallest_dir
        ).training_features()
    )
    assert checkpoints == []
    assert (
        len(
            re.findall(
                "FileScan .*historico_parcelas", plan.partition("== Initial Plan ==")[0]
            )
        )
        == 1
    )


def test_scoring_features_shuffle_requests_and_registry_once(spark, smallest_dir):
    features_df = Portfolio(
        new_session_with_conf(spark, NO_AUTOMATIC_BROADCAST), smallest_dir
    ).scoring_features()
    assert (
        count_shuffles_per_scan(features_df, "base_submissao")
        == count_shuffles_per_scan(features_df, "base_cadastral")
        == [1]
    )


def test_window_aggregates_share_one_sort_with_one_event_per_contract(
    spark, smallest_dir
):
    portfolio = Portfolio(
        new_session_with_conf(spark, NO_AUTOMATIC_BROADCAST), smallest_dir
    )
    plan = get_final_plan(
        portfolio.training_features(features=FULL.numeric_only())
    ).partition("== Initial Plan ==")[0]
    assert (
        len(re.findall(r"Sort \[id_cliente#\d+L ASC NULLS FIRST, ref_date", plan)) == 1
    )
    assert "RangeFrame" in plan and "Generate" not in plan
    assert (
        build_contract_totals_history(portfolio.contracts).events.count()
        == portfolio.contracts.count()
    )


@pytest.mark.parametrize("broadcast_bytes", [0, tables.BROADCAST_BYTES])
def test_holdout_features_filter_events_to_holdout_customers(
    spark, smallest_dir, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", broadcast_bytes)
    portfolio = Portfolio(
        new_session_with_conf(spark, NO_AUTOMATIC_BROADCAST), smallest_dir
    )
    holdout_df = portfolio.training_features(["val", "test"])
    full_df = portfolio.training_features()
    assert count_shuffles_per_scan(
        holdout_df, "historico_parcelas"
    ) == count_shuffles_per_scan(full_df, "historico_parcelas")
    sort_input_plan = re.split(
        r"Sort \[id_cliente#\d+L ASC NULLS FIRST, ref_date", get_final_plan(holdout_df)
    )[1]
    assert re.search(
        r"Join \[id_cliente#\d+L\], \[id_cliente#\d+L\], Inner",
        sort_input_plan.partition("Union")[0],
    )
    assert_same_rows(holdout_df, full_df.where("split IN ('val', 'test')"))


def test_only_skewed_customer_timelines_are_checkpointed_and_sliced(
    spark, unruly_dir, checkpoints
):
    session = new_session_with_conf(
        spark, NO_AUTOMATIC_BROADCAST | {MIN_SLICE_ROWS_CONF: "40"}
    )
    features_df = Portfolio(session, unruly_dir).training_features()
    timeline_dfs = [df for df in checkpoints if "ref_date" in df.columns]
    assert {row.id_cliente for df in timeline_dfs for row in df.collect()} == {
        SKEWED_CUSTOMER_ID
    }
    assert "hashpartitioning(_slice" in get_final_plan(features_df)
    scans = [
        scan
        for df in timeline_dfs
        for scan in re.findall("FileScan .*", df.source_plan)
    ]
    assert scans and all(
        f"EqualTo(id_cliente,{SKEWED_CUSTOMER_ID})" in scan for scan in scans
    )


def test_label_query_pushes_down_filters_and_prunes_columns(spark, smallest_dir):
    plan = get_final_plan(
        build_first_payment_labels(
            Portfolio(
                new_session_with_conf(spark, NO_AUTOMATIC_BROADCAST), smallest_dir
            ).ledger
        )
    )
    pushed_filters = " ".join(re.findall(r"PushedFilters: (.*?\]), ", plan))
    read_schemas = " ".join(re.findall(r"ReadSchema: (.*)", plan))
    assert (
        "EqualTo(numero_parcela,1)" in pushed_filters
        and "EqualTo(status_contrato,Approved)" in pushed_filters
    )
    assert "LessThanOrEqual(data_primeiro_vencimento" in pushed_filters
    assert (
        "id_contrato" in read_schemas
        and "valor_" not in read_schemas
        and "finalidade" not in read_schemas
    )
    assert "partial_max" in plan


def test_band_drilldown_applies_group_limit_before_shuffle(spark, smallest_dir):
    assert re.search(
        r"WindowGroupLimit .*100, Partial",
        get_final_plan(band_drilldown(spark, smallest_dir)),
    )


def test_registry_join_splits_skewed_partition(spark):
    session = new_session_with_conf(spark, NO_AUTOMATIC_BROADCAST | SMALL_SKEW_LIMITS)
    requests_df = session.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS id_cliente", "xxhash64(id)"
    )
    customers_df = session.range(60_000).selectExpr("id + 0 AS id_cliente")
    assert "skew=true" in get_final_plan(
        join_customer_registry(requests_df, customers_df)
    )


def test_rejected_scores_join_splits_skewed_partition(spark):
    session = new_session_with_conf(spark, NO_AUTOMATIC_BROADCAST | SMALL_SKEW_LIMITS)
    received_df = session.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS id_cliente", "sin(id) AS p"
    )
    validated_df = session.range(60_000).selectExpr(
        "id + 0 AS id_cliente", "'repeated_id' AS failed_check"
    )
    assert "skew=true" in get_final_plan(get_rejected_rows(received_df, validated_df))


def test_lookup_table_is_broadcast_only_within_size_limit(spark, monkeypatch):
    session = new_session_with_conf(spark, NO_AUTOMATIC_BROADCAST)
    monkeypatch.setattr(tables, "BROADCAST_BYTES", 1000)
    lookup_dfs = (tables.Lookup.of(session.range(size)).for_join for size in (10, 1000))
    small_plan, large_plan = (
        get_final_plan(session.range(50).join(lookup_df, "id"))
        for lookup_df in lookup_dfs
    )
    assert "BroadcastHashJoin" in small_plan and "Broadcast" not in large_plan
