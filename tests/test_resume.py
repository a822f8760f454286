"""Test resuming the pipeline after an interruption or change: which stages rerun, and that it always republishes."""

from dataclasses import replace

import pytest
from riskloom.operators.cohorts import build_ledger_with_funnel
from riskloom.plans.labels_sql import COHORT_FUNNEL
from riskloom.portfolio import Portfolio
from riskloom.sources.outputs import Outputs
from riskloom.sources.schemas import CONTRACTS, INSTALLMENTS
from riskloom.sources.stages import load_or_build_stage
from tests.support import assert_same_rows, read_extract, run_sql, write_table

ALL_STAGES = {"all_features", "fit_encoder", "fit", "baseline_scores"}


def test_interrupted_rebuild_invalidates_cached_stage(spark, tmp_path):
    def run_stage(cache_key, build=lambda folder: "built"):
        return load_or_build_stage(
            Outputs(spark, str(tmp_path)), cache_key, build, lambda folder: "loaded"
        )

    assert [run_stage("old"), run_stage("old")] == ["built", "loaded"]
    with pytest.raises(ZeroDivisionError):
        run_stage("new", lambda folder: 1 / 0)
    assert run_stage("old") == "built"


@pytest.mark.parametrize(
    ("extract", "n_flooded"),
    [("unruly_dir", 0), ("unruly_dir", 150), ("almost_empty_dir", 0)],
)
def test_ledger_build_also_computes_all_funnel_counts(
    spark, request, extract, n_flooded
):
    folder = request.getfixturevalue(extract)
    portfolio = Portfolio(spark, folder)
    ids = {row["id_contrato"] for row in read_extract(folder)[INSTALLMENTS]}
    ledger, funnel = build_ledger_with_funnel(
        *map(portfolio.extract.typed, (INSTALLMENTS, CONTRACTS)),
        sorted(ids)[:n_flooded]
    )
    assert_same_rows(funnel, run_sql(COHORT_FUNNEL, folder))
    assert_same_rows(ledger, portfolio.ledger)
