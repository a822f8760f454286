"""Verify the required query output files by reading them back without Spark."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from riskloom import DEFAULTS, publications
from riskloom.plans.evaluation import decile_table, evaluation_report
from riskloom.plans.policy import credit_policy_decisions
from riskloom.settings import Paths
from riskloom.sources.outputs import Outputs
from tests.support import (
    assert_same_rows,
    read_csv,
    read_json,
    read_json_lines,
    run_queries_concurrently,
    read_score_groups,
)


@pytest.fixture(scope="module")
def published(tmp_path_factory):
    return tmp_path_factory.mktemp("published")


@pytest.fixture(scope="module")
def results(spark, unruly_dir, published):
    settings = replace(DEFAULTS, paths=Paths(output_dir=str(published)))
    return run_queries_concurrently(
        spark,
        unruly_dir,
        evaluation_report,
        decile_table,
        credit_policy_decisions,
        settings=settings,
    )


def test_metrics_file_matches_evaluation_report(results, published):
    assert_same_rows(
        read_json_lines(published / "evaluation_report" / "metrics.json"),
        results["evaluation_report"],
    )


@pytest.mark.parametrize(
    ("query", "name"),
    [("decile_table", "deciles"), ("credit_policy_decisions", "decisions")],
)
def test_csv_file_matches_query_result(results, published, query, name):
    assert_same_rows(
        read_csv(published / query / f"{name}.csv").to_dict("records"),
        results[query],
        tolerance=0,
    )


def test_policy_query_writes_thresholds_and_summary(results, published, unruly_dir):
    folder = published / "credit_policy_decisions"
    levels = [0.7, 0.9, 0.97]
    val_scores = read_score_groups(unruly_dir, "model", "split")["champion", "val"]
    assert list(read_json(folder / "thresholds.json").values()) == pytest.approx(
        [*np.quantile(val_scores.p, levels), *levels]
    )
    summary = read_csv(folder / "decision_summary.csv").set_index("faixa_risco")
    assert dict(summary.n) == dict(
        pd.DataFrame(results["credit_policy_decisions"]).faixa_risco.value_counts()
    )


def test_document_lists_only_largest_segments_and_table_lists_all(spark, tmp_path):
    segment_expr = "CASE WHEN id < 100 THEN 'large' WHEN id < 300 THEN repeat('long', 99) ELSE string(id) END AS segment"
    scored_df = spark.range(20_000).selectExpr(
        "'test' AS split", segment_expr, "id / 2e4 AS p", "id % 2 AS y", "-1 AS y2"
    )
    document = publications.build_metrics_sections(
        scored_df, [], Outputs(spark, str(tmp_path))
    )
    top_segments = document["by_segment"]["test"]
    assert document["segments_omitted"] == {"test": 19_702 - len(top_segments)}
    assert (
        len(top_segments) == publications.MAX_DOCUMENT_SEGMENTS
        and top_segments["large"]["n"] == 100
    )
    all_segments = read_json_lines(tmp_path / publications.SEGMENT_METRICS)
    assert (len(all_segments), sum(row["n"] for row in all_segments)) == (
        19_702,
        20_000,
    )
