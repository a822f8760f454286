"""Writers and readers for the files that a run publishes.

Every job uses the same file names and schemas, so the dashboard can show the output of any of them.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from functools import reduce
from operator import getitem
from typing import Any

from pyspark.sql import DataFrame

from riskloom.functions.sql import inline_rows, literal, named
from riskloom.operators import submission
from riskloom.operators.deciles import DECILE_SCHEMA, decile_summary
from riskloom.operators.metrics import compute_model_metrics
from riskloom.operators.policy import (
    BANDS,
    DECISION_COLUMNS,
    THRESHOLDS,
    Thresholds,
    summarize_decisions,
)
from riskloom.operators.tables import union_all
from riskloom.sources.checkpoints import checkpoint
from riskloom.sources.outputs import Outputs

log = logging.getLogger(__name__)

METRICS_DOCUMENT = "metrics.json"
TEST_DECILES = "test_deciles.csv"
SUBMISSION = "submission.csv"
DECISIONS = "decisions.csv"
DECISION_SUMMARY = "decision_summary.csv"
SEGMENT_METRICS = "segment_metrics.json"
SCORED_SPLITS = "scored.parquet"
MODEL = "model"

RUN_FILES = (METRICS_DOCUMENT, TEST_DECILES, SUBMISSION, DECISIONS)

# Contract types are free text, so a document lists only the largest segments whose names fit the length limit.
MAX_DOCUMENT_SEGMENTS = 50
MAX_DOCUMENT_SEGMENT_CHARS = 200

DECISIONS_SCHEMA = f"{submission.SUBMISSION_SCHEMA}, faixa_risco string, decisao_sugerida string, motivo_principal string"

_OVERVIEW_METRIC_TYPES = {
    "n": "bigint",
    **dict.fromkeys(("bad_rate", "auc", "ks", "brier", "log_loss"), "double"),
}
_SPLIT_SCHEMA = (
    "struct<"
    + ", ".join(
        f"{name}: {data_type}" for name, data_type in _OVERVIEW_METRIC_TYPES.items()
    )
    + ">"
)
METRICS_SCHEMA = (
    f"calibrated_val {_SPLIT_SCHEMA}, calibrated_test {_SPLIT_SCHEMA},"
    " policy_thresholds struct<t_low: double, t_med: double, t_high: double>"
)


def to_nested_dict(report: DataFrame, keys: Sequence[str]) -> dict[str, Any]:
    """Collect a small report into a dict nested by its key columns. Null keys add no nesting level."""
    document: dict[str, Any] = {}
    for row in sorted(
        report.collect(), key=lambda row: [row[key] or "" for key in keys]
    ):
        values = row.asDict()
        node = document
        for name in [values.pop(key) for key in keys]:
            node = node if name is None else node.setdefault(name, {})
        node.update(values)
    return document


def build_metrics_sections(
    scored: DataFrame,
    keys: Sequence[str],
    outputs: Outputs,
    table_name: str = SEGMENT_METRICS,
) -> dict[str, Any]:
    """Compute metrics by split, plus ``by_segment`` and ``secondary_label`` sections for val and test.

    Each row is exploded into one row per section, so a single job computes all sections. Metrics for
    every segment are written as a table of JSON records. If the returned dict omits any segments,
    ``segments_omitted`` holds their count per split.
    """
    is_holdout = "split <> 'train'"
    sections = [
        {"section": "string(NULL)", "part": "string(NULL)", "outcome": "y"},
        {
            "section": "'by_segment'",
            "part": "segment",
            "outcome": f"if({is_holdout}, y, NULL)",
        },
        {
            "section": "'secondary_label'",
            "part": "string(NULL)",
            "outcome": f"if({is_holdout}, y2, NULL)",
        },
    ]
    exploded = scored.selectExpr(*keys, "split", "p", inline_rows(sections)).where(
        "outcome IN (0, 1)"
    )
    group_keys = [*keys, "section", "split", "part"]
    metrics = checkpoint(
        compute_model_metrics(exploded.withColumnRenamed("outcome", "y"), group_keys)
    )
    segment_metrics = (
        metrics.where("section = 'by_segment'")
        .drop("section")
        .withColumnRenamed("part", "segment")
    )
    outputs.write_records(table_name, segment_metrics)
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(group_keys[:-1])} ORDER BY n DESC, part) AS place"
    ranked = metrics.where(
        f"part IS NULL OR length(part) <= {MAX_DOCUMENT_SEGMENT_CHARS}"
    ).selectExpr("*", rank_expr)
    document = to_nested_dict(
        ranked.where(f"place <= {MAX_DOCUMENT_SEGMENTS}").drop("place"), group_keys
    )
    eligible_count_expr = (
        f"count_if(segment IS NULL OR length(segment) <= {MAX_DOCUMENT_SEGMENT_CHARS})"
    )
    omitted_counts = segment_metrics.groupBy(*keys, "split").agg(
        *named(
            {"n": f"count(*) - least({eligible_count_expr}, {MAX_DOCUMENT_SEGMENTS})"}
        )
    )
    for *path, split, count in omitted_counts.where("n > 0").collect():
        reduce(getitem, path, document).setdefault("segments_omitted", {})[
            split
        ] = count
    return document


def write_metrics(
    outputs: Outputs,
    metrics_by_split: Mapping[str, Any],
    thresholds: Thresholds,
    **extra_sections: Any,
) -> None:
    """Write the final model's val and test metrics, the policy thresholds and any extra sections."""
    calibrated_metrics = {
        f"calibrated_{split}": metrics_by_split.get(split, {"n": 0})
        for split in ("val", "test")
    }
    outputs.write_document(
        METRICS_DOCUMENT,
        {
            **calibrated_metrics,
            "policy_thresholds": asdict(thresholds),
            **extra_sections,
        },
    )


def write_test_deciles(outputs: Outputs, deciles: DataFrame) -> None:
    """Write the test rows of a single model's per-split decile table."""
    outputs.write_csv(
        TEST_DECILES, deciles.where("split = 'test'").drop("split").orderBy("decil")
    )


def write_submission(outputs: Outputs, scores: DataFrame) -> None:
    """Write materialized, validated scores to the two-column submission file and log summary statistics."""
    outputs.write_csv(SUBMISSION, scores.select(*submission.SUBMISSION_COLUMNS))
    log.info("submission: %s", submission.summarize_submission(scores).first().asDict())


def read_submission(outputs: Outputs) -> DataFrame:
    return outputs.read_csv(SUBMISSION, submission.SUBMISSION_SCHEMA)


def write_decisions(outputs: Outputs, decisions: DataFrame) -> None:
    """Write materialized decisions to the five-column decisions file, plus a summary by decision and band."""
    outputs.write_csv(DECISIONS, decisions.select(*DECISION_COLUMNS))
    summary = summarize_decisions(decisions)
    outputs.write_csv(DECISION_SUMMARY, summary)
    for row in summary.collect():
        log.info(
            "%s (%s): %d applicants, %.2f%%",
            row.decisao_sugerida,
            row.faixa_risco,
            row.n,
            row.pct,
        )


def read_decisions(outputs: Outputs) -> DataFrame:
    return outputs.read_csv(DECISIONS, DECISIONS_SCHEMA)


def read_overview(outputs: Outputs) -> DataFrame:
    """Return the dashboard's summary metrics as a single row, using only the four published files."""
    decision_counts = {
        f"n_{band.decision}": f"count_if(decisao_sugerida = {literal(band.decision)})"
        for band in BANDS
    }
    metric_exprs = {
        **{
            f"{split}_{name}": f"calibrated_{split}.{name}"
            for split in ("val", "test")
            for name in _OVERVIEW_METRIC_TYPES
        },
        **{name: f"policy_thresholds.{name}" for name in THRESHOLDS},
    }
    deciles = decile_summary(outputs.read_csv(TEST_DECILES, DECILE_SCHEMA), [])
    summaries = union_all(
        [
            submission.summarize_submission(read_submission(outputs)),
            read_decisions(outputs).agg(*named(decision_counts)),
            outputs.read_records(METRICS_DOCUMENT, METRICS_SCHEMA).select(
                *named(metric_exprs)
            ),
            deciles.where("distinct_deciles > 0").select("bad_share_top20"),
        ]
    )
    return summaries.agg(
        *named({column: f"max({column})" for column in summaries.columns})
    )
