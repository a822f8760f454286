"""Submission file validation: exactly one valid probability per applicant and no unknown ids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.probability import is_probability
from riskloom.functions.sql import inline_rows, literal, named
from riskloom.operators.quality import DataQualityError
from riskloom.operators.quantiles import (
    compute_distribution,
    quantile_expr,
    weighted_count_if,
)
from riskloom.operators.tables import union_all

PROBABILITY_COLUMN = "probabilidade_inadimplencia"
SUBMISSION_COLUMNS = ("id_cliente", PROBABILITY_COLUMN)
SUBMISSION_SCHEMA = f"id_cliente bigint, {PROBABILITY_COLUMN} double"


def _aggregate_by_id(
    scores_df: DataFrame, applications_df: DataFrame, score_col: str
) -> DataFrame:
    """Aggregate scores and applications by id. Partial aggregation collapses duplicates before the shuffle."""
    combined_df = union_all(
        [
            scores_df.selectExpr(
                "id_cliente", "true AS is_score", f"nanvl({score_col}, NULL) AS p"
            ),
            applications_df.selectExpr("id_cliente", "false AS is_score"),
        ]
    )
    aggregates = {
        "n_scores": "count_if(is_score)",
        "applied": "bool_or(NOT is_score)",
        "n_null": "count_if(is_score AND p IS NULL)",
        "n_out_of_range": f"count_if(NOT {is_probability('p')})",
        PROBABILITY_COLUMN: "max(p)",
    }
    return combined_df.groupBy("id_cliente").agg(*named(aggregates))


def validate_scores(scores_df: DataFrame, applications_df: DataFrame) -> DataFrame:
    """Return one row per scored id, with ``failed_check`` set to the first failing check, or null if all pass."""
    failed_check = """CASE WHEN id_cliente IS NULL THEN 'null_id'
                           WHEN NOT applied THEN 'unknown_id'
                           WHEN n_scores > 1 THEN 'repeated_id'
                           WHEN n_null > 0 THEN 'null_probability'
                           WHEN n_out_of_range > 0 THEN 'out_of_range' END"""
    per_id_df = _aggregate_by_id(scores_df, applications_df, "p").where("n_scores > 0")
    return per_id_df.selectExpr(*SUBMISSION_COLUMNS, f"{failed_check} AS failed_check")


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return submission rows for the ids that pass every check."""
    return validated_df.where("failed_check IS NULL").select(*SUBMISSION_COLUMNS)


def select_unambiguous_scores(scores_df: DataFrame) -> DataFrame:
    """Return submission rows for ids that appear exactly once with a valid probability, including non-applicants."""
    per_id_df = scores_df.groupBy("id_cliente").agg(
        *named({"n_scores": "count(*)", PROBABILITY_COLUMN: "max(p)"})
    )
    return per_id_df.where(
        f"n_scores = 1 AND {is_probability(PROBABILITY_COLUMN)}"
    ).select(*SUBMISSION_COLUMNS)


def get_rejected_rows(scores_df: DataFrame, validated_df: DataFrame) -> DataFrame:
    """Return every rejected score row with the check it failed."""
    failures_df = validated_df.where("failed_check IS NOT NULL").select(
        "id_cliente", "failed_check"
    )
    null_id_df = scores_df.where("id_cliente IS NULL").selectExpr(
        "*", "'null_id' AS failed_check"
    )
    return union_all([scores_df.join(failures_df, "id_cliente"), null_id_df])


def audit_submission(
    submission_df: DataFrame, header: Sequence[str], applications_df: DataFrame
) -> DataFrame:
    """Return one row per submission check with its violation count."""
    violations = {
        "columns": str(int(tuple(header) != SUBMISSION_COLUMNS)),
        "null_id": "sum(n_scores) FILTER (WHERE id_cliente IS NULL)",
        "repeated_id": "sum(n_scores - 1) FILTER (WHERE id_cliente IS NOT NULL AND n_scores > 0)",
        "null_probability": "sum(n_null)",
        "out_of_range": "sum(n_out_of_range)",
        "missing_id": "count_if(n_scores = 0)",
        "extra_id": "count_if(id_cliente IS NOT NULL AND NOT applied)",
    }
    checks = inline_rows(
        {"check_name": literal(name), "n_violations": f"coalesce({count}, 0L)"}
        for name, count in violations.items()
    )
    per_id_df = _aggregate_by_id(submission_df, applications_df, PROBABILITY_COLUMN)
    return per_id_df.selectExpr(checks).selectExpr("*", "n_violations = 0 AS passed")


def require_valid_submission(
    submission_df: DataFrame, header: Sequence[str], applications_df: DataFrame
) -> None:
    """Raise ``DataQualityError`` if the submission fails any check in ``audit_submission``."""
    failed_checks = (
        audit_submission(submission_df, header, applications_df)
        .where("NOT passed")
        .collect()
    )
    if failed_checks:
        details = ", ".join(
            f"{row.check_name} ({row.n_violations})" for row in failed_checks
        )
        raise DataQualityError(f"the submission fails these checks: {details}")


def summarize_submission(submission_df: DataFrame) -> DataFrame:
    """Return one row with the applicant count and the mean, median, minimum and maximum probability."""
    aggregates = {
        "n_applicants": weighted_count_if(),
        "pd_mean": "try_divide(max(total), max(n_values))",
        "pd_median": quantile_expr(0.5),
        "pd_min": "min(value)",
        "pd_max": "max(value)",
    }
    scores_df = submission_df.selectExpr("'submission' AS source", PROBABILITY_COLUMN)
    return compute_distribution(scores_df, ["source"], PROBABILITY_COLUMN).agg(
        *named(aggregates)
    )
