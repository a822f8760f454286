"""Dashboard queries. Each publishes the files it needs, then reads them back to build its result."""

from pyspark.sql import DataFrame, SparkSession

from riskloom import publications
from riskloom.operators import presentation
from riskloom.operators.deciles import DECILE_SCHEMA, risk_groups
from riskloom.operators.metrics import compute_model_metrics
from riskloom.operators.policy import DECISION_COLUMNS
from riskloom.operators.splits import IS_HELD_OUT
from riskloom.operators.submission import SUBMISSION_COLUMNS
from riskloom.received import ReceivedScores
from riskloom.session import run_concurrently
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources.checkpoints import checkpoint
from riskloom.sources.extract import read_score_log
from riskloom.sources.outputs import Outputs

PREVIEW_ROWS = 20


def dashboard_overview(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return summary metrics for applicants, decisions and model performance on validation and test."""
    received_scores = ReceivedScores(spark, data_dir, settings)
    outputs = Outputs.for_run(spark, settings, "dashboard_overview")
    held_out_df = received_scores.track_record.where(IS_HELD_OUT)
    thresholds = received_scores.thresholds

    def publish_metrics() -> None:
        metrics_by_split = publications.to_nested_dict(
            compute_model_metrics(held_out_df, ["split"]), ["split"]
        )
        publications.write_metrics(outputs, metrics_by_split, thresholds)

    def publish_deciles() -> None:
        publications.write_test_deciles(
            outputs, risk_groups(held_out_df.where("split = 'test'"), ["split"])
        )

    def publish_decisions() -> None:
        decisions_df = checkpoint(received_scores.decisions().select(*DECISION_COLUMNS))
        outputs.write_csv(
            publications.SUBMISSION, decisions_df.select(*SUBMISSION_COLUMNS)
        )
        outputs.write_csv(publications.DECISIONS, decisions_df)

    run_concurrently(spark, publish_metrics, publish_deciles, publish_decisions)
    return publications.read_overview(outputs)


def decile_report_formatted(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each model's test deciles, formatted for display."""
    outputs = Outputs.for_run(spark, settings, "decile_report_formatted")
    test_df = read_score_log(spark, data_dir, settings).where("split = 'test'")
    outputs.write_csv(publications.TEST_DECILES, risk_groups(test_df, ["model"]))
    deciles_df = outputs.read_csv(
        publications.TEST_DECILES, f"model string, {DECILE_SCHEMA}"
    )
    return presentation.format_deciles(deciles_df, ["model"])


def metrics_report_formatted(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each model's validation and test metrics, formatted for display."""
    outputs = Outputs.for_run(spark, settings, "metrics_report_formatted")
    metrics_df = compute_model_metrics(
        read_score_log(spark, data_dir, settings).where(IS_HELD_OUT), ["model", "split"]
    )
    outputs.write_records(publications.METRICS_DOCUMENT, metrics_df)
    return presentation.format_metrics(
        outputs.read_records(publications.METRICS_DOCUMENT, metrics_df.schema),
        ["model"],
    )


def policy_report_formatted(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the applicant count, share and probability range per risk band and decision, formatted for display."""
    outputs = Outputs.for_run(spark, settings, "policy_report_formatted")
    decisions_df = ReceivedScores(spark, data_dir, settings).decisions()
    outputs.write_csv(publications.DECISIONS, decisions_df.select(*DECISION_COLUMNS))
    return presentation.format_decisions(publications.read_decisions(outputs))


def submission_preview(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the first 20 rows of the submission file, ordered by customer id."""
    outputs = Outputs.for_run(spark, settings, "submission_preview")
    outputs.write_csv(
        publications.SUBMISSION, ReceivedScores(spark, data_dir, settings).accepted
    )
    return (
        publications.read_submission(outputs).orderBy("id_cliente").limit(PREVIEW_ROWS)
    )
