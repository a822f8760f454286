"""Queries that export received scores and turn them into credit decisions."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from riskloom import publications
from riskloom.features.applicant import REQUEST_FEATURES, join_customer_registry
from riskloom.features.catalog import MISSING_CATEGORY
from riskloom.functions.sql import literal
from riskloom.operators import policy, submission
from riskloom.operators.distributions import compute_histogram
from riskloom.operators.quantiles import compute_exact_quantiles
from riskloom.operators.sketches import estimate_quantiles
from riskloom.portfolio import Portfolio
from riskloom.received import ReceivedScores
from riskloom.session import run_concurrently
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources.checkpoints import checkpoint
from riskloom.sources.extract import read_score_log
from riskloom.sources.outputs import Outputs

PROBABILITY_BINS = 100


def submission_export(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish valid received scores, write rejected rows separately, and read the submission file back."""
    received = ReceivedScores(spark, data_dir, settings)
    validated_scores = checkpoint(received.screened)
    outputs = Outputs.for_run(spark, settings, "submission_export")
    publications.write_submission(outputs, submission.accepted(validated_scores))
    outputs.write_csv(
        "rejected.csv", submission.get_rejected_rows(received.rows, validated_scores)
    )
    return publications.read_submission(outputs)


def submission_readback_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write all received scores to a submission file, then read it back and audit it."""
    received = ReceivedScores(spark, data_dir, settings)
    outputs = Outputs.for_run(spark, settings, "submission_readback_check")
    outputs.write_csv(
        publications.SUBMISSION,
        received.rows.selectExpr("id_cliente", f"p AS {submission.PROBABILITY_COLUMN}"),
    )
    header = outputs.csv_header(publications.SUBMISSION)
    return submission.audit_submission(
        publications.read_submission(outputs), header, received.applications
    )


def pd_histogram(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute a histogram of the accepted default probabilities with 100 equal-width bins."""
    return compute_histogram(
        ReceivedScores(spark, data_dir, settings).accepted,
        [],
        submission.PROBABILITY_COLUMN,
        PROBABILITY_BINS,
    )


def credit_policy_decisions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign each applicant a risk band, decision and reason, and publish them with the thresholds and a summary."""
    received = ReceivedScores(spark, data_dir, settings)
    thresholds, applicants = run_concurrently(
        spark, lambda: received.thresholds, lambda: checkpoint(received.applicants())
    )
    decisions = policy.apply_policy(applicants, thresholds)
    outputs = Outputs.for_run(spark, settings, "credit_policy_decisions")
    run_concurrently(
        spark,
        lambda: outputs.write_document("thresholds.json", asdict(thresholds)),
        lambda: publications.write_decisions(outputs, decisions),
    )
    return decisions.select(*policy.DECISION_COLUMNS)


def policy_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize applicant count, share, probability range and requested credit per decision."""
    return policy.summarize_decisions(
        ReceivedScores(spark, data_dir, settings).decisions()
    )


def band_drilldown(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the first 100 decisions in each risk band, with the band's total row count."""
    return policy.get_top_n_per_band(
        checkpoint(ReceivedScores(spark, data_dir, settings).decisions())
    )


def policy_thresholds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the three exact policy thresholds, median and maximum from each model's validation scores."""
    quantile_levels = {
        "p_median": 0.5,
        **policy.get_threshold_levels(settings.policy),
        "p_max": 1.0,
    }
    return compute_exact_quantiles(
        read_score_log(spark, data_dir, settings).where("split = 'val'"),
        ["model"],
        "p",
        quantile_levels,
    )


def approx_policy_thresholds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the policy quantiles per model and split in a single pass, to track threshold drift."""
    quantile_levels = policy.get_threshold_levels(settings.policy)
    return estimate_quantiles(
        read_score_log(spark, data_dir, settings),
        ["model", "split"],
        "p",
        quantile_levels,
    )


def absolute_vs_percentile_bands(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the risk band distribution of each model's validation loans under fixed and percentile thresholds."""
    return policy.compare_schemes(
        read_score_log(spark, data_dir, settings), ["model"], settings.policy
    )


def policy_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest the validation thresholds on the test loans, reporting defaults per band and approval cutoff."""
    return policy.backtest(
        read_score_log(spark, data_dir, settings), ["model"], settings.policy
    )


def income_commitment_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the applicants whose installment would exceed 40% of their monthly income, per contract type."""
    portfolio = Portfolio(spark, data_dir, settings)
    commitments = join_customer_registry(
        portfolio.applications, portfolio.customers
    ).selectExpr(
        f"coalesce(tipo_contrato, {literal(MISSING_CATEGORY)}) AS tipo_contrato",
        f"{REQUEST_FEATURES['valor_parcela_sobre_renda_mensal']} AS commitment",
    )
    return policy.compute_commitment_cap_impact(
        commitments, ["tipo_contrato"], settings.policy
    )
