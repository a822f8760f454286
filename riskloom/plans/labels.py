"""Loan default labels, the training dataset and reports on the labelled population."""

import logging

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import cohorts, labels, splits
from riskloom.portfolio import Portfolio
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources.checkpoints import checkpoint_with_metrics
from riskloom.sources.schemas import CONTRACTS, INSTALLMENTS

log = logging.getLogger(__name__)


def eligible_contracts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return approved contracts that have a plausible first due date, with a maturity flag for each label."""
    return labels.select_eligible_cohort(
        Portfolio(spark, data_dir, settings).contracts, settings
    )


def label_fpd5(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """First payment default: the first installment was paid more than five days late."""
    ledger_df = Portfolio(spark, data_dir, settings).ledger
    return _checkpoint_and_log_bad_rate(
        labels.build_first_payment_labels(ledger_df, settings), labels.PRIMARY_LABEL
    )


def label_ever15mob03(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Label early delinquency: an installment due in the first three months was paid more than 15 days late."""
    ledger_df = Portfolio(spark, data_dir, settings).ledger
    return _checkpoint_and_log_bad_rate(
        labels.build_ever_late_labels(ledger_df, settings), labels.SECONDARY_LABEL
    )


def training_applications(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every labelled contract with both labels, its split and its application fields."""
    return Portfolio(spark, data_dir, settings).training_applications()


def temporal_split_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize the size, date range and bad rates of each split of the labelled contracts."""
    labels_df = labels.build_labels(
        Portfolio(spark, data_dir, settings).ledger, settings
    )
    return splits.summarize_splits(
        splits.with_split(labels_df, "data_decisao", settings.splits), "data_decisao"
    )


def cohort_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the rows removed by each cleaning and cohort rule."""
    extract = Portfolio(spark, data_dir, settings).extract
    return cohorts.compute_funnel(
        extract.typed(CONTRACTS), extract.typed(INSTALLMENTS), settings
    )


def first_payment_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize the days from decision to first due date and the prepayment of first installments."""
    portfolio = Portfolio(spark, data_dir, settings)
    labels_df = labels.build_first_payment_labels(portfolio.ledger, settings)
    return cohorts.summarize_first_payments(portfolio.contracts, labels_df, settings)


def label_definition_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare candidate default definitions by cohort size, bad count and bad rate."""
    return cohorts.compare_definitions(
        Portfolio(spark, data_dir, settings).ledger, settings
    )


def quarterly_volume_and_bad_rate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute contract volume, labelled volume and the first payment default rate by decision quarter."""
    portfolio = Portfolio(spark, data_dir, settings)
    labels_df = labels.build_first_payment_labels(portfolio.ledger, settings)
    return cohorts.compute_quarterly_volume(
        portfolio.extract.typed(CONTRACTS), labels_df
    )


def vintage_curves(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the cumulative delinquency rate over twelve months on book for each decision quarter."""
    return cohorts.compute_vintage_curves(
        Portfolio(spark, data_dir, settings).ledger, settings
    )


def _checkpoint_and_log_bad_rate(labels_df: DataFrame, label_col: str) -> DataFrame:
    checkpointed_df, metrics = checkpoint_with_metrics(
        labels_df, bads=f"count_if({label_col} = 1)"
    )
    n_rows, n_bad = metrics["n"], metrics["bads"]
    log.info(
        "%s: %d contracts, %d bad, bad rate %.2f%%",
        label_col,
        n_rows,
        n_bad,
        100 * n_bad / max(n_rows, 1),
    )
    return checkpointed_df
