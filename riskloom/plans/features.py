"""Point-in-time features, by feature group and as full training and scoring tables."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.features import applicant, contract_history, payment_history
from riskloom.features.catalog import REDUCED
from riskloom.features.glossary import SCORED, describe_features
from riskloom.features.history import (
    FeatureHistory,
    get_decision_points,
    with_history_features,
)
from riskloom.operators.labels import PRIMARY_LABEL
from riskloom.portfolio import OPEN, SCORING_LEADING_COLUMNS, Portfolio
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources.checkpoints import checkpoint
from riskloom.sources.outputs import Outputs


def customer_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute age, income, household and asset features for each applicant."""
    features_df = applicant.with_customer_features(
        _join_applicants_to_customers(Portfolio(spark, data_dir, settings))
    )
    return features_df.select("id_cliente", "idade", *applicant.CUSTOMER_FEATURES)


def application_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute affordability ratios, time-of-day buckets and product flags for each application."""
    features_df = applicant.with_request_features(
        _join_applicants_to_customers(Portfolio(spark, data_dir, settings))
    )
    return features_df.select("id_cliente", *applicant.REQUEST_FEATURES)


def contract_history_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate each customer's prior contracts as of every application and decision time."""
    portfolio = Portfolio(spark, data_dir, settings)
    history = contract_history.build_contract_totals_history(
        portfolio.contracts, portfolio.large_borrowers
    )
    return _get_history_at_decisions(portfolio, history)


def contract_history_modes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each customer's most frequent product, channel, type and refusal code as of every decision point."""
    portfolio = Portfolio(spark, data_dir, settings)
    history = contract_history.build_contract_modes_history(
        portfolio.contracts, portfolio.large_borrowers
    )
    return _get_history_at_decisions(portfolio, history)


def payment_history_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each customer's payment features from installments due before every application and decision time."""
    portfolio = Portfolio(spark, data_dir, settings)
    ledger_df = portfolio.payment_ledger
    large_payers = portfolio.large_payers
    return _get_history_at_decisions(
        portfolio,
        payment_history.build_payments_due_history(
            ledger_df, large_payers, settings.mask_later_payments
        ),
    )


def payment_history_leak_free(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute features from past payments only, and count the later payments that leak into the standard features."""
    portfolio = Portfolio(spark, data_dir, settings)
    history = payment_history.build_payments_made_history(
        portfolio.payment_ledger, portfolio.large_payers
    )
    return _get_history_at_decisions(portfolio, history)


def payment_history_uncut(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute exploratory payment features over all installments of prior contracts, with no due date cutoff."""
    portfolio = Portfolio(spark, data_dir, settings)
    history = payment_history.build_prior_contract_payments_history(
        portfolio.payment_ledger, portfolio.large_borrowers
    )
    return _get_history_at_decisions(portfolio, history)


def training_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the training table: labels, split and 90 features per contract, as of its decision time."""
    return Portfolio(spark, data_dir, settings).training_features()


def scoring_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the scoring table: the 90 training features per open application, as of its application time."""
    return Portfolio(spark, data_dir, settings).scoring_features()


def stored_scoring_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Look up the features of every open application in persisted running totals.

    Reruns with the same output directory serve new applications without reading the source history files.
    """
    portfolio = Portfolio(spark, data_dir, settings)
    outputs = Outputs.for_run(spark, settings, "stored_histories")
    return portfolio.history_store(outputs).request_features(
        portfolio.open_requests, SCORING_LEADING_COLUMNS
    )


def reduced_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the design study's training table, with 32 numeric and 10 categorical features."""
    features_df = Portfolio(spark, data_dir, settings).training_features(
        features=REDUCED
    )
    return features_df.select(
        "id_contrato", "id_cliente", "ref_date", PRIMARY_LABEL, *REDUCED.columns
    )


def feature_catalog(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the source, type and profile of the 90 features in the train, val, test and scoring populations.

    Also writes the catalog to CSV, including a description of each feature.
    """
    features_df = Portfolio(spark, data_dir, settings).all_features()
    populations_df = checkpoint(
        features_df.selectExpr(
            "*", f"if(split = '{OPEN}', '{SCORED}', split) AS population"
        )
    )
    catalog_df = checkpoint(describe_features(populations_df))
    outputs = Outputs.for_run(spark, settings, "feature_catalog")
    outputs.write_csv(
        "catalog.csv", catalog_df.orderBy("origin", "feature", "population")
    )
    return catalog_df.drop("description")


def _join_applicants_to_customers(portfolio: Portfolio) -> DataFrame:
    return applicant.join_customer_registry(
        portfolio.open_requests, portfolio.customers
    )


def _get_history_at_decisions(
    portfolio: Portfolio, history: FeatureHistory
) -> DataFrame:
    return with_history_features(
        get_decision_points(portfolio.applications, portfolio.contracts), history
    )
