"""Ingestion, validation, profiling and cleaning of the raw tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import profiles, quality
from riskloom.operators.cleaning import clean_contracts, get_latest_installments
from riskloom.operators.distributions import value_counts
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources.checkpoints import checkpoint, checkpoint_with_metrics
from riskloom.sources.extract import Extract
from riskloom.sources.outputs import Outputs
from riskloom.sources.schemas import (
    APPLICATIONS,
    CONTRACTS,
    DICTIONARY,
    INSTALLMENTS,
    SCHEMAS,
)

log = logging.getLogger(__name__)

COUNTED_CONTRACT_COLUMNS = (
    "tipo_contrato",
    "status_contrato",
    "tipo_produto",
    "canal_venda",
    "motivo_recusa",
    "finalidade_emprestimo",
)


def raw_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the null, unparseable and valid values in each date column of the raw tables.

    Downstream jobs read typed versions of these tables from ``Extract.typed_tables``.
    """
    return profiles.date_profile(
        Extract(spark, data_dir, settings.files).stored_tables()
    )


def raw_validation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the results of the data quality checks that precede every run, reporting failures without raising."""
    report_df = checkpoint(
        quality.build_validation_report(
            Extract(spark, data_dir, settings.files).typed_tables()
        )
    )
    quality.log_findings(report_df.collect())
    return report_df


def schema_contract_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the raw tables' columns with the data dictionary, as exported to a semicolon-delimited CSV."""
    extract = Extract(spark, data_dir, settings.files)
    outputs = Outputs.for_run(spark, settings, "schema_contract_check")
    outputs.write_csv(
        "dictionary.csv",
        extract.typed(DICTIONARY).select(SCHEMAS[DICTIONARY].names),
        sep=";",
    )
    dictionary_df = outputs.read_csv(
        "dictionary.csv", SCHEMAS[DICTIONARY], sep=";", line_breaks=True
    )
    return profiles.compare_with_dictionary(extract.stored_tables(), dictionary_df)


def missing_value_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the 30 raw columns with the highest percentage of missing values."""
    return profiles.emptiest_columns(
        Extract(spark, data_dir, settings.files).stored_tables()
    )


def approx_column_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute non-missing and approximate distinct counts for every raw column, in one pass per table."""
    return profiles.distinct_profile(
        Extract(spark, data_dir, settings.files).stored_tables()
    )


def orphan_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find customers missing from the registry and installments with no matching contract."""
    return quality.find_orphan_keys(
        Extract(spark, data_dir, settings.files).typed_tables()
    )


def installment_version_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find installments with multiple records and flag those where the choice of record would change a label."""
    installments_df = Extract(spark, data_dir, settings.files).typed(INSTALLMENTS)
    return quality.audit_versions(
        installments_df, settings.first_payment.late_after_days
    )


def cold_start_applicants(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return applicants with no credit history at application time, along with the reason."""
    extract = Extract(spark, data_dir, settings.files)
    return quality.find_cold_starts(
        extract.typed(APPLICATIONS), extract.typed(CONTRACTS), settings.cleaning
    )


def contract_category_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return value counts for the main categorical columns of the raw contract history."""
    return value_counts(
        Extract(spark, data_dir, settings.files).typed(CONTRACTS),
        COUNTED_CONTRACT_COLUMNS,
    )


def installments_latest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest version of each installment, with its days past due."""
    installments_df = Extract(spark, data_dir, settings.files).typed(INSTALLMENTS)
    return _with_logged_counts(
        INSTALLMENTS, installments_df, get_latest_installments(installments_df)
    )


def contracts_clean(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the contract history with parsed dates, dropping mostly null columns and contracts of unknown type."""
    contracts_df = Extract(spark, data_dir, settings.files).typed(CONTRACTS)
    return _with_logged_counts(
        CONTRACTS, contracts_df, clean_contracts(contracts_df, settings.cleaning)
    )


def _with_logged_counts(
    table: str, raw_df: DataFrame, cleaned_df: DataFrame
) -> DataFrame:
    checkpointed_df, metrics = checkpoint_with_metrics(cleaned_df)
    log.info(
        "%s: %d rows before cleaning, %d after", table, raw_df.count(), metrics["n"]
    )
    return checkpointed_df
