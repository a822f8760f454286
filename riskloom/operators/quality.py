"""Key uniqueness and referential integrity checks for the raw tables.

Foreign keys are checked by unioning the key columns and counting per key. Unlike a join, this
pre-aggregates the rows of a skewed key before the shuffle.
"""

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Row

from riskloom.functions.sql import inline_rows, literal, named
from riskloom.operators.cleaning import (
    DELAY_DAYS_EXPR,
    INSTALLMENT_KEY,
    valid_contract_predicate,
)
from riskloom.operators.profiles import fill_profile
from riskloom.operators.running import in_set_predicate
from riskloom.operators.slices import (
    repartition_by_keys,
    find_skewed_keys,
    estimate_num_partitions,
)
from riskloom.operators.tables import union_all
from riskloom.settings import DEFAULTS, Cleaning
from riskloom.sources.schemas import APPLICATIONS, CONTRACTS, CUSTOMERS, INSTALLMENTS

log = logging.getLogger(__name__)

HIGH_NULL_PERCENT = 90

# For each join key: the parent table, followed by the child tables that reference it.
TABLES_BY_JOIN_KEY = {
    "id_cliente": (CUSTOMERS, APPLICATIONS, CONTRACTS),
    "id_contrato": (CONTRACTS, INSTALLMENTS),
}


class DataQualityError(ValueError):
    """Raised when the data violates a constraint that a job needs to produce correct results."""


def _count_rows_per_key(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return one row per join key value, with a row count column for each related table."""
    keys_df = union_all(
        tables[name].selectExpr(key, f"1 AS {name}") for name in TABLES_BY_JOIN_KEY[key]
    )
    return keys_df.groupBy(key).agg(
        *named({name: f"count({name})" for name in TABLES_BY_JOIN_KEY[key]})
    )


def _key_check(check_name: str, table: str, count_expr: str) -> dict[str, str]:
    return {
        "check_name": literal(check_name),
        "subject": literal(table),
        "n": f"coalesce(sum({count_expr}), 0)",
        "total": f"coalesce(sum({table}), 0)",
    }


def build_validation_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report key uniqueness, foreign key coverage, mostly null contract columns and the cold-start share."""
    checks = {
        key: [
            _key_check("coverage", table, f"if({parent_table} > 0, {table}, 0)")
            for table in child_tables
        ]
        for key, (parent_table, *child_tables) in TABLES_BY_JOIN_KEY.items()
    }
    checks["id_cliente"] += [
        _key_check("unique_key", CUSTOMERS, f"greatest({CUSTOMERS} - 1, 0)"),
        _key_check("unique_key", APPLICATIONS, f"greatest({APPLICATIONS} - 1, 0)"),
        _key_check(
            "cold_start", APPLICATIONS, f"if({CONTRACTS} = 0, {APPLICATIONS}, 0)"
        ),
    ]
    key_check_dfs = [
        _count_rows_per_key(tables, key).selectExpr(inline_rows(rows))
        for key, rows in checks.items()
    ]
    high_null_df = (
        fill_profile({CONTRACTS: tables[CONTRACTS]})
        .selectExpr(
            "'high_null' AS check_name",
            "coluna AS subject",
            "n_rows - n_filled AS n",
            "n_rows AS total",
        )
        .where(f"round(try_divide(100 * n, total), 2) > {HIGH_NULL_PERCENT}")
    )
    status_expr = f"""CASE
        WHEN check_name = 'unique_key' AND n > 0 THEN 'fail'
        WHEN check_name = 'coverage' AND subject = '{APPLICATIONS}' AND n < total THEN 'warn'
        ELSE 'ok' END"""
    return union_all([*key_check_dfs, high_null_df]).selectExpr(
        "*", "try_divide(n, total) AS share", f"{status_expr} AS status"
    )


def log_findings(findings: Iterable[Row]) -> None:
    """Log each validation report row at the log level matching its status."""
    log_levels = {"ok": logging.INFO, "warn": logging.WARNING, "fail": logging.ERROR}
    for row in findings:
        log.log(
            log_levels[row.status],
            "%s of %s: %d of %d rows",
            row.check_name,
            row.subject,
            row.n,
            row.total,
        )


def require_valid(tables: Mapping[str, DataFrame]) -> list[Row]:
    """Validate the tables before a run. Log and return all findings, raising ``DataQualityError`` on any failure."""
    findings = build_validation_report(tables).collect()
    log_findings(findings)
    failed_tables = sorted(row.subject for row in findings if row.status == "fail")
    if failed_tables:
        raise DataQualityError(
            f"id_cliente is repeated in {' and '.join(failed_tables)}"
        )
    return findings


def require_unique_customers(customers_df: DataFrame) -> None:
    """Raise ``DataQualityError`` on duplicate customer IDs. Used before a fit that does not read applications."""
    if not customers_df.groupBy("id_cliente").count().where("count > 1").isEmpty():
        raise DataQualityError(f"id_cliente is repeated in {CUSTOMERS}")


def find_orphan_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the foreign key values missing from their parent table, with the number of referencing rows."""
    return union_all(
        _count_rows_per_key(tables, key)
        .where(f"{parent_table} = 0")
        .selectExpr(
            inline_rows(
                {
                    "base": literal(table),
                    "coluna": literal(key),
                    "missing_id": key,
                    "n_rows": table,
                }
                for table in child_tables
            )
        )
        for key, (parent_table, *child_tables) in TABLES_BY_JOIN_KEY.items()
    ).where("n_rows > 0")


def audit_versions(installments_df: DataFrame, late_after_days: int) -> DataFrame:
    """Find installments with multiple records and flag those with conflicting late-payment labels.

    Records are shuffled once into partitions of bounded size, and only duplicate keys are aggregated.
    Skewed contracts, which are too large for one task, are pre-aggregated map-side instead.
    """
    skewed_keys = find_skewed_keys(installments_df, "id_contrato")
    is_skewed = in_set_predicate("id_contrato", skewed_keys)
    duplicates_df = (
        repartition_by_keys(
            installments_df.where(f"NOT {is_skewed}"),
            estimate_num_partitions(installments_df),
            *INSTALLMENT_KEY,
        )
        .selectExpr(
            "*",
            f"count(*) OVER (PARTITION BY {', '.join(INSTALLMENT_KEY)}) AS _n_records",
        )
        .where("_n_records > 1")
    )
    audit_df = _summarize_versions(duplicates_df.drop("_n_records"), late_after_days)
    return (
        audit_df.unionByName(
            _summarize_versions(installments_df.where(is_skewed), late_after_days)
        )
        if skewed_keys
        else audit_df
    )


def _summarize_versions(installments_df: DataFrame, late_after_days: int) -> DataFrame:
    """Aggregate by distinct record, then version, then installment, so each step reduces a skewed key's rows."""
    version_aggs = {
        "n_rows": "sum(count)",
        "n_distinct": "count(*)",
        "n_late": f"count_if({DELAY_DAYS_EXPR} > {late_after_days})",
    }
    installment_aggs = {
        "n_rows": "sum(n_rows)",
        "n_distinct_rows": "sum(n_distinct)",
        "n_versions": "count(*)",
        "top_version": "max(versao_parcela)",
        "n_at_top": "coalesce(max_by(n_rows, versao_parcela), sum(n_rows))",
        "label_conflict": "sum(n_late) > 0 AND sum(n_late) < sum(n_distinct)",
    }
    return (
        installments_df.groupBy(*installments_df.columns)
        .count()
        .groupBy(*INSTALLMENT_KEY, "versao_parcela")
        .agg(*named(version_aggs))
        .groupBy(*INSTALLMENT_KEY)
        .agg(*named(installment_aggs))
        .where("n_rows > 1")
    )


def first_decisions(
    contracts_df: DataFrame, cleaning: Cleaning = DEFAULTS.cleaning
) -> DataFrame:
    """Return each customer's raw contract count and the earliest decision date among their valid contracts."""
    agg_exprs = {
        "n_contracts": "count(*)",
        "first_decision": f"min(data_decisao) FILTER (WHERE {valid_contract_predicate(cleaning)})",
    }
    return contracts_df.groupBy("id_cliente").agg(*named(agg_exprs))


def with_cold_start_flag(
    applications_df: DataFrame, first_decisions_df: DataFrame
) -> DataFrame:
    """Join the output of ``first_decisions`` and flag applications with no prior valid contract."""
    return applications_df.join(first_decisions_df, "id_cliente", "left").selectExpr(
        "*", "if(first_decision < data_solicitacao, 0, 1) AS flag_sem_historico_credito"
    )


def find_cold_starts(
    applications_df: DataFrame,
    contracts_df: DataFrame,
    cleaning: Cleaning = DEFAULTS.cleaning,
) -> DataFrame:
    """Return the applicants with no credit history at application time, along with the reason."""
    reason_expr = """CASE WHEN n_contracts IS NULL THEN 'no_contract'
                     WHEN data_solicitacao IS NULL THEN 'no_application_date' ELSE 'none_usable' END"""
    return (
        with_cold_start_flag(applications_df, first_decisions(contracts_df, cleaning))
        .where("flag_sem_historico_credito = 1")
        .selectExpr(
            "id_cliente",
            "data_solicitacao",
            "coalesce(n_contracts, 0) AS n_contracts",
            f"{reason_expr} AS reason",
        )
    )
