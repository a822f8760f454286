"""Incremental refresh of the stored label table as contracts mature."""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.functions.sql import named
from riskloom.operators.labels import PRIMARY_LABEL, SECONDARY_LABEL, build_labels
from riskloom.portfolio import Portfolio
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources.keyed_table import DELETED, VERSION, KeyedTable
from riskloom.sources.outputs import Outputs

REFRESH_INTERVAL = timedelta(days=92)

LABEL_SCHEMA = (
    f"id_contrato bigint, id_cliente bigint, data_decisao timestamp_ntz, {PRIMARY_LABEL} int, {SECONDARY_LABEL} int,"
    " change_type string"
)


def label_snapshot_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Refresh the label table to the snapshot date, first initializing it as of a quarter earlier if it is missing."""
    ledger = Portfolio(spark, data_dir, settings).stored_ledger
    table = get_label_table(
        spark, Outputs.for_run(spark, settings, "label_snapshot_refresh").path("labels")
    )
    if table.version() is None:
        refresh_labels(
            table, ledger, settings.cohort.snapshot - REFRESH_INTERVAL, settings
        )
    return refresh_labels(table, ledger, settings.cohort.snapshot, settings)


def get_label_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, folder, ["id_contrato"], StructType.fromDDL(LABEL_SCHEMA))


def refresh_labels(
    table: KeyedTable, ledger: DataFrame, snapshot: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert new and changed labels as of a snapshot, delete those no longer eligible, and return the full table.

    ``change_type`` is relative to the table before this snapshot, so the refresh is idempotent, even
    after an interrupted run.
    """
    version = int(snapshot.strftime("%Y%m%d"))
    current_labels = build_labels(
        ledger, replace(settings, cohort=replace(settings.cohort, snapshot=snapshot))
    )
    comparison_exprs = {
        "targets": f"struct({PRIMARY_LABEL}, {SECONDARY_LABEL})",
        "terms": "struct(id_cliente, data_decisao)",
    }
    previous_labels = table.read(before=version).select(
        "id_contrato", *named(comparison_exprs)
    )
    same_targets, same_terms = (
        f"{name} <=> {value}" for name, value in comparison_exprs.items()
    )
    change_type = f"CASE WHEN targets IS NULL THEN 'inserted' WHEN {same_targets} THEN 'unchanged' ELSE 'updated' END"
    changes = (
        current_labels.join(previous_labels, "id_contrato", "full")
        .where(f"NOT ({same_targets} AND {same_terms})")
        .selectExpr(
            "*",
            f"{change_type} AS change_type",
            f"{PRIMARY_LABEL} IS NULL AS {DELETED}",
        )
    )
    table.upsert(changes, version)
    return table.read_with_versions().selectExpr(
        *current_labels.columns,
        f"if({VERSION} = {version}, change_type, 'unchanged') AS change_type",
    )
