"""Cohort reports on the labelled population: selection funnel, payment behaviour and vintage curves."""

from collections.abc import Collection, Mapping
from dataclasses import replace
from itertools import accumulate, pairwise
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from riskloom.functions.dates import quarter_label
from riskloom.functions.sql import inline_rows, literal, named
from riskloom.operators import cleaning, labels
from riskloom.operators.cleaning import (
    INSTALLMENT_KEY,
    valid_contract_predicate,
    with_gap_days,
)
from riskloom.operators.labels import LabelRule
from riskloom.operators.quantiles import (
    compute_distribution,
    quantile_expr,
    weighted_count_if,
)
from riskloom.operators.splits import training_window_predicate
from riskloom.operators.tables import union_all
from riskloom.settings import DEFAULTS, EverLateLabel, Settings
from riskloom.sources.checkpoints import checkpoint

# Candidate default definitions: days past due on the first installment, and one ever-late alternative.
FIRST_PAYMENT_CANDIDATES = {"FPD1": 1, "FPD5": 5, "FPD15": 15}
EVER_LATE_CANDIDATES = {"EVER30MOB03": EverLateLabel(late_after_days=30, months=3)}

VINTAGE_MONTHS = 12

_BAD_RATE_EXPR = "try_divide(bads, n) AS bad_rate"


def compute_funnel(
    contracts: DataFrame, records: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count rows before and after each filtering step from the two raw histories to the training contracts."""
    filters = _contract_filters(settings)
    count_exprs = [
        f"count_if({predicate})"
        for predicate in accumulate(
            filters.values(), "{} AND {}".format, initial="true"
        )
    ]
    contract_steps = (
        _funnel_step(index + 2, name, count_exprs[index], count_exprs[index + 1])
        for index, name in enumerate(filters)
    )
    first_installments = records.where("numero_parcela = 1").selectExpr(
        "id_contrato", "true AS has_first_installment"
    )
    flagged_contracts = with_gap_days(contracts).join(
        first_installments.distinct(), "id_contrato", "left"
    )
    contract_funnel = flagged_contracts.selectExpr(inline_rows(contract_steps))

    dedup_step = _funnel_step(
        1, "latest_version", "coalesce(sum(count), 0)", "count(*)"
    )
    installment_funnel = (
        records.groupBy(*INSTALLMENT_KEY).count().selectExpr(inline_rows([dedup_step]))
    )
    return union_all([installment_funnel, contract_funnel]).selectExpr(
        "*", "rows_before - rows_after AS removed"
    )


def build_ledger_with_funnel(
    records: DataFrame,
    contracts: DataFrame,
    skewed_ids: Collection[int],
    settings: Settings = DEFAULTS,
) -> tuple[DataFrame, list[dict[str, Any]]]:
    """Return the checkpointed ``cleaning.ledger`` and the ``compute_funnel`` rows from one pass over the raw histories.

    The counts are observed in the write stage, where Spark counts each task once even if it is retried.
    """
    filters = _contract_filters(settings)
    count_exprs = {
        "n_records": "coalesce(sum(n_records), 0)",
        "n_installments": "count(n_records)",
    }
    for index, predicate in enumerate(
        accumulate(filters.values(), "{} AND {}".format, initial="has_contract")
    ):
        # A contract has only one first installment, so no deduplication is needed from that filter onwards.
        dedup_predicate = (
            "true"
            if filters["first_installment"] in predicate
            else "repeats_contract IS NOT TRUE"
        )
        count_exprs[f"passed_{index}"] = f"count_if({predicate} AND {dedup_predicate})"
    observation = Observation()
    df = cleaning.build_unfiltered_ledger(records, contracts, skewed_ids)
    df = df.selectExpr("*", "numero_parcela = 1 AS has_first_installment").observe(
        observation, *named(count_exprs)
    )
    valid_df = df.where(f"n_records > 0 AND has_contract AND {filters['known_type']}")
    ledger = checkpoint(
        valid_df.select(*cleaning.PAYMENT_COLUMNS, *cleaning.TERM_COLUMNS)
    )

    n_records, n_installments, *contract_counts = map(observation.get.get, count_exprs)
    step_counts = {
        "latest_version": (n_records, n_installments),
        **dict(zip(filters, pairwise(contract_counts), strict=True)),
    }
    return ledger, [
        {
            "step": step,
            "step_name": name,
            "rows_before": before,
            "rows_after": after,
            "removed": before - after,
        }
        for step, (name, (before, after)) in enumerate(step_counts.items(), 1)
    ]


def _contract_filters(settings: Settings) -> dict[str, str]:
    cohort = settings.cohort
    return {
        "known_type": valid_contract_predicate(settings.cleaning),
        "approved": labels.accepted_status_predicate(cohort),
        "dated": labels.HAS_REQUIRED_DATES,
        "gap": labels.valid_gap_predicate(cohort),
        "mature": labels.first_payment_rule(settings.first_payment, cohort).mature,
        "first_installment": "has_first_installment",
        "training_window": training_window_predicate("data_decisao", settings.splits),
    }


def _funnel_step(
    step: int, name: str, before_expr: str, after_expr: str
) -> dict[str, str]:
    return {
        "step": literal(step),
        "step_name": literal(name),
        "rows_before": before_expr,
        "rows_after": after_expr,
    }


def summarize_first_payments(
    contracts: DataFrame, labelled_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a one-row summary of the days to the first due date and the first installment's payment delay."""
    accepted_contracts = with_gap_days(contracts).where(
        f"{labels.accepted_status_predicate(settings.cohort)} AND {labels.HAS_REQUIRED_DATES}"
    )
    days_df = union_all(
        [
            accepted_contracts.selectExpr("true AS is_gap", "gap_dias AS days"),
            labelled_df.selectExpr("false AS is_gap", "dias_atraso AS days"),
        ]
    )
    stat_exprs = {
        "n": weighted_count_if(),
        "median": quantile_expr(0.5),
        "greatest": "max(value)",
        "unknown": weighted_count_if("value IS NULL"),
        "negative": weighted_count_if("value < 0"),
        "outside": weighted_count_if(
            f"value NOT BETWEEN 0 AND {settings.cohort.max_gap_days}"
        ),
    }
    gap_filter = "FILTER (WHERE is_gap)"
    delay_filter = "FILTER (WHERE NOT is_gap)"
    summary_exprs = {
        "n_contracts": f"coalesce(max(n) {gap_filter}, 0)",
        "gap_median": f"max(median) {gap_filter}",
        "gap_max": f"max(greatest) {gap_filter}",
        "n_gap_outside": f"coalesce(max(outside) {gap_filter}, 0)",
        "n_cohort": f"coalesce(max(n) {delay_filter}, 0)",
        "n_no_delay": f"coalesce(max(unknown) {delay_filter}, 0)",
        "share_prepaid": f"max(negative / n) {delay_filter}",
        "delay_median": f"max(median) {delay_filter}",
    }
    return (
        compute_distribution(days_df, ["is_gap"], "days")
        .groupBy("is_gap")
        .agg(*named(stat_exprs))
        .agg(*named(summary_exprs))
    )


def compare_definitions(ledger: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute the cohort size, bad count and bad rate for each candidate default definition in one pass.

    The ever-late candidate labels a contract as soon as one installment in its performance window has matured.
    """
    rules = {
        name: labels.first_payment_rule(
            replace(settings.first_payment, late_after_days=days), settings.cohort
        )
        for name, days in FIRST_PAYMENT_CANDIDATES.items()
    } | {
        name: replace(labels.ever_late_rule(label, settings.cohort), mature="true")
        for name, label in EVER_LATE_CANDIDATES.items()
    }
    return _compute_bad_rates(
        labels.select_eligible_installments(ledger, settings.cohort),
        "target",
        rules,
        by={},
    )


def compute_vintage_curves(
    ledger: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the cumulative ever-late rate of observed contracts by decision quarter and month on book."""
    rules = {
        months: labels.ever_late_rule(
            replace(settings.ever_late, months=months), settings.cohort
        )
        for months in range(1, VINTAGE_MONTHS + 1)
    }
    window_installments = labels.select_eligible_installments(
        ledger, settings.cohort
    ).where(rules[VINTAGE_MONTHS].watched)
    return _compute_bad_rates(
        window_installments,
        "mob",
        rules,
        by={"trimestre": quarter_label("data_decisao")},
    ).where("n > 0")


def _compute_bad_rates(
    installments: DataFrame,
    rule_col: str,
    rules: Mapping[str | int, LabelRule],
    by: Mapping[str, str],
) -> DataFrame:
    """Evaluate all rules for every contract in one pass and return one row per ``by`` group and rule."""
    outcomes = labels.aggregate_by_contract(
        installments, {f"bad_{name}": rule.outcome for name, rule in rules.items()}
    )
    rule_counts_expr = inline_rows(
        {
            rule_col: literal(name),
            "n": f"count(bad_{name})",
            "bads": f"count_if(bad_{name} = 1)",
        }
        for name in rules
    )
    return (
        outcomes.select("*", *named(by))
        .groupBy(*by)
        .agg(F.expr(rule_counts_expr))
        .selectExpr("*", _BAD_RATE_EXPR)
    )


def compute_quarterly_volume(contracts: DataFrame, labelled_df: DataFrame) -> DataFrame:
    """Compute total contracts, labelled contracts and the first payment default rate per decision quarter."""
    decisions = union_all(
        [
            contracts.select("data_decisao"),
            labelled_df.select("data_decisao", labels.PRIMARY_LABEL),
        ]
    )
    count_exprs = {
        "contratos": f"count_if({labels.PRIMARY_LABEL} IS NULL)",
        "n": f"count({labels.PRIMARY_LABEL})",
        "bads": f"count_if({labels.PRIMARY_LABEL} = 1)",
    }
    return (
        decisions.where("data_decisao IS NOT NULL")
        .groupBy(*named({"trimestre": quarter_label("data_decisao")}))
        .agg(*named(count_exprs))
        .selectExpr("*", _BAD_RATE_EXPR)
    )
