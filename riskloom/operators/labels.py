"""Credit default labels: which contracts can be labelled at the snapshot date, and which of them defaulted.

Functions that take a ``ledger`` expect the output of ``cleaning.ledger``.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from riskloom.functions.dates import days_between, start_of_day
from riskloom.functions.sql import flag, literal, named, is_in
from riskloom.operators.cleaning import (
    select_contract_terms,
    valid_contract_predicate,
    with_gap_days,
)
from riskloom.operators.tables import union_all
from riskloom.settings import (
    DEFAULTS,
    Cohort,
    EverLateLabel,
    FirstPaymentLabel,
    Settings,
)

PRIMARY_LABEL = "target_fpd5"
SECONDARY_LABEL = "target_ever15mob03"
UNLABELLED = -1

# The contract columns that ``compute_label_states`` reads.
LABEL_INPUT_COLUMNS = (
    "id_contrato",
    "id_cliente",
    "tipo_contrato",
    "status_contrato",
    "data_decisao",
    "data_primeiro_vencimento",
)

DAYS_PER_MONTH = 30.44
LONGEST_MONTH_DAYS = 31
WINDOW_SLACK_MONTHS = 0.1

HAS_REQUIRED_DATES = "data_decisao IS NOT NULL AND data_primeiro_vencimento IS NOT NULL"
MONTHS_ON_BOOK = f"{days_between('data_primeiro_vencimento', 'data_prevista_pagamento')} / {literal(DAYS_PER_MONTH)}"


def accepted_status_predicate(cohort: Cohort) -> str:
    return is_in("status_contrato", cohort.statuses)


def valid_gap_predicate(cohort: Cohort) -> str:
    """SQL condition: the first due date is neither before the decision nor too long after it."""
    return f"(gap_dias BETWEEN 0 AND {cohort.max_gap_days})"


def eligibility_predicate(cohort: Cohort) -> str:
    """Return a SQL predicate matching contracts that can be labelled once mature. Apply ``with_gap_days`` first."""
    return f"{accepted_status_predicate(cohort)} AND {HAS_REQUIRED_DATES} AND {valid_gap_predicate(cohort)}"


def maturity_predicate(column: str, days: int, cohort: Cohort) -> str:
    """Return a SQL predicate checking that ``column`` is at least ``days`` days before the snapshot date."""
    return f"{column} <= {start_of_day(cohort.snapshot - timedelta(days=days))}"


@dataclass(frozen=True)
class LabelRule:
    """A default definition, expressed as three SQL predicates on rows from ``select_eligible_installments``."""

    mature: str
    watched: str
    late: str

    @property
    def counted(self) -> str:
        """SQL predicate matching installments in the performance window of a mature contract."""
        return f"({self.mature} AND {self.watched})"

    @property
    def outcome(self) -> str:
        """SQL aggregate over a contract's installments: 1 if bad, 0 if good, null if no installment qualifies."""
        return f"max({flag(self.late)}) FILTER (WHERE {self.counted})"


def first_payment_rule(label: FirstPaymentLabel, cohort: Cohort) -> LabelRule:
    """Build the rule that flags late payment of installment 1. If unpaid, it is good unless ``unpaid_is_bad`` is set."""
    is_late = f"dias_atraso > {label.late_after_days}"
    return LabelRule(
        mature=maturity_predicate(
            "data_primeiro_vencimento", label.maturity_days, cohort
        ),
        watched="numero_parcela = 1",
        late=(
            f"({is_late} OR data_real_pagamento IS NULL)"
            if label.unpaid_is_bad
            else is_late
        ),
    )


def ever_late_rule(label: EverLateLabel, cohort: Cohort) -> LabelRule:
    """Build the rule that flags late payment of any matured installment in the first ``label.months`` months on book."""
    horizon_days = LONGEST_MONTH_DAYS * label.months + label.maturity_days
    window_start = literal(-WINDOW_SLACK_MONTHS)
    window_end = literal(label.months + WINDOW_SLACK_MONTHS)
    is_installment_mature = maturity_predicate(
        "data_prevista_pagamento", label.maturity_days, cohort
    )
    return LabelRule(
        mature=maturity_predicate("data_primeiro_vencimento", horizon_days, cohort),
        watched=f"months_on_book >= {window_start} AND months_on_book <= {window_end} AND {is_installment_mature}",
        late=f"dias_atraso > {label.late_after_days}",
    )


def select_eligible_cohort(
    contracts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the eligible contracts with their gap in days and a maturity flag for each label."""
    return (
        with_gap_days(contracts)
        .where(eligibility_predicate(settings.cohort))
        .selectExpr(
            "id_contrato",
            "id_cliente",
            "data_decisao",
            "data_primeiro_vencimento",
            "gap_dias",
            f"{first_payment_rule(settings.first_payment, settings.cohort).mature} AS mature_fpd5",
            f"{ever_late_rule(settings.ever_late, settings.cohort).mature} AS mature_ever15mob03",
        )
    )


def select_eligible_installments(ledger: DataFrame, cohort: Cohort) -> DataFrame:
    """Return the installments of eligible contracts, with ``months_on_book`` measured from the first due date."""
    return ledger.where(eligibility_predicate(cohort)).selectExpr(
        "*", f"{MONTHS_ON_BOOK} AS months_on_book"
    )


def aggregate_by_contract(
    installments: DataFrame, aggregates: dict[str, str]
) -> DataFrame:
    """Aggregate ledger rows per contract, keeping the contract holder as ``id_cliente`` and the decision time."""
    return (
        installments.groupBy("id_contrato", "id_titular", "data_decisao")
        .agg(*named(aggregates))
        .withColumnRenamed("id_titular", "id_cliente")
    )


def build_first_payment_labels(
    ledger: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the primary label and payment delay for each mature contract that has a first installment."""
    rule = first_payment_rule(settings.first_payment, settings.cohort)
    return ledger.where(
        f"{eligibility_predicate(settings.cohort)} AND {rule.counted}"
    ).selectExpr(
        "id_contrato",
        "id_titular AS id_cliente",
        "data_decisao",
        "dias_atraso",
        f"{flag(rule.late)} AS {PRIMARY_LABEL}",
    )


def build_ever_late_labels(
    ledger: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the secondary label for each mature contract that has an installment in the performance window."""
    rule = ever_late_rule(settings.ever_late, settings.cohort)
    window_installments = select_eligible_installments(ledger, settings.cohort).where(
        rule.counted
    )
    return aggregate_by_contract(
        window_installments,
        {"n_installments": "count(*)", SECONDARY_LABEL: f"max({flag(rule.late)})"},
    )


def build_labels(ledger: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute both labels for the primary cohort in one pass. The secondary label is -1 where unknown."""
    labels_df = aggregate_by_contract(
        select_eligible_installments(ledger, settings.cohort), _label_exprs(settings)
    )
    return labels_df.where(f"{PRIMARY_LABEL} IS NOT NULL")


def compute_label_states(
    contracts: DataFrame, installments: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the labels, or the first reason they are missing, per contract ID in the raw contracts or latest installments.

    ``label_state`` is awaiting_contract, ineligible, immature, awaiting_installment (no installment 1) or labelled.
    Only labelled rows have non-null labels, which match those from ``build_labels``.
    """
    terms = select_contract_terms(
        contracts,
        is_eligible=f"{valid_contract_predicate(settings.cleaning)} AND {eligibility_predicate(settings.cohort)}",
    )
    installments_with_terms = installments.drop("id_cliente").join(
        terms, "id_contrato", "left"
    )
    outcome_exprs = _label_exprs(settings)
    contract_exprs = {
        "id_cliente": "max(id_titular)",
        "data_decisao": "max(data_decisao)",
        "n_installments": "count(numero_parcela)",
        "has_contract": "count(is_contract) > 0",
        "is_eligible": "max(is_eligible)",
        "is_mature": f"max({first_payment_rule(settings.first_payment, settings.cohort).mature})",
    }
    state_expr = f"""CASE WHEN NOT has_contract THEN 'awaiting_contract' WHEN is_eligible IS NOT TRUE THEN 'ineligible'
        WHEN NOT is_mature THEN 'immature' WHEN {PRIMARY_LABEL} IS NULL THEN 'awaiting_installment' ELSE 'labelled' END"""
    target_exprs = {
        name: f"if(label_state = 'labelled', {name}, NULL)" for name in outcome_exprs
    }
    return (
        union_all(
            [installments_with_terms, terms.selectExpr("*", "true AS is_contract")]
        )
        .selectExpr("*", f"{MONTHS_ON_BOOK} AS months_on_book")
        .groupBy("id_contrato")
        .agg(*named(contract_exprs | outcome_exprs))
        .selectExpr("*", f"{state_expr} AS label_state")
        .select(
            "id_contrato",
            "id_cliente",
            "data_decisao",
            "label_state",
            "n_installments",
            *named(target_exprs),
        )
    )


def _label_exprs(settings: Settings) -> dict[str, str]:
    primary_rule = first_payment_rule(settings.first_payment, settings.cohort)
    secondary_rule = ever_late_rule(settings.ever_late, settings.cohort)
    return {
        PRIMARY_LABEL: primary_rule.outcome,
        SECONDARY_LABEL: f"coalesce({secondary_rule.outcome}, {UNLABELLED})",
    }
