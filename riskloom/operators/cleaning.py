"""Cleaning the two histories and putting installments next to their contracts."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.dates import days_between
from riskloom.functions.sql import named, is_in
from riskloom.operators.slices import repartition_by_keys, estimate_num_partitions
from riskloom.settings import DEFAULTS, Cleaning

INSTALLMENT_KEY = ("id_contrato", "numero_parcela")

# Of an installment's records the greatest by these columns wins, null being lowest.
DEDUP_ORDER = (
    "versao_parcela",
    "data_real_pagamento",
    "data_prevista_pagamento",
    "id_cliente",
    "valor_pago_parcela",
    "valor_previsto_parcela",
)

INSTALLMENT_VALUES = (
    "id_cliente",
    "versao_parcela",
    "data_prevista_pagamento",
    "data_real_pagamento",
    "valor_previsto_parcela",
    "valor_pago_parcela",
)

DELAY_DAYS_EXPR = days_between("data_prevista_pagamento", "data_real_pagamento")

# The two halves of a ledger row.
PAYMENT_COLUMNS = (
    *INSTALLMENT_KEY,
    "id_cliente",
    "data_prevista_pagamento",
    "data_real_pagamento",
    "dias_atraso",
)
TERM_COLUMNS = (
    "id_titular",
    "status_contrato",
    "data_decisao",
    "data_primeiro_vencimento",
    "gap_dias",
)

HAS_KNOWN_TYPE = "NOT (tipo_contrato <=> 'XNA')"


def valid_contract_predicate(cleaning: Cleaning) -> str:
    """SQL condition for a contract that cleaning keeps."""
    return HAS_KNOWN_TYPE if cleaning.drop_unknown_type else "true"


def clean_contracts(
    contracts: DataFrame, cleaning: Cleaning = DEFAULTS.cleaning
) -> DataFrame:
    """Drop the nearly empty columns and the contracts of unknown type; a null type stays."""
    return contracts.where(valid_contract_predicate(cleaning)).drop(
        *cleaning.drop_columns
    )


def with_gap_days(contracts: DataFrame) -> DataFrame:
    """Add ``gap_dias``, the whole days from the decision to the first due date."""
    return contracts.selectExpr(
        "*", f"{days_between('data_decisao', 'data_primeiro_vencimento')} AS gap_dias"
    )


def get_latest_installments(records: DataFrame, **aggregates: str) -> DataFrame:
    """One row per installment, its winning record, with the delay ``dias_atraso`` (negative if early).

    An aggregate picks the winner, so many records of one installment shrink before the shuffle.
    Callers may leave out the amounts to shuffle less, and name further ``aggregates`` of the records.
    """
    ranked = [column for column in DEDUP_ORDER if column in records.columns]
    values = (f"winner.{name}" for name in INSTALLMENT_VALUES if name in ranked)
    return (
        records.groupBy(*INSTALLMENT_KEY)
        .agg(F.max(F.struct(*ranked)).alias("winner"), *named(aggregates))
        .selectExpr(*INSTALLMENT_KEY, *values, *aggregates)
        .selectExpr("*", f"{DELAY_DAYS_EXPR} AS dias_atraso")
    )


def drop_amounts(records: DataFrame) -> DataFrame:
    """All that labels and features need of installment records. The amounts only break ties among equals."""
    return records.drop("valor_previsto_parcela", "valor_pago_parcela")


def select_contract_terms(contracts: DataFrame, **further: str) -> DataFrame:
    """``id_contrato``, ``TERM_COLUMNS`` and any further expressions."""
    holders = with_gap_days(contracts).withColumnRenamed("id_cliente", "id_titular")
    return holders.select("id_contrato", *TERM_COLUMNS, *named(further))


def ledger(
    records: DataFrame,
    contracts: DataFrame,
    flooded: Collection[int] = (),
    tasks: int | None = None,
) -> DataFrame:
    """The latest installments of known contracts, each with its contract's holder, status and dates.

    ``id_titular`` is the contract's customer, who is not always the installment's ``id_cliente``.
    The records are shuffled once, by contract; picking versions, the join and the labels all work on that.
    The ``flooded`` contracts, with too many records for one task, are shuffled by installment instead.
    ``tasks`` is what ``tasks_for`` gives for the records.
    """
    records = drop_amounts(records)
    terms = select_contract_terms(contracts)
    is_flooded = is_in("id_contrato", sorted(flooded))
    by_contract = get_latest_installments(
        repartition_by_keys(records.where(f"NOT {is_flooded}"), tasks, "id_contrato")
    )
    ordinary = by_contract.select(*PAYMENT_COLUMNS).join(terms, "id_contrato")
    if not flooded:
        return ordinary
    # One row per listed contract, so the broadcast is no larger than the list.
    few_terms = F.broadcast(terms.where(is_flooded))
    spread = (
        get_latest_installments(records.where(is_flooded))
        .select(*PAYMENT_COLUMNS)
        .join(few_terms, "id_contrato")
    )
    return ordinary.unionByName(spread)


def build_unfiltered_ledger(
    records: DataFrame, contracts: DataFrame, flooded: Collection[int] = ()
) -> DataFrame:
    """A ``ledger`` of raw contracts that loses nothing in its join, so that whatever is cleaned away can be counted.

    Each installment has its ``n_records``. Each contract has its ``tipo_contrato``, and ``has_contract`` on at least
    one row; on all but one of those, ``repeats_contract`` is true.
    """
    records = drop_amounts(records)
    terms = select_contract_terms(
        contracts, tipo_contrato="tipo_contrato", has_contract="true"
    )
    is_flooded = is_in("id_contrato", sorted(flooded))

    def latest(chosen: DataFrame, repeats: str) -> DataFrame:
        counted = get_latest_installments(chosen, n_records="count(*)")
        return counted.selectExpr(
            *PAYMENT_COLUMNS, "n_records", f"{repeats} AS repeats_contract"
        )

    later = "row_number() OVER (PARTITION BY id_contrato ORDER BY numero_parcela) > 1"
    ordinary = latest(
        repartition_by_keys(
            records.where(f"NOT {is_flooded}"),
            estimate_num_partitions(records),
            "id_contrato",
        ),
        later,
    )
    spread = latest(records.where(is_flooded), "true").join(
        F.broadcast(terms.where(is_flooded)), "id_contrato", "left"
    )
    return ordinary.join(terms, "id_contrato", "full").unionByName(spread)
