"""Customer payment history features. All three variants are built from the output of ``cleaning.ledger``."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from riskloom.features.history import FeatureHistory
from riskloom.functions.sql import flag, named
from riskloom.operators.running import running_count, running_max, running_sum

# Days-past-due threshold (exclusive) for each late-payment count.
LATE_COUNTS = {
    "qtd_atraso_pos": 0,
    "qtd_atraso_5": 5,
    "qtd_atraso_15": 15,
    "qtd_atraso_30": 30,
    "qtd_atraso_60": 60,
}

DISCIPLINED_EARLY_SHARE = 0.8

_DELAY_AGGREGATES = {
    "n_paid": running_count("dias_atraso IS NOT NULL"),
    "n_early": running_count("dias_atraso < 0"),
    "sum_delay": running_sum("dias_atraso"),
    "worst_delay": running_max("dias_atraso"),
}


def _with_known_at(ledger: DataFrame) -> DataFrame:
    """Add ``known_at``, the later of the due date and the contract decision date. Drop rows missing either."""
    return ledger.where(
        "data_prevista_pagamento IS NOT NULL AND data_decisao IS NOT NULL"
    ).selectExpr("*", "greatest(data_prevista_pagamento, data_decisao) AS known_at")


def _build_due_and_payment_events(ledger: DataFrame) -> DataFrame:
    """Emit a due event per installment. If paid after ``known_at``, its delay appears only in a later payment event."""
    fell_due_expr = "explode(if(data_real_pagamento > known_at, array(true, false), array(true))) AS fell_due"
    return (
        _with_known_at(ledger)
        .selectExpr("*", fell_due_expr)
        .selectExpr(
            "id_cliente",
            "if(fell_due, known_at, data_real_pagamento) AS ref_date",
            "fell_due",
            "fell_due AND data_real_pagamento IS NOT NULL AS ever_paid",
            "if(fell_due AND data_real_pagamento > known_at, NULL, dias_atraso) AS dias_atraso",
        )
    )


def build_payments_due_history(
    ledger: DataFrame,
    skewed_keys: Collection[int] | None = None,
    mask_later_payments: bool = False,
) -> FeatureHistory:
    """Build late- and early-payment features over the installments due before the reference date.

    Payments made after that date also count, unless ``mask_later_payments`` treats their installments as unpaid.
    """
    if mask_later_payments:
        events = _build_due_and_payment_events(ledger)
    else:
        events = _with_known_at(ledger).selectExpr(
            "id_cliente", "known_at AS ref_date", "true AS fell_due", "dias_atraso"
        )
    days_early = "if(dias_atraso > 0, 0, -dias_atraso)"
    aggregates = {
        "n_due": running_count("fell_due"),
        **_DELAY_AGGREGATES,
        "sum_days_early": running_sum(days_early),
        "most_days_early": running_max(days_early),
        **{
            name: running_count(f"dias_atraso > {days}")
            for name, days in LATE_COUNTS.items()
        },
    }
    features = {
        "qtd_parcelas_observadas": "n_due",
        "qtd_parcelas_validas": "n_paid",
        "max_dias_atraso": "worst_delay",
        "media_dias_atraso": "try_divide(sum_delay, n_paid)",
        "max_dias_pre_pagamento": "most_days_early",
        "media_dias_pre_pagamento": "try_divide(sum_days_early, n_paid)",
        **{name: name for name in LATE_COUNTS},
        "qtd_pre_pagas": "n_early",
        "pct_atraso_pos": "try_divide(qtd_atraso_pos, n_due)",
        "pct_atraso_15": "try_divide(qtd_atraso_15, n_due)",
        "pct_atraso_30": "try_divide(qtd_atraso_30, n_due)",
        "pct_pre_pagas": "try_divide(n_early, n_due)",
        "flag_perfil_disciplinado": flag(
            f"try_divide(n_early, n_due) > {DISCIPLINED_EARLY_SHARE}"
        ),
        "flag_ja_teve_atraso_15": flag("qtd_atraso_15 > 0"),
        "flag_ja_teve_atraso_30": flag("qtd_atraso_30 > 0"),
        "flag_sem_historico_pagamento": flag("n_due = 0"),
    }
    return FeatureHistory(events, aggregates, features, skewed_keys)


def build_payments_made_history(
    ledger: DataFrame, skewed_keys: Collection[int] | None = None
) -> FeatureHistory:
    """Build delay features over payments already made, plus counts of outstanding installments and those paid later."""
    aggregates = {
        "n_due": running_count("fell_due"),
        "n_ever_paid": running_count("ever_paid"),
        "n_late": running_count(f"dias_atraso > {LATE_COUNTS['qtd_atraso_15']}"),
        **_DELAY_AGGREGATES,
    }
    features = {
        "qtd_parcelas_observadas": "n_due",
        "qtd_parcelas_validas": "n_paid",
        "qtd_em_aberto": "n_due - n_paid",
        "qtd_pagas_depois": "n_ever_paid - n_paid",
        "max_dias_atraso": "worst_delay",
        "media_dias_atraso": "try_divide(sum_delay, n_paid)",
        "qtd_atraso_15": "n_late",
        "qtd_pre_pagas": "n_early",
    }
    return FeatureHistory(
        _build_due_and_payment_events(ledger), aggregates, features, skewed_keys
    )


def build_prior_contract_payments_history(
    ledger: DataFrame, skewed_keys: Collection[int] | None = None
) -> FeatureHistory:
    """Build delay features over all installments of previously decided contracts; unpaid ones count as 0 days late.

    Including installments not yet due leaks future data, so use this for exploration and not for scoring.
    """
    contract_aggregates = {
        "installments": "count(*)",
        "late": f"count_if(dias_atraso > {LATE_COUNTS['qtd_atraso_15']})",
        "total_delay": "sum(coalesce(dias_atraso, 0))",
        "longest_delay": "max(coalesce(dias_atraso, 0))",
    }
    events = (
        ledger.groupBy("id_contrato", "id_titular", "data_decisao")
        .agg(*named(contract_aggregates))
        .selectExpr(
            "id_titular AS id_cliente", "data_decisao AS ref_date", *contract_aggregates
        )
    )
    aggregates = {
        "n_installments": running_sum("installments"),
        "n_late": running_sum("late"),
        "sum_delay": running_sum("total_delay"),
        "worst_delay": running_max("longest_delay"),
    }
    features = {
        "max_dias_atraso": "worst_delay",
        "media_dias_atraso": "sum_delay / n_installments",
        "qtd_atraso_15": "coalesce(n_late, 0)",
        "pct_atraso_15": "n_late / n_installments",
        "flag_sem_historico_pagamento": flag("n_installments IS NULL"),
    }
    return FeatureHistory(events, aggregates, features, skewed_keys)
