"""Features derived from a customer's prior contracts."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from riskloom.features.history import FeatureHistory
from riskloom.functions.dates import days_between
from riskloom.functions.sql import flag, literal
from riskloom.operators.running import (
    with_window_aggregates,
    running_count,
    running_max,
    running_min,
    running_sum,
)

STATUS_COUNTS = {
    "qtd_aprovados_prev": "Approved",
    "qtd_recusados_prev": "Refused",
    "qtd_cancelados_prev": "Canceled",
    "qtd_unused_offer_prev": "Unused offer",
}

# Lookback window of each trailing count, in whole days (inclusive).
TRAILING_COUNTS = {
    "qtd_contratos_3m": 90,
    "qtd_contratos_6m": 180,
    "qtd_contratos_12m": 365,
}

# Refusal codes that each have a dedicated count feature.
REFUSAL_CODES = ("HC", "LIMIT", "SCO", "SCOFR", "VERIF", "SYSTEM")

AVERAGED = (
    "valor_credito",
    "valor_parcela",
    "qtd_parcelas_planejadas",
    "flag_seguro_contratado",
)

MODES = {
    "produto_mais_freq": "tipo_produto",
    "canal_mais_freq": "canal_venda",
    "tipo_contrato_mais_freq": "tipo_contrato",
    "motivo_recusa_mais_freq": "motivo_recusa",
}


def build_contract_totals_history(
    contracts: DataFrame, skewed_keys: Collection[int] | None = None
) -> FeatureHistory:
    """Build count, recency, amount and outcome-rate features over previously decided contracts.

    Each contract is one event. A trailing count is the cumulative count minus the contracts older than its window.
    """
    events = contracts.selectExpr(
        "id_cliente",
        "data_decisao AS ref_date",
        "data_decisao",
        "status_contrato",
        "if(status_contrato = 'Refused', motivo_recusa, NULL) AS refusal",
        *AVERAGED,
    )
    refusal_counts = {
        f"qtd_recusa_{code}": running_count(f"refusal = {literal(code)}")
        for code in REFUSAL_CODES
    }
    aggregates = {
        "n_decided": running_count("data_decisao IS NOT NULL"),
        **{
            name: running_count(f"status_contrato = {literal(status)}")
            for name, status in STATUS_COUNTS.items()
        },
        **refusal_counts,
        **{f"sum_{column}": running_sum(column) for column in AVERAGED},
        **{
            f"n_{column}": running_count(f"{column} IS NOT NULL") for column in AVERAGED
        },
        "first_decision": running_min("data_decisao"),
        "last_decision": running_max("data_decisao"),
        "largest_credit": running_max("valor_credito"),
    }
    mean_exprs = {
        column: f"try_divide(sum_{column}, n_{column})" for column in AVERAGED
    }
    features = {
        "qtd_contratos_previos": "n_decided",
        **{name: name for name in STATUS_COUNTS},
        **{
            name: f"n_decided - older_than_{days}"
            for name, days in TRAILING_COUNTS.items()
        },
        **{name: name for name in refusal_counts},
        "dias_desde_ultimo_contrato": days_between("last_decision", "ref_date"),
        "dias_desde_primeiro_contrato": days_between("first_decision", "ref_date"),
        "valor_credito_medio_hist": mean_exprs["valor_credito"],
        "valor_credito_max_hist": "largest_credit",
        "valor_parcela_medio_hist": mean_exprs["valor_parcela"],
        "qtd_parcelas_media_hist": mean_exprs["qtd_parcelas_planejadas"],
        "pct_seguro_hist": mean_exprs["flag_seguro_contratado"],
        "taxa_aprovacao_hist": "try_divide(qtd_aprovados_prev, n_decided)",
        "taxa_recusa_hist": "try_divide(qtd_recusados_prev, n_decided)",
        "taxa_cancelamento_hist": "try_divide(qtd_cancelados_prev, n_decided)",
        "flag_sem_historico_credito": flag("n_decided = 0"),
    }
    min_age_days = {f"older_than_{days}": days + 1 for days in TRAILING_COUNTS.values()}
    return FeatureHistory(events, aggregates, features, skewed_keys, aged=min_age_days)


def build_contract_modes_history(
    contracts: DataFrame,
    skewed_keys: Collection[int] | None = None,
    n_tasks: int | None = None,
) -> FeatureHistory:
    """Build the running mode of product, channel, contract type and refusal code; ties go to the smallest value.

    Counts only increase, so the mode at any time is the top-ranked (count, value) pair among prior contracts.
    A running count per value and a running minimum of (-count, value) per customer therefore avoid recounting.
    """
    attribute_values = contracts.where("data_decisao IS NOT NULL").selectExpr(
        "id_cliente",
        "data_decisao AS ref_date",
        "id_contrato",
        f"posexplode(array({', '.join(MODES.values())})) AS (attribute, value)",
    )
    value_counts = with_window_aggregates(
        attribute_values.where("value IS NOT NULL"),
        keys=["id_cliente", "attribute", "value"],
        order=["ref_date", "id_contrato"],
        folds={"times": running_count()},
        large=skewed_keys,
        tasks=n_tasks,
    )
    events = value_counts.selectExpr(
        "id_cliente",
        "ref_date",
        "attribute",
        "struct(-times AS rarity, value) AS standing",
    )
    aggregates = {
        f"leader_{index}": running_min(f"if(attribute = {index}, standing, NULL)")
        for index in range(len(MODES))
    }
    return FeatureHistory(
        events,
        aggregates,
        {name: f"leader_{index}.value" for index, name in enumerate(MODES)},
        skewed_keys,
    )
