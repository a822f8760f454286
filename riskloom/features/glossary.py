"""Data dictionary for the main model's features: descriptions, sources and summary statistics."""

from pyspark.sql import DataFrame

from riskloom.features.catalog import FULL, MISSING_CATEGORY
from riskloom.features.contract_history import (
    REFUSAL_CODES,
    STATUS_COUNTS,
    TRAILING_COUNTS,
)
from riskloom.features.payment_history import DISCIPLINED_EARLY_SHARE, LATE_COUNTS
from riskloom.functions.sql import literal, named
from riskloom.operators.splits import MODEL_SPLITS
from riskloom.operators.tables import (
    cells,
    create_literal_table,
    count_values_by_column,
    union_all,
    with_feature_names,
)

SCORED = "score"
POPULATIONS = (*MODEL_SPLITS, SCORED)

DESCRIPTIONS = {
    "customer": {
        "idade": "Age in years at the time of the request.",
        "faixa_idade": "Age band, in steps of ten years from 25 to 65.",
        "flag_idade_fora_padrao": "1 if younger than 18 or older than 75.",
        "sexo": "Sex as registered.",
        "estado_civil": "Marital status.",
        "nivel_educacao": "Level of schooling.",
        "qtd_filhos": "Number of children.",
        "qtd_membros_familia": "Size of the household.",
        "dependentes": "Members of the household besides the customer.",
        "filhos_por_membro": "Children per member of the household.",
        "renda_anual": "Declared yearly income.",
        "renda_mensal": "A twelfth of the yearly income.",
        "dependentes_por_renda_mensal": "Dependants per unit of monthly income.",
        "tipo_renda": "Source of income.",
        "ocupacao": "Occupation.",
        "flag_ocupacao_missing": "1 if no occupation is registered.",
        "tipo_organizacao": "Kind of employer.",
        "tipo_moradia": "Kind of housing.",
        "possui_carro": "Whether the customer owns a car.",
        "possui_imovel": "Whether the customer owns a home.",
        "flag_possui_bens": "1 if the customer owns a car or a home.",
        "nota_regiao_cliente": "Risk grade of the customer's region.",
        "nota_regiao_cliente_cidade": "Risk grade of the customer's city.",
        "nota_regiao_diff": "The region's grade less the city's.",
    },
    "application": {
        "tipo_contrato": "Type of loan requested.",
        "flag_revolving": "1 for a revolving loan.",
        "flag_consumer": "1 for a consumer loan.",
        "valor_credito": "Credit requested.",
        "valor_parcela": "Amount of one installment.",
        "qtd_parcelas_implicita": "Credit over installment: the term that the amounts imply.",
        "valor_bem": "Price of the financed goods.",
        "flag_valor_bem_missing": "1 if the request names no price of goods.",
        "ltv_estimado": "Credit over the price of the goods.",
        "flag_credito_maior_que_bem": "1 if the credit exceeds the price of the goods.",
        "valor_credito_sobre_renda_anual": "Credit in years of income.",
        "valor_credito_sobre_renda_mensal": "Credit in months of income.",
        "valor_parcela_sobre_renda_mensal": "Share of the monthly income that one installment takes.",
        "dia_semana_solicitacao": "Weekday of the request.",
        "flag_fim_de_semana": "1 if requested on a Saturday or Sunday.",
        "hora_solicitacao": "Hour of the request.",
        "periodo_dia_solicitacao": "Quarter of the day in which the request was made.",
    },
    "contracts": {
        "qtd_contratos_previos": "Contracts decided before the request.",
        "flag_sem_historico_credito": "1 if no contract was decided before the request.",
        **{
            name: f"Earlier contracts with the status {status}."
            for name, status in STATUS_COUNTS.items()
        },
        **{
            name: f"Earlier contracts at most {days} days old."
            for name, days in TRAILING_COUNTS.items()
        },
        **{
            f"qtd_recusa_{code}": f"Earlier contracts refused with the code {code}."
            for code in REFUSAL_CODES
        },
        "taxa_aprovacao_hist": "Share of the earlier contracts that were approved.",
        "taxa_recusa_hist": "Share of the earlier contracts that were refused.",
        "taxa_cancelamento_hist": "Share of the earlier contracts that were canceled.",
        "dias_desde_primeiro_contrato": "Days since the first contract was decided.",
        "dias_desde_ultimo_contrato": "Days since the last contract was decided.",
        "valor_credito_medio_hist": "Mean credit of the earlier contracts.",
        "valor_credito_max_hist": "Largest credit of an earlier contract.",
        "valor_parcela_medio_hist": "Mean installment amount of the earlier contracts.",
        "qtd_parcelas_media_hist": "Mean planned number of installments of the earlier contracts.",
        "pct_seguro_hist": "Share of the earlier contracts that were insured, among those for which it is known.",
        "produto_mais_freq": "Most frequent product of the earlier contracts.",
        "canal_mais_freq": "Most frequent sales channel of the earlier contracts.",
        "tipo_contrato_mais_freq": "Most frequent loan type of the earlier contracts.",
        "motivo_recusa_mais_freq": "Most frequent refusal code of the earlier contracts.",
    },
    "payments": {
        "qtd_parcelas_observadas": "Installments that fell due before the request.",
        "flag_sem_historico_pagamento": "1 if no installment fell due before the request.",
        "qtd_parcelas_validas": "Due installments that have a payment date.",
        "max_dias_atraso": "Longest delay in days; negative if all were paid early.",
        "media_dias_atraso": "Mean delay in days of the paid installments.",
        **{
            name: f"Due installments paid more than {days} days late."
            for name, days in LATE_COUNTS.items()
        },
        "pct_atraso_pos": "Share of the due installments that were paid late.",
        **{
            f"pct_atraso_{days}": f"Share of the due installments paid over {days} days late."
            for days in (15, 30)
        },
        **{
            f"flag_ja_teve_atraso_{days}": f"1 if any was ever paid over {days} days late."
            for days in (15, 30)
        },
        "qtd_pre_pagas": "Due installments that were paid early.",
        "pct_pre_pagas": "Share of the due installments that were paid early.",
        "max_dias_pre_pagamento": "Most days by which an installment was paid early.",
        "media_dias_pre_pagamento": "Mean days paid early, a late payment counting as 0.",
        "flag_perfil_disciplinado": f"1 if over {DISCIPLINED_EARLY_SHARE:.0%} of the due installments were paid early.",
    },
}

_NUMERIC_PROFILE = {
    "n": "count(*)",
    "n_missing": "count_if(value IS NULL)",
    "mean_value": "avg(value)",
    "min_value": "min(value)",
    "max_value": "max(value)",
}

_CATEGORICAL_PROFILE = {
    "n": "sum(count)",
    "n_missing": f"sum(if(value = {literal(MISSING_CATEGORY)}, count, 0))",
    "n_categories": "count(*)",
    "top_category": "min(struct(-count AS rarity, value)).value",
}


def describe_features(df: DataFrame) -> DataFrame:
    """Profile a feature table by its ``population`` column, with one row per feature and entry of ``POPULATIONS``.

    Numeric nulls and ``MISSING_CATEGORY`` values count as missing. Ties for the top category go to the smallest
    value. Empty populations have counts of 0, and optional features missing from the table are omitted.
    """
    features = FULL.present_in(df.columns)
    numeric_stats = (
        cells(df, features.numeric, "double")
        .groupBy("position", "population")
        .agg(*named(_NUMERIC_PROFILE))
    )
    categorical_stats = count_values_by_column(
        df, features.categorical, "string", by=["population"]
    )
    categorical_stats = categorical_stats.groupBy("feature", "population").agg(
        *named(_CATEGORICAL_PROFILE)
    )
    entries = (
        {
            "feature": name,
            "origin": origin,
            "is_numeric": int(name in features.numeric),
            "description": text,
        }
        for origin, descriptions in DESCRIPTIONS.items()
        for name, text in descriptions.items()
        if name in features.columns
    )
    return (
        create_literal_table(df.sparkSession, entries)
        .selectExpr(
            "*", f"explode(array({', '.join(map(literal, POPULATIONS))})) AS population"
        )
        .join(
            union_all(
                [with_feature_names(numeric_stats, features.numeric), categorical_stats]
            ),
            ["feature", "population"],
            "left",
        )
        .selectExpr(
            "feature",
            "population",
            "origin",
            "if(is_numeric = 1, 'numeric', 'categorical') AS kind",
            "coalesce(n, 0) AS n",
            "coalesce(n_missing, 0) AS n_missing",
            "mean_value",
            "min_value",
            "max_value",
            "if(is_numeric = 1, NULL, coalesce(n_categories, 0)) AS n_categories",
            "top_category",
            "description",
        )
    )
