"""Row-level customer and request features. They require no history and no shuffle."""

from pyspark.sql import DataFrame

from riskloom.features.catalog import MISSING_CATEGORY
from riskloom.functions.dates import days_between
from riskloom.functions.sql import flag, literal, right_closed_bin, with_columns

# Bin edges for age (years) and time of day (hours); each bin includes its upper edge.
AGE_EDGES = (0, 25, 35, 45, 55, 65, 120)
AGE_BANDS = ("18_25", "26_35", "36_45", "46_55", "56_65", "65_mais")
HOUR_EDGES = (-1, 5, 11, 17, 23)
DAY_PARTS = ("madrugada", "manha", "tarde", "noite")

AGE_IN_YEARS = (
    f"{days_between('cast(data_nascimento AS timestamp_ntz)', 'ref_date')} / 365.25D"
)
MONTHLY_INCOME = "renda_anual / 12"
DEPENDANTS = "if(qtd_membros_familia < 1, 0, qtd_membros_familia - 1)"

CUSTOMER_FEATURES = {
    "faixa_idade": right_closed_bin("idade", AGE_EDGES, AGE_BANDS),
    "renda_mensal": MONTHLY_INCOME,
    "dependentes": DEPENDANTS,
    "dependentes_por_renda_mensal": f"try_divide({DEPENDANTS}, {MONTHLY_INCOME})",
    "filhos_por_membro": "try_divide(qtd_filhos, qtd_membros_familia)",
    "nota_regiao_diff": "nota_regiao_cliente - nota_regiao_cliente_cidade",
    "ocupacao": f"coalesce(ocupacao, {literal(MISSING_CATEGORY)})",
    "flag_possui_bens": flag("'Y' IN (possui_carro, possui_imovel)"),
    "flag_ocupacao_missing": flag("ocupacao IS NULL"),
    "flag_idade_fora_padrao": flag("idade NOT BETWEEN 18 AND 75"),
}

REQUEST_FEATURES = {
    "valor_credito_sobre_renda_anual": "try_divide(valor_credito, renda_anual)",
    "valor_credito_sobre_renda_mensal": f"try_divide(valor_credito, {MONTHLY_INCOME})",
    "valor_parcela_sobre_renda_mensal": f"try_divide(valor_parcela, {MONTHLY_INCOME})",
    "ltv_estimado": "try_divide(valor_credito, valor_bem)",
    "qtd_parcelas_implicita": "try_divide(valor_credito, valor_parcela)",
    "periodo_dia_solicitacao": right_closed_bin(
        "hora_solicitacao", HOUR_EDGES, DAY_PARTS
    ),
    "flag_valor_bem_missing": flag("valor_bem IS NULL"),
    "flag_credito_maior_que_bem": flag("valor_credito > valor_bem"),
    "flag_fim_de_semana": flag("dia_semana_solicitacao IN ('SATURDAY', 'SUNDAY')"),
    "flag_revolving": flag("tipo_contrato = 'Revolving loans'"),
    "flag_consumer": flag("tipo_contrato = 'Consumer loans'"),
}


def join_customer_registry(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join the customer registry. Its columns are null for unregistered customers."""
    return requests.join(customers, "id_cliente", "left")


def with_customer_features(requests: DataFrame, round_age: bool = True) -> DataFrame:
    """Add age at ``ref_date``, income, household and asset features to the output of ``join_customer_registry``."""
    age_expr = f"round({AGE_IN_YEARS}, 2)" if round_age else AGE_IN_YEARS
    return with_columns(with_columns(requests, {"idade": age_expr}), CUSTOMER_FEATURES)


def with_request_features(requests: DataFrame) -> DataFrame:
    """Add affordability ratios, time-of-day bins and product flags to the output of ``join_customer_registry``."""
    return with_columns(requests, REQUEST_FEATURES)
