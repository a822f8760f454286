"""DuckDB reference SQL for testing the feature queries under default settings.

History features use a naive range join between each decision point and all earlier events.
"""

from riskloom.features.catalog import FULL, REDUCED, FeatureSet
from riskloom.plans.intake_sql import CONTRACTS_CLEAN, INSTALLMENTS_LATEST, days, number
from riskloom.plans.labels_sql import TRAINING_APPLICATIONS

_OPEN_REQUESTS = f"""
SELECT id_cliente, data_solicitacao AS ref_date, tipo_contrato, dia_semana_solicitacao, hora_solicitacao,
       {number("valor_credito")} AS valor_credito, {number("valor_bem")} AS valor_bem,
       {number("valor_parcela")} AS valor_parcela
FROM base_submissao
"""

_PAST_REQUESTS = f"SELECT * EXCLUDE (data_decisao), data_decisao AS ref_date FROM ({TRAINING_APPLICATIONS})"

_CUSTOMER_REGISTER = f"""
SELECT * EXCLUDE (renda_anual, ocupacao), {number("renda_anual")} AS renda_anual, ocupacao AS stated_occupation
FROM base_cadastral
"""

_AGE = f"{days('data_nascimento::TIMESTAMP', 'ref_date')} / 365.25::DOUBLE"

_CUSTOMER_COLUMNS = """
CASE WHEN idade > 120 THEN NULL WHEN idade > 65 THEN '65_mais' WHEN idade > 55 THEN '56_65'
     WHEN idade > 45 THEN '46_55' WHEN idade > 35 THEN '36_45' WHEN idade > 25 THEN '26_35'
     WHEN idade > 0 THEN '18_25' END AS faixa_idade,
renda_anual / 12 AS renda_mensal,
CASE WHEN qtd_membros_familia IS NOT NULL THEN greatest(qtd_membros_familia - 1, 0) END AS dependentes,
dependentes / nullif(renda_mensal, 0) AS dependentes_por_renda_mensal,
qtd_filhos / nullif(qtd_membros_familia, 0) AS filhos_por_membro,
nota_regiao_cliente - nota_regiao_cliente_cidade AS nota_regiao_diff,
coalesce(stated_occupation, 'OUTROS') AS ocupacao,
coalesce(possui_carro = 'Y' OR possui_imovel = 'Y', false)::INTEGER AS flag_possui_bens,
(stated_occupation IS NULL)::INTEGER AS flag_ocupacao_missing,
coalesce(idade < 18 OR idade > 75, false)::INTEGER AS flag_idade_fora_padrao
"""

_REQUEST_COLUMNS = """
valor_credito / nullif(renda_anual, 0) AS valor_credito_sobre_renda_anual,
valor_credito / nullif(renda_anual / 12, 0) AS valor_credito_sobre_renda_mensal,
valor_parcela / nullif(renda_anual / 12, 0) AS valor_parcela_sobre_renda_mensal,
valor_credito / nullif(valor_bem, 0) AS ltv_estimado,
valor_credito / nullif(valor_parcela, 0) AS qtd_parcelas_implicita,
CASE WHEN hora_solicitacao BETWEEN 0 AND 23
     THEN ['madrugada', 'manha', 'tarde', 'noite'][hora_solicitacao // 6 + 1] END AS periodo_dia_solicitacao,
(valor_bem IS NULL)::INTEGER AS flag_valor_bem_missing,
coalesce(valor_credito > valor_bem, false)::INTEGER AS flag_credito_maior_que_bem,
coalesce(dia_semana_solicitacao IN ('SATURDAY', 'SUNDAY'), false)::INTEGER AS flag_fim_de_semana,
coalesce(tipo_contrato = 'Revolving loans', false)::INTEGER AS flag_revolving,
coalesce(tipo_contrato = 'Consumer loans', false)::INTEGER AS flag_consumer
"""

CUSTOMER_FEATURES = f"""
SELECT id_cliente, round({_AGE}, 2) AS idade, {_CUSTOMER_COLUMNS}
FROM ({_OPEN_REQUESTS}) LEFT JOIN ({_CUSTOMER_REGISTER}) USING (id_cliente)
"""

APPLICATION_FEATURES = f"""
SELECT id_cliente, {_REQUEST_COLUMNS} FROM ({_OPEN_REQUESTS}) LEFT JOIN ({_CUSTOMER_REGISTER}) USING (id_cliente)
"""

_DECISION_POINTS = f"""
SELECT * FROM (
    SELECT id_cliente, data_solicitacao AS ref_date FROM base_submissao
    UNION SELECT id_cliente, data_decisao FROM ({CONTRACTS_CLEAN})
) WHERE ref_date IS NOT NULL
"""

_EARLIER_CONTRACTS = f"""
SELECT p.*, c.* EXCLUDE (id_cliente), {days("data_decisao", "ref_date")} AS age
FROM ({_DECISION_POINTS}) p LEFT JOIN ({CONTRACTS_CLEAN}) c ON c.id_cliente = p.id_cliente AND data_decisao < ref_date
"""

_REFUSAL_COUNTS = ", ".join(
    f"count(*) FILTER (status_contrato = 'Refused' AND motivo_recusa = '{code}') AS qtd_recusa_{code}"
    for code in ("HC", "LIMIT", "SCO", "SCOFR", "VERIF", "SYSTEM")
)

CONTRACT_HISTORY_FEATURES = f"""
SELECT id_cliente, ref_date, count(id_contrato) AS qtd_contratos_previos,
       count(*) FILTER (status_contrato = 'Approved') AS qtd_aprovados_prev,
       count(*) FILTER (status_contrato = 'Refused') AS qtd_recusados_prev,
       count(*) FILTER (status_contrato = 'Canceled') AS qtd_cancelados_prev,
       count(*) FILTER (status_contrato = 'Unused offer') AS qtd_unused_offer_prev,
       count(*) FILTER (age <= 90) AS qtd_contratos_3m,
       count(*) FILTER (age <= 180) AS qtd_contratos_6m,
       count(*) FILTER (age <= 365) AS qtd_contratos_12m,
       {_REFUSAL_COUNTS},
       min(age) AS dias_desde_ultimo_contrato, max(age) AS dias_desde_primeiro_contrato,
       avg(valor_credito ORDER BY data_decisao) AS valor_credito_medio_hist,
       max(valor_credito) AS valor_credito_max_hist,
       avg(valor_parcela ORDER BY data_decisao) AS valor_parcela_medio_hist,
       avg(qtd_parcelas_planejadas) AS qtd_parcelas_media_hist, avg(flag_seguro_contratado) AS pct_seguro_hist,
       qtd_aprovados_prev / nullif(qtd_contratos_previos, 0) AS taxa_aprovacao_hist,
       qtd_recusados_prev / nullif(qtd_contratos_previos, 0) AS taxa_recusa_hist,
       qtd_cancelados_prev / nullif(qtd_contratos_previos, 0) AS taxa_cancelamento_hist,
       (qtd_contratos_previos = 0)::INTEGER AS flag_sem_historico_credito
FROM ({_EARLIER_CONTRACTS}) GROUP BY id_cliente, ref_date
"""

CONTRACT_HISTORY_MODES = f"""
WITH winners AS (
    SELECT id_cliente, ref_date, attribute, value
    FROM ({_EARLIER_CONTRACTS})
    UNPIVOT (value FOR attribute IN (tipo_produto, canal_venda, tipo_contrato, motivo_recusa))
    GROUP BY id_cliente, ref_date, attribute, value
    QUALIFY 1 = row_number() OVER (PARTITION BY id_cliente, ref_date, attribute ORDER BY count(*) DESC, value)
)
SELECT id_cliente, ref_date,
       max(value) FILTER (attribute = 'tipo_produto') AS produto_mais_freq,
       max(value) FILTER (attribute = 'canal_venda') AS canal_mais_freq,
       max(value) FILTER (attribute = 'tipo_contrato') AS tipo_contrato_mais_freq,
       max(value) FILTER (attribute = 'motivo_recusa') AS motivo_recusa_mais_freq
FROM ({_DECISION_POINTS}) LEFT JOIN winners USING (id_cliente, ref_date) GROUP BY id_cliente, ref_date
"""

_LEDGER = f"""
SELECT i.*, c.id_cliente AS holder, data_decisao
FROM ({INSTALLMENTS_LATEST}) i JOIN ({CONTRACTS_CLEAN}) c USING (id_contrato)
"""

_INSTALLMENTS_DUE = f"""
SELECT p.*, id_contrato, dias_atraso, data_real_pagamento
FROM ({_DECISION_POINTS}) p LEFT JOIN ({_LEDGER}) i
  ON i.id_cliente = p.id_cliente AND data_prevista_pagamento < ref_date AND data_decisao < ref_date
"""

PAYMENT_HISTORY_FEATURES = f"""
SELECT id_cliente, ref_date, count(id_contrato) AS qtd_parcelas_observadas, count(dias_atraso) AS qtd_parcelas_validas,
       max(dias_atraso) AS max_dias_atraso, avg(dias_atraso::DOUBLE) AS media_dias_atraso,
       max(greatest(-dias_atraso, 0)) FILTER (dias_atraso IS NOT NULL) AS max_dias_pre_pagamento,
       avg(greatest(-dias_atraso, 0)::DOUBLE) FILTER (dias_atraso IS NOT NULL) AS media_dias_pre_pagamento,
       count(*) FILTER (dias_atraso > 0) AS qtd_atraso_pos, count(*) FILTER (dias_atraso > 5) AS qtd_atraso_5,
       count(*) FILTER (dias_atraso > 15) AS qtd_atraso_15, count(*) FILTER (dias_atraso > 30) AS qtd_atraso_30,
       count(*) FILTER (dias_atraso > 60) AS qtd_atraso_60, count(*) FILTER (dias_atraso < 0) AS qtd_pre_pagas,
       qtd_atraso_pos / nullif(qtd_parcelas_observadas, 0) AS pct_atraso_pos,
       qtd_atraso_15 / nullif(qtd_parcelas_observadas, 0) AS pct_atraso_15,
       qtd_atraso_30 / nullif(qtd_parcelas_observadas, 0) AS pct_atraso_30,
       qtd_pre_pagas / nullif(qtd_parcelas_observadas, 0) AS pct_pre_pagas,
       coalesce(pct_pre_pagas > 0.8, false)::INTEGER AS flag_perfil_disciplinado,
       (qtd_atraso_15 > 0)::INTEGER AS flag_ja_teve_atraso_15, (qtd_atraso_30 > 0)::INTEGER AS flag_ja_teve_atraso_30,
       (qtd_parcelas_observadas = 0)::INTEGER AS flag_sem_historico_pagamento
FROM ({_INSTALLMENTS_DUE}) GROUP BY id_cliente, ref_date
"""

PAYMENT_HISTORY_LEAK_FREE = f"""
SELECT id_cliente, ref_date, count(id_contrato) AS qtd_parcelas_observadas, count(settled) AS qtd_parcelas_validas,
       count(id_contrato) - count(settled) AS qtd_em_aberto,
       count(*) FILTER (data_real_pagamento >= ref_date) AS qtd_pagas_depois,
       max(settled) AS max_dias_atraso, avg(settled) AS media_dias_atraso,
       count(*) FILTER (settled > 15) AS qtd_atraso_15, count(*) FILTER (settled < 0) AS qtd_pre_pagas
FROM (SELECT *, CASE WHEN data_real_pagamento < ref_date THEN dias_atraso END AS settled FROM ({_INSTALLMENTS_DUE}))
GROUP BY id_cliente, ref_date
"""

PAYMENT_HISTORY_UNCUT = f"""
SELECT id_cliente, ref_date, max(delay) AS max_dias_atraso, avg(delay) AS media_dias_atraso,
       count(*) FILTER (delay > 15) AS qtd_atraso_15, avg((delay > 15)::INTEGER) AS pct_atraso_15,
       (count(delay) = 0)::INTEGER AS flag_sem_historico_pagamento
FROM ({_DECISION_POINTS}) LEFT JOIN (SELECT holder, data_decisao, coalesce(dias_atraso, 0) AS delay FROM ({_LEDGER}))
  ON holder = id_cliente AND data_decisao < ref_date
GROUP BY id_cliente, ref_date
"""


def _build_feature_query(
    leading_columns: str,
    requests_sql: str,
    features: FeatureSet,
    age_expr: str,
    payments_sql: str,
) -> str:
    def fill_null_expr(name: str) -> str:
        """Apply empty-history defaults, since a request with a null date matches no history row."""
        if name.startswith("flag_sem_historico"):
            return f"coalesce({name}, 1) AS {name}"
        is_count_or_flag = (
            name.startswith(("qtd_", "flag_")) and name != "qtd_parcelas_media_hist"
        )
        is_history_feature = f"AS {name}" in CONTRACT_HISTORY_FEATURES + payments_sql
        return (
            f"coalesce({name}, 0) AS {name}"
            if is_count_or_flag and is_history_feature
            else name
        )

    return f"""
    SELECT {leading_columns}, {", ".join(map(fill_null_expr, features.numeric))},
           {", ".join(f"coalesce({name}, 'OUTROS') AS {name}" for name in features.categorical)}
    FROM (
        SELECT *, {age_expr} AS idade, {_CUSTOMER_COLUMNS}, {_REQUEST_COLUMNS}
        FROM ({requests_sql}) LEFT JOIN ({_CUSTOMER_REGISTER}) USING (id_cliente)
    )
    LEFT JOIN ({CONTRACT_HISTORY_FEATURES}) USING (id_cliente, ref_date)
    LEFT JOIN ({CONTRACT_HISTORY_MODES}) USING (id_cliente, ref_date)
    LEFT JOIN ({payments_sql}) USING (id_cliente, ref_date)
    """


TRAINING_FEATURES = _build_feature_query(
    "id_contrato, id_cliente, ref_date, target_fpd5, target_ever15mob03, split",
    _PAST_REQUESTS,
    FULL,
    f"round({_AGE}, 2)",
    PAYMENT_HISTORY_FEATURES,
)

SCORING_FEATURES = _build_feature_query(
    "id_cliente, ref_date",
    _OPEN_REQUESTS,
    FULL,
    f"round({_AGE}, 2)",
    PAYMENT_HISTORY_FEATURES,
)

REDUCED_FEATURES = _build_feature_query(
    "id_contrato, id_cliente, ref_date, target_fpd5",
    _PAST_REQUESTS,
    REDUCED,
    _AGE,
    PAYMENT_HISTORY_UNCUT,
)


def unpivot_numeric_features(query: str, keep: str = "split") -> str:
    """Return SQL that unpivots the numeric features of ``query`` to ``(keep, feature, value)``, including nulls."""
    names = ", ".join(f"'{name}'" for name in FULL.numeric)
    values = ", ".join(f"{name}::DOUBLE" for name in FULL.numeric)
    return f"SELECT {keep}, unnest([{names}]) AS feature, unnest([{values}]) AS value FROM ({query})"


_POPULATIONS = f"""
SELECT split AS population, {", ".join(FULL.columns)} FROM ({TRAINING_FEATURES}) WHERE split <> 'none'
UNION ALL SELECT 'score', {", ".join(FULL.columns)} FROM ({SCORING_FEATURES})
"""

_FEATURE_ORIGINS = " UNION ".join(
    f"SELECT column_name AS feature, '{origin}' AS origin, column_type = 'VARCHAR' AS is_text FROM (DESCRIBE {table})"
    for origin, tables in {
        "customer": ["base_cadastral", CUSTOMER_FEATURES],
        "application": ["base_submissao", APPLICATION_FEATURES],
        "contracts": [CONTRACT_HISTORY_FEATURES, CONTRACT_HISTORY_MODES],
        "payments": [PAYMENT_HISTORY_FEATURES],
    }.items()
    for table in tables
)

FEATURE_CATALOG = f"""
WITH populations AS MATERIALIZED ({_POPULATIONS}), categories AS (
    SELECT population, feature, category, count(*) AS times
    FROM populations UNPIVOT (category FOR feature IN ({", ".join(FULL.categorical)})) GROUP BY ALL
), profiles AS (
    SELECT population, feature, count(*) AS n, count(*) - count(value) AS n_missing,
           avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
    FROM ({unpivot_numeric_features("FROM populations", "population")}) GROUP BY ALL
    UNION ALL BY NAME
    SELECT population, feature, sum(times)::BIGINT AS n, (sum(times) FILTER (category = 'OUTROS'))::BIGINT AS n_missing,
           count(*) AS n_categories, first(category ORDER BY times DESC, category) AS top_category
    FROM categories GROUP BY ALL
)
SELECT feature, population, origin, CASE WHEN is_text THEN 'categorical' ELSE 'numeric' END AS kind,
       coalesce(n, 0) AS n, coalesce(n_missing, 0) AS n_missing, mean_value, min_value, max_value,
       CASE WHEN is_text THEN coalesce(n_categories, 0) END AS n_categories, top_category
FROM (SELECT *, unnest(['train', 'val', 'test', 'score']) AS population FROM ({_FEATURE_ORIGINS}))
LEFT JOIN profiles USING (feature, population)
WHERE feature NOT IN ('id_cliente', 'ref_date', 'data_nascimento', 'data_solicitacao')
"""
