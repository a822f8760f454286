"""Batch DuckDB reference queries for the expected final state of the streaming tables, used in tests."""

from riskloom.plans.intake_sql import CONTRACTS_CLEAN
from riskloom.plans.labels_sql import BOTH_LABELS, ELIGIBLE_CONTRACTS, LABEL_FPD5
from riskloom.plans.policy_sql import CREDIT_POLICY_DECISIONS

CUSTOMER_PROFILES = f"""
SELECT id_cliente, count(*) AS qtd_contratos, count(*) FILTER (status_contrato = 'Approved') AS qtd_aprovados,
       count(*) FILTER (status_contrato = 'Refused') AS qtd_recusados,
       count(*) FILTER (status_contrato = 'Canceled') AS qtd_cancelados,
       qtd_aprovados / qtd_contratos AS taxa_aprovacao,
       min(data_decisao) AS primeira_decisao, max(data_decisao) AS ultima_decisao,
       avg(valor_credito) AS valor_credito_medio, max(valor_credito) AS valor_credito_max
FROM ({CONTRACTS_CLEAN}) WHERE data_decisao IS NOT NULL GROUP BY id_cliente
"""

MONTHLY_FIRST_PAYMENT_DEFAULTS = f"""
SELECT date_trunc('month', data_decisao)::DATE AS month_start, count(*) AS n,
       count(*) FILTER (target_fpd5 = 1) AS bads, avg(target_fpd5) AS bad_rate
FROM ({LABEL_FPD5}) GROUP BY month_start
"""

DECISION_PER_APPLICATION = f"""
SELECT * FROM (SELECT id_cliente FROM base_submissao) LEFT JOIN ({CREDIT_POLICY_DECISIONS}) USING (id_cliente)
"""

LABEL_STATES = f"""
SELECT id_contrato, id_cliente, data_decisao,
       CASE WHEN known IS NULL THEN 'awaiting_contract' WHEN mature_fpd5 IS NULL THEN 'ineligible'
            WHEN NOT mature_fpd5 THEN 'immature' WHEN started IS NOT TRUE THEN 'awaiting_installment'
            ELSE 'labelled' END AS label_state,
       coalesce(n, 0) AS n_installments, target_fpd5, target_ever15mob03
FROM (SELECT id_contrato, id_cliente, data_decisao, true AS known FROM historico_emprestimos)
FULL JOIN (
    SELECT id_contrato, count(DISTINCT numero_parcela) AS n, bool_or(numero_parcela = 1) AS started
    FROM historico_parcelas GROUP BY id_contrato
) USING (id_contrato)
LEFT JOIN (SELECT id_contrato, mature_fpd5 FROM ({ELIGIBLE_CONTRACTS})) USING (id_contrato)
LEFT JOIN (SELECT id_contrato, target_fpd5, target_ever15mob03 FROM ({BOTH_LABELS})) USING (id_contrato)
"""
