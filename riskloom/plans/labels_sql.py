"""DuckDB reference SQL for testing the label queries under default settings."""

from riskloom.plans.intake_sql import CONTRACTS_CLEAN, INSTALLMENTS_LATEST, days

SNAPSHOT_DATE = "TIMESTAMP '2025-02-22'"

_GAP_DAYS = days("data_decisao", "data_primeiro_vencimento")
_OFFSET_DAYS = days("data_primeiro_vencimento", "data_prevista_pagamento")
_QUARTER = "year(data_decisao) || 'Q' || quarter(data_decisao)"

ELIGIBLE_CONTRACTS = f"""
SELECT id_contrato, id_cliente, data_decisao, data_primeiro_vencimento, {_GAP_DAYS} AS gap_dias,
       data_primeiro_vencimento + INTERVAL 30 DAY <= {SNAPSHOT_DATE} AS mature_fpd5,
       data_primeiro_vencimento + INTERVAL 123 DAY <= {SNAPSHOT_DATE} AS mature_ever15mob03
FROM historico_emprestimos
WHERE status_contrato = 'Approved' AND tipo_contrato IS DISTINCT FROM 'XNA' AND {_GAP_DAYS} BETWEEN 0 AND 90
"""

_ELIGIBLE_INSTALLMENTS = f"""
SELECT c.*, numero_parcela, dias_atraso, {_OFFSET_DAYS} AS offset_days,
       data_prevista_pagamento + INTERVAL 30 DAY <= {SNAPSHOT_DATE} AS mature_due
FROM ({ELIGIBLE_CONTRACTS}) c JOIN ({INSTALLMENTS_LATEST}) i USING (id_contrato)
"""

LABEL_FPD5 = f"""
SELECT id_contrato, id_cliente, data_decisao, dias_atraso, coalesce(dias_atraso > 5, false)::INTEGER AS target_fpd5
FROM ({_ELIGIBLE_INSTALLMENTS}) WHERE numero_parcela = 1 AND mature_fpd5
"""

LABEL_EVER15MOB03 = f"""
SELECT id_contrato, id_cliente, data_decisao, count(*) AS n_installments,
       coalesce(max(dias_atraso) > 15, false)::INTEGER AS target_ever15mob03
FROM ({_ELIGIBLE_INSTALLMENTS})
WHERE offset_days BETWEEN -3 AND 94 AND mature_due AND mature_ever15mob03
GROUP BY id_contrato, id_cliente, data_decisao
"""

BOTH_LABELS = f"""
SELECT id_contrato, f.id_cliente, f.data_decisao, target_fpd5, coalesce(target_ever15mob03, -1) AS target_ever15mob03
FROM ({LABEL_FPD5}) f LEFT JOIN ({LABEL_EVER15MOB03}) e USING (id_contrato)
"""

TRAINING_APPLICATIONS = f"""
SELECT l.*,
       CASE WHEN l.data_decisao BETWEEN TIMESTAMP '2020-01-01' AND TIMESTAMP '2023-12-31' THEN 'train'
            WHEN l.data_decisao BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2024-06-30' THEN 'val'
            WHEN l.data_decisao >= TIMESTAMP '2024-07-01' THEN 'test' ELSE 'none' END AS split,
       tipo_contrato, valor_credito, valor_bem, valor_parcela, dia_semana_solicitacao, hora_solicitacao
FROM ({BOTH_LABELS}) l JOIN ({CONTRACTS_CLEAN}) c USING (id_contrato)
"""

TEMPORAL_SPLIT_SUMMARY = f"""
SELECT split, count(id_contrato) AS n, count(DISTINCT id_cliente) AS n_customers,
       count(*) FILTER (target_fpd5 = 1) AS bads, avg(target_fpd5) AS bad_rate,
       min(data_decisao) AS first_decision, max(data_decisao) AS last_decision,
       count(*) FILTER (target_ever15mob03 >= 0) AS n_secondary,
       avg(target_ever15mob03) FILTER (target_ever15mob03 >= 0) AS bad_rate_secondary
FROM (VALUES ('train'), ('val'), ('test'), ('none')) s(split) LEFT JOIN ({TRAINING_APPLICATIONS}) t USING (split)
GROUP BY split
"""

COHORT_FUNNEL = f"""
WITH fates AS (
    SELECT CASE WHEN tipo_contrato = 'XNA' THEN 2
                WHEN status_contrato IS DISTINCT FROM 'Approved' THEN 3
                WHEN data_decisao IS NULL OR data_primeiro_vencimento IS NULL THEN 4
                WHEN {_GAP_DAYS} NOT BETWEEN 0 AND 90 THEN 5
                WHEN data_primeiro_vencimento + INTERVAL 30 DAY > {SNAPSHOT_DATE} THEN 6
                WHEN id_contrato NOT IN (SELECT id_contrato FROM historico_parcelas WHERE numero_parcela = 1) THEN 7
                WHEN data_decisao < TIMESTAMP '2020-01-01' THEN 8
                ELSE 9 END AS removed_at
    FROM historico_emprestimos
), steps(step, step_name, rows_before, rows_after) AS (
    SELECT 1, 'latest_version', count(*), count(DISTINCT (id_contrato, numero_parcela)) FROM historico_parcelas
    UNION ALL
    SELECT step, step_name, (SELECT count(*) FROM fates WHERE removed_at >= step),
           (SELECT count(*) FROM fates WHERE removed_at > step)
    FROM (VALUES (2, 'known_type'), (3, 'approved'), (4, 'dated'), (5, 'gap'), (6, 'mature'),
                 (7, 'first_installment'), (8, 'training_window')) s(step, step_name)
)
SELECT *, rows_before - rows_after AS removed FROM steps
"""

FIRST_PAYMENT_PROFILE = f"""
SELECT * FROM (
    SELECT count(gap) AS n_contracts, median(gap::DOUBLE) AS gap_median, max(gap) AS gap_max,
           count(*) FILTER (gap < 0 OR gap > 90) AS n_gap_outside
    FROM (SELECT {_GAP_DAYS} AS gap FROM ({CONTRACTS_CLEAN}) WHERE status_contrato = 'Approved')
) POSITIONAL JOIN (
    SELECT count(*) AS n_cohort, count(*) FILTER (dias_atraso IS NULL) AS n_no_delay,
           count(*) FILTER (dias_atraso < 0) / nullif(count(*), 0) AS share_prepaid,
           median(dias_atraso::DOUBLE) AS delay_median
    FROM ({LABEL_FPD5})
)
"""

LABEL_DEFINITION_COMPARISON = f"""
WITH worst AS (
    SELECT 'first' AS family, dias_atraso FROM ({LABEL_FPD5})
    UNION ALL
    SELECT 'ever', max(dias_atraso) FROM ({_ELIGIBLE_INSTALLMENTS})
    WHERE offset_days BETWEEN -3 AND 94 AND mature_due GROUP BY id_contrato
)
SELECT target, count(w.family) AS n, count(*) FILTER (dias_atraso > tolerance) AS bads, bads / nullif(n, 0) AS bad_rate
FROM (VALUES ('FPD1', 'first', 1), ('FPD5', 'first', 5), ('FPD15', 'first', 15), ('EVER30MOB03', 'ever', 30))
     d(target, family, tolerance)
LEFT JOIN worst w ON w.family = d.family
GROUP BY target
"""

QUARTERLY_VOLUME_AND_BAD_RATE = f"""
SELECT {_QUARTER} AS trimestre, count(*) AS contratos, count(target_fpd5) AS n,
       count(*) FILTER (target_fpd5 = 1) AS bads, avg(target_fpd5) AS bad_rate
FROM historico_emprestimos LEFT JOIN (SELECT id_contrato, target_fpd5 FROM ({LABEL_FPD5})) USING (id_contrato)
WHERE data_decisao IS NOT NULL
GROUP BY trimestre
"""

VINTAGE_CURVES = f"""
SELECT trimestre, mob::INTEGER AS mob, count(*) AS n, count(*) FILTER (worst > 15) AS bads, bads / n AS bad_rate
FROM (
    SELECT {_QUARTER} AS trimestre, mob, max(dias_atraso) AS worst
    FROM (SELECT *, unnest(range(1, 13)) AS mob FROM ({_ELIGIBLE_INSTALLMENTS}))
    WHERE offset_days / 30.44 BETWEEN -0.1 AND mob + 0.1 AND mature_due
      AND data_primeiro_vencimento + to_days((31 * mob + 30)::INTEGER) <= {SNAPSHOT_DATE}
    GROUP BY id_contrato, trimestre, mob
)
GROUP BY trimestre, mob
"""
