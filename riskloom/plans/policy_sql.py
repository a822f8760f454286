"""DuckDB reference SQL for testing the submission and policy queries under default settings."""

from riskloom.plans.evaluation_sql import USABLE_SCORES
from riskloom.plans.intake_sql import COLD_START_APPLICANTS, number

_BANDS = "['verde', 'amarela', 'laranja', 'vermelha']"
_DECISIONS = (
    "['aprovar_automatico', 'aprovar_com_ajuste', 'analise_manual', 'rejeitar']"
)
_REASONS = (
    "['PD baixa', 'PD intermediaria', 'PD alta, comportamento limitrofe', 'PD elevada']"
)
_BAND_NUMBER = "CASE WHEN p <= t_low THEN 1 WHEN p <= t_med THEN 2 WHEN p <= t_high THEN 3 ELSE 4 END"

_ACCEPTED_SCORES = """
SELECT * FROM (SELECT * FROM escores_recebidos QUALIFY count(*) OVER (PARTITION BY id_cliente) = 1)
WHERE p BETWEEN 0 AND 1 AND NOT isnan(p) AND id_cliente IN (SELECT id_cliente FROM base_submissao)
"""

SUBMISSION_EXPORT = (
    f"SELECT id_cliente, p AS probabilidade_inadimplencia FROM ({_ACCEPTED_SCORES})"
)

SUBMISSION_READBACK_CHECK = f"""
WITH checks(check_name, n_violations) AS (
    SELECT 'columns', 0::BIGINT
    UNION ALL SELECT 'null_id', count(*) FROM escores_recebidos WHERE id_cliente IS NULL
    UNION ALL SELECT 'repeated_id', count(id_cliente) - count(DISTINCT id_cliente) FROM escores_recebidos
    UNION ALL SELECT 'null_probability', count(*) FROM escores_recebidos WHERE {number("p")} IS NULL
    UNION ALL SELECT 'out_of_range', count(*) FROM escores_recebidos WHERE {number("p")} NOT BETWEEN 0 AND 1
    UNION ALL SELECT 'missing_id', count(*) FROM base_submissao ANTI JOIN escores_recebidos USING (id_cliente)
    UNION ALL
    SELECT 'extra_id', count(DISTINCT id_cliente) FROM escores_recebidos ANTI JOIN base_submissao USING (id_cliente)
)
SELECT *, n_violations = 0 AS passed FROM checks
"""

PD_HISTOGRAM = f"""
WITH ranged AS (
    SELECT p, lowest - padding AS lo, highest + padding AS hi
    FROM (
        SELECT p, min(p) OVER () AS lowest, max(p) OVER () AS highest,
               CASE WHEN lowest = highest THEN 0.5 ELSE 0 END AS padding
        FROM ({_ACCEPTED_SCORES})
    )
)
SELECT bin::INTEGER AS bin, lo + (bin - 1) * (hi - lo) / 100 AS bin_low, lo + bin * (hi - lo) / 100 AS bin_high,
       coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(1, 101)) AS bin FROM (SELECT DISTINCT lo, hi FROM ranged))
LEFT JOIN (
    SELECT least(floor((100 * (p - lo)) / (hi - lo)) + 1, 100)::BIGINT AS bin, count(*) AS n FROM ranged GROUP BY bin
) USING (bin)
"""

POLICY_THRESHOLDS = f"""
SELECT model, count(*) AS n, median(p) AS p_median, quantile_cont(p, 0.70) AS t_low,
       quantile_cont(p, 0.90) AS t_med, quantile_cont(p, 0.97) AS t_high, max(p) AS p_max
FROM ({USABLE_SCORES}) WHERE split = 'val' GROUP BY model
"""

CREDIT_POLICY_DECISIONS = f"""
SELECT id_cliente, p AS probabilidade_inadimplencia, {_BANDS}[band + moved::INTEGER] AS faixa_risco,
       {_DECISIONS}[band + moved::INTEGER] AS decisao_sugerida,
       CASE WHEN moved THEN 'cold-start: aprovar com limite reduzido' ELSE {_REASONS}[band] END AS motivo_principal
FROM (
    SELECT *, {_BAND_NUMBER} AS band,
           p <= t_low AND id_cliente IN (SELECT id_cliente FROM ({COLD_START_APPLICANTS})) AS moved
    FROM (SELECT *, 'champion' AS model FROM ({_ACCEPTED_SCORES})) JOIN ({POLICY_THRESHOLDS}) USING (model)
)
"""

POLICY_SUMMARY = f"""
SELECT decisao_sugerida, faixa_risco, list_position({_BANDS}, faixa_risco)::INTEGER AS severity, count(*) AS n,
       100 * count(*) / sum(count(*)) OVER () AS pct,
       count(*) FILTER (motivo_principal LIKE 'cold-start%') AS n_cold_start,
       avg(probabilidade_inadimplencia) AS pd_media, min(probabilidade_inadimplencia) AS pd_min,
       max(probabilidade_inadimplencia) AS pd_max, coalesce(sum({number("valor_credito")}), 0) AS valor_credito_total
FROM ({CREDIT_POLICY_DECISIONS}) JOIN base_submissao USING (id_cliente)
GROUP BY decisao_sugerida, faixa_risco
"""

BAND_DRILLDOWN = f"""
SELECT *, (row_number() OVER (PARTITION BY faixa_risco ORDER BY id_cliente))::INTEGER AS place,
       count(*) OVER (PARTITION BY faixa_risco) AS n_in_band
FROM ({CREDIT_POLICY_DECISIONS}) QUALIFY place <= 100
"""

ABSOLUTE_VS_PERCENTILE_BANDS = f"""
WITH schemes AS (
    SELECT model, n AS total, 'percentile' AS scheme, t_low, t_med, t_high FROM ({POLICY_THRESHOLDS})
    UNION ALL SELECT model, n, 'absolute', 0.05, 0.10, 0.20 FROM ({POLICY_THRESHOLDS})
), bands AS (
    SELECT b.model, scheme, {_BANDS}[band] AS faixa_risco, count(p) AS n, count(p) / total AS share, avg(p) AS pd_media
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS band FROM schemes) b
    LEFT JOIN ({USABLE_SCORES}) s ON s.model = b.model AND split = 'val' AND band = {_BAND_NUMBER}
    GROUP BY b.model, scheme, band, total
)
SELECT *, pd_media / nullif(max(pd_media) FILTER (faixa_risco = 'verde') OVER (PARTITION BY model, scheme), 0)
          AS ratio_to_verde
FROM bands
"""

POLICY_BACKTEST = f"""
SELECT model, {_BANDS}[band] AS faixa_risco, count(*) FILTER (own = band) AS n,
       count(*) FILTER (own = band AND y = 1) AS bads, bads / nullif(n, 0) AS bad_rate,
       avg(p) FILTER (own = band) AS pd_media, avg((own <= band)::INTEGER) AS approval_rate,
       avg((y = 1)::INTEGER) FILTER (own <= band) AS approved_bad_rate
FROM (
    SELECT model, p, y, {_BAND_NUMBER} AS own, unnest([1, 2, 3, 4]) AS band
    FROM ({USABLE_SCORES}) JOIN ({POLICY_THRESHOLDS}) USING (model) WHERE split = 'test'
)
GROUP BY model, band
"""

INCOME_COMMITMENT_CHECK = f"""
SELECT tipo_contrato, count(*) AS n, count(commitment) AS n_known, count(*) FILTER (commitment > 0.40) AS n_above,
       n_above / n AS share_above, median(commitment) AS commitment_median
FROM (
    SELECT coalesce(tipo_contrato, 'OUTROS') AS tipo_contrato,
           {number("valor_parcela")} / nullif({number("renda_anual")} / 12, 0) AS commitment
    FROM base_submissao LEFT JOIN base_cadastral USING (id_cliente)
)
GROUP BY tipo_contrato
"""
