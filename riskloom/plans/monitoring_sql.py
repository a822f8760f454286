"""DuckDB reference SQL for testing the monitoring queries under default settings."""

from riskloom.plans.evaluation_sql import USABLE_SCORES, build_metrics_query
from riskloom.plans.features_sql import (
    SCORING_FEATURES,
    TRAINING_FEATURES,
    unpivot_numeric_features,
)
from riskloom.plans.intake_sql import CONTRACTS_CLEAN


def _ks_statistic_sql(source_sql: str, keys: str) -> str:
    """Build a query for the sample sizes and two-sample KS statistic from ``(keys, later, value)`` rows."""
    return f"""
    SELECT {keys}, n - bads AS n_earlier, bads AS n_later, ks AS ks_stat
    FROM ({build_metrics_query(f"SELECT {keys}, value AS p, later::INTEGER AS y FROM ({source_sql}) WHERE value IS NOT NULL", keys)})
    WHERE ks IS NOT NULL
    """


_HOLDOUT_FEATURE_VALUES = f"""
SELECT *, split = 'test' AS later FROM ({unpivot_numeric_features(TRAINING_FEATURES)}) WHERE split IN ('val', 'test')
"""

FEATURE_DRIFT = f"""
SELECT feature, n_earlier AS n_val, n_later AS n_test, ks_stat,
       CASE WHEN z < 0.1 THEN 1 WHEN tail < 1e-300 THEN 0 ELSE tail END AS p_value, p_value < 0.001 AS drift,
       (row_number() OVER (ORDER BY round(ks_stat, 9) DESC, feature))::INTEGER AS place
FROM (
    SELECT feature, n_earlier, n_later, ks_stat, z, 2 * sum(pow(-1, k - 1) * exp(-2 * k * k * z * z)) AS tail
    FROM (
        SELECT *, ks_stat * sqrt(n_earlier * n_later / (n_earlier + n_later)) AS z, unnest(range(1, 201)) AS k
        FROM ({_ks_statistic_sql(_HOLDOUT_FEATURE_VALUES, "feature")})
    )
    GROUP BY ALL
)
"""

_FEATURE_VALUES_BY_LOAN_TYPE = f"""
SELECT *, split = 'test' AS later FROM ({unpivot_numeric_features(TRAINING_FEATURES, "split, tipo_contrato")})
WHERE split IN ('val', 'test')
"""

# For the exact p-value, the recursive ``draws`` CTE assigns one observation at a time to either sample and tracks
# the probability of each pair of counts until the observed KS distance is reached.
SMALL_SAMPLE_DRIFT = f"""
WITH RECURSIVE tests AS MATERIALIZED (
    SELECT *, round(ks_stat * n_earlier * n_later)::BIGINT AS gap, greatest(n_earlier, n_later) <= 10000 AS is_exact,
           ks_stat * sqrt(n_earlier * n_later / (n_earlier + n_later)) AS z
    FROM ({_ks_statistic_sql(_FEATURE_VALUES_BY_LOAN_TYPE, "tipo_contrato, feature")})
), draws AS (
    SELECT DISTINCT n_earlier, n_later, gap, 0 AS i, 0 AS j, 1::DOUBLE AS chance FROM tests WHERE is_exact
    UNION ALL
    SELECT n_earlier, n_later, gap, i + side, j + 1 - side,
           sum(chance * CASE side WHEN 1 THEN n_earlier - i ELSE n_later - j END / (n_earlier + n_later - i - j))
    FROM (SELECT *, unnest([0, 1]) AS side FROM draws WHERE abs(i * n_later - j * n_earlier) < gap)
    WHERE i + side <= n_earlier AND j + 1 - side <= n_later
    GROUP BY ALL
), counted AS (
    SELECT n_earlier, n_later, gap, sum(chance) AS chance
    FROM draws WHERE abs(i * n_later - j * n_earlier) >= gap GROUP BY ALL
), tails AS (
    SELECT *, CASE WHEN is_exact THEN chance WHEN z < 0.1 THEN 1
                   ELSE 2 * list_sum([pow(-1, k - 1) * exp(-2 * k * k * z * z) FOR k IN range(1, 201)]) END AS tail
    FROM tests LEFT JOIN counted USING (n_earlier, n_later, gap)
)
SELECT tipo_contrato, feature, n_earlier AS n_val, n_later AS n_test, ks_stat, is_exact,
       CASE WHEN tail < 1e-300 THEN 0 ELSE tail END AS p_value, p_value < 0.001 AS drift
FROM tails
"""

EXACT_SHIFT_TO_APPLICANTS = _ks_statistic_sql(
    f"""
    SELECT false AS later, feature, value FROM ({unpivot_numeric_features(TRAINING_FEATURES)}) WHERE split = 'train'
    UNION ALL {unpivot_numeric_features(SCORING_FEATURES, keep="true")}
    """,
    "feature",
)

# Decile positions are computed as integers divided by ten, because 0.7 * 90 is just below 63 in floating point.
POPULATION_SHARES = f"""
WITH cells AS MATERIALIZED (
    {unpivot_numeric_features(TRAINING_FEATURES, "split AS population")}
    UNION ALL {unpivot_numeric_features(SCORING_FEATURES, "'score'")}
), trained AS (
    SELECT feature, list(value ORDER BY value) FILTER (value IS NOT NULL) AS ranked, count(value) - 1 AS top
    FROM cells WHERE population = 'train' GROUP BY ALL
), deciles AS (
    SELECT feature, list(least(below + (k * top % 10) / 10 * (above - below), above)) AS edges
    FROM (
        SELECT feature, k, top, ranked[k * top // 10 + 1] AS below, ranked[(k * top + 9) // 10 + 1] AS above
        FROM (SELECT *, unnest(range(1, 10)) AS k FROM trained)
    )
    GROUP BY ALL
), bins AS (
    SELECT *, n / sum(n) OVER (PARTITION BY feature, population) AS share
    FROM (
        SELECT feature, population, count(*) AS n, min(value) AS lowest, max(value) AS highest,
               CASE WHEN value IS NULL THEN 0 ELSE 1 + len([e FOR e IN edges IF e < value]) END::INTEGER AS bin
        FROM cells JOIN deciles USING (feature) GROUP BY feature, population, bin
    )
), later AS (FROM bins WHERE population IN ('val', 'test', 'score')), baseline AS (
    SELECT feature, others.population, bin, lowest, highest, n, share
    FROM bins JOIN (SELECT DISTINCT feature, population FROM later) others USING (feature)
    WHERE bins.population = 'train'
)
SELECT *, (greatest(share, 1e-4) - greatest(baseline_share, 1e-4))
          * ln(greatest(share, 1e-4) / greatest(baseline_share, 1e-4)) AS contribution
FROM (
    SELECT feature, bin, baseline.lowest, baseline.highest, coalesce(baseline.n, 0) AS n_baseline,
           coalesce(baseline.share, 0) AS baseline_share, population, coalesce(later.n, 0) AS n,
           coalesce(later.share, 0) AS share
    FROM baseline FULL JOIN later USING (feature, population, bin)
)
"""

POPULATION_STABILITY = f"""
SELECT *, CASE WHEN psi >= 0.25 THEN 'major' WHEN psi >= 0.1 THEN 'moderate' ELSE 'none' END AS shift
FROM (
    SELECT feature, population, sum(n_baseline)::BIGINT AS n_baseline, sum(n)::BIGINT AS n, sum(contribution) AS psi,
           coalesce(sum(contribution) FILTER (bin = 0), 0) AS psi_missing
    FROM ({POPULATION_SHARES}) GROUP BY feature, population
)
"""

_MONTHLY_FEATURE_VALUES = f"""
WITH cells AS (
    SELECT * FROM (
        SELECT data_decisao, valor_credito, valor_bem, valor_parcela, hora_solicitacao::DOUBLE AS hora_solicitacao,
               valor_credito / nullif(valor_bem, 0) AS ltv_estimado,
               valor_credito / nullif(valor_parcela, 0) AS qtd_parcelas_implicita
        FROM ({CONTRACTS_CLEAN})
    ) UNPIVOT (value FOR feature IN (
        valor_credito, valor_bem, valor_parcela, hora_solicitacao, ltv_estimado, qtd_parcelas_implicita
    ))
), recent AS (
    SELECT date_trunc('month', data_decisao)::DATE AS month_start, feature, value, true AS later
    FROM cells WHERE data_decisao >= TIMESTAMP '2024-07-01'
)
SELECT * FROM recent
UNION ALL
SELECT month_start, feature, value, false
FROM cells JOIN (SELECT DISTINCT month_start, feature FROM recent) USING (feature)
WHERE data_decisao BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2024-06-30'
"""

MONTHLY_DRIFT_MONITOR = f"""
SELECT month_start, feature, n_earlier AS n_baseline, n_later AS n_month, ks_stat,
       round(ks_stat, 9) > 0.1 AS recalibrate
FROM ({_ks_statistic_sql(_MONTHLY_FEATURE_VALUES, "month_start, feature")})
"""

_MONTHLY_SCORES = f"""
SELECT model, date_trunc('month', data_decisao)::DATE AS month_start, p, y
FROM ({USABLE_SCORES}) WHERE data_decisao IS NOT NULL
"""

_ROLLING_WINDOW_SCORES = f"""
SELECT m.*, p, y
FROM (SELECT DISTINCT model, month_start FROM ({_MONTHLY_SCORES})) m
JOIN ({_MONTHLY_SCORES}) s ON s.model = m.model AND s.month_start BETWEEN m.month_start - INTERVAL 2 MONTH AND m.month_start
"""

MONTHLY_MODEL_PERFORMANCE = f"""
SELECT model, month_start, own.n, own.bads, own.bad_rate, p_mean, own.auc, pooled.n AS n_3m, pooled.auc AS auc_3m
FROM ({build_metrics_query(_MONTHLY_SCORES, "model, month_start")}) own
JOIN ({build_metrics_query(_ROLLING_WINDOW_SCORES, "model, month_start")}) pooled USING (model, month_start)
JOIN (SELECT model, month_start, avg(p) AS p_mean FROM ({_MONTHLY_SCORES}) GROUP BY ALL) means USING (model, month_start)
"""
