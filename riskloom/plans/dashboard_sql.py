"""DuckDB reference SQL used to test the dashboard queries under default settings."""

from riskloom.plans.evaluation_sql import DECILE_HEALTH, DECILE_TABLE, EVALUATION_REPORT
from riskloom.plans.policy_sql import (
    CREDIT_POLICY_DECISIONS,
    POLICY_SUMMARY,
    POLICY_THRESHOLDS,
    SUBMISSION_EXPORT,
)


def _format_decimal(value: str, decimals: int) -> str:
    return f"round(({value})::DECIMAL(18, 9), {decimals})::VARCHAR"


_DECISION_COUNTS = ", ".join(
    f"count(*) FILTER (decisao_sugerida = '{decision}') AS n_{decision}"
    for decision in (
        "aprovar_automatico",
        "aprovar_com_ajuste",
        "analise_manual",
        "rejeitar",
    )
)

_SPLIT_METRICS = ", ".join(
    f"coalesce(max({metric}) FILTER (split = '{split}'), {0 if metric == 'n' else 'NULL'}) AS {split}_{metric}"
    for split in ("val", "test")
    for metric in ("n", "bad_rate", "auc", "ks", "brier", "log_loss")
)

DASHBOARD_OVERVIEW = f"""
SELECT * FROM (
    SELECT count(*) AS n_applicants, avg(p) AS pd_mean, median(p) AS pd_median, min(p) AS pd_min, max(p) AS pd_max,
           {_DECISION_COUNTS}
    FROM (SELECT *, probabilidade_inadimplencia AS p FROM ({CREDIT_POLICY_DECISIONS}))
)
POSITIONAL JOIN (SELECT {_SPLIT_METRICS} FROM ({EVALUATION_REPORT}) WHERE model = 'champion')
POSITIONAL JOIN (SELECT t_low, t_med, t_high FROM ({POLICY_THRESHOLDS}) WHERE model = 'champion')
POSITIONAL JOIN (SELECT bad_share_top20 FROM ({DECILE_HEALTH}) WHERE model = 'champion' AND split = 'test')
"""

DECILE_REPORT_FORMATTED = f"""
SELECT model, decil, n, bads, {_format_decimal("score_mean", 4)} AS score_medio, {_format_decimal("score_min", 4)} AS score_minimo,
       {_format_decimal("score_max", 4)} AS score_maximo, {_format_decimal("100 * bad_rate", 2)} || '%' AS bad_rate_text,
       {_format_decimal("100 * pct_bads_acumulado", 1)} || '%' AS bads_acumulado_text
FROM ({DECILE_TABLE}) WHERE split = 'test'
"""

METRICS_REPORT_FORMATTED = f"""
SELECT model, CASE split WHEN 'val' THEN 'Validação' ELSE 'Teste' END AS split_text, n,
       {_format_decimal("100 * bad_rate", 2)} || '%' AS bad_rate_text, {_format_decimal("auc", 4)} AS auc_text, {_format_decimal("ks", 4)} AS ks_text,
       {_format_decimal("brier", 5)} AS brier_text, {_format_decimal("log_loss", 5)} AS log_loss_text
FROM ({EVALUATION_REPORT}) WHERE split IN ('val', 'test')
"""

POLICY_REPORT_FORMATTED = f"""
SELECT ['Verde', 'Amarela', 'Laranja', 'Vermelha'][severity] AS faixa,
       ['Aprovar automático', 'Aprovar com ajuste', 'Análise manual', 'Rejeitar'][severity] AS decisao, n,
       {_format_decimal("pd_media", 5)} AS pd_media_text, {_format_decimal("pd_min", 5)} AS pd_min_text,
       {_format_decimal("pd_max", 5)} AS pd_max_text, {_format_decimal("pct", 1)} || '%' AS share_text
FROM ({POLICY_SUMMARY})
"""

SUBMISSION_PREVIEW = f"{SUBMISSION_EXPORT} ORDER BY id_cliente LIMIT 20"
