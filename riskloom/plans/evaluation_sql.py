"""DuckDB reference SQL used to test the evaluation queries."""

USABLE_SCORES = "SELECT * FROM scored WHERE p BETWEEN 0 AND 1 AND NOT isnan(p)"


def build_metrics_query(source_query: str, keys: str) -> str:
    """Build a rank-based query for all metrics over ``(keys, p, y)`` rows. AUC is the Mann-Whitney statistic."""
    return f"""
    SELECT {keys}, count(*) AS n, count(*) FILTER (bad = 1) AS bads, avg(bad) AS bad_rate,
           CASE WHEN bads NOT IN (0, n)
                THEN (sum(bad * middle_rank) - bads * (bads + 1) / 2) / bads / (n - bads) END AS auc,
           CASE WHEN bads NOT IN (0, n) THEN max(abs(bad_share - good_share)) END AS ks,
           CASE WHEN bads NOT IN (0, n) THEN avg(precision_here) FILTER (bad = 1) END AS ap,
           CASE WHEN bads NOT IN (0, n) THEN avg((p - bad) * (p - bad)) END AS brier,
           CASE WHEN bads NOT IN (0, n)
                THEN avg(-ln(abs(1 - bad - least(greatest(p, 1e-9), 1 - 1e-9)))) END AS log_loss
    FROM (
        SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS middle_rank,
               sum(bad) OVER rising / sum(bad) OVER whole AS bad_share,
               sum(1 - bad) OVER rising / sum(1 - bad) OVER whole AS good_share,
               avg(bad) OVER (PARTITION BY {keys} ORDER BY p DESC) AS precision_here
        FROM (SELECT {keys}, p, (y = 1)::INTEGER AS bad FROM ({source_query}))
        WINDOW whole AS (PARTITION BY {keys}), rising AS (PARTITION BY {keys} ORDER BY p)
    )
    GROUP BY {keys}
    """


EVALUATION_REPORT = build_metrics_query(USABLE_SCORES, "model, split")

METRICS_BY_SEGMENT = f"""
SELECT *, n < 200 AS small_sample FROM ({build_metrics_query(f"{USABLE_SCORES} AND segment IS NOT NULL", "model, split, segment")})
"""

METRICS_SECONDARY_LABEL = build_metrics_query(
    f"SELECT model, split, p, y2 AS y FROM ({USABLE_SCORES}) WHERE y2 IN (0, 1) AND split IN ('val', 'test')",
    "model, split",
)

GENERALIZATION_GAP = f"""
SELECT model, max(auc) FILTER (split = 'train') AS auc_train, max(auc) FILTER (split = 'val') AS auc_val,
       max(auc) FILTER (split = 'test') AS auc_test,
       auc_train - auc_val AS gap_train_val, auc_val - auc_test AS gap_val_test,
       max(bad_rate) FILTER (split = 'train') AS bad_rate_train, max(bad_rate) FILTER (split = 'test') AS bad_rate_test,
       (bad_rate_train - bad_rate_test) / nullif(bad_rate_train, 0) AS bad_rate_fall
FROM ({EVALUATION_REPORT}) GROUP BY model
"""

ROC_CURVE_POINTS = f"""
WITH points AS (
    SELECT DISTINCT model, split, p AS threshold,
           count(*) FILTER (y = 1) OVER falling AS bads_above, count(*) FILTER (y <> 1) OVER falling AS goods_above
    FROM ({USABLE_SCORES}) WHERE split IN ('val', 'test')
    WINDOW falling AS (PARTITION BY model, split ORDER BY p DESC)
), rates AS (
    SELECT *, bads_above / nullif(max(bads_above) OVER whole, 0) AS tpr,
           goods_above / nullif(max(goods_above) OVER whole, 0) AS fpr
    FROM points WINDOW whole AS (PARTITION BY model, split)
), strips AS (
    SELECT *, (fpr - lag(fpr, 1, 0) OVER falling) * (tpr + lag(tpr, 1, 0) OVER falling) / 2 AS strip
    FROM rates WHERE tpr + fpr IS NOT NULL WINDOW falling AS (PARTITION BY model, split ORDER BY threshold DESC)
)
SELECT * EXCLUDE (strip), sum(strip) OVER (PARTITION BY model, split) AS area FROM strips
"""

DECILE_TABLE = f"""
SELECT *, coalesce(sum(bads) OVER (PARTITION BY model, split ORDER BY decil DESC)
                   / nullif(sum(bads) OVER (PARTITION BY model, split), 0), 0) AS pct_bads_acumulado
FROM (
    SELECT model, split, greatest(1, ceil(10 * (place - 1) / greatest(size - 1, 1)))::INTEGER AS decil,
           count(*) AS n, count(*) FILTER (y = 1) AS bads,
           avg(p) AS score_mean, min(p) AS score_min, max(p) AS score_max, bads / n AS bad_rate
    FROM (
        SELECT *, row_number() OVER (PARTITION BY model, split ORDER BY p, id) AS place,
               count(*) OVER (PARTITION BY model, split) AS size
        FROM ({USABLE_SCORES})
    )
    GROUP BY model, split, decil
)
"""

DECILE_HEALTH = f"""
SELECT model, split, count(DISTINCT round(score_mean, 5))::INTEGER AS distinct_deciles,
       stddev_samp(score_mean) AS score_std,
       coalesce(arg_max(bad_rate, decil) / nullif(sum(bads) / sum(n), 0), 0) AS lift_top10,
       coalesce(sum(bads) FILTER (decil >= 9) / nullif(sum(bads), 0), 0) AS bad_share_top20,
       arg_max(score_mean, decil) / nullif(arg_min(score_mean, decil), 0) AS top_to_bottom
FROM ({DECILE_TABLE}) GROUP BY model, split
"""
