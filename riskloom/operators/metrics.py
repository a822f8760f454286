"""Exact evaluation metrics for default probabilities, computed for any number of groups in one job.

A scored table has the grouping keys, the predicted probability ``p`` and the label ``y`` (1 = bad).
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from riskloom.functions.dates import month_start
from riskloom.functions.probability import LOG_LOSS_MARGIN, clip_probability
from riskloom.functions.sql import inline_rows, named
from riskloom.operators.running import group_sum, with_window_aggregates, running_sum
from riskloom.operators.tables import Lookup

METRICS = ("n", "bads", "bad_rate", "auc", "ks", "ap", "brier", "log_loss")

SMALL_SAMPLE_ROWS = 200
TRAILING_MONTHS = 3

CLASS_COUNTS = {"bads": "count_if(y = 1)", "goods": "count(*) - count_if(y = 1)"}

_CLIPPED_P = clip_probability("p", LOG_LOSS_MARGIN)

# Per-group aggregates over the output of ``with_cumulative_counts``. The AUC sums pair counts before
# dividing, so the result does not depend on summation order.
AUC = "try_divide(sum(bads * (goods_through - goods / 2)), double(sum(bads)) * sum(goods))"
KS = "max(abs(try_divide(bads_through, all_bads) - try_divide(goods_through, all_goods)))"
_TWO_CLASS_METRICS = {
    "auc": AUC,
    "ks": KS,
    "ap": "sum(bads * (bads_above / (bads_above + goods_above))) / sum(bads)",
    "brier": "sum(bads * (1 - p) * (1 - p) + goods * p * p) / sum(bads + goods)",
    "log_loss": f"-sum(bads * ln({_CLIPPED_P}) + goods * ln(1 - {_CLIPPED_P})) / sum(bads + goods)",
}


def count_classes_by_score(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``bads`` and ``goods`` per group and distinct ``p``. Ties are pre-aggregated before the shuffle."""
    return scored_df.groupBy(*keys, "p").agg(*named(CLASS_COUNTS))


def with_cumulative_counts(
    counts_df: DataFrame,
    keys: Sequence[str],
    skewed_keys: Collection[int] | None = None,
) -> DataFrame:
    """Add class totals and cumulative counts to the output of ``count_classes_by_score``.

    The ``*_through`` columns count rows at or below each ``p``, and ``*_above`` those at or above it.
    """
    window_aggs = {
        "bads_through": running_sum("bads"),
        "goods_through": running_sum("goods"),
        "all_bads": group_sum("bads"),
        "all_goods": group_sum("goods"),
    }
    return with_window_aggregates(
        counts_df, keys, ["p"], window_aggs, skewed_keys
    ).selectExpr(
        "*",
        "all_bads - bads_through + bads AS bads_above",
        "all_goods - goods_through + goods AS goods_above",
    )


def compute_model_metrics(
    scored_df: DataFrame, keys: Sequence[str], metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Compute the requested ``METRICS`` or ``p_mean`` per group. Two-class metrics are null if a class is missing."""
    metric_exprs = {
        "n": "sum(bads + goods)",
        "bads": "sum(bads)",
        "bad_rate": "sum(bads) / sum(bads + goods)",
        "p_mean": "sum(p * (bads + goods)) / sum(bads + goods)",
        **{
            name: f"if(sum(bads) > 0 AND sum(goods) > 0, {sql}, NULL)"
            for name, sql in _TWO_CLASS_METRICS.items()
        },
    }
    cumulative_df = with_cumulative_counts(
        count_classes_by_score(scored_df, keys), keys
    )
    return cumulative_df.groupBy(*keys).agg(
        *named({name: metric_exprs[name] for name in metrics})
    )


def compute_segment_metrics(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute metrics per group and non-null ``segment``, flagging samples too small to be reliable."""
    metrics_df = compute_model_metrics(
        scored_df.where("segment IS NOT NULL"), [*keys, "segment"]
    )
    return metrics_df.selectExpr("*", f"n < {SMALL_SAMPLE_ROWS} AS small_sample")


def use_secondary_label(scored_df: DataFrame) -> DataFrame:
    """Keep the rows with a known secondary label ``y2`` and use it as ``y``."""
    return scored_df.where("y2 IN (0, 1)").drop("y").withColumnRenamed("y2", "y")


def compute_roc_curve(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one ROC point per distinct score, along with the AUC, for each group that has both classes."""
    cumulative_df = with_cumulative_counts(
        count_classes_by_score(scored_df, keys), keys
    ).where("all_bads > 0 AND all_goods > 0")
    auc_lookup = Lookup.of(cumulative_df.groupBy(*keys).agg(*named({"area": AUC})))
    return cumulative_df.join(auc_lookup.for_join, list(keys)).selectExpr(
        *keys,
        "p AS threshold",
        "bads_above",
        "goods_above",
        "bads_above / all_bads AS tpr",
        "goods_above / all_goods AS fpr",
        "area",
    )


def split_metric_expr(metric: str, split: str) -> str:
    """Return a SQL aggregate that selects one split's value from a group's per-``split`` metrics."""
    return f"max({metric}) FILTER (WHERE split = '{split}')"


def compute_split_gaps(metrics_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's drop in AUC and bad rate from train to later splits, given per-``split`` metrics."""
    agg_exprs = {
        **{
            f"auc_{split}": split_metric_expr("auc", split)
            for split in ("train", "val", "test")
        },
        "gap_train_val": f"{split_metric_expr('auc', 'train')} - {split_metric_expr('auc', 'val')}",
        "gap_val_test": f"{split_metric_expr('auc', 'val')} - {split_metric_expr('auc', 'test')}",
        **{
            f"bad_rate_{split}": split_metric_expr("bad_rate", split)
            for split in ("train", "test")
        },
    }
    relative_drop_expr = (
        "try_divide(bad_rate_train - bad_rate_test, bad_rate_train) AS bad_rate_fall"
    )
    return (
        metrics_df.groupBy(*keys)
        .agg(*named(agg_exprs))
        .selectExpr("*", relative_drop_expr)
    )


def compute_monthly_metrics(
    scored_df: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Compute observed and predicted bad rates, AUC and trailing-window AUC per group and calendar month.

    Monthly AUCs cannot be merged, so each row is replicated into every period that contains it.
    """
    periods = [{"pooled": "false", "ahead": "0"}]
    periods += [
        {"pooled": "true", "ahead": str(offset)} for offset in range(TRAILING_MONTHS)
    ]
    exploded_df = (
        scored_df.where(f"{date_col} IS NOT NULL")
        .selectExpr("*", inline_rows(periods))
        .selectExpr(
            *keys,
            f"add_months({month_start(date_col)}, ahead) AS month_start",
            "pooled",
            "p",
            "y",
        )
    )
    monthly_metrics = ("n", "bads", "bad_rate", "p_mean", "auc")
    agg_exprs = {
        **{name: f"max({name}) FILTER (WHERE NOT pooled)" for name in monthly_metrics},
        **{
            f"{name}_{TRAILING_MONTHS}m": f"max({name}) FILTER (WHERE pooled)"
            for name in ("n", "auc")
        },
    }
    metrics_df = compute_model_metrics(
        exploded_df, [*keys, "month_start", "pooled"], monthly_metrics
    )
    return (
        metrics_df.groupBy(*keys, "month_start")
        .agg(*named(agg_exprs))
        .where("n IS NOT NULL")
    )
