"""Queries that evaluate the models in a score log: metrics, deciles, ROC curves and confidence intervals."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import bootstrap, metrics
from riskloom.operators.deciles import decile_summary, risk_groups
from riskloom.operators.distributions import compute_histogram
from riskloom.operators.sketches import estimate_ranking_metrics
from riskloom.operators.splits import IS_HELD_OUT
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources.checkpoints import checkpoint
from riskloom.sources.extract import read_score_log
from riskloom.sources.outputs import Outputs

BY_SPLIT = ["model", "split"]
RESAMPLED_AUC_BINS = 50


def evaluation_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute ranking and calibration metrics per model and split, and publish them as JSON."""
    report_df = checkpoint(
        metrics.compute_model_metrics(
            read_score_log(spark, data_dir, settings), BY_SPLIT
        )
    )
    Outputs.for_run(spark, settings, "evaluation_report").write_records(
        "metrics.json", report_df
    )
    return report_df


def metrics_by_segment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the evaluation metrics per loan type, flagging segments too small to be reliable."""
    return metrics.compute_segment_metrics(
        read_score_log(spark, data_dir, settings), BY_SPLIT
    )


def metrics_secondary_label(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate held-out scores against the secondary default label as a robustness check."""
    held_out_df = read_score_log(spark, data_dir, settings).where(IS_HELD_OUT)
    return metrics.compute_model_metrics(
        metrics.use_secondary_label(held_out_df), BY_SPLIT
    )


def generalization_gap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each model's drop in AUC and bad rate from training to the later splits."""
    metrics_df = metrics.compute_model_metrics(
        read_score_log(spark, data_dir, settings), BY_SPLIT, ["auc", "bad_rate"]
    )
    return metrics.compute_split_gaps(metrics_df, ["model"])


def roc_curve_points(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each model's full ROC curve on validation and test."""
    return metrics.compute_roc_curve(
        read_score_log(spark, data_dir, settings).where(IS_HELD_OUT), BY_SPLIT
    )


def approx_ranking_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate AUC and KS from bounded-size sketches, for score logs too large to rank in full."""
    return estimate_ranking_metrics(read_score_log(spark, data_dir, settings), BY_SPLIT)


def decile_table(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute risk deciles per model and split, and publish them as CSV."""
    deciles_df = checkpoint(
        risk_groups(read_score_log(spark, data_dir, settings), BY_SPLIT)
    )
    Outputs.for_run(spark, settings, "decile_table").write_csv(
        "deciles.csv", deciles_df
    )
    return deciles_df


def decile_health(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report whether each model's deciles have collapsed and how concentrated the bads are in the top deciles."""
    return decile_summary(
        risk_groups(read_score_log(spark, data_dir, settings), BY_SPLIT), BY_SPLIT
    )


def bootstrap_auc(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute 95% confidence intervals for each model's validation and test AUC, and flag whether they overlap."""
    held_out_df = read_score_log(spark, data_dir, settings).where(IS_HELD_OUT)
    intervals_df = bootstrap.auc_intervals(
        held_out_df, BY_SPLIT, settings.bootstrap.resamples, settings.bootstrap.seed
    )
    return bootstrap.with_overlap(intervals_df, ["model"])


def bootstrap_auc_by_segment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check whether the test AUC is significantly better than chance for each model and loan type."""
    test_df = read_score_log(spark, data_dir, settings).where(
        "split = 'test' AND segment IS NOT NULL"
    )
    config = settings.bootstrap
    intervals_df = bootstrap.auc_intervals(
        test_df, ["model", "segment"], config.resamples, config.seed
    )
    return intervals_df.selectExpr(
        "* EXCEPT (auc_mean)", "coalesce(auc_low > 0.5, false) AS beats_chance"
    )


def bootstrap_auc_histogram(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute a histogram of the bootstrap AUCs underlying each validation and test confidence interval."""
    held_out_df = read_score_log(spark, data_dir, settings).where(IS_HELD_OUT)
    aucs_df = bootstrap.resampled_aucs(
        held_out_df, BY_SPLIT, settings.bootstrap.resamples, settings.bootstrap.seed
    )
    return compute_histogram(aucs_df, BY_SPLIT, "auc", RESAMPLED_AUC_BINS)


def paired_bootstrap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the probability that each challenger beats the champion on test AUC, using paired resamples."""
    test_df = read_score_log(spark, data_dir, settings).where("split = 'test'")
    config = settings.bootstrap
    return bootstrap.paired_comparison(
        test_df, settings.policy.model, config.paired_resamples, config.seed
    )
