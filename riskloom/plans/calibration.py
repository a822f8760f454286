"""Queries that calibrate the models in a score log and compare calibration methods."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.models.calibration import compare_methods, cross_calibrate
from riskloom.models.isotonic import apply_isotonic, fit_isotonic
from riskloom.models.sigmoid import apply_sigmoid, compare_variants, fit_sigmoid
from riskloom.operators.distributions import compute_histogram
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources.extract import read_score_log

SCORE_COLUMNS = ("model", "id", "split", "p")
CALIBRATED_SCORE_BINS = 60


def platt_calibration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Calibrate all scores with Platt scaling on the log-odds, fitted per model on the validation split."""
    scores_df = read_score_log(spark, data_dir, settings)
    calibrators = fit_sigmoid(scores_df.where("split = 'val'"), ["model"])
    return apply_sigmoid(scores_df.select(*SCORE_COLUMNS), calibrators, ["model"])


def isotonic_calibration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Calibrate all scores with isotonic regression, fitted per model on the validation split."""
    scores_df = read_score_log(spark, data_dir, settings)
    calibrators = fit_isotonic(scores_df.where("split = 'val'"), ["model"])
    return apply_isotonic(scores_df.select(*SCORE_COLUMNS), calibrators, ["model"])


def calibration_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare Platt and isotonic calibration, fitting on validation and evaluating on test, and vice versa."""
    return compare_methods(read_score_log(spark, data_dir, settings), ["model"])


def platt_variant_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare naive Platt scaling on raw probabilities with the correct log-odds variant, flagging inverted scores."""
    return compare_variants(
        read_score_log(spark, data_dir, settings).where("split = 'val'"), ["model"]
    )


def calibrated_score_histogram(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute test score histograms per model and method, showing where isotonic calibration collapses scores."""
    calibrated_df = cross_calibrate(
        read_score_log(spark, data_dir, settings), ["model"], ["val"]
    )
    return compute_histogram(
        calibrated_df, ["model", "method"], "p", CALIBRATED_SCORE_BINS
    )
