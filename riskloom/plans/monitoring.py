"""Feature drift and model performance monitoring."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.applicant import REQUEST_FEATURES
from riskloom.features.catalog import FULL, FeatureSet
from riskloom.features.glossary import SCORED
from riskloom.functions.dates import month_start
from riskloom.functions.sql import named
from riskloom.operators.drift import (
    MATERIAL_SHIFT,
    drift_from_baseline,
    held_out_drift,
    segment_drift,
)
from riskloom.operators.metrics import compute_monthly_metrics
from riskloom.operators.sketches import estimate_drift
from riskloom.operators.splits import IS_HELD_OUT, with_split
from riskloom.operators.stability import compute_bin_shares, compute_psi
from riskloom.portfolio import OPEN, Portfolio
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources.checkpoints import checkpoint
from riskloom.sources.extract import read_score_log

MONITORED_FEATURES = {
    "valor_credito": "valor_credito",
    "valor_bem": "valor_bem",
    "valor_parcela": "valor_parcela",
    "hora_solicitacao": "hora_solicitacao",
    "ltv_estimado": REQUEST_FEATURES["ltv_estimado"],
    "qtd_parcelas_implicita": REQUEST_FEATURES["qtd_parcelas_implicita"],
}


def feature_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Test every numeric feature for drift between the validation and test splits, largest drift first."""
    held_out_df = Portfolio(spark, data_dir, settings).training_features(
        ["val", "test"], FULL.numeric_only()
    )
    return held_out_drift(checkpoint(held_out_df), FULL.numeric)


def small_sample_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Test every numeric feature for drift within each loan type, with exact p-values for small samples."""
    features = FeatureSet(FULL.numeric, ("tipo_contrato",))
    held_out_df = Portfolio(spark, data_dir, settings).training_features(
        ["val", "test"], features
    )
    return segment_drift(checkpoint(held_out_df), ["tipo_contrato"], FULL.numeric)


def approx_feature_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute a low-cost drift estimate for every numeric feature, from the train split to the scoring population."""
    portfolio = Portfolio(spark, data_dir, settings)
    train_df, scoring_df = portfolio.training_and_scoring_features(
        ["train"], FULL.numeric_only()
    )
    return estimate_drift(train_df, scoring_df, FULL.numeric).selectExpr(
        "feature",
        "n_before AS n_train",
        "n_after AS n_score",
        "ks_stat",
        f"ks_stat > {MATERIAL_SHIFT} AS shifted",
    )


def population_shares(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the share of validation, test and scoring rows in each train decile of every numeric feature."""
    features_df = Portfolio(spark, data_dir, settings).all_features(
        features=FULL.numeric_only()
    )
    populations_df = checkpoint(
        features_df.selectExpr(
            f"if(split = '{OPEN}', '{SCORED}', split) AS population", *FULL.numeric
        )
    )
    return compute_bin_shares(
        populations_df, FULL.numeric, "train", ["val", "test", SCORED]
    )


def population_stability(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each numeric feature's population stability index (PSI) from train to validation, test and scoring."""
    return compute_psi(population_shares(spark, data_dir, settings))


def monthly_drift_monitor(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each test month's requests with the validation baseline and flag material drift for recalibration."""
    contracts_df = with_split(
        Portfolio(spark, data_dir, settings).contracts, "data_decisao", settings.splits
    )
    month_expr = f"if(split = 'test', {month_start('data_decisao')}, NULL)"
    requests_df = contracts_df.where(IS_HELD_OUT).select(
        *named({"month_start": month_expr, **MONITORED_FEATURES})
    )
    return drift_from_baseline(
        requests_df, "month_start", list(MONITORED_FEATURES)
    ).selectExpr(
        "month_start",
        "feature",
        "n_baseline",
        "n_period AS n_month",
        "ks_stat",
        f"round(ks_stat, 9) > {MATERIAL_SHIFT} AS recalibrate",
    )


def monthly_model_performance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each model's predicted and observed default rates and AUC, by month and over a three-month window."""
    return compute_monthly_metrics(
        read_score_log(spark, data_dir, settings), ["model"], "data_decisao"
    )
