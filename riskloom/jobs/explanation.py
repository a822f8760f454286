"""Jobs that explain model scores at the applicant and population level."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs.scoring import (
    POLICY_INPUTS,
    fit_and_save,
    load_for_deciding,
    model_folder,
)
from riskloom.models.attribution import Explainer
from riskloom.models.default_model import TreeModel, fit_encoder
from riskloom.operators.policy import DECISION_COLUMNS, apply_policy
from riskloom.operators.quality import require_unique_customers
from riskloom.operators.submission import PROBABILITY_COLUMN
from riskloom.portfolio import Portfolio, split_training_and_scoring
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources.checkpoints import checkpoint
from riskloom.sources.outputs import Outputs

REASONS_FILE = "reasons.parquet"


def explain_applicants(
    spark: SparkSession, data_dir: str, model_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a saved model's decisions, each with up to four features that increased the applicant's risk most.

    Writes one row per applicant and returns one row per reason, ranked by ``place``. An applicant with no
    risk-increasing features gets a single row with a null reason.
    """
    model_store = Outputs(spark, model_dir)
    portfolio = Portfolio(spark, data_dir, settings)
    model = load_for_deciding(model_store)
    require_unique_customers(portfolio.customers)
    explainer = Explainer.of(TreeModel(model.encoder, model.trees), model_store)
    scores = model.calibrator.transform(
        explainer.reasons(portfolio.scoring_features(), POLICY_INPUTS)
    )
    decisions = apply_policy(
        scores.withColumnsRenamed({"p": "p_raw", "p_calibrated": PROBABILITY_COLUMN}),
        model.thresholds,
    )
    outputs = Outputs.for_run(spark, settings, "explain_applicants")
    outputs.write_table(REASONS_FILE, decisions.select(*DECISION_COLUMNS, "reasons"))
    exploded_reasons = outputs.read_table(REASONS_FILE).selectExpr(
        "*", "posexplode_outer(reasons) AS (index, entry)"
    )
    return exploded_reasons.selectExpr(
        *DECISION_COLUMNS, "index + 1 AS place", "entry.*"
    )


def decision_reasons(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit and save the model, then return each applicant's decision with the top risk-increasing features."""
    model_store = model_folder(Outputs.for_run(spark, settings, "decision_reasons"))
    fit_and_save(Portfolio(spark, data_dir, settings), model_store)
    return explain_applicants(spark, data_dir, model_store.folder, settings)


def score_shift_by_feature(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each feature's contribution to the mean score shift from validation to test loans and open applications.

    A drift test shows that a feature has changed; this shows whether that change affected the model's scores.
    """
    features = checkpoint(Portfolio(spark, data_dir, settings).all_features())
    training, _ = split_training_and_scoring(features)
    explainer = Explainer.of(
        TreeModel.fit(training, fit_encoder(training), settings.boosting)
    )
    return explainer.shift(features.where("split <> 'train'"), "split", baseline="val")
