"""Validation job for final model sign-off: performance metrics, uncertainty, robustness and drift."""

from pyspark.sql import DataFrame, SparkSession

from riskloom import publications
from riskloom.features.catalog import FULL
from riskloom.functions.sql import named
from riskloom.jobs.scoring import deliver_decisions, deliver_scores, model_folder
from riskloom.models.calibration import use_calibrated_score
from riskloom.models.default_model import fit_calibrated, fit_encoder
from riskloom.operators.bootstrap import resampled_aucs, resampled_range
from riskloom.operators.deciles import decile_summary, risk_groups
from riskloom.operators.drift import held_out_drift
from riskloom.operators.metrics import use_secondary_label, compute_model_metrics
from riskloom.operators.quality import require_valid
from riskloom.operators.splits import IS_HELD_OUT
from riskloom.operators.submission import require_valid_submission
from riskloom.operators.tables import create_literal_table, union_all
from riskloom.portfolio import Portfolio
from riskloom.session import run_concurrently
from riskloom.settings import DEFAULTS, Bootstrap, Settings
from riskloom.sources.checkpoints import checkpoint
from riskloom.sources.outputs import Outputs

_COUNT_COLUMNS = ("n", "bads", "n_secondary")
_METRIC_COLUMNS = (
    "n",
    "bads",
    "bad_rate",
    "auc",
    "auc_low",
    "auc_high",
    "ks",
    "ap",
    "brier",
    "log_loss",
    "n_secondary",
    "auc_secondary",
    "distinct_deciles",
)


def model_validation_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit the final model, evaluate it on val and test, then write applicant scores and validate the written output."""
    portfolio = Portfolio(spark, data_dir, settings)
    outputs = Outputs.for_run(spark, settings, "model_validation_report")
    require_valid(portfolio.extract.typed_tables())

    training, applicants = portfolio.training_and_scoring_features()
    (model, scored), n_drifted = run_concurrently(
        spark,
        lambda: fit_calibrated(
            training, fit_encoder(training), settings
        ).with_thresholds(settings.policy),
        lambda: held_out_drift(training, FULL.numeric).where("drift").count(),
    )
    held_out = use_calibrated_score(scored).where(IS_HELD_OUT)

    def publish_report() -> DataFrame:
        deciles = checkpoint(risk_groups(held_out, ["split"]))
        summary = checkpoint(
            _build_validation_summary(held_out, deciles, n_drifted, settings.bootstrap)
        )
        metrics_by_split = publications.to_nested_dict(summary, ["split"])
        publications.write_metrics(
            outputs,
            metrics_by_split,
            model.thresholds,
            calibration_applied=model.calibrator.method,
        )
        publications.write_test_deciles(outputs, deciles)
        return summary.drop("bad_rate", "ap")

    def publish_predictions() -> None:
        scores = deliver_scores(outputs, model, applicants, portfolio.applications)
        header = outputs.csv_header(publications.SUBMISSION)
        require_valid_submission(
            publications.read_submission(outputs), header, portfolio.applications
        )
        deliver_decisions(outputs, scores, model.thresholds)

    summary, *_ = run_concurrently(
        spark,
        publish_report,
        publish_predictions,
        lambda: model.save(model_folder(outputs)),
    )
    return summary


def _build_validation_summary(
    held_out: DataFrame, deciles: DataFrame, n_drifted: int, bootstrap: Bootstrap
) -> DataFrame:
    """Combine the validation metrics into one row each for the val and test splits."""
    group_cols = ["split"]
    metric_dfs = run_concurrently(
        held_out.sparkSession,
        lambda: compute_model_metrics(held_out, group_cols),
        lambda: resampled_range(
            resampled_aucs(held_out, group_cols, bootstrap.resamples, bootstrap.seed),
            group_cols,
        ),
        lambda: compute_model_metrics(
            use_secondary_label(held_out), group_cols, ["n", "auc"]
        ).toDF("split", "n_secondary", "auc_secondary"),
    )
    expected_splits = create_literal_table(
        held_out.sparkSession, [{"split": "val"}, {"split": "test"}]
    )
    agg_exprs = {
        name: f"coalesce(max({name}), 0)" if name in _COUNT_COLUMNS else f"max({name})"
        for name in _METRIC_COLUMNS
    }
    return (
        union_all([expected_splits, *metric_dfs, decile_summary(deciles, group_cols)])
        .groupBy("split")
        .agg(*named({**agg_exprs, "drifted_features": str(n_drifted)}))
    )
