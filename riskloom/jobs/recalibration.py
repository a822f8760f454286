"""Jobs that apply the policy monthly, recalibrating its thresholds after each month with drift."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.assembly import REQUEST_COLUMNS
from riskloom.functions.dates import start_of_day, month_start
from riskloom.functions.sql import named
from riskloom.jobs.scoring import fit_and_save, load_for_deciding, model_folder
from riskloom.operators.as_of import as_of_join
from riskloom.operators.policy import (
    THRESHOLDS,
    Thresholds,
    apply_policy,
    get_threshold_levels,
)
from riskloom.operators.quantiles import compute_exact_quantiles
from riskloom.operators.running import running_max
from riskloom.operators.submission import PROBABILITY_COLUMN
from riskloom.operators.tables import Lookup
from riskloom.plans.monitoring import monthly_drift_monitor
from riskloom.portfolio import Portfolio
from riskloom.session import run_concurrently
from riskloom.settings import DEFAULTS, Policy, Settings
from riskloom.sources.checkpoints import checkpoint
from riskloom.sources.outputs import Outputs

_SCORE_COLUMNS = (
    "id_contrato",
    "month_start",
    PROBABILITY_COLUMN,
    "flag_sem_historico_credito",
)


def policy_recalibration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit and save the model, then apply the policy to each later request using its month's effective thresholds."""
    model_store = model_folder(Outputs.for_run(spark, settings, "policy_recalibration"))
    fit_and_save(Portfolio(spark, data_dir, settings), model_store)
    return recalibrate_policy(spark, data_dir, model_store.folder, settings)


def recalibrate_policy(
    spark: SparkSession, data_dir: str, model_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a saved model's decisions from the test period onward. Recalibration changes thresholds, not scores.

    ``faixa_original`` is the risk band under the saved thresholds. Writes each month's thresholds with the
    drifted features that triggered them, and its counts by band under both sets of thresholds.
    """
    model = load_for_deciding(Outputs(spark, model_dir))
    portfolio = Portfolio(spark, data_dir, settings)
    contracts_to_score = portfolio.contracts.where(
        f"data_decisao >= {start_of_day(settings.splits.test_start)}"
    )
    requests = contracts_to_score.selectExpr(
        "id_contrato", "id_cliente", "data_decisao AS ref_date", *REQUEST_COLUMNS
    )

    def score_requests() -> DataFrame:
        features = portfolio.request_features(requests, ["id_contrato", "ref_date"])
        scored = model.score(
            features, ["id_contrato", "ref_date", "flag_sem_historico_credito"]
        )
        derived_columns = {
            "month_start": month_start("ref_date"),
            PROBABILITY_COLUMN: "p_calibrated",
        }
        return checkpoint(
            scored.select("*", *named(derived_columns)).select(*_SCORE_COLUMNS)
        )

    scores, drift = run_concurrently(
        spark, score_requests, lambda: monthly_drift_monitor(spark, data_dir, settings)
    )
    effective_thresholds = Lookup.of(
        get_effective_thresholds(scores, drift, model.thresholds, settings.policy)
    )
    original_bands = apply_policy(scores, model.thresholds).selectExpr(
        *_SCORE_COLUMNS, "faixa_risco AS faixa_original"
    )
    decisions = apply_policy(
        original_bands.join(effective_thresholds.for_join, "month_start")
    ).select(
        *_SCORE_COLUMNS,
        "thresholds_month",
        *THRESHOLDS,
        "faixa_risco",
        "decisao_sugerida",
        "faixa_original",
    )

    outputs = Outputs.for_run(spark, settings, "policy_recalibration")
    outputs.write_records(
        "thresholds.json", effective_thresholds.rows.orderBy("month_start")
    )
    unpivoted_bands = decisions.selectExpr(
        "month_start",
        "posexplode(array(faixa_original, faixa_risco)) AS (new, faixa_risco)",
    )
    count_exprs = {"n_saved": "count_if(new = 0)", "n_in_force": "count_if(new = 1)"}
    outputs.write_csv(
        "band_counts.csv",
        unpivoted_bands.groupBy("month_start", "faixa_risco").agg(*named(count_exprs)),
    )
    return decisions


def get_effective_thresholds(
    scores: DataFrame, drift: DataFrame, saved: Thresholds, policy: Policy
) -> DataFrame:
    """Return monthly thresholds: score quantiles of the latest prior month flagged for recalibration, else ``saved``."""
    monthly_quantiles = compute_exact_quantiles(
        scores, ["month_start"], PROBABILITY_COLUMN, get_threshold_levels(policy)
    )
    agg_exprs = {"features": "sort_array(collect_list(feature))"}
    recalibrations = (
        drift.where("recalibrate")
        .groupBy("month_start")
        .agg(*named(agg_exprs))
        .join(monthly_quantiles, "month_start")
    )
    events = recalibrations.selectExpr(
        "month_start",
        f"struct(month_start, features, {', '.join(THRESHOLDS)}) AS renewal",
    )
    output_exprs = {
        "thresholds_month": "latest.month_start",
        **{
            name: f"coalesce(latest.{name}, {value})"
            for name, value in saved.as_sql().items()
        },
        "drifted_features": "latest.features",
    }
    timeline = as_of_join(
        monthly_quantiles.select("month_start"),
        events,
        [],
        "month_start",
        {"latest": running_max("renewal")},
    )
    return timeline.select("month_start", *named(output_exprs))
