"""Credit policy that maps a default probability to a risk band, a decision and a reason."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import inline_rows, literal, map_lookup, named
from riskloom.operators.quality import DataQualityError
from riskloom.operators.quantiles import (
    compute_distribution,
    compute_exact_quantiles,
    quantile_expr,
    ranked_values,
    weighted_count_if,
)
from riskloom.operators.submission import PROBABILITY_COLUMN
from riskloom.operators.tables import Lookup, create_literal_table, union_all
from riskloom.settings import DEFAULTS, Policy
from riskloom.sources.checkpoints import checkpoint_with_metrics


class RiskBand(NamedTuple):
    name: str
    decision: str
    reason: str


# The lender's risk bands from safest to riskiest, each with its decision and reason.
BANDS = (
    RiskBand("verde", "aprovar_automatico", "PD baixa"),
    RiskBand("amarela", "aprovar_com_ajuste", "PD intermediaria"),
    RiskBand("laranja", "analise_manual", "PD alta, comportamento limitrofe"),
    RiskBand("vermelha", "rejeitar", "PD elevada"),
)
ALL_BANDS = "Todas"
COLD_START_REASON = "cold-start: aprovar com limite reduzido"

THRESHOLDS = ("t_low", "t_med", "t_high")
DECISION_COLUMNS = (
    "id_cliente",
    PROBABILITY_COLUMN,
    "faixa_risco",
    "decisao_sugerida",
    "motivo_principal",
)


def get_threshold_levels(policy: Policy) -> dict[str, float]:
    return dict(zip(THRESHOLDS, policy.quantiles, strict=True))


def severity_expr(probability: str, thresholds: Sequence[str]) -> str:
    """Return SQL for the band number: one plus the number of thresholds that ``probability`` exceeds."""
    return (
        "(1 + "
        + " + ".join(f"int({probability} > {threshold})" for threshold in thresholds)
        + ")"
    )


def _band_field_expr(field: str, severity: str = "severity") -> str:
    return map_lookup(
        severity,
        {
            band_number: getattr(band, field)
            for band_number, band in enumerate(BANDS, start=1)
        },
    )


@dataclass(frozen=True)
class Thresholds:
    """A model's three risk band thresholds and their quantile levels."""

    t_low: float
    t_med: float
    t_high: float
    q_low: float
    q_med: float
    q_high: float

    @classmethod
    def from_validation(
        cls, scored_df: DataFrame, policy: Policy = DEFAULTS.policy
    ) -> Self:
        """Compute thresholds as exact quantiles of one model's ``p`` on the validation split."""
        quantiles_df = compute_exact_quantiles(
            scored_df.where("split = 'val'"),
            ["split"],
            "p",
            get_threshold_levels(policy),
        )
        rows = quantiles_df.select(*THRESHOLDS).collect()
        if not rows:
            raise DataQualityError(
                "the policy needs validation scores to take its thresholds from"
            )
        return cls(*rows[0], *policy.quantiles)

    def as_sql(self) -> dict[str, str]:
        return {name: literal(getattr(self, name)) for name in THRESHOLDS}


def band_name_expr(probability: str, thresholds: Thresholds) -> str:
    """Return SQL for a probability's band name, without applying the cold-start rule."""
    return _band_field_expr(
        "name", severity_expr(probability, list(thresholds.as_sql().values()))
    )


def apply_policy(
    applicants_df: DataFrame, thresholds: Thresholds | None = None
) -> DataFrame:
    """Add ``severity``, band, decision and reason to a batch or stream. All are null if the probability is null.

    Applicants without credit history are downgraded from automatic approval to the next band.
    If ``thresholds`` is omitted, they are read from each row's ``THRESHOLDS`` columns.
    """
    base_severity = severity_expr(
        PROBABILITY_COLUMN,
        list(thresholds.as_sql().values()) if thresholds else THRESHOLDS,
    )
    needs_downgrade = f"({base_severity} = 1 AND flag_sem_historico_credito = 1)"
    decision_exprs = {
        "faixa_risco": _band_field_expr("name"),
        "decisao_sugerida": _band_field_expr("decision"),
        "motivo_principal": f"if({needs_downgrade}, {literal(COLD_START_REASON)}, {_band_field_expr('reason')})",
    }
    return applicants_df.selectExpr(
        "*", f"if({needs_downgrade}, 2, {base_severity}) AS severity"
    ).select("*", *named(decision_exprs))


def summarize_decisions(decisions_df: DataFrame) -> DataFrame:
    """Summarize applicant count, share, probabilities and requested credit per decision and band, in severity order."""
    agg_exprs = {
        "n": "count(*)",
        "n_cold_start": f"count_if(motivo_principal = {literal(COLD_START_REASON)})",
        "pd_media": f"avg({PROBABILITY_COLUMN})",
        "pd_min": f"min({PROBABILITY_COLUMN})",
        "pd_max": f"max({PROBABILITY_COLUMN})",
        "valor_credito_total": "coalesce(sum(valor_credito), 0D)",
    }
    group_cols = ["decisao_sugerida", "faixa_risco", "severity"]
    bands_df, metrics = checkpoint_with_metrics(
        decisions_df.groupBy(*group_cols).agg(*named(agg_exprs)),
        total="coalesce(sum(n), 0)",
    )
    share_expr = f"try_divide(100 * n, {metrics['total']}) AS pct"
    return bands_df.selectExpr(
        *group_cols, "n", share_expr, *list(agg_exprs)[1:]
    ).orderBy("severity")


def summarize_bands(decisions_df: DataFrame) -> DataFrame:
    """Summarize applicants, cold-start downgrades and probabilities per band, including empty bands and ``ALL_BANDS``."""
    downgrade_count_expr = f"count_if(motivo_principal = {literal(COLD_START_REASON)})"
    counts_df = (
        decisions_df.withColumn(
            "faixa_risco", F.expr(f"explode(array(faixa_risco, '{ALL_BANDS}'))")
        )
        .groupBy("faixa_risco", *named({"value": PROBABILITY_COLUMN}))
        .agg(*named({"count": "count(*)", "moved": downgrade_count_expr}))
    )
    band_names = [*(band.name for band in BANDS), ALL_BANDS]
    all_bands_df = create_literal_table(
        decisions_df.sparkSession, ({"faixa_risco": name} for name in band_names)
    )
    agg_exprs = {
        "n": weighted_count_if(),
        "n_cold_start": "coalesce(sum(moved), 0)",
        "pd_mean": "try_divide(max(total), max(n_values))",
        "pd_median": quantile_expr(0.5),
        "pd_min": "min(value)",
        "pd_max": "max(value)",
    }
    return (
        union_all([ranked_values(counts_df, ["faixa_risco"]), all_bands_df])
        .groupBy("faixa_risco")
        .agg(*named(agg_exprs))
    )


def get_top_n_per_band(decisions_df: DataFrame, top_n: int = 100) -> DataFrame:
    """Return each band's first ``top_n`` stored decisions by customer ID, with the band's total row count.

    Spark applies the ``row_number`` limit in each task before the shuffle, avoiding sending a whole band to one task.
    """
    # Safe to broadcast: one row per band, so at most four rows.
    band_sizes_df = F.broadcast(
        decisions_df.groupBy("faixa_risco").agg(*named({"n_in_band": "count(*)"}))
    )
    row_number_expr = (
        "row_number() OVER (PARTITION BY faixa_risco ORDER BY id_cliente) AS place"
    )
    top_df = decisions_df.selectExpr(*DECISION_COLUMNS, row_number_expr).where(
        f"place <= {top_n}"
    )
    return top_df.join(band_sizes_df, "faixa_risco").select(
        *DECISION_COLUMNS, "place", "n_in_band"
    )


def count_by_band(
    scored_df: DataFrame, thresholds: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute ``n``, ``bads`` and ``pd_media`` per ``thresholds`` row and band, including empty bands."""
    group_cols = [column for column in thresholds.columns if column not in THRESHOLDS]
    threshold_lookup = Lookup.of(thresholds)
    severity = f"{severity_expr('p', THRESHOLDS)} AS severity"
    banded_df = scored_df.join(threshold_lookup.for_join, list(keys)).selectExpr(
        *group_cols, severity, "p", "y"
    )
    all_bands_df = threshold_lookup.rows.selectExpr(
        *group_cols, f"explode(sequence(1, {len(BANDS)})) AS severity"
    )
    agg_exprs = {"n": "count(p)", "bads": "count_if(y = 1)", "pd_media": "avg(p)"}
    counts_df = (
        union_all([banded_df, all_bands_df])
        .groupBy(*group_cols, "severity")
        .agg(*named(agg_exprs))
    )
    return counts_df.selectExpr("*", f"{_band_field_expr('name')} AS faixa_risco")


def compare_schemes(
    scored_df: DataFrame, keys: Sequence[str], policy: Policy = DEFAULTS.policy
) -> DataFrame:
    """Compare each group's band distribution on the validation split under fixed and percentile thresholds."""
    val_df = scored_df.where("split = 'val'")
    schemes = {
        "absolute": map(literal, policy.absolute_thresholds),
        "percentile": THRESHOLDS,
    }
    thresholds = compute_exact_quantiles(
        val_df, keys, "p", get_threshold_levels(policy)
    ).selectExpr(
        *keys,
        inline_rows(
            {"scheme": literal(name), **dict(zip(THRESHOLDS, cutoffs))}
            for name, cutoffs in schemes.items()
        ),
    )
    scheme_window = f"OVER (PARTITION BY {', '.join(keys)}, scheme)"
    return count_by_band(val_df, thresholds, keys).selectExpr(
        *keys,
        "scheme",
        "faixa_risco",
        "n",
        f"n / sum(n) {scheme_window} AS share",
        "pd_media",
        f"try_divide(pd_media, max(if(severity = 1, pd_media, NULL)) {scheme_window}) AS ratio_to_verde",
    )


def backtest(
    scored_df: DataFrame, keys: Sequence[str], policy: Policy = DEFAULTS.policy
) -> DataFrame:
    """Compute test-split defaults per band and approval cutoff, using each group's validation thresholds."""
    thresholds = compute_exact_quantiles(
        scored_df.where("split = 'val'"), keys, "p", get_threshold_levels(policy)
    ).drop("n")
    return compute_observed_defaults(
        scored_df.where("split = 'test'"), thresholds, keys
    )


def compute_observed_defaults(
    scored_df: DataFrame, thresholds: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute observed defaults per band and approval cutoff, using each group's row in ``thresholds``."""
    partition_by = f"PARTITION BY {', '.join(keys)}"
    cumulative_window = f"OVER ({partition_by} ORDER BY severity)"
    return (
        count_by_band(scored_df, thresholds, keys)
        .selectExpr(
            *keys,
            "faixa_risco",
            "n",
            "bads",
            "try_divide(bads, n) AS bad_rate",
            "pd_media",
            f"try_divide(sum(n) {cumulative_window}, sum(n) OVER ({partition_by})) AS approval_rate",
            f"try_divide(sum(bads) {cumulative_window}, sum(n) {cumulative_window}) AS approved_bad_rate",
        )
        .where("approval_rate IS NOT NULL")
    )


def compute_commitment_cap_impact(
    commitments_df: DataFrame, keys: Sequence[str], policy: Policy = DEFAULTS.policy
) -> DataFrame:
    """Count the rows per group whose ``commitment`` (installment / monthly income) exceeds the policy cap."""
    above_cap_count_expr = weighted_count_if(
        f"value > {literal(policy.max_income_commitment)}"
    )
    agg_exprs = {
        "n": weighted_count_if(),
        "n_known": "max(n_values)",
        "n_above": above_cap_count_expr,
        "share_above": f"{above_cap_count_expr} / {weighted_count_if()}",
        "commitment_median": quantile_expr(0.5),
    }
    return (
        compute_distribution(commitments_df, keys, "commitment")
        .groupBy(*keys)
        .agg(*named(agg_exprs))
    )
