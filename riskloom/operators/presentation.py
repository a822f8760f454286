"""Format report tables for the dashboard, converting numbers to text and codes to display labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.formatting import format_fixed, format_percent
from riskloom.functions.sql import map_lookup, named
from riskloom.operators.submission import PROBABILITY_COLUMN
from riskloom.sources.checkpoints import checkpoint_with_metrics

# Dashboard display labels for splits and decisions.
SPLIT_CAPTIONS = {"val": "Validação", "test": "Teste"}
DECISION_CAPTIONS = {
    "aprovar_automatico": "Aprovar automático",
    "aprovar_com_ajuste": "Aprovar com ajuste",
    "analise_manual": "Análise manual",
    "rejeitar": "Rejeitar",
}


def format_deciles(deciles_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    format_exprs = {
        "score_medio": format_fixed("score_mean", 4),
        "score_minimo": format_fixed("score_min", 4),
        "score_maximo": format_fixed("score_max", 4),
        "bad_rate_text": format_percent("bad_rate", 2),
        "bads_acumulado_text": format_percent("pct_bads_acumulado", 1),
    }
    return deciles_df.select(*keys, "decil", "n", "bads", *named(format_exprs))


def format_metrics(metrics_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    format_exprs = {
        "split_text": map_lookup("split", SPLIT_CAPTIONS),
        "n": "n",
        "bad_rate_text": format_percent("bad_rate", 2),
        "auc_text": format_fixed("auc", 4),
        "ks_text": format_fixed("ks", 4),
        "brier_text": format_fixed("brier", 5),
        "log_loss_text": format_fixed("log_loss", 5),
    }
    return metrics_df.select(*keys, *named(format_exprs))


def format_decisions(decisions_df: DataFrame) -> DataFrame:
    """Summarize a decisions file per band, with display labels, applicant count, share and probabilities."""
    agg_exprs = {
        "n": "count(*)",
        "pd_media_text": format_fixed(f"avg({PROBABILITY_COLUMN})", 5),
        "pd_min_text": format_fixed(f"min({PROBABILITY_COLUMN})", 5),
        "pd_max_text": format_fixed(f"max({PROBABILITY_COLUMN})", 5),
    }
    summary_df = decisions_df.groupBy("faixa_risco", "decisao_sugerida").agg(
        *named(agg_exprs)
    )
    bands_df, metrics = checkpoint_with_metrics(summary_df, total="coalesce(sum(n), 0)")
    caption_exprs = {
        "faixa": "initcap(faixa_risco)",
        "decisao": map_lookup("decisao_sugerida", DECISION_CAPTIONS),
    }
    share_exprs = {
        "share_text": format_percent(f"try_divide(n, {metrics['total']})", 1)
    }
    return bands_df.select(*named(caption_exprs), *agg_exprs, *named(share_exprs))
