"""Feature table assembly, shared by training and scoring to prevent training-serving skew.

A requests table has ``id_cliente``, ``ref_date`` and ``REQUEST_COLUMNS``. All of its columns pass through the
as-of join, so its rows need no unique key and no join back to the source.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.features.applicant import with_customer_features, with_request_features
from riskloom.features.catalog import MISSING_CATEGORY, FeatureSet
from riskloom.functions.sql import literal

REQUEST_COLUMNS = (
    "tipo_contrato",
    "valor_credito",
    "valor_bem",
    "valor_parcela",
    "dia_semana_solicitacao",
    "hora_solicitacao",
)


def applications_to_requests(
    applications: DataFrame, *passthrough_cols: str
) -> DataFrame:
    return applications.selectExpr(
        "id_cliente",
        "data_solicitacao AS ref_date",
        *REQUEST_COLUMNS,
        *passthrough_cols,
    )


def assemble_features(
    requests: DataFrame, passthrough_cols: Sequence[str], features: FeatureSet
) -> DataFrame:
    """Return ``passthrough_cols`` and the features. ``requests`` must include registry columns and history features."""
    enriched_df = with_request_features(
        with_customer_features(requests, round_age=not features.exploratory)
    )
    features = features.present_in(enriched_df.columns)
    categorical_exprs = (
        f"coalesce({name}, {literal(MISSING_CATEGORY)}) AS {name}"
        for name in features.categorical
    )
    return enriched_df.selectExpr(
        *passthrough_cols, *features.numeric, *categorical_exprs
    )
