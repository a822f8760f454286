"""Customer event histories and the point-in-time features computed from them."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskloom.functions.sql import to_select_exprs
from riskloom.operators.as_of import Track, as_of_join_tracks
from riskloom.operators.tables import union_all


@dataclass(frozen=True)
class FeatureHistory(Track):
    """Events by ``id_cliente`` and ``ref_date``, their running aggregates, and features derived from those.

    ``large`` lists the skewed keys, if known: customers with too many events for a single task.
    """

    features: Mapping[str, str]
    large: Collection[int] | None = None


def with_history_features(
    df: DataFrame,
    *histories: FeatureHistory,
    register: DataFrame | None = None,
    asking: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add history features to each row, using its customer's events strictly before ``ref_date``.

    Rows are shuffled once regardless of the number of histories, and the same shuffle adds the customer columns
    from ``register``. See ``as_of_join_tracks`` for ``asking`` and ``tasks``.
    """
    skewed_key_sets = [history.large for history in histories]
    skewed_keys = (
        None if None in skewed_key_sets else frozenset().union(*skewed_key_sets)
    )
    joined_df = as_of_join_tracks(
        df, histories, ["id_cliente"], "ref_date", skewed_keys, register, asking, tasks
    )
    aggregate_cols = ", ".join(
        name for history in histories for name in (*history.folds, *history.aged)
    )
    features = {
        name: expr for history in histories for name, expr in history.features.items()
    }
    return joined_df.selectExpr(
        f"* EXCEPT ({aggregate_cols})" if aggregate_cols else "*",
        *to_select_exprs(features),
    )


def get_decision_points(applications: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return the distinct (customer, timestamp) pairs of all applications and contract decisions."""
    timestamp_dfs = [
        applications.selectExpr("id_cliente", "data_solicitacao AS ref_date"),
        contracts.selectExpr("id_cliente", "data_decisao AS ref_date"),
    ]
    return union_all(timestamp_dfs).where("ref_date IS NOT NULL").distinct()
