"""Decision-path feature attribution: each feature's contribution to the log-odds of a request.

Along a request's path through a tree, each split changes the expected score from the parent's value to the child's.
That delta is attributed to the split feature, with all indicators of a categorical feature counted as one. The deltas
of all trees plus the root values sum exactly to the uncalibrated log-odds. Unlike Shapley values, this needs only one
traversal per tree, but interaction effects are attributed mostly to the feature that is split on later.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import literal, named, quoted, with_columns
from riskloom.models.boosting import load_tree_nodes
from riskloom.models.default_model import TreeModel
from riskloom.operators.tables import with_feature_names
from riskloom.sources.folders import generate_folder_path
from riskloom.sources.outputs import Outputs

MAX_REASONS = 4


@dataclass(frozen=True)
class Explainer:
    """Explains a tree model. ``features`` is in contribution order; ``base_log_odds`` is the score before any split."""

    model: TreeModel
    features: list[str]
    base_log_odds: float
    _contributions: Callable[[pa.Array], pa.Array]

    @classmethod
    def of(cls, model: TreeModel, folder: Outputs | None = None) -> Self:
        """Build an explainer from the saved node table, whose size depends on rounds and depth, not on data volume."""
        if folder is None:
            spark = model.encoder.vocabulary.sparkSession
            folder = Outputs(spark, generate_folder_path(spark, "trees"))
            model.trees.save(folder)
        table = (
            load_tree_nodes(folder)
            .toArrow()
            .sort_by([("tree", "ascending"), ("node", "ascending")])
        )
        nodes = {name: table[name].to_numpy() for name in table.column_names}
        # Spark ML's weighted sum of the trees is half the log-odds.
        log_odds = (
            2
            * np.array(model.trees.ensemble.treeWeights)[nodes["tree"]]
            * nodes["prediction"]
        )
        input_features = [
            entry.feature
            for entry in (*model.encoder.numeric, *model.encoder.indicators)
        ]
        features, input_to_feature = np.unique(input_features, return_inverse=True)
        base_log_odds = float(log_odds[nodes["node"] == 0].sum())
        return cls(
            model,
            features.tolist(),
            base_log_odds,
            _make_path_explainer(nodes, log_odds, input_to_feature),
        )

    def explain(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols``, the ``contributions`` array and the probability ``p``, without a shuffle.

        A null numeric feature is explained as its imputed value, and an unseen category as matching no known category.
        """
        contributions = F.arrow_udf(self._contributions, "array<double>")("features")
        return self.model.trees.predict(
            self.model.inputs(df, keep_cols).withColumn("contributions", contributions)
        )

    def reasons(
        self, df: DataFrame, keep_cols: Sequence[str], at_most: int = MAX_REASONS
    ) -> DataFrame:
        """Return ``keep_cols``, ``p`` and ``reasons``: the top risk-increasing features, by descending contribution.

        Each reason is a struct of ``feature``, its ``value`` as a string and its ``contribution``. Ties are broken by
        feature name, and the array is empty if no contribution is positive.
        """
        values_expr = (
            f"array({', '.join(f'string({quoted(name)})' for name in self.features)})"
        )
        explained_df = self.explain(
            with_columns(df, {"_values": values_expr}), [*keep_cols, "_values"]
        )
        entries_expr = "transform(contributions, (own, position) -> struct(-own AS relief, position))"
        top_expr = f"slice(sort_array(filter({entries_expr}, entry -> entry.relief < 0)), 1, {at_most})"
        name = f"array({', '.join(map(literal, self.features))})[entry.position]"
        reason_expr = f"struct({name} AS feature, _values[entry.position] AS value, -entry.relief AS contribution)"
        return explained_df.selectExpr(
            *keep_cols, "p", f"transform({top_expr}, entry -> {reason_expr}) AS reasons"
        )

    def shift(self, df: DataFrame, group_col: str, baseline: str) -> DataFrame:
        """Compute the row count, mean and mean absolute contribution, and ``shift`` in the mean per group and feature.

        A group's shifts sum to its change in mean log-odds relative to the ``baseline`` group, and are null if the
        baseline has no rows. Partial aggregation leaves each task with one row per group and feature to shuffle.
        """
        exploded_df = self.explain(df, [group_col]).selectExpr(
            group_col, "posexplode(contributions) AS (position, own)"
        )
        aggs = {
            "n": "count(*)",
            "mean_contribution": "avg(own)",
            "mean_abs_contribution": "avg(abs(own))",
        }
        means_df = with_feature_names(
            exploded_df.groupBy(group_col, "position").agg(*named(aggs)), self.features
        )
        baseline_mean = f"max(if({group_col} = {literal(baseline)}, mean_contribution, NULL)) OVER (PARTITION BY feature)"
        return means_df.selectExpr(
            group_col, "feature", *aggs, f"mean_contribution - {baseline_mean} AS shift"
        )


def _make_path_explainer(
    nodes: dict[str, np.ndarray], log_odds: np.ndarray, input_to_feature: np.ndarray
) -> Callable[[pa.Array], pa.Array]:
    """Build a function that computes contributions for a batch of encoded rows, using vectorized tree traversal."""
    node_ids = np.arange(len(log_odds))
    is_leaf = nodes["left_child"] < 0
    # Each node has two outgoing edges, right then left. A leaf's edges are self-loops with a delta of 0.
    children = np.array([nodes["right_child"], nodes["left_child"]]) + (
        node_ids - nodes["node"]
    )
    edge_targets = np.where(is_leaf, node_ids, children).T.ravel()
    edge_deltas = log_odds[edge_targets] - log_odds.repeat(2)
    positions = np.where(is_leaf, 0, nodes["position"]).astype(np.intp)
    thresholds = nodes["threshold"]
    node_depths = np.zeros(len(node_ids), int)
    for node in np.flatnonzero(~is_leaf):
        node_depths[children[:, node]] = node_depths[node] + 1
    roots = np.flatnonzero(nodes["node"] == 0)
    tree_depths = np.maximum.reduceat(node_depths, roots)

    def compute_contributions(encoded: pa.Array) -> pa.Array:
        n, row_ids = len(encoded), np.arange(len(encoded))
        # Use a column-major layout so that rows at the same node read and write nearby memory.
        inputs = (
            encoded.flatten().to_numpy().reshape(n, len(input_to_feature)).T.ravel()
        )
        contributions = np.zeros((input_to_feature.max() + 1, n))
        input_offsets = n * positions
        output_offsets = n * input_to_feature[positions]
        for root, depth in zip(roots, tree_depths, strict=True):
            current_nodes = root
            for _ in range(depth):
                goes_left = inputs.take(
                    input_offsets.take(current_nodes) + row_ids
                ) <= thresholds.take(current_nodes)
                edges = 2 * current_nodes + goes_left
                np.add.at(
                    contributions.ravel(),
                    output_offsets.take(current_nodes) + row_ids,
                    edge_deltas.take(edges),
                )
                current_nodes = edge_targets.take(edges)
        list_offsets = pa.array(len(contributions) * np.arange(n + 1), pa.int32())
        return pa.ListArray.from_arrays(list_offsets, contributions.T.ravel())

    return compute_contributions
