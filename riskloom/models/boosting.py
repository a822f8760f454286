"""Gradient-boosted trees with log loss, trained by ``growth`` and wrapped in a Spark ML model for scoring and saving.

The learner has no leaf limit and no L1 or L2 regularization. It subsamples rows per round and features per node.
"""

import json
import logging
import time
import uuid
from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from typing import Self

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import named, is_in
from riskloom.models.growth import Node, grow, get_scale_and_weight
from riskloom.models.matrix import TrainingMatrix
from riskloom.settings import Boosting
from riskloom.sources.folders import join_path, generate_folder_path
from riskloom.sources.outputs import Outputs

log = logging.getLogger(__name__)


def track_best_rounds(val_losses: Sequence[float], patience: int) -> list[int]:
    """Return the running best round (earliest on ties), stopping after ``patience`` rounds without improvement."""
    best_rounds: list[int] = []
    for round_num, loss in enumerate(val_losses, 1):
        best_rounds.append(
            round_num
            if not best_rounds or loss < val_losses[best_rounds[-1] - 1]
            else best_rounds[-1]
        )
        if round_num - best_rounds[-1] >= patience:
            break
    return best_rounds


@dataclass(frozen=True)
class BoostedTrees:
    ensemble: GBTClassificationModel

    @classmethod
    def fit(cls, matrix: TrainingMatrix, boosting: Boosting) -> Self:
        """Fit on the train split, using val only for early stopping. All rounds run if there are no val rows."""
        return cls._kept(
            *_train_trees(matrix, boosting, _get_patience(matrix, boosting)),
            matrix,
            boosting,
        )

    @classmethod
    def fit_stopped_and_whole(
        cls, matrix: TrainingMatrix, boosting: Boosting
    ) -> tuple[Self, Self]:
        """Fit models with and without early stopping in one run, since stopping only truncates the ensemble."""
        trees, val_losses = _train_trees(matrix, boosting, None)
        variants = (
            replace(boosting, early_stopping=enabled) for enabled in (True, False)
        )
        return tuple(
            cls._kept(trees, val_losses, matrix, variant) for variant in variants
        )

    @classmethod
    def _kept(
        cls,
        trees: list[Node],
        val_losses: list[float],
        matrix: TrainingMatrix,
        boosting: Boosting,
    ) -> Self:
        patience = _get_patience(matrix, boosting)
        n_rounds = (
            track_best_rounds(val_losses, patience)[-1] if patience else len(trees)
        )
        model = cls(_to_spark_model(trees[:n_rounds], matrix, boosting))
        log.info("boosting kept %d rounds, fitted on %d rows", model.rounds, matrix.n)
        return model

    @classmethod
    def grow_patiently(
        cls, matrix: TrainingMatrix, boosting: Boosting, patience: int
    ) -> tuple[Self, list[float]]:
        """Train until ``patience`` or the round limit is exhausted; return the untruncated model and its val losses."""
        trees, val_losses = _train_trees(matrix, boosting, patience)
        return cls(_to_spark_model(trees, matrix, boosting)), val_losses

    def losses(self, matrix: TrainingMatrix, split: str) -> list[float]:
        """Compute the log loss on a split after each round, in a single pass."""
        # Spark ML's logistic loss is twice the log loss.
        return [
            loss / 2
            for loss in self.ensemble.evaluateEachIteration(_to_ml_rows(matrix, split))
        ]

    def first(self, n_rounds: int) -> Self:
        """Return the model truncated to ``n_rounds``. Only Spark's JVM API can build a model from existing trees."""
        jvm = SparkSession.active().sparkContext._jvm
        java_model = self.ensemble._java_obj
        args = (
            java_model.uid(),
            java_model.trees()[:n_rounds],
            java_model.treeWeights()[:n_rounds],
            java_model.numFeatures(),
        )
        truncated_model = jvm.org.apache.spark.ml.classification.GBTClassificationModel(
            *args
        )
        return type(self)(GBTClassificationModel(truncated_model))

    @property
    def rounds(self) -> int:
        return self.ensemble.getNumTrees

    def predict(self, encoded_df: DataFrame) -> DataFrame:
        """Replace the ``features`` array with the predicted probability ``p``."""
        scored_df = self.ensemble.transform(
            encoded_df.withColumn("features", array_to_vector("features"))
        )
        return scored_df.select(
            *encoded_df.drop("features").columns,
            vector_to_array("probability")[1].alias("p"),
        )

    def importances(self) -> list[float]:
        """Return each input's share of the total split gain, or 0 for unused inputs."""
        return self.ensemble.featureImportances.toArray().tolist()

    def save(self, folder: Outputs) -> None:
        self.ensemble.write().overwrite().save(folder.path("trees"))

    @classmethod
    def load(cls, folder: Outputs) -> Self:
        return cls(GBTClassificationModel.load(folder.path("trees")))


def load_tree_nodes(folder: Outputs) -> DataFrame:
    """Load all nodes of the saved trees. Node IDs start at 0 at each root, and a leaf's child IDs are -1.

    A row goes to the ``left_child`` if its input at ``position`` is at most the ``threshold``.
    """
    fields = {
        "tree": "treeID",
        "node": "nodeData.id",
        "prediction": "nodeData.prediction",
        "position": "nodeData.split.featureIndex",
        "threshold": "get(nodeData.split.leftCategoriesOrThreshold, 0)",
        "left_child": "nodeData.leftChild",
        "right_child": "nodeData.rightChild",
    }
    return folder.spark.read.parquet(join_path(folder.path("trees"), "data")).select(
        *named(fields)
    )


def load_tree_splits(folder: Outputs) -> DataFrame:
    """Load the internal nodes of the saved trees: ``tree``, ``node`` and the ``position`` of the split input."""
    return (
        load_tree_nodes(folder)
        .where("left_child >= 0")
        .select("tree", "node", "position")
    )


def _get_patience(matrix: TrainingMatrix, boosting: Boosting) -> int | None:
    return (
        (boosting.patience or 1) if boosting.early_stopping and matrix.n_val else None
    )


def _train_trees(
    matrix: TrainingMatrix, boosting: Boosting, patience: int | None
) -> tuple[list[Node], list[float]]:
    trees, val_losses = [], []
    with closing(grow(matrix, boosting)) as rounds:
        for tree, loss in rounds:
            trees.append(tree)
            val_losses.append(loss)
            if (
                patience
                and len(trees) - track_best_rounds(val_losses, patience)[-1] >= patience
            ):
                break
    return trees, val_losses


def _to_spark_model(
    trees: Sequence[Node], matrix: TrainingMatrix, boosting: Boosting
) -> GBTClassificationModel:
    """Convert trees to a Spark ML model by writing them in its persistence format and loading the result."""
    spark = matrix.rows.sparkSession
    uid = f"GBTClassifier_{uuid.uuid4().hex[:12]}"
    folder = Outputs(spark, generate_folder_path(spark, "trees"))
    params = {
        "impurity": "variance",
        "maxDepth": boosting.max_depth,
        "minInstancesPerNode": boosting.min_rows_per_leaf,
    }
    metadata = {
        "uid": uid,
        "timestamp": int(1000 * time.time()),
        "sparkVersion": spark.version,
        "defaultParamMap": {},
    }
    tree_metadata = metadata | {
        "class": "org.apache.spark.ml.regression.DecisionTreeRegressionModel",
        "paramMap": params,
    }
    metadata["paramMap"] = params | {
        "seed": boosting.seed,
        "maxIter": boosting.max_rounds,
        "stepSize": float(boosting.learning_rate),
        "subsamplingRate": float(boosting.row_fraction),
        "featureSubsetStrategy": str(float(boosting.feature_fraction)),
    }
    metadata["class"] = "org.apache.spark.ml.classification.GBTClassificationModel"
    folder.write_document(
        "metadata", metadata | {"numFeatures": matrix.width, "numTrees": len(trees)}
    )

    tree_rows, node_rows = [], []
    for tree_id, tree in enumerate(trees):
        scale, weight = get_scale_and_weight(tree_id, boosting)
        tree_rows.append(
            {"tree": tree_id, "metadata": json.dumps(tree_metadata), "weight": weight}
        )
        for node_id, (node, _, right_child) in enumerate(tree.listed()):
            ids = {"tree": tree_id, "node": node_id, "right_child": right_child}
            stats = {
                "n": node.n,
                "prediction": scale * node.residual,
                "gain": scale**2 * node.gain,
            }
            node_rows.append(
                ids
                | stats
                | {"position": node.position, "threshold": node.threshold or 0.0}
            )
    # Splits and importances need only gains, so per-node variance is not computed.
    node_data_expr = """struct(
        int(node) AS id, prediction, double('NaN') AS impurity,
        array(double(n), n * prediction, double('NaN')) AS impurityStats, n AS rawCount,
        if(right_child < 0, -1D, gain) AS gain,
        int(if(right_child < 0, -1, node + 1)) AS leftChild, int(right_child) AS rightChild,
        struct(
            int(position) AS featureIndex,
            if(right_child < 0, array(), array(threshold)) AS leftCategoriesOrThreshold,
            -1 AS numCategories
        ) AS split
    ) AS nodeData"""
    tables = {
        "treesMetadata": (
            tree_rows,
            ["int(tree) AS _1", "metadata AS _2", "weight AS _3"],
        ),
        "data": (node_rows, ["int(tree) AS treeID", node_data_expr]),
    }
    for name, (rows, columns) in tables.items():
        folder.write_table(
            name,
            spark.createDataFrame(pa.Table.from_pylist(rows))
            .selectExpr(*columns)
            .coalesce(1),
        )
    return GBTClassificationModel.load(folder.folder)


def _to_ml_rows(matrix: TrainingMatrix, *splits: str) -> DataFrame:
    """Return the rows of the given splits in the schema that Spark ML expects."""
    df = matrix.rows.where(is_in("split", splits)).withColumnRenamed("y", "label")
    return df.withColumn("features", array_to_vector("features"))
