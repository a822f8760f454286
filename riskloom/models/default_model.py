"""High-level API for the probability-of-default model: train it, score feature rows, and save or load it as a unit."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Any, NamedTuple, Self

from pyspark.sql import DataFrame

from riskloom.features.catalog import FULL, FeatureSet
from riskloom.functions.sql import with_columns
from riskloom.models.boosting import BoostedTrees
from riskloom.models.calibration import Calibrator, use_calibrated_score
from riskloom.models.encoding import Encoder
from riskloom.models.logistic import LogisticModel
from riskloom.models.matrix import TrainingMatrix
from riskloom.operators.labels import PRIMARY_LABEL, SECONDARY_LABEL
from riskloom.operators.policy import Thresholds
from riskloom.operators.splits import NO_SPLIT
from riskloom.session import run_concurrently
from riskloom.settings import Boosting, Policy, Settings
from riskloom.sources.checkpoints import checkpoint
from riskloom.sources.outputs import Outputs

# Maps the column names that the evaluation operators expect to training table columns.
OUTCOME_COLUMNS = {
    "id": "id_contrato",
    "split": "split",
    "segment": "tipo_contrato",
    "y": PRIMARY_LABEL,
    "y2": SECONDARY_LABEL,
}


def select_model_rows(training_df: DataFrame) -> DataFrame:
    """Select the train, val and test rows of a training table and add ``OUTCOME_COLUMNS``."""
    return with_columns(training_df.where(f"split <> '{NO_SPLIT}'"), OUTCOME_COLUMNS)


def fit_encoder(training_df: DataFrame, features: FeatureSet = FULL) -> Encoder:
    """Fit the encoder on the train split, skipping optional features that are missing from the table."""
    return Encoder.fit(
        training_df.where("split = 'train'"), features.present_in(training_df.columns)
    )


def baseline_scores(training_df: DataFrame, encoder: Encoder) -> DataFrame:
    """Fit the logistic regression baseline on the train split and score all three splits."""
    encoded_df = encoder.transform(
        select_model_rows(training_df), list(OUTCOME_COLUMNS), standardize=True
    )
    return LogisticModel.fit(
        TrainingMatrix.of(encoded_df.where("split = 'train'"), len(encoder.names))
    ).predict(encoded_df)


@dataclass(frozen=True)
class TreeModel:
    """Boosted trees and the encoder they were trained with."""

    encoder: Encoder
    trees: BoostedTrees

    @classmethod
    def fit(cls, training_df: DataFrame, encoder: Encoder, boosting: Boosting) -> Self:
        """Fit on a materialized training table. The test split is not read."""
        return cls(
            encoder,
            BoostedTrees.fit(build_training_matrix(training_df, encoder), boosting),
        )

    def inputs(self, features_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` and the ``features`` array, encoded for the trees."""
        return _encode_tree_inputs(self.encoder, features_df, keep_cols)

    def score(self, features_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` and the uncalibrated probability ``p``."""
        return self.trees.predict(self.inputs(features_df, keep_cols))

    def score_splits(self, training_df: DataFrame) -> DataFrame:
        """Score the train, val and test splits and checkpoint the result."""
        return checkpoint(
            self.score(select_model_rows(training_df), list(OUTCOME_COLUMNS))
        )

    def save(self, folder: Outputs) -> None:
        run_concurrently(
            folder.spark,
            partial(self.encoder.save, folder),
            partial(self.trees.save, folder),
        )

    @classmethod
    def load(cls, folder: Outputs) -> Self:
        return cls(Encoder.load(folder), BoostedTrees.load(folder))


def build_training_matrix(training_df: DataFrame, encoder: Encoder) -> TrainingMatrix:
    """Encode the train and val rows of a materialized training table as tree inputs."""
    train_val_df = select_model_rows(training_df).where("split <> 'test'")
    return TrainingMatrix.in_place(
        _encode_tree_inputs(encoder, train_val_df, ["id", "split", "y"]),
        len(encoder.names),
    )


def _encode_tree_inputs(
    encoder: Encoder, df: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Encode as float32 so that rounding error in a distributed sum cannot move a row across a split threshold."""
    return encoder.transform(df, keep_cols, standardize=False, kind="float")


@dataclass(frozen=True)
class CalibratedModel:
    """The full scoring pipeline (imputation, categorical encoding, trees, calibration) and the policy thresholds.

    ``validation`` holds per-segment metrics on the val split, which are the baseline for later model reviews.
    """

    encoder: Encoder
    trees: BoostedTrees
    calibrator: Calibrator
    thresholds: Thresholds | None = None
    validation: list[dict[str, Any]] | None = None

    def score(self, features_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols``, the uncalibrated probability ``p`` and ``p_calibrated``."""
        return self.calibrator.transform(
            TreeModel(self.encoder, self.trees).score(features_df, keep_cols)
        )

    def save(self, folder: Outputs) -> None:
        """Save all components. The manifest is marked incomplete until the end, so a partial save cannot be loaded."""
        folder.write_document("manifest", {"complete": False})
        components = (self.encoder, self.trees, self.calibrator)
        run_concurrently(
            folder.spark, *(partial(component.save, folder) for component in components)
        )
        manifest = {
            "complete": True,
            "calibration_method": self.calibrator.method,
            "validation": self.validation,
        }
        folder.write_document(
            "manifest",
            manifest | {"thresholds": self.thresholds and asdict(self.thresholds)},
        )

    @staticmethod
    def is_saved(folder: Outputs) -> bool:
        return folder.has("manifest") and folder.read_document("manifest")["complete"]

    @classmethod
    def load(cls, folder: Outputs) -> Self:
        if not cls.is_saved(folder):
            raise FileNotFoundError(
                f"{folder.folder} holds no model that was saved to its end"
            )
        manifest = folder.read_document("manifest")
        calibrator = Calibrator.load(folder, manifest["calibration_method"])
        thresholds = manifest["thresholds"] and Thresholds(**manifest["thresholds"])
        return cls(
            Encoder.load(folder),
            BoostedTrees.load(folder),
            calibrator,
            thresholds,
            manifest.get("validation"),
        )


class FitResult(NamedTuple):
    """A calibrated model and its scores, ``p`` and ``p_calibrated``, for the three splits."""

    model: CalibratedModel
    scored: DataFrame

    def with_thresholds(self, policy: Policy) -> Self:
        """Return a copy with the model's thresholds set to the policy's quantiles of the calibrated val scores."""
        thresholds = Thresholds.from_validation(
            use_calibrated_score(self.scored), policy
        )
        return self._replace(model=replace(self.model, thresholds=thresholds))


def fit_calibrated(
    training_df: DataFrame, encoder: Encoder, settings: Settings
) -> FitResult:
    """Fit the trees on the train split, using the val split for early stopping and calibration."""
    model = TreeModel.fit(training_df, encoder, settings.boosting)
    return calibrate(model, training_df, settings.calibration_method)


def calibrate(model: TreeModel, training_df: DataFrame, method: str) -> FitResult:
    """Score all splits with a fitted tree model and calibrate the scores on the val split."""
    scored_df = model.score_splits(training_df)
    calibrator = Calibrator.fit(scored_df, method)
    return FitResult(
        CalibratedModel(model.encoder, model.trees, calibrator),
        calibrator.transform(scored_df),
    )
