"""Feature imputation, standardization and one-hot encoding, all fitted on the training rows."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.features.catalog import FeatureSet
from riskloom.functions.sql import literal, named, is_in
from riskloom.operators.quality import DataQualityError
from riskloom.operators.quantiles import compute_column_quantiles
from riskloom.operators.tables import (
    count_values_by_column,
    union_all,
    with_feature_names,
)
from riskloom.session import run_concurrently
from riskloom.sources.checkpoints import checkpoint_with_metrics
from riskloom.sources.outputs import Outputs

MIN_CATEGORY_PERCENT = 1

# A feature's rare categories are inlined in the query up to this size; larger sets use a join.
MAX_INLINE_BYTES = 256 * 1024


def profile_numeric_columns(train_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's null count, median, and mean and standard deviation after median imputation.

    All-null columns are omitted. The input is scanned three times, so it should be materialized.
    """
    aggs = {
        "n_missing": "count_if(value IS NULL)",
        "mean": "avg(value)",
        "variance": "var_pop(value)",
        "constant": "min(value) = max(value)",
    }
    medians_df = compute_column_quantiles(
        train_df, columns, {"fill_value": 0.5}, **aggs
    )
    stats_df = with_feature_names(medians_df, columns)
    # The imputed values form a second group with zero variance, so the combined variance needs no extra pass.
    null_rate = "(n_missing / (n + n_missing))"
    delta = "(fill_value - mean)"
    variance = f"(1 - {null_rate}) * (variance + {null_rate} * {delta} * {delta})"
    return stats_df.where("n > 0").selectExpr(
        "feature",
        "n_missing",
        "fill_value",
        f"if(constant, fill_value, mean + {null_rate} * {delta}) AS center",
        f"if(constant, 1D, sqrt({variance})) AS spread",
    )


def build_category_vocabulary(train_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's categories with their counts and indicators. Its rare categories share one indicator."""
    counts_df, metrics = checkpoint_with_metrics(
        count_values_by_column(train_df, columns, "string"),
        cells="coalesce(sum(count), 0)",
    )
    n_train = metrics["cells"] // len(columns)
    return counts_df.selectExpr(
        "feature",
        "value AS category",
        "count AS n",
        f"100 * count < {MIN_CATEGORY_PERCENT * n_train} AS infrequent",
    ).selectExpr(
        "*",
        "concat(feature, if(infrequent, ':infrequent', concat('=', category))) AS indicator",
    )


@dataclass(frozen=True)
class NumericInput:
    feature: str
    fill_value: float
    center: float
    spread: float

    def sql(self, standardize: bool) -> str:
        imputed = f"coalesce(double({self.feature}), {literal(self.fill_value)})"
        return (
            f"({imputed} - {literal(self.center)}) / {literal(self.spread)}"
            if standardize
            else imputed
        )


@dataclass(frozen=True)
class Indicator:
    """A binary input that is 1 for values in ``categories``, which is None if there are too many to inline."""

    indicator: str
    feature: str
    categories: list[str] | None

    @property
    def match_column(self) -> str:
        return f"_rare_{self.feature}"

    def sql(self) -> str:
        is_inlined = self.categories is not None
        condition = (
            is_in(self.feature, self.categories)
            if is_inlined
            else f"{self.match_column} IS NOT NULL"
        )
        return f"if({condition}, 1D, 0D)"


@dataclass(frozen=True)
class Encoder:
    """Encodes rows as imputed numeric features followed by category indicators, each group sorted by name.

    A category unseen in training sets no indicator, not even the one for rare categories.
    """

    numeric: list[NumericInput]
    indicators: list[Indicator]
    vocabulary: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame, features: FeatureSet) -> Self:
        """Fit on the training rows, which should be materialized because they are scanned four times."""
        numeric, (vocabulary_df, indicators) = run_concurrently(
            train_df.sparkSession,
            lambda: _fit_numeric(train_df, features.numeric),
            lambda: _fit_indicators(train_df, features.categorical),
        )
        return cls(numeric, indicators, vocabulary_df)

    @property
    def names(self) -> list[str]:
        return [entry.feature for entry in self.numeric] + [
            entry.indicator for entry in self.indicators
        ]

    def transform(
        self,
        df: DataFrame,
        keep_cols: Sequence[str],
        standardize: bool,
        kind: str = "double",
    ) -> DataFrame:
        """Return ``keep_cols`` and a ``features`` array with element type ``kind``, in the order of ``names``."""
        if missing_cols := {
            entry.feature for entry in (*self.numeric, *self.indicators)
        } - set(df.columns):
            raise DataQualityError(
                f"the model was fitted on features that these rows lack: {sorted(missing_cols)}"
            )
        for entry in self.indicators:
            if entry.categories is None:
                rare_df = self.vocabulary.where(F.col("indicator") == entry.indicator)
                rare_df = rare_df.selectExpr(f"category AS {entry.match_column}")
                df = df.join(
                    rare_df, F.col(entry.feature) == F.col(entry.match_column), "left"
                )
        input_exprs = [entry.sql(standardize) for entry in self.numeric] + [
            entry.sql() for entry in self.indicators
        ]
        # Cast each element: casting the whole array adds a loop to generated code that is too large to compile.
        return df.selectExpr(
            *keep_cols,
            f"array({', '.join(f'{kind}({expr})' for expr in input_exprs)}) AS features",
        )

    def save(self, folder: Outputs) -> None:
        folder.write_table("vocabulary", self.vocabulary)
        folder.write_document(
            "encoder",
            {
                "numeric": list(map(asdict, self.numeric)),
                "indicators": list(map(asdict, self.indicators)),
            },
        )

    @classmethod
    def load(cls, folder: Outputs) -> Self:
        document = folder.read_document("encoder")
        return cls(
            [NumericInput(**entry) for entry in document["numeric"]],
            [Indicator(**entry) for entry in document["indicators"]],
            folder.read_table("vocabulary"),
        )


def _fit_numeric(train_df: DataFrame, columns: Sequence[str]) -> list[NumericInput]:
    return [
        NumericInput(*row)
        for row in sorted(
            profile_numeric_columns(train_df, columns).drop("n_missing").collect()
        )
    ]


def _fit_indicators(
    train_df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, list[Indicator]]:
    """Build the vocabulary and its indicators. The 1% minimum frequency limits each column to 101 indicators."""
    vocabulary_df = build_category_vocabulary(train_df, columns)
    sizes_df = vocabulary_df.groupBy("indicator", "feature").agg(
        *named({"bytes": "sum(octet_length(category) + 32)"})
    )
    inlinable_df = sizes_df.where(f"bytes <= {MAX_INLINE_BYTES}").select("indicator")
    inlined_rare_df = vocabulary_df.join(
        F.broadcast(inlinable_df), "indicator", "left_semi"
    ).where("infrequent")
    grouped = union_all(
        [sizes_df, inlined_rare_df, vocabulary_df.where("NOT infrequent")]
    ).groupBy("indicator", "feature")
    rows = grouped.agg(F.sort_array(F.collect_list("category"))).collect()
    return vocabulary_df, [
        Indicator(name, feature, categories or None)
        for name, feature, categories in sorted(rows)
    ]
