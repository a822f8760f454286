"""Library configuration, defined as frozen dataclasses with the lender's defaults."""

import tomllib
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, fields, is_dataclass, replace
from datetime import date
from pathlib import Path
from types import UnionType
from typing import Any, Self, get_args, get_origin

CALIBRATION_METHODS = ("sigmoid", "isotonic")


@dataclass(frozen=True)
class Paths:
    """Input and output locations. If ``output_dir`` is unset, each run writes to a new shared folder."""

    data_dir: str | None = None
    output_dir: str | None = None


@dataclass(frozen=True)
class Files:
    """Parquet file or folder of each input table, relative to the data folder."""

    base_cadastral: str = "base_cadastral.parquet"
    base_submissao: str = "base_submissao.parquet"
    historico_emprestimos: str = "historico_emprestimos.parquet"
    historico_parcelas: str = "historico_parcelas.parquet"
    dicionario_dados: str = "dicionario_dados.parquet"
    scored: str = "scored.parquet"
    escores_recebidos: str = "escores_recebidos.parquet"


@dataclass(frozen=True)
class Cleaning:
    """Columns and rows to drop from the contract history before downstream processing."""

    drop_columns: tuple[str, ...] = (
        "taxa_juros_padrao",
        "taxa_juros_promocional",
        "data_liberacao",
    )
    drop_unknown_type: bool = True


@dataclass(frozen=True)
class Cohort:
    """Eligibility criteria for labelling contracts, and the snapshot date of the extract."""

    snapshot: date = date(2025, 2, 22)
    statuses: tuple[str, ...] = ("Approved",)
    max_gap_days: int = 90


@dataclass(frozen=True)
class FirstPaymentLabel:
    """Primary label: the first installment was paid more than ``late_after_days`` late."""

    late_after_days: int = 5
    maturity_days: int = 30
    unpaid_is_bad: bool = False


@dataclass(frozen=True)
class EverLateLabel:
    """Secondary label: any installment in the first ``months`` was more than ``late_after_days`` late."""

    late_after_days: int = 15
    months: int = 3
    maturity_days: int = 30


@dataclass(frozen=True)
class Splits:
    """Boundaries of the time-based splits. Each is inclusive and falls at midnight on its date."""

    train_start: date | None = date(2020, 1, 1)
    train_end: date = date(2023, 12, 31)
    validation_start: date = date(2024, 1, 1)
    validation_end: date = date(2024, 6, 30)
    test_start: date = date(2024, 7, 1)


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters of the gradient-boosted trees. Each boosting round adds one tree.

    Early stopping ends training at the first round that does not lower the validation loss. If ``patience`` is set,
    training stops after that many rounds without improvement and restores the best round.
    """

    max_rounds: int = 1000
    learning_rate: float = 0.03
    max_depth: int = 5
    min_rows_per_leaf: int = 500
    row_fraction: float = 0.7
    feature_fraction: float = 0.7
    early_stopping: bool = True
    seed: int = 42
    patience: int | None = None

    def __post_init__(self) -> None:
        if self.max_rounds < 1:
            raise ValueError("max_rounds must be at least 1")
        if self.patience is not None and self.patience < 1:
            raise ValueError("patience must be at least 1")
        if self.max_depth < 0 or self.min_rows_per_leaf < 1:
            raise ValueError(
                "max_depth must be at least 0 and min_rows_per_leaf at least 1"
            )
        if not all(
            0 < fraction <= 1
            for fraction in (
                self.learning_rate,
                self.row_fraction,
                self.feature_fraction,
            )
        ):
            raise ValueError(
                "learning_rate, row_fraction and feature_fraction must be above 0 and at most 1"
            )


@dataclass(frozen=True)
class Bootstrap:
    """Bootstrap settings for AUC confidence intervals, for single models and paired comparisons."""

    resamples: int = 1000
    paired_resamples: int = 2000
    seed: int = 42


@dataclass(frozen=True)
class Policy:
    """Credit policy settings: the active model in the score log, its threshold quantiles and two baseline rules."""

    model: str = "champion"
    quantiles: tuple[float, ...] = (0.70, 0.90, 0.97)
    absolute_thresholds: tuple[float, ...] = (0.05, 0.10, 0.20)
    max_income_commitment: float = 0.40

    def __post_init__(self) -> None:
        for values in (self.quantiles, self.absolute_thresholds):
            if len(values) != 3 or not 0 <= values[0] <= values[1] <= values[2] <= 1:
                raise ValueError(
                    f"the policy needs three rising values within [0, 1], got {values}"
                )


@dataclass(frozen=True)
class Review:
    """Start date and period length for monitoring a saved model on new loans."""

    go_live: date = date(2024, 7, 1)
    period_days: int = 90

    def __post_init__(self) -> None:
        if self.period_days < 1:
            raise ValueError("period_days must be at least 1")


@dataclass(frozen=True)
class Settings:
    """Top-level configuration for a run.

    ``mask_later_payments`` excludes payments made after the application date from the payment features.
    """

    paths: Paths = Paths()
    files: Files = Files()
    cleaning: Cleaning = Cleaning()
    cohort: Cohort = Cohort()
    first_payment: FirstPaymentLabel = FirstPaymentLabel()
    ever_late: EverLateLabel = EverLateLabel()
    mask_later_payments: bool = False
    splits: Splits = Splits()
    boosting: Boosting = Boosting()
    calibration_method: str = "sigmoid"
    bootstrap: Bootstrap = Bootstrap()
    policy: Policy = Policy()
    review: Review = Review()

    def __post_init__(self) -> None:
        if self.calibration_method not in CALIBRATION_METHODS:
            raise ValueError(f"unknown calibration method {self.calibration_method!r}")

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load a TOML file whose table names match the field names. Omitted settings keep their defaults."""
        return _apply_overrides(
            cls(), tomllib.loads(Path(path).read_text(encoding="utf-8"))
        )

    def with_overrides(self, overrides: Iterable[str]) -> Self:
        """A copy changed by texts such as ``splits.train_start=2022-01-01``."""
        settings = self
        for override in overrides:
            key, separator, value = override.partition("=")
            if not separator:
                raise ValueError(f"an override is written key=value, got {override!r}")
            for name in reversed(key.split(".")):
                value = {name: value}
            settings = _apply_overrides(settings, value)
        return settings

    def as_dict(self) -> dict[str, Any]:
        return asdict(self)


def _apply_overrides(section: Any, overrides: Mapping[str, Any]) -> Any:
    field_types = {field.name: field.type for field in fields(section)}
    values = {}
    for name, override in overrides.items():
        if name not in field_types or is_dataclass(field_types[name]) != isinstance(
            override, Mapping
        ):
            raise ValueError(
                f"{name!r} is not a single setting of {type(section).__name__}"
            )
        if isinstance(override, Mapping):
            values[name] = _apply_overrides(getattr(section, name), override)
        else:
            values[name] = _coerce_value(override, field_types[name])
    return replace(section, **values)


def _coerce_value(value: Any, target_type: Any) -> Any:
    """Coerce a config file or CLI value to a field's type. An empty string sets an optional field to None."""
    if isinstance(target_type, UnionType):
        return None if value == "" else _coerce_value(value, get_args(target_type)[0])
    if get_origin(target_type) is tuple:
        items = filter(None, value.split(",")) if isinstance(value, str) else value
        return tuple(_coerce_value(item, get_args(target_type)[0]) for item in items)
    text = str(value)
    if target_type is date:
        return date.fromisoformat(text)
    if target_type is bool:
        if text.lower() not in ("true", "false"):
            raise ValueError(f"expected true or false, got {value!r}")
        return text.lower() == "true"
    return target_type(text)


DEFAULTS = Settings()
