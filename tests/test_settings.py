from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from riskloom import DEFAULTS, Settings, cli
from riskloom.plans.labels_sql import ELIGIBLE_CONTRACTS
from tests.support import run_sql

EXAMPLE_CONFIG_PATH = str(Path(__file__).parents[1] / "config" / "example.toml")


def test_example_config_matches_defaults():
    assert (
        replace(Settings.from_file(EXAMPLE_CONFIG_PATH), paths=DEFAULTS.paths)
        == DEFAULTS
    )


def test_overrides_are_cast_to_field_types_without_mutating_original():
    settings = DEFAULTS.with_overrides(
        [
            "splits.test_start=2024-08-01",
            "splits.train_start=",
            "boosting.learning_rate=1",
            "policy.quantiles=.5,.8,.9",
        ]
    )
    assert (settings.splits.test_start, settings.splits.train_start) == (
        date(2024, 8, 1),
        None,
    )
    assert (settings.boosting.learning_rate, settings.policy.quantiles) == (
        1.0,
        (0.5, 0.8, 0.9),
    )
    assert DEFAULTS == Settings()


@pytest.mark.parametrize(
    "override",
    [
        "splits",
        "splits=2024-01-01",
        "splits.start=2024-01-01",
        "splits.train_end.year=2024",
        "boosting.max_depth=deep",
        "boosting.early_stopping=maybe",
        "boosting.max_rounds=0",
        "calibration_method=beta",
        "policy.quantiles=0.9,0.7,0.97",
    ],
)
def test_invalid_override_raises(override):
    with pytest.raises(ValueError):
        DEFAULTS.with_overrides([override])


def test_cli_runs_query_with_config_and_overrides(
    spark, smallest_dir, tmp_path, caplog
):
    output_path = str(tmp_path / "result")
    options = [
        "--config",
        EXAMPLE_CONFIG_PATH,
        "--data-dir",
        smallest_dir,
        "--set",
        "cohort.max_gap_days=30",
        "--save",
        output_path,
    ]
    with caplog.at_level("INFO", "riskloom"):
        cli.main(["run", "eligible_contracts", *options])
    expected = sum(
        row["gap_dias"] <= 30 for row in run_sql(ELIGIBLE_CONTRACTS, smallest_dir)
    )
    assert spark.read.parquet(output_path).count() == expected > 0
