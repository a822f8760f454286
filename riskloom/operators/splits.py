"""Time-based train, validation and test splits, stored as one column instead of three tables."""

import logging

from pyspark.sql import DataFrame

from riskloom.functions.dates import start_of_day
from riskloom.functions.sql import named, with_columns
from riskloom.operators.labels import PRIMARY_LABEL, SECONDARY_LABEL, UNLABELLED
from riskloom.operators.tables import create_literal_table, union_all
from riskloom.settings import DEFAULTS, Splits
from riskloom.sources.checkpoints import checkpoint_with_metrics

log = logging.getLogger(__name__)

MODEL_SPLITS = ("train", "val", "test")
NO_SPLIT = "none"
ALL_SPLITS = (*MODEL_SPLITS, NO_SPLIT)

IS_HELD_OUT = "split IN ('val', 'test')"


def training_window_predicate(time_col: str, splits: Splits) -> str:
    """Build a SQL predicate for timestamps on or after the training start date, if one is configured."""
    return (
        f"{time_col} >= {start_of_day(splits.train_start)}"
        if splits.train_start
        else "true"
    )


def split_name_expr(time_col: str, splits: Splits = DEFAULTS.splits) -> str:
    """Build SQL mapping a timestamp to its split. Bounds are at midnight; later times on an end date get no split."""
    return f"""CASE
        WHEN {training_window_predicate(time_col, splits)} AND {time_col} <= {start_of_day(splits.train_end)} THEN 'train'
        WHEN {time_col} >= {start_of_day(splits.validation_start)}
         AND {time_col} <= {start_of_day(splits.validation_end)} THEN 'val'
        WHEN {time_col} >= {start_of_day(splits.test_start)} THEN 'test'
        ELSE '{NO_SPLIT}' END"""


def with_split(
    df: DataFrame, time_col: str, splits: Splits = DEFAULTS.splits
) -> DataFrame:
    """Add or replace the ``split`` column."""
    return with_columns(df, {"split": split_name_expr(time_col, splits)})


def summarize_splits(labelled_df: DataFrame, time_col: str) -> DataFrame:
    """Return the size, date range and bad rates of each split. Log a warning if train, val or test is empty."""
    all_splits_df = create_literal_table(
        labelled_df.sparkSession, ({"split": name} for name in ALL_SPLITS)
    )
    secondary_label = f"nullif({SECONDARY_LABEL}, {UNLABELLED})"
    aggregates = {
        "n": "count(id_contrato)",
        "n_customers": "count(DISTINCT id_cliente)",
        "bads": f"count_if({PRIMARY_LABEL} = 1)",
        "bad_rate": f"avg({PRIMARY_LABEL})",
        "first_decision": f"min({time_col})",
        "last_decision": f"max({time_col})",
        "n_secondary": f"count({secondary_label})",
        "bad_rate_secondary": f"avg({secondary_label})",
    }
    summary_df, metrics = checkpoint_with_metrics(
        union_all([labelled_df, all_splits_df])
        .groupBy("split")
        .agg(*named(aggregates)),
        empty=f"collect_list(if(n = 0 AND split <> '{NO_SPLIT}', split, NULL))",
    )
    for name in sorted(metrics["empty"]):
        log.warning("split %s is empty", name)
    return summary_df
