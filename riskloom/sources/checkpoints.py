"""Reliable checkpointing: materialize a DataFrame to shared storage so it survives executor loss."""

from typing import Any

from pyspark.sql import DataFrame, Observation

from riskloom.functions.sql import named
from riskloom.sources.folders import ensure_shared_folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder, truncating its lineage."""
    ensure_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and collect its row count ``n`` and the given aggregates in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        rows.observe(observation, *named({"n": "count(*)", **aggregates}))
    )
    return checkpointed_df, observation.get
