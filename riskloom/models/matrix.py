"""Encoded training data, partitioned for iterative learners."""

import math
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame

from riskloom.functions.sql import named
from riskloom.operators.quality import DataQualityError
from riskloom.sources.checkpoints import checkpoint

# Task count and size scale together: rows per task equal this step times the task count, capped at the maximum.
ROWS_PER_TASK_STEP = 4_000
MAX_ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class TrainingMatrix:
    """``(id, split, y, features)`` rows with counts of training rows, training bads, features and validation rows."""

    rows: DataFrame
    n: int
    bads: int
    width: int
    n_val: int

    @classmethod
    def of(cls, encoded: DataFrame, width: int) -> Self:
        """Build a repartitioned, checkpointed matrix from ``(id, split, y, features)`` rows."""
        return cls.in_place(encoded, width).laid_out()

    @classmethod
    def in_place(cls, encoded: DataFrame, width: int) -> Self:
        """Build a matrix without repartitioning, for learners that only pack the rows and sum them in any order."""
        conditions = {
            "n": "split = 'train'",
            "bads": "split = 'train' AND y = 1",
            "n_val": "split = 'val'",
        }
        [(n, bads, n_val)] = encoded.agg(
            *named({name: f"count_if({cond})" for name, cond in conditions.items()})
        ).collect()
        if n == 0:
            raise DataQualityError("there are no rows in the training split")
        return cls(
            encoded.select("id", "split", "y", "features"), n, bads, width, n_val
        )

    def laid_out(self) -> Self:
        """Return a checkpointed copy, partitioned by id and sorted by id within each partition.

        The layout depends only on the data, so every task sums the same rows in the same order
        regardless of core count, input partitioning or executor loss.
        """
        n_partitions = math.ceil(
            max(math.sqrt(self.n / ROWS_PER_TASK_STEP), self.n / MAX_ROWS_PER_TASK)
        )
        return replace(
            self,
            rows=checkpoint(
                self.rows.repartition(n_partitions, "id").sortWithinPartitions("id")
            ),
        )

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.bads < self.n

    @property
    def base_log_odds(self) -> float:
        """Log-odds of the training bad rate, using a pseudocount of 0.5 for a missing class."""
        return math.log(max(self.bads, 0.5) / max(self.n - self.bads, 0.5))
