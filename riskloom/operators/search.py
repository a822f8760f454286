"""Per-row binary search over a small sorted list embedded in the query plan as a literal."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class SortedList:
    """Structs in Spark's sort order, stored as a constant array once per task rather than once per row."""

    items: Sequence[dict[str, Any]]
    schema: StructType

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Collect rows to the driver, sorted by their columns from left to right. The caller must limit the row count."""
        [(items_json,)] = df.select(
            F.to_json(F.expr("sort_array(collect_list(struct(*)))"), _JSON_OPTIONS)
        ).collect()
        return cls(json.loads(items_json), df.schema)

    def constant(self, item_slice: slice = slice(None)) -> Column:
        return F.from_json(
            F.lit(json.dumps(self.items[item_slice])),
            ArrayType(self.schema),
            _JSON_OPTIONS,
        )

    def with_rank(
        self, df: DataFrame, search_key: Column, output_col: str
    ) -> DataFrame:
        """Add a column counting the items that sort strictly before ``search_key``, a struct with the same fields.

        Each binary search step is a separate projection over its candidate midpoints. This keeps the search
        in generated code, which is many times faster than a loop in a higher-order function.
        """
        rank = F.col(output_col)
        df = df.withColumn(output_col, F.lit(0))
        for level in reversed(range(len(self.items).bit_length())):
            midpoints = self.constant(slice(2**level - 1, None, 2 ** (level + 1)))
            df = df.withColumn(
                output_col,
                rank * 2 + F.when(F.get(midpoints, rank) < search_key, 1).otherwise(0),
            )
        # The explode blocks pushdown of later filters on the rank, which would duplicate the search expressions.
        return df.withColumn(output_col, F.explode(F.array(rank)))
