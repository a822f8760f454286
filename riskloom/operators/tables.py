"""Helpers for combining and reshaping DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any, Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from riskloom.functions.sql import inline_rows, literal, named, quoted
from riskloom.operators.kernels import thinned_values, value_runs
from riskloom.sources.checkpoints import checkpoint_with_metrics

BROADCAST_BYTES = 16 * 1024 * 1024


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_table(
    spark: SparkSession, rows: Iterable[Mapping[str, str | float | None]]
) -> DataFrame:
    """Create a small DataFrame from literals inlined in the query plan, which avoids starting Python workers."""
    expressions = [
        {name: literal(value) for name, value in row.items()} for row in rows
    ]
    return spark.range(1, numPartitions=1).selectExpr(inline_rows(expressions))


@dataclass(frozen=True)
class Lookup:
    """A checkpointed lookup table, usually small, with its observed size and other metrics."""

    rows: DataFrame
    found: Mapping[str, Any]

    @classmethod
    def of(cls, rows: DataFrame, **aggregates: str) -> Self:
        return cls(
            *checkpoint_with_metrics(
                rows,
                n_bytes=f"coalesce(sum({_row_size_expr(rows.schema)}), 0)",
                **aggregates,
            )
        )

    @property
    def for_join(self) -> DataFrame:
        """The table, with a broadcast hint if it is small enough. Otherwise it is shuffled and AQE handles skew."""
        return (
            F.broadcast(self.rows)
            if self.found["n_bytes"] <= BROADCAST_BYTES
            else self.rows
        )

    def part_for_join(self, condition: str, *columns: str) -> DataFrame:
        """Return ``for_join`` for a subset of rows and columns, re-measuring only if the full table is too large."""
        subset_df = self.rows.where(condition).select(*columns)
        return (
            F.broadcast(subset_df)
            if self.found["n_bytes"] <= BROADCAST_BYTES
            else self.of(subset_df).for_join
        )


def _row_size_expr(schema: StructType) -> str:
    """Build SQL estimating row size: 8 bytes per column, 8 for the null bitmap, plus variable-length data."""
    sizes = [str(8 * (len(schema) + 1))]
    for field in schema:
        if isinstance(field.dataType, StringType | BinaryType):
            sizes.append(f"coalesce(octet_length({quoted(field.name)}), 0)")
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            sizes.append(f"coalesce(octet_length(string({quoted(field.name)})), 0)")
    return " + ".join(sizes)


def count_values_by_column(
    rows: DataFrame, columns: Sequence[str], value_type: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count values of many columns in one pass: a ``count`` per ``feature`` (column name), ``value`` and ``by`` group.

    Nulls are counted as a distinct value.
    """
    return with_feature_names(
        cells(rows, columns, value_type).groupBy("position", "value", *by).count(),
        columns,
    )


def cells(rows: DataFrame, columns: Sequence[str], value_type: str) -> DataFrame:
    """Unpivot ``columns`` into ``position`` (index in the list) and ``value``, keeping all input columns."""
    values = ", ".join(f"cast({quoted(name)} AS {value_type})" for name in columns)
    return rows.selectExpr("*", f"posexplode(array({values})) AS (position, value)")


def thinned_cells(rows: DataFrame, columns: Sequence[str], stride: int) -> DataFrame:
    """Downsample the non-null ``cells`` of each numeric column to about one in ``stride``, evenly spaced by rank."""
    value_exprs = (
        f"double({quoted(name)}) AS value_{position}"
        for position, name in enumerate(columns)
    )
    return rows.selectExpr(*value_exprs).mapInArrow(
        partial(thinned_values, stride=stride), "position int, value double"
    )


def count_cells(
    rows: DataFrame,
    columns: Sequence[str],
    brackets: Mapping[int, Sequence[float]],
    side: str = "0",
) -> DataFrame:
    """Pre-aggregate numeric ``cells`` into runs: a ``count`` of values from ``lowest`` to ``value``, or of nulls.

    ``brackets`` maps each ``position`` to a flat list of (low, high) bounds. Runs never cross a bound, and a run
    inside a bracket holds a single distinct value. Runs are computed per ``side`` (a non-null integer expression)
    and per batch, so the counts are partial and must be summed by the caller.
    """
    bounds = [
        np.array(brackets.get(position, ()), float).reshape(-1, 2)
        for position in range(len(columns))
    ]
    value_exprs = (
        f"double({quoted(name)}) AS value_{position}"
        for position, name in enumerate(columns)
    )
    schema = "side int, position int, lowest double, value double, count bigint"
    return rows.selectExpr(*value_exprs, f"int({side}) AS side").mapInArrow(
        partial(value_runs, brackets=bounds), schema
    )


def with_feature_names(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the ``position`` column from ``cells`` with ``feature``, the source column name."""
    return rows.selectExpr(
        f"array({', '.join(map(literal, columns))})[position] AS feature",
        "* EXCEPT (position)",
    )


def join_groups(
    rows: DataFrame, groups_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a per-group table using null-safe equality, so null keys match as they do in ``groupBy``."""
    key_aliases = {key: f"_same_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    return rows.join(
        groups_df.withColumnsRenamed(key_aliases), F.expr(condition), how
    ).drop(*key_aliases.values())


def with_row_number(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add a 1-based row number, ``place``, sorted ascending by the ``order`` expressions.

    Only for small tables with one row per column or feature; use ``with_window_aggregates`` to rank tables that
    grow with the data.
    """
    entry = f"struct(struct({', '.join(order)}) AS position, struct(*) AS row)"
    return (
        rows.selectExpr(f"sort_array(collect_list({entry})) AS entries")
        .selectExpr("posexplode(entries) AS (index, entry)")
        .selectExpr("entry.row.*", "index + 1 AS place")
    )
