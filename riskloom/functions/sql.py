"""Literals, flags, bins and named expression lists."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def literal(value: str | float | None) -> str:
    """SQL for a constant. A float becomes a double, never a decimal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("{", "\\{")
        return f"'{escaped}'"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    return str(value)


def quoted(name: str) -> str:
    """A column name that is safe in SQL whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def is_in(value: str, options: Iterable[str | float]) -> str:
    """Set membership; false for an empty set."""
    listed = ", ".join(map(literal, options))
    return f"{value} IN ({listed})" if listed else "false"


def flag(condition: str) -> str:
    """1 if the condition holds, 0 if it is false or unknown."""
    return f"if({condition}, 1, 0)"


def map_lookup(value: str, mapping: Mapping[str | int, str | int]) -> str:
    """Look a value up in a small constant table; null if it is not there."""
    branches = " ".join(
        f"WHEN {literal(key)} THEN {literal(result)}" for key, result in mapping.items()
    )
    return f"CASE {value} {branches} END"


def right_closed_bin(value: str, edges: Sequence[float], labels: Sequence[str]) -> str:
    """The label of the interval ``(edges[i], edges[i + 1]]`` that holds the value, else null."""
    branches = " ".join(
        f"WHEN {value} <= {literal(edge)} THEN {literal(label)}"
        for edge, label in zip(edges, [None, *labels], strict=True)
    )
    return f"CASE {branches} END"


def struct(fields: Mapping[str, str]) -> str:
    """A struct of named expressions."""
    return (
        "named_struct("
        + ", ".join(f"{literal(name)}, {value}" for name, value in fields.items())
        + ")"
    )


def inline_rows(rows: Iterable[Mapping[str, str]]) -> str:
    """A generator that turns each input row into the given rows of named expressions."""
    return "inline(array(" + ", ".join(map(struct, rows)) + "))"


def to_select_exprs(expressions: Mapping[str, str]) -> list[str]:
    """Items for ``selectExpr`` from a table of names and expressions; for many, that is faster than ``named``."""
    return [f"{value} AS {quoted(name)}" for name, value in expressions.items()]


def named(expressions: Mapping[str, str]) -> list[Column]:
    """Columns for ``select`` or ``agg`` from a table of names and expressions."""
    return list(map(F.expr, to_select_exprs(expressions)))


def with_columns(rows: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from a table of names and expressions."""
    return rows.withColumns(
        {name: F.expr(value) for name, value in expressions.items()}
    )
