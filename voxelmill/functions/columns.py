"""Helpers for defining columns as Spark SQL expressions.

The library uses SQL strings for formulas throughout: they stay close to their mathematical definitions,
and each needs a single JVM call instead of one call per operator.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert ``name="expression"`` pairs to aliased columns for ``select`` or ``agg``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def derive_columns(input_df: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace columns given as ``name="expression"``."""
    columns = {name: f"`{name}`" for name in input_df.columns}
    columns |= {
        name: f"{expression} AS `{name}`" for name, expression in expressions.items()
    }
    return input_df.selectExpr(*columns.values())


def derive_columns_once(input_df: DataFrame, **expressions: str) -> DataFrame:
    """Add expensive columns that must be evaluated exactly once per row.

    Catalyst inlines ordinary projections into filters and lambda bodies, where an array would be
    recomputed for every element. It does not inline the output of a generator.
    """
    return input_df.selectExpr("*", f"inline(array({struct(**expressions)}))")


def struct(**fields: str) -> str:
    """Return SQL for a struct with the given fields."""
    return (
        "struct("
        + ", ".join(f"{value} AS `{name}`" for name, value in fields.items())
        + ")"
    )


def literal(value: str | int | float) -> str:
    """Return a SQL literal. Floats are typed as doubles, since Spark would otherwise parse them as decimals."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"{float(value)!r}D" if isinstance(value, float) else str(value)


def literals(values: Iterable[str | int | float]) -> str:
    """Return comma-separated SQL literals for use in ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(literal, values))


def lookup(key: str, mapping: Mapping) -> str:
    """Return SQL that looks up ``key`` in a small map literal. Missing keys evaluate to null."""
    return f"try_element_at(map({literals(item for pair in mapping.items() for item in pair)}), {key})"


def over(partition_cols: Iterable[str], order: str = "") -> str:
    """Return a SQL window clause."""
    return f"OVER (PARTITION BY {', '.join(partition_cols)}{' ORDER BY ' + order if order else ''})"
