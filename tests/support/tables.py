"""Helpers for writing small test studies, querying them with DuckDB and comparing results."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from voxelmill.session import override_settings
from voxelmill.sources.schemas import SCHEMAS

_TYPES = {
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_TYPES |= {
    f"array<{sql_type}>": pa.list_(arrow_type)
    for sql_type, arrow_type in _TYPES.items()
}


def arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table using the named input table's schema. Missing columns are filled with nulls."""
    fields = [field.split() for field in SCHEMAS[table_name].split(",")]
    return pa.Table.from_pylist(
        rows, pa.schema([(column, _TYPES[sql_type]) for column, sql_type in fields])
    )


def write_study(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Append one Parquet file to each given table in a study folder. Other tables are created empty if missing."""
    for name in SCHEMAS:
        table_dir = Path(folder) / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                arrow_table(name, tables.get(name, [])),
                table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
            )
    return str(folder)


def as_pandas(rows: DataFrame | pd.DataFrame | list[dict]) -> pd.DataFrame:
    return (
        rows.toArrow().to_pandas()
        if isinstance(rows, DataFrame)
        else pd.DataFrame(rows)
    )


def assert_same_rows(actual, expected, atol: float = 1e-13, rtol: float = 1e-9) -> None:
    """Assert that both inputs are non-empty and equal, ignoring row order and comparing floats with a tolerance."""
    actual, expected = as_pandas(actual), as_pandas(expected)
    assert len(actual) == len(expected) > 0
    assert list(actual.columns) == list(expected.columns)
    float_columns = [name for name in actual.columns if actual[name].dtype.kind == "f"]
    sort_columns = [
        name for name in actual.columns if name not in float_columns
    ] + float_columns
    actual, expected = (
        df.sort_values(sort_columns, ignore_index=True) for df in (actual, expected)
    )
    for name in sort_columns:
        if name in float_columns:
            matches = np.isclose(
                actual[name],
                expected[name].astype(float),
                rtol=rtol,
                atol=atol,
                equal_nan=True,
            )
        else:
            matches = (actual[name] == expected[name]) | (
                actual[name].isna() & expected[name].isna()
            )
        first_mismatch = np.argmin(matches)
        assert (
            matches.all()
        ), f"{name} differs: {actual.iloc[first_mismatch].to_dict()} != {expected.iloc[first_mismatch].to_dict()}"


def setting(spark, key: str, value):
    """Override a Spark session config value for the duration of a ``with`` block."""
    return override_settings(spark, {key: str(value)})
