"""Test data builders and brute-force reference implementations for the corpus tests."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string"
SOURCED_DOCUMENT_SCHEMA = "doc_id long, text string, source string"
VECTOR_SCHEMA = "vec_id long, embedding array<double>"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    id row item size group bucket tile shard slot order rank score margin severity kept class_id other path gaps
    matches candidates n_tokens n_bytes ids vector keys segment content target taken cell copy_no
""".split()

# Synthetic texts covering the edge cases of every splitting rule.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    " leading and trailing  ",
    "two  spaces,   three.\t\ttabs\r\nline ends \n \n mixed",
    "it's we'll I'M 'quoted' a.b,c ...x,,y 3.14 1,000",
    "no  break  em　 wide\u0085 next\x1c file !\x1f ​ zero",
    "<|endoftext|> a<|endoftext|>b  <|endoftext|>\n<|endoftext <|startoftext|> </s> <s>",
    "é è à ß ñ 日本語の文章。한국어 😀👩‍👩‍👧 \U0010ffff \U00011f02 \x00",
    "a" * 3000,
    " " * 700 + "x",
    "=-" * 900,
    "word after word, " * 20_000,
]


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str, partitions: int = 2
) -> DataFrame:
    """Create a DataFrame with extra columns whose names collide with the operators' internal columns."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    extra_columns = {
        name: lit("unrelated")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in spark_schema.names
    }
    return (
        spark.createDataFrame(arrow_table, spark_schema)
        .coalesce(partitions)
        .withColumns(extra_columns)
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, df.select(*columns or df.columns).collect()), key=repr)


def query_duckdb(corpus_dir: Path, query: str) -> tuple[list[str], list[tuple]]:
    """Query a corpus with DuckDB and return the column names and rows, sorted as in ``collect_sorted_tuples``."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "conversations"):
            if (path := corpus_dir / f"{name}.parquet").exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        result = connection.sql(query)
        return result.columns, sorted(result.fetchall(), key=repr)


def prose(rng: random.Random, n_words: int) -> list[str]:
    """Generate random synthetic words."""
    return [
        "".join(
            rng.choices(
                ["ka", "lo", "mi", "ren", "tu", "vé", "sho", "bi"], k=rng.randint(1, 4)
            )
        )
        for _ in range(n_words)
    ]


def union_find_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest id in its connected component using union-find."""
    parent = {node: node for node in ids}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
