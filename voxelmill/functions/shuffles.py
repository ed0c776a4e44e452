"""Join and partitioning helpers for cases where on-disk size would mislead Spark's planner."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def merge_join(
    df: DataFrame, *right_dfs: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join each of ``right_dfs`` to ``df`` with a sort-merge join, never a broadcast join.

    Images and masks compress so well that Spark could broadcast them based on their on-disk size. DataFrames
    just grouped by the join key are also already partitioned by it, so joining them needs no extra shuffle.
    """
    for right_df in right_dfs:
        df = df.join(right_df.hint("merge"), list(on), how)
    return df


def repartition_across_cores(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition by ``key_cols`` for compute-heavy work that adaptive execution would coalesce into too few tasks."""
    return df.repartition(n_partitions(df.sparkSession), *key_cols)


def n_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, with a minimum of one partition per core."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
