"""Parquet tables bucketed by a join key to avoid a shuffle when joining on that key."""

import hashlib
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from voxelmill.functions.columns import literal
from voxelmill.sinks.files import Folder
from voxelmill.sinks.store import IMAGE_OPTIONS


class BucketedFiles:
    """A bucketed table partitioned as ``<path>/batch=<n>/``. The caller tracks which batches are complete.

    Spark reads bucketing metadata only from its catalog, so the directory is registered as an external table. The
    catalog entry need not persist: any session can recreate it, with or without a metastore.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        key: Sequence[str],
        n_buckets: int,
    ):
        options = ", ".join(
            f"{literal(name)} {literal(value)}" for name, value in IMAGE_OPTIONS.items()
        )
        table_ddl = f"""
            ({columns}, batch int) USING parquet OPTIONS ({options})
            PARTITIONED BY (batch) CLUSTERED BY ({", ".join(key)}) INTO {n_buckets} BUCKETS
            LOCATION {literal(Folder(spark, path).uri)}"""
        self._spark = spark
        self._name = f"voxelmill_{hashlib.sha256(table_ddl.encode()).hexdigest()[:32]}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self._name} {table_ddl}")

    def write(self, df: DataFrame, batch_number: int) -> None:
        """Write a new batch partition.

        Produces one file per bucket if ``df`` is hash-partitioned by the key into ``n_buckets`` partitions.
        """
        columns = self._spark.table(self._name).columns
        df.withColumn("batch", lit(batch_number)).select(*columns).write.insertInto(
            self._name
        )

    def read(self, batch_numbers: Collection[int]) -> DataFrame:
        """Register and read the given batch partitions, including the ``batch`` column."""
        if batch_numbers:
            partition_specs = " ".join(
                f"PARTITION (batch = {batch_number})" for batch_number in batch_numbers
            )
            self._spark.sql(
                f"ALTER TABLE {self._name} ADD IF NOT EXISTS {partition_specs}"
            )
        return self._spark.table(self._name).where(
            col("batch").isin(list(batch_numbers))
        )
