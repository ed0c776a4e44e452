"""Reader for a study directory, which holds one Parquet file or directory ``<table>.parquet`` per input table."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import StructType

from voxelmill.sinks.store import Store
from voxelmill.sources.schemas import SCHEMAS

INPUT_SETTING = "spark.voxelmill.input"


@dataclass(frozen=True)
class Study:
    """The input tables of a study, read with their declared schemas: ``study["trial_log"]``.

    If ``subjects`` is set, tables are filtered to those subjects' sessions. The Spark setting
    ``spark.voxelmill.input.<table>`` overrides a table with an upstream job's output, ``<store folder>/<table>``.
    """

    spark: SparkSession
    data_dir: str
    subjects: Collection[int] | None = None
    derived: Mapping[str, DataFrame] = field(default_factory=dict)

    def with_tables(self, **tables: DataFrame) -> "Study":
        """Return a copy of the study with the given tables overridden by derived DataFrames."""
        return replace(self, derived={**self.derived, **tables})

    def __getitem__(self, table: str) -> DataFrame:
        override_df = self._replaced(table)
        return self._of_subjects(
            self._from_files(table) if override_df is None else override_df
        )

    def stamped(self, table: str) -> DataFrame:
        """Read a table with a change-detection column, ``stamp``, that changes whenever a row may have changed.

        It hashes the source file's path, size and modification time, so no data columns need to be scanned. For an
        overridden table, the row contents are hashed instead.
        """
        if (override_df := self._replaced(table)) is not None:
            return self._of_subjects(
                override_df.selectExpr("*", "xxhash64(*) AS stamp")
            )
        metadata_hash = xxhash64(
            *(
                f"_metadata.file_{attr}"
                for attr in ("path", "size", "modification_time")
            )
        )
        return self._of_subjects(
            self._from_files(table).select("*", metadata_hash.alias("stamp"))
        )

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream, processing each arriving Parquet file once."""
        reader = self.spark.readStream.schema(SCHEMAS[table])
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming file source accepts a single file only if its path is a glob pattern.
        return reader.parquet(self._path("{" + table + "}"))

    def stored_columns(self, table: str) -> list[str]:
        """Return the columns in the Parquet file schema. Reading with a declared schema fills missing ones with null."""
        return self.spark.read.parquet(self._path(table)).columns

    def _from_files(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(self._path(table))

    def _replaced(self, table: str) -> DataFrame | None:
        if table in self.derived:
            return self.derived[table].to(StructType.fromDDL(SCHEMAS[table]))
        if override_path := self.spark.conf.get(f"{INPUT_SETTING}.{table}", None):
            store_path, _, table_name = override_path.rstrip("/").rpartition("/")
            return (
                Store(self.spark, store_path)
                .read(table_name)
                .to(StructType.fromDDL(SCHEMAS[table]))
            )
        return None

    def _of_subjects(self, df: DataFrame) -> DataFrame:
        if self.subjects is None or "session_id" not in df.columns:
            return df
        if "subject_id" in df.columns:
            return df.where(col("subject_id").isin(list(self.subjects)))
        return df.join(self["scan_sessions"], "session_id", "semi").select(*df.columns)

    def _path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"
