"""SparkSession configuration for the CLI, and temporary per-job overrides."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Let adaptive query execution (AQE) size the partitions of cached DataFrames as well.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Run-level rows are small but expensive to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # The plan description is regenerated after every stage; simple mode is sufficient.
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of every column operation slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single model job generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
}

ARROW_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BYTES = 4 << 20


def session_builder(app_name: str = "voxelmill") -> SparkSession.Builder:
    """Return a builder with the recommended settings. They do not affect results."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)


@contextmanager
def override_settings(
    spark: SparkSession, settings: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
