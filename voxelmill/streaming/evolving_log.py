"""Streaming maintenance of the full-width clean log, with schema evolution.

A new log can add a column or widen its type, and a corrected log can revert either change. The store therefore holds
undeclared values as strings, along with the types each session requires. The schema is resolved from that summary at
read time, so a delivery rewrites only its own session.
"""

from pyspark.sql import DataFrame, SparkSession

from voxelmill.operators import full_log
from voxelmill.plans.logs import validated_logs
from voxelmill.protocol import SESSION_KEY
from voxelmill.sinks.store import Outputs, Store
from voxelmill.sources.drop_folder import DropFolder
from voxelmill.sources.raw_logs import FILE_VERSION
from voxelmill.sources.study import Study
from voxelmill.streaming.runner import keep_current

STORE = "streamed_full_log"


def stream_full_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    raw_files: bool = False,
) -> DataFrame:
    """Update the ``full_width_clean_log`` table as trial logs arrive, and return a summary of its undeclared columns.

    Streams from ``log_drops`` or, with ``raw_files``, from the drop folder ``data_dir``, where empty files are skipped.
    A newer valid file replaces its session in ``streamed_full_log``, which ``read_full_log`` returns as one typed table.
    Columns are added, dropped, widened and narrowed to match the current files, regardless of processing order.
    Rejected records go to ``log_quarantine``.
    """
    outputs = Outputs(spark, out_dir)
    store = outputs.store(STORE, SESSION_KEY)

    def process_batch(batch_df: DataFrame) -> None:
        with validated_logs(batch_df, outputs) as validated:
            _upsert_sessions(store, validated.where("is_current"))

    if raw_files:
        logs = DropFolder(spark, data_dir).stream(files_per_batch).where("kind = 'log'")
    else:
        logs = Study(spark, data_dir).stream("log_drops", files_per_batch)
    keep_current(store, logs, process_batch, every)
    trials, columns = read_full_log(store)
    return full_log.describe_extra_columns(trials, store.read("sessions"), columns)


def read_full_log(store: Store) -> tuple[DataFrame, list[full_log.ExtraColumn]]:
    """Return the typed trials of all sessions and their undeclared columns. Safe to call while the stream is writing."""
    trials, type_widths = store.read_together("trials", "widths")
    columns = full_log.resolve_extra_columns(type_widths)
    return full_log.typed_trials(trials, columns), columns


def _upsert_sessions(store: Store, logs: DataFrame) -> None:
    newer_logs = store.newer_than("sessions", logs, FILE_VERSION)
    with store.batch(replacing=newer_logs) as batch:
        batch.add(
            "sessions",
            full_log.with_extra_names(newer_logs).select(
                *SESSION_KEY, *FILE_VERSION, "extra"
            ),
        )
        batch.add("widths", full_log.infer_type_widths(newer_logs))
        batch.add("trials", full_log.untyped_trials(newer_logs))
