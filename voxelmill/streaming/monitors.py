"""Streaming jobs.

Each job processes the files added to its input table since it last ran with the same ``out_dir``, and
returns the stored result. ``files_per_batch`` limits the micro-batch size. If ``every`` is set to a trigger
interval, such as ``"1 minute"``, the job keeps running instead of stopping.
"""

from pyspark.sql import DataFrame, SparkSession

from voxelmill.functions.columns import derive_columns
from voxelmill.operators.events import EVENT_KEY
from voxelmill.operators.motion import by_run, framewise_displacement
from voxelmill.plans.events import upsert_session_events
from voxelmill.plans.logs import validated_logs
from voxelmill.protocol import MOTION_PARAMETERS, RUN_KEY, SESSION_KEY, VOLUME_KEY
from voxelmill.sinks.store import Outputs
from voxelmill.sources.study import Study
from voxelmill.streaming import states
from voxelmill.streaming.runner import PART, SESSION_RANGE, keep_current, with_history

# Partition expression for the scanner monitor's history.
_YEAR_MONTH_SQL = "100 * year(hour_start) + month(hour_start)"


def stream_log_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream trial logs from the drop folder and upsert their events into ``streamed_events``.

    A newer valid file replaces all events of its session; an older or invalid one has no effect,
    regardless of processing order. Rejected records go to ``log_quarantine``.
    """
    outputs = Outputs(spark, out_dir)
    store = outputs.store("streamed_events", SESSION_KEY)

    def process_batch(batch_df: DataFrame) -> None:
        with validated_logs(batch_df, outputs) as validated:
            upsert_session_events(store, validated)

    keep_current(
        store,
        Study(spark, data_dir).stream("log_drops", files_per_batch),
        process_batch,
        every,
    )
    events = store.read("events").join(store.read("sessions"), "session_id")
    return events.select(
        *EVENT_KEY, "file_id", "task", "onset_s", "duration_s", "amplitude"
    )


def stream_scan_arrivals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track scanner deliveries and record each session's missing scans in ``scan_arrivals/sessions``.

    The stream is stateless: file names are persisted in ``files``, partitioned by session range, and only rows for the
    affected sessions are read and written.
    """
    store = Outputs(spark, out_dir).store("scan_arrivals", [PART, *SESSION_KEY])

    def process_batch(batch_df: DataFrame) -> None:
        with store.batch(replacing=batch_df) as batch:
            files = batch.write(
                "files", with_history(store, "files", batch_df), split_by=[PART]
            )
            batch.add(
                "sessions",
                derive_columns(
                    states.summarise_session_arrivals(files), part=SESSION_RANGE
                ),
            )

    deliveries = (
        Study(spark, data_dir).stream("scan_headers", files_per_batch).drop("body")
    )
    keep_current(
        store, derive_columns(deliveries, part=SESSION_RANGE), process_batch, every
    )
    return store.read("sessions").drop(PART)


def stream_motion_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream motion estimates, updating ``motion_alerts/alerts`` and the summary table ``motion_alerts/runs``.

    A run is recomputed whenever one of its estimates arrives, so late and duplicate rows are safe. The stream is
    stateless: estimates are persisted in ``points``, partitioned by session range, and only rows for the affected runs
    are read and written.
    """
    store = Outputs(spark, out_dir).store("motion_alerts", [PART, *RUN_KEY])

    def process_batch(batch_df: DataFrame) -> None:
        with store.batch(replacing=batch_df) as batch:
            points = batch.write(
                "points", with_history(store, "points", batch_df), split_by=[PART]
            )
            fd = framewise_displacement(by_run(points))
            batch.add(
                "alerts",
                derive_columns(states.detect_movement_alerts(fd), part=SESSION_RANGE),
            )
            batch.add(
                "runs",
                derive_columns(states.summarise_movement(fd), part=SESSION_RANGE),
            )

    estimates = derive_columns(
        Study(spark, data_dir).stream("motion_params", files_per_batch),
        part=SESSION_RANGE,
    )
    keep_current(
        store,
        estimates.select(*VOLUME_KEY, *MOTION_PARAMETERS, PART),
        process_batch,
        every,
    )
    return store.read("runs").drop(PART)


def stream_scanner_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain hourly scanner metrics per site in ``scanner_monitor/hours``. A late volume updates its acquisition hour.

    The stream is stateless: per-volume metrics are persisted in ``volumes``, partitioned by month, and only rows for
    the affected hours are read and written.
    """
    study = Study(spark, data_dir)
    store = Outputs(spark, out_dir).store("scanner_monitor", [PART, "hour_start"])

    def process_batch(batch_df: DataFrame) -> None:
        with store.batch(replacing=batch_df) as batch:
            volumes = batch.write(
                "volumes", with_history(store, "volumes", batch_df), split_by=[PART]
            )
            batch.add(
                "hours",
                derive_columns(
                    states.aggregate_by_site_hour(volumes, study["scan_sessions"]),
                    part=_YEAR_MONTH_SQL,
                ),
            )

    volume_signals = states.compute_volume_signals(
        study.stream("bold_volumes", files_per_batch)
    )
    keep_current(
        store,
        derive_columns(volume_signals, part=_YEAR_MONTH_SQL),
        process_batch,
        every,
    )
    return store.read("hours").drop(PART)
