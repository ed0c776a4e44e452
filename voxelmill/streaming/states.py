"""Metrics that the monitors compute over the full history of a session, run or hour.

Rows may arrive out of order and arbitrarily late, so no watermark or streaming state is used.
"""

from pyspark.sql import DataFrame

from voxelmill.functions.arrays import indices, total
from voxelmill.functions.columns import (
    derive_columns,
    literal,
    literals,
    aliased_columns,
    over,
)
from voxelmill.operators.quality import with_site
from voxelmill.protocol import RUN_KEY, VOLUME_KEY
from voxelmill.sources.scan_headers import NEEDED_SCANS, name_scans


def summarise_session_arrivals(headers: DataFrame) -> DataFrame:
    """Return each session's file count, missing scans, and time taken for all required scans to arrive."""
    required_scans = sorted(NEEDED_SCANS)
    first_arrivals_sql = ", ".join(
        f"min(if(scan_name = {literal(name)}, arrived_at, NULL))"
        for name in required_scans
    )
    aggregates = aliased_columns(
        n_files="count(*)",
        started="min(arrived_at)",
        firsts=f"array({first_arrivals_sql})",
    )
    columns = aliased_columns(
        n_needed="size(array_compact(firsts))",
        missing_scans=f"array_join(filter(array({literals(required_scans)}), (name, i) -> firsts[i] IS NULL), ',')",
        wait_s=f"""
            CASE WHEN size(array_compact(firsts)) = {len(required_scans)}
                 THEN double(cast(array_max(firsts) - started AS decimal(20, 6))) END""",
    )
    return (
        name_scans(headers)
        .groupBy("session_id")
        .agg(*aggregates)
        .select("session_id", "n_files", *columns)
    )


def detect_movement_alerts(fd: DataFrame) -> DataFrame:
    """Return one row per volume whose framewise displacement is an outlier."""
    return fd.where("is_outlier").select(*VOLUME_KEY, "fd")


def summarise_movement(fd: DataFrame) -> DataFrame:
    """Summarise each run's alerts, maximum framewise displacement and longest streak of low-motion volumes."""
    points = derive_columns(fd, is_calm="t > 0 AND fd IS NOT NULL AND NOT is_outlier")
    points = derive_columns(
        points, calm_for=f"t - max(if(is_calm, NULL, t)) {over(RUN_KEY, 't')}"
    )
    aggregates = aliased_columns(
        n_points="count(*)",
        n_alerts="count_if(is_outlier)",
        first_alert_t="min(t) FILTER (WHERE is_outlier)",
        max_fd="max(fd) FILTER (WHERE t > 0)",
        longest_calm="max(calm_for)",
    )
    return points.groupBy(*RUN_KEY).agg(*aggregates)


def compute_volume_signals(volumes: DataFrame) -> DataFrame:
    """Return each volume's acquisition hour, mean ``signal`` and slice dropout flag (``lost``), without voxel data."""
    slice_dropout_sql = f"exists({indices('nz')}, z -> array_max(slice(vox, z * nx * ny + 1, nx * ny)) = 0)"
    hour_fields_sql = ", ".join(
        f"{field}(acquired_at)" for field in ("year", "month", "day", "hour")
    )
    metrics = aliased_columns(
        hour_start=f"make_timestamp_ntz({hour_fields_sql}, 0, 0)",
        signal=f"{total('vox', '0L')} / size(vox)",
        lost=f"array_min(vox) = 0 AND {slice_dropout_sql}",
    )
    return volumes.select(*VOLUME_KEY, *metrics)


def aggregate_by_site_hour(volumes: DataFrame, scan_sessions: DataFrame) -> DataFrame:
    """Aggregate already deduplicated ``compute_volume_signals`` rows by site and hour."""
    aggregates = aliased_columns(
        n_volumes="count(*)",
        mean_signal="avg(signal)",
        n_blank="count_if(signal = 0)",
        n_dropouts="count_if(signal > 0 AND lost)",
    )
    return (
        with_site(volumes, scan_sessions).groupBy("site", "hour_start").agg(*aggregates)
    )
