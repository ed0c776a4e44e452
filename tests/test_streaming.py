"""Streaming results match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import random
import time

import pyarrow.parquet as pq
import pytest
from tests.support.tables import write_study
from voxelmill.protocol import MOTION_PARAMETERS
from voxelmill.streaming import monitors

STREAM_SOURCE_TABLES = {
    "stream_log_events": "log_drops",
    "stream_scan_arrivals": "scan_headers",
    "stream_motion_alerts": "motion_params",
    "stream_scanner_monitor": "bold_volumes",
}


@pytest.mark.parametrize("name, table", STREAM_SOURCE_TABLES.items())
def test_stream_without_input_files_returns_empty_dataframe(
    spark, tmp_path, name, table
):
    for table_name in (table, "scan_sessions"):
        (tmp_path / f"{table_name}.parquet").mkdir()
    assert getattr(monitors, name)(spark, tmp_path).isEmpty()


def test_late_row_reads_only_its_partition_and_rewrites_only_its_run(spark, tmp_path):
    def make_motion_row(session_id, t, tx=0.0):
        return {
            "session_id": session_id,
            "run": "Rest",
            "t": t,
            **dict.fromkeys(MOTION_PARAMETERS, 0.0),
            "tx": tx,
        }

    initial_rows = [
        make_motion_row(session_id, t) for session_id in (1, 2, 50_000) for t in (0, 2)
    ]
    data_dir = write_study(tmp_path / "data", {"motion_params": initial_rows})
    points_dir = tmp_path / "motion_alerts" / "points"
    monitors.stream_motion_alerts(spark, data_dir, tmp_path)
    # Corrupt the unrelated partition so that any attempt to read it fails.
    (unrelated_file,) = points_dir.glob("batch=1/part=5/*.parquet")
    unrelated_file.write_bytes(b"not parquet")

    summary_df = monitors.stream_motion_alerts(
        spark,
        write_study(data_dir, {"motion_params": [make_motion_row(1, 1, 4.0)]}),
        tmp_path,
    )
    assert dict(summary_df.select("session_id", "n_alerts").collect()) == {
        1: 2,
        2: 0,
        50_000: 0,
    }
    assert pq.read_table(points_dir / "batch=2")["session_id"].to_pylist() == [1, 1, 1]
    assert not (tmp_path / "motion_alerts" / "_stream" / "state").exists()
