"""Tests for raw log ingestion: outputs, quarantined records and rerun behaviour."""

import pandas as pd
import pyarrow.parquet as pq
import pytest
from tests.support.awkward_study import drop, log_text, trial_log
from tests.support.tables import arrow_table, assert_same_rows, write_study
from voxelmill.plans import events, logs
from voxelmill.sinks.store import Store

EVENT_KEY = ["session_id", "run", "ev_name", "seq"]


def test_log_round_trips_through_text(spark, tmp_path):
    rows = trial_log(6)
    data_dir = write_study(
        tmp_path / "data", {"log_drops": [drop(1, 6, 0, "\r\n".join(log_text(rows)))]}
    )
    logs.trial_log_upsert(spark, data_dir, tmp_path)
    assert_same_rows(
        Store(spark, tmp_path / "trial_store").read("trials"),
        arrow_table("trial_log", rows).to_pandas(),
    )


def test_upsert_ignores_stale_and_invalid_files(spark, tmp_path):
    newer_log, older_log = (
        "\n".join(log_text(trial_log(1)[:count])) for count in (7, 3)
    )
    batches = [
        [drop(2, 1, 10, newer_log)],
        [drop(1, 1, 0, older_log), drop(3, 1, 20, "")],
        [drop(2, 1, 10, newer_log)],
    ]
    for i, files in enumerate(batches):
        data_dir = write_study(
            tmp_path / f"data{i}", {"log_drops": files, "trial_log": trial_log(1)[:9]}
        )
        assert logs.trial_log_upsert(spark, data_dir, tmp_path).collect() == [
            (1, 2, 7, 0, 0, 2)
        ]
    assert Store(spark, tmp_path / "trial_store").read("trials").count() == 7


def test_only_newer_log_rewrites_session_and_archives_stale_files(spark, tmp_path):
    drops = [
        drop(session_id, session_id, 3, "\n".join(log_text(trial_log(session_id))))
        for session_id in (1, 6)
    ]
    data_dir = write_study(tmp_path / "data", {"log_drops": drops})
    text_dir = tmp_path / "event_files" / "text"

    def get_mtimes(session_id):
        return {
            path.name: path.stat().st_mtime_ns
            for path in (text_dir / str(session_id)).rglob("*")
            if path.is_file()
        }

    events.raw_logs_to_event_files(spark, data_dir, tmp_path)
    other_session_mtimes = get_mtimes(6)
    original_text = (text_dir / "1" / "wmfaces" / "WMFaces1_calm.txt").read_text()

    write_study(
        data_dir, {"log_drops": [drop(9, 1, 5, "\n".join(log_text(trial_log(1)[:2])))]}
    )
    assert events.raw_logs_to_event_files(spark, data_dir, tmp_path).count() == 2 * 73
    updated_mtimes = get_mtimes(1)
    assert (
        get_mtimes(6) == other_session_mtimes
        and len(updated_mtimes) == 73 + 1
        and (text_dir / "1" / "_DONE").read_text() == "9\n"
    )
    assert (
        "WMFaces1_calm-EMPTY.txt" in updated_mtimes
        and "WMFaces1_calm.txt" not in updated_mtimes
    )
    (archived_path,) = (tmp_path / "event_files" / "text.superseded").rglob(
        "WMFaces1_calm.txt"
    )
    assert archived_path.read_text() == original_text

    stale_rerun_df = events.raw_logs_to_event_files(
        spark, write_study(tmp_path / "old", {"log_drops": drops[:1]}), tmp_path
    )
    assert stale_rerun_df.groupBy("session_id").sum("n_lines").collect() == [(1, 3)]
    assert get_mtimes(1) == updated_mtimes


def test_matches_columns_by_pattern_and_emits_events_for_undeclared_filler(
    spark, tmp_path
):
    header = "Block Procedure[Block] TriggerWAIT.RTTime[Block] RecallITI2.RT ApuSimpson.OnsetTime"
    header += " ApuSimpson.OnsetToOnsetTime SimpsonsITI4a.OnsetTime ApuSimpson[OnsetTime] simpsononset"
    lines = [
        "1|WMFacesRun1|1000| x|3500|250|2000|9|9",
        "ragged",
        "8|GNGRun2and3|1000|0|4000||||",
        "2|WMFacesRun1|||||0||",
    ]
    body = "\n".join([header.replace(" ", "|"), *lines]).replace("|", "\t")
    data_dir = write_study(
        tmp_path / "data",
        {
            "log_drops": [
                drop(1, 1, 0, body),
                drop(2, 2, 0, "Block\tProcedure[Block]\n1\tx"),
            ]
        },
    )
    assert sorted(logs.log_columns_by_pattern(spark, data_dir, tmp_path).collect()) == [
        (1, 0, "ApuSimpsonOnsetTime", "WMFacesRun1", None, "3500"),
        (1, 0, "ApuSimpsonOnsetToOnsetTime", "WMFacesRun1", None, "250"),
        (1, 0, "NedSimpsonOnsetTime", "WMFacesRun1", "ned_simpson_onset_time", "2000"),
        (1, 0, "RecallITIRT2", "WMFacesRun1", None, " x"),
        (1, 1, "ApuSimpsonOnsetTime", "GNGRun2", None, "4000"),
        (1, 1, "RecallITIRT2", "GNGRun2", None, "0"),
        (1, 2, "NedSimpsonOnsetTime", "WMFacesRun1", "ned_simpson_onset_time", "0"),
    ]
    assert sorted(
        Store(spark, tmp_path / "log_columns").read("filler_events").collect()
    ) == [
        (1, "WMFaces1", "Simpson", 1, "ned", 1.0, None),
        (1, "WMFaces1", "Simpson", 2, "apu", 2.5, 0.25),
    ]
