"""Tests that the full-width clean log preserves all columns and values, with types compatible across files."""

import csv

from tests.support.awkward_study import drop
from tests.support.drop_folder import write_drop_file
from tests.support.tables import assert_same_rows, write_study
from voxelmill.plans.logs import clean_log_files, full_width_clean_log
from voxelmill.sinks.store import Store
from voxelmill.streaming.evolving_log import STORE, read_full_log, stream_full_log

# Each tuple holds a column header followed by its values for two rows.
FIRST_LOG_COLUMNS = [
    ("Count", "007", "7"),
    ("Block", "8", "1"),
    ("Procedure[Block]", "GNGRun2and3", "GNGRun1"),
    ("Big", "999999999999999999", "999999999999999998"),
    ("Rate", "1", "-0"),
    ("Note", "12", "13"),
    ("note", 'a "quoted", text', " padded "),
    ("No.te", "ignored", "ignored"),
    ("session_id", "-1", ""),
    ("Batch", "1e999", "1"),
    ("a `b` ${c}*'", "", ""),
    ("[]", "nameless", "nameless"),
]
SECOND_LOG_COLUMNS = [
    ("Block", "1", "1"),
    ("Procedure[Block]", "", ""),
    ("Rate", "1.50", "15e-1"),
    ("Note", "é", "z"),
]


def make_log_text(columns: list[tuple], bad_line: str = "") -> str:
    return "\n".join([*("\t".join(cells) for cells in zip(*columns)), bad_line])


def test_handles_empty_input_and_production_width_logs(spark, tmp_path):
    assert full_width_clean_log(spark, write_study(tmp_path, {})).isEmpty()
    wide_columns = [
        *SECOND_LOG_COLUMNS[:2],
        *((f"Screen{i}.OnsetTime", str(i), "") for i in range(600)),
    ]
    profile_df = full_width_clean_log(
        spark,
        write_study(
            tmp_path, {"log_drops": [drop(1, 1, 0, make_log_text(wide_columns))]}
        ),
    )
    assert dict(profile_df.select("clean_name", "max_number").collect()) == {
        f"Screen{i}OnsetTime": i for i in range(600)
    }


def test_streaming_schema_widens_and_narrows_without_rewriting_other_sessions(
    spark, tmp_path
):
    drop_dir = tmp_path / "drop"
    store = Store(spark, tmp_path / STORE)

    def ingest_and_get_types(*files: dict) -> dict[str, str]:
        for file in files:
            write_drop_file(drop_dir, file)
        stream_full_log(spark, str(drop_dir), tmp_path, raw_files=True)
        return {
            column.clean_name: column.data_type for column in read_full_log(store)[1]
        }

    first_file = drop(1, 1, 1, make_log_text(FIRST_LOG_COLUMNS))
    second_file = drop(2, 2, 1, make_log_text([*SECOND_LOG_COLUMNS, ("New", "x", "")]))
    initial_types = ingest_and_get_types(first_file)
    widened_types = ingest_and_get_types(second_file)
    assert (initial_types["Rate"], initial_types["Note"]) == ("bigint", "bigint")
    assert widened_types == initial_types | {
        "Rate": "double",
        "Note": "string",
        "New": "string",
    }
    full_width_clean_log(
        spark,
        write_study(tmp_path / "data", {"log_drops": [first_file, second_file]}),
        tmp_path / "at_once",
    )
    streamed_df = read_full_log(store)[0]
    batch_df = Store(spark, tmp_path / "at_once" / "full_log").read("trials")
    assert streamed_df.dtypes == batch_df.dtypes
    assert_same_rows(streamed_df, batch_df)

    corrected_file = drop(
        3, 2, 5, make_log_text([*SECOND_LOG_COLUMNS[:2], ("Rate", "2", "3")])
    )
    stale_file = drop(4, 1, 0, make_log_text(SECOND_LOG_COLUMNS))
    assert (
        ingest_and_get_types(
            corrected_file, stale_file, drop(5, 1, 9, "no;usable;header\n1;2;3")
        )
        == initial_types
    )
    rates_df = read_full_log(store)[0].orderBy("session_id", "line_no").select("Rate")
    assert [rate for (rate,) in rates_df.collect()] == [1, 0, 2, 3]
    assert (
        spark.read.parquet(f"{store.path}/trials").where("session_id = 1").count() == 2
    )
