"""Tests that stores commit batches atomically, overwrite by key and never delete files."""

import pytest

from voxelmill.sinks.store import Outputs, Store
from voxelmill.sinks.text_files import write_text_files


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "a folder", key=["session_id"])


def rows(store, *pairs):
    return store.spark.createDataFrame(list(pairs), "session_id int, value string")


def write(store, *pairs, replacing=None, split_by=()):
    keys_df = (
        None if replacing is None else rows(store, *((key, None) for key in replacing))
    )
    with store.batch(replacing=keys_df) as batch:
        return batch.write("rows", rows(store, *pairs), split_by)


def read_sorted_rows(store):
    return sorted(store.read("rows").collect())


def test_batch_overwrites_all_rows_or_only_given_keys(store):
    first_batch_df = write(store, (1, "a"), (1, "b"), (2, "c"), (3, "d"))
    write(store, (1, "e"), (4, "f"), replacing=[1, 2, 4])
    assert read_sorted_rows(store) == [(1, "e"), (3, "d"), (4, "f")]
    write(store, (2, "g"), replacing=[2])
    assert read_sorted_rows(store) == [(1, "e"), (2, "g"), (3, "d"), (4, "f")]
    write(store, (9, "z"))
    assert read_sorted_rows(store) == [(9, "z")]
    assert first_batch_df.count() == 4


def test_failed_batch_is_not_visible_to_readers(store):
    with pytest.raises(FileNotFoundError):
        store.read("rows")
    write(store, (1, "a"))
    with pytest.raises(Exception, match="made-up failure"), store.batch() as batch:
        batch.write("rows", rows(store, (1, "half")))
        batch.add(
            "other",
            rows(store, (1, "x")).selectExpr(
                "string(raise_error('made-up failure')) AS value"
            ),
        )
    assert read_sorted_rows(store) == [(1, "a")]
    write(store, (2, "b"), replacing=[2])
    assert read_sorted_rows(store) == [(1, "a"), (2, "b")]


@pytest.mark.parametrize("split_by", [(), ["value"]])
def test_compaction_preserves_rows_and_partitioning(store, split_by):
    for key in range(3):
        write(store, (key % 2, str(key)), replacing=[key % 2], split_by=split_by)
    store.compact()
    assert read_sorted_rows(store) == [(0, "2"), (1, "1")]
    assert all("batch=4" in path for path in store.read("rows").inputFiles())
    write(store, (1, "x"), replacing=[1], split_by=split_by)
    assert read_sorted_rows(store) == [(0, "2"), (1, "x")]


def test_compaction_skips_large_old_batches(store):
    for key in range(5):
        write(store, (key, "old"), replacing=[key])
    store.compact()
    write(store, (1, "first"), replacing=[0, 1])
    write(store, (1, "second"), replacing=[1])
    store.compact(max_batches=2)
    assert read_sorted_rows(store) == [
        (1, "second"),
        (2, "old"),
        (3, "old"),
        (4, "old"),
    ]
    assert {path.split("batch=")[1][0] for path in store.read("rows").inputFiles()} == {
        "6",
        "9",
    }


def test_newer_than_returns_only_later_versions_and_new_keys(store):
    write(store, (1, "m"), (2, "m"), (3, "m"), (4, None))
    incoming_df = rows(store, (1, "a"), (2, "m"), (3, "z"), (4, "a"), (5, "a"))
    assert sorted(store.newer_than("rows", incoming_df, ["value"]).collect()) == [
        (3, "z"),
        (4, "a"),
        (5, "a"),
    ]


def test_outputs_default_to_unique_paths_under_checkpoint_dir(spark):
    first_path = Outputs(spark).path
    second_path = Outputs(spark).path
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_text_files_are_written_with_exact_names(spark, tmp_path):
    files = {"1/gng/a.txt": "1 2\n", "1/gng/b-EMPTY.txt": "", "2/ü.gz": "plain"}
    for _ in range(2):
        write_text_files(
            spark.createDataFrame(list(files.items()), ["file_path", "file_text"]),
            tmp_path / "a b",
        )
    for folders in ([tmp_path / "a b"], (tmp_path / "a b.superseded").iterdir()):
        written_files = [
            (path, folder)
            for folder in folders
            for path in folder.rglob("*")
            if path.is_file()
        ]
        assert {
            str(path.relative_to(folder)): path.read_text()
            for path, folder in written_files
        } == files
