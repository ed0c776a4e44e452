"""Tests that volumes are ingested into the image store regardless of arrival order, batching or restarts."""

import pytest

from tests.support.awkward_study import volume_rows
from tests.support.image_store import assert_stored_rows_equal, random_volumes
from tests.support.tables import setting, write_study
from voxelmill.operators.slabs import SLAB_VOXELS_SETTING
from voxelmill.plans.image_store import FOLDER, ImageStore
from voxelmill.sinks.store import Store
from voxelmill.streaming.image_intake import BACKLOG_STORE, stream_image_store


def test_buffers_out_of_order_volumes_and_quarantines_conflicts(
    spark, tmp_path, monkeypatch
):
    late_middle_rows, late_first_rows, complete_rows = (
        volume_rows(session_id, "Rest", random_volumes(session_id, 6))
        for session_id in (1, 2, 3)
    )
    conflicting_rows = volume_rows(1, "Rest", random_volumes(7, 8))
    wrong_grid_rows = volume_rows(1, "Rest", random_volumes(8, 8, nz=1))
    output_dir = tmp_path / "out"
    original_load = ImageStore.load

    def ingest(rows):
        data_dir = write_study(
            tmp_path / "data", {"bold_volumes": rows} if rows else {}
        )
        runs = stream_image_store(spark, data_dir, output_dir, n_buckets=3).collect()
        return {
            run.session_id: (run.n_volumes, run.n_waiting, run.n_refused)
            for run in runs
        }

    def load_then_fail(*args):
        original_load(*args)
        raise RuntimeError("stopped between the image store and the backlog")

    with setting(spark, SLAB_VOXELS_SETTING, 25):
        initial_counts = ingest(
            late_middle_rows[:2]
            + late_middle_rows[3:5] * 2
            + late_first_rows[:0:-1]
            + complete_rows
        )
    assert initial_counts == {1: (2, 2, 0), 2: (0, 5, 0), 3: (6, 0, 0)}
    image_store = ImageStore(spark, output_dir / FOLDER)
    assert_stored_rows_equal(image_store, late_middle_rows[:2] + complete_rows)

    invalid_rows = [
        conflicting_rows[1],
        conflicting_rows[3],
        wrong_grid_rows[6],
        conflicting_rows[7] | {"vox": [1]},
    ]
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped between"
    ):
        patch.setattr(ImageStore, "load", load_then_fail)
        ingest(
            [
                late_middle_rows[5],
                late_middle_rows[2],
                late_first_rows[0],
                complete_rows[4],
                *invalid_rows * 2,
            ]
        )
    assert ingest([]) == {1: (6, 0, 4), 2: (6, 0, 0), 3: (6, 0, 0)}
    assert_stored_rows_equal(
        image_store, late_middle_rows + late_first_rows + complete_rows
    )
    assert dict(image_store.runs().select("session_id", "load").collect()) == {
        1: 2,
        2: 2,
        3: 1,
    }
    assert sorted(
        Store(spark, output_dir / BACKLOG_STORE)
        .read("volumes")
        .select("t", "reason")
        .collect()
    ) == [
        (1, "conflicting_copy"),
        (3, "conflicting_copy"),
        (6, "other_grid"),
        (7, "ill_fitting"),
    ]


def test_handles_empty_input_after_interrupted_store_creation(spark, tmp_path):
    (tmp_path / FOLDER).mkdir()
    (tmp_path / FOLDER / "_layout.json.draft").write_text("{")
    assert stream_image_store(
        spark, write_study(tmp_path / "data", {}), tmp_path
    ).isEmpty()
