"""Tests that realignment and registration recover known synthetic motion and warps."""

import numpy as np
import pytest

from tests.support import brute_force
from tests.support.awkward_study import head, image_columns, volume_rows
from tests.support.tables import as_pandas, assert_same_rows, setting, write_study
from voxelmill.functions.resampling import warp
from voxelmill.operators import realignment, registration, stripping, timing
from voxelmill.plans import anatomy, images, outliers
from voxelmill.plans.scans import Scans
from voxelmill.sinks.store import Store
from voxelmill.sources.study import INPUT_SETTING, Study

SHAPE = (16, 20, 18)


def rotate_image(image, angle):
    """Rotate an image by ``angle`` radians about the z axis through its centre."""
    affine = np.eye(4)
    centre = (np.array(image.shape[::-1]) - 1) / 2
    affine[:2, :2] = [[np.cos(angle), np.sin(angle)], [-np.sin(angle), np.cos(angle)]]
    affine[:3, 3] = centre - affine[:3, :3] @ centre
    return warp(image[None], affine, image.shape)[0]


@pytest.fixture(scope="module")
def moved_study(tmp_path_factory):
    baseline = head(SHAPE)
    shifted = head(SHAPE, shift=(0.6, -0.3, 0.2))
    rows = volume_rows(1, "GNG1", np.zeros((2, *SHAPE)))
    rows += volume_rows(1, "GNG2", np.array([baseline] * 3 + [shifted] * 5))
    rows += volume_rows(1, "GNG3", np.array([1.1 * rotate_image(baseline, 0.05)] * 2))
    rows += volume_rows(1, "Rest", np.zeros((1, *SHAPE)))
    return write_study(
        tmp_path_factory.mktemp("moved"), {"bold_volumes": rows + rows[4:7]}
    )


def test_realignment_recovers_motion_within_and_across_runs(
    spark, moved_study, tmp_path
):
    motion_df = as_pandas(
        images.realign_volumes(spark, moved_study, tmp_path)
    ).set_index(["run", "t"])
    parameters = motion_df[brute_force.MOTION_PARAMETERS]
    assert len(motion_df) == 13
    assert np.allclose(parameters.loc["GNG2", 2], 0)
    assert np.allclose(
        parameters.loc["GNG2", 5],
        [0, 0, 0, 1.8, -0.9, 0.6],
        atol=[0.003] * 3 + [0.05] * 3,
    )
    assert np.allclose(
        parameters.loc["GNG3", 1], [0, 0, 0.05, 0, 0, 0], atol=[0.004] * 3 + [0.05] * 3
    )
    assert parameters.loc["Rest", 0].isna().all()
    assert motion_df.rms_after["GNG2", 5] < motion_df.rms_before["GNG2", 5] / 4

    stored_volume = (
        Store(spark, tmp_path / "realigned")
        .read("volumes")
        .where("run = 'GNG2' AND t = 5")
        .first()
    )
    assert np.corrcoef(stored_volume.vox, head(SHAPE).ravel())[0, 1] > 0.999


def test_realignment_is_independent_of_chunk_size(spark, moved_study):
    volumes_df = Study(spark, moved_study)["bold_volumes"]
    unchunked_df, chunked_df = (
        realignment.realign(volumes_df, chunk_values=size).drop("vox")
        for size in (10**9, 1)
    )
    assert_same_rows(chunked_df, unchunked_df, atol=1e-3)


def test_blank_volumes_spikes_and_slice_dropout_cause_no_spurious_motion(
    spark, tmp_path
):
    series = head(SHAPE) + np.random.default_rng(0).normal(20, 5, (14, *SHAPE))
    series[:3], series[4, 8], series[9, 6:8], series[12] = 0, 0, 0, 0
    series[7, 9] += 400
    study_path = write_study(
        tmp_path / "data", {"bold_volumes": volume_rows(1, "Rest", series.clip(0))}
    )
    motion_df = as_pandas(
        images.realign_volumes(spark, study_path, tmp_path)
    ).sort_values("t")
    assert (
        list(motion_df.t[motion_df.status == "blank"])
        == list(motion_df.t[motion_df.rx.isna()])
        == [0, 1, 2, 12]
    )
    assert set(motion_df.status) == {"ok", "blank"}
    assert (
        motion_df[brute_force.MOTION_PARAMETERS].abs() @ [50, 50, 50, 1, 1, 1]
    ).max() < 0.5
    (par_file,) = (tmp_path / "realigned").glob("text/*/1/rest/Rest.par")
    assert np.allclose(
        np.loadtxt(par_file),
        motion_df[brute_force.MOTION_PARAMETERS],
        atol=1e-9,
        equal_nan=True,
    )


@pytest.mark.parametrize(
    "order, positions",
    [
        ("descending", [4, 3, 2, 1, 0]),
        ("interleaved", [0, 3, 1, 4, 2]),
        ([1, 2, 3, 4, 0], [4, 0, 1, 2, 3]),
    ],
)
def test_slice_delays_match_acquisition_order(order, positions):
    assert list(timing.compute_slice_delays(5, order) * 5) == positions


@pytest.mark.parametrize("order", ["sideways", [0, 1, 1]])
def test_rejects_invalid_slice_order(order):
    with pytest.raises(ValueError, match="not an order of 3 slices"):
        timing.compute_slice_delays(3, order)


def test_resamples_contrast_maps_to_standard_space(spark, tmp_path):
    adult_template = head((15, 17, 16))
    functional = head((12, 13, 14), shift=(-0.8, 0.5, 0), scale=0.85)
    structural = rotate_image(head((22, 24, 20), shift=(1, -1.5, 0.5), scale=0.9), 0.06)
    tables = {
        "std_templates": [
            {"template_name": "adult", **image_columns(adult_template)},
            {
                "template_name": "child",
                **image_columns(head((14, 16, 15), shift=(0.5, 0, 0), scale=0.9)),
            },
        ],
        "anat_images": [
            {
                "session_id": 1,
                "subject_id": 1,
                "image_kind": "t1",
                **image_columns(structural),
            }
        ],
        "bold_volumes": volume_rows(1, "GNG1", np.array([0 * functional, functional])),
    }
    study = Study(spark, write_study(tmp_path, tables))
    aligned_df = registration.resample_to_templates(
        registration.register_structural_images(
            study["anat_images"], study["std_templates"]
        ),
        registration.register_functional_images(
            stripping.compute_mean_images(Scans(study).slabs), study["anat_images"]
        ),
        study["std_templates"],
        study["run_masks"],
    )
    assert [
        row.cc > 0.99 for row in aligned_df.where("image_name = 't1'").collect()
    ] == [True, True]

    voxel_indices = np.flatnonzero(functional).tolist()
    values = functional[functional != 0].tolist()
    maps_df = spark.createDataFrame(
        [(1, "GNG1", 14, 13, 12, 30, [], [4], voxel_indices, [values], [values])],
        "session_id bigint, run string, nx int, ny int, nz int, dof int, left_out array<string>,"
        " contrast_nos array<int>, places array<int>, cope array<array<double>>, varcope array<array<double>>",
    )
    (resampled,) = registration.resample_maps(maps_df, aligned_df).collect()
    assert (resampled.contrast_nos, resampled.nx, resampled.ny, resampled.nz) == (
        [4],
        16,
        17,
        15,
    )
    image = np.zeros(adult_template.size)
    image[resampled.places] = resampled.cope[0]
    assert np.corrcoef(image, adult_template.ravel())[0, 1] > 0.97


def reference_resample(image, affine, shape):
    """Resample an image onto a grid by trilinear interpolation, computed as a weighted sum over all source voxels."""
    points = affine @ np.vstack(
        [np.indices(shape)[::-1].reshape(3, -1), np.ones(np.prod(shape))]
    )
    x, y, z = (
        np.clip(1 - abs(coords[:, None] - np.arange(n)), 0, 1)
        for coords, n in zip(points, image.shape[::-1])
    )
    return np.einsum("pz,py,px,zyx->p", z, y, x, image, optimize=True)


def test_sample_study_registers_to_templates_with_valid_inverse_transforms(
    spark, data_root, tmp_path
):
    results_df = as_pandas(
        anatomy.register_to_template(spark, str(data_root / "sf0.01"), tmp_path)
    )
    mean_cc = results_df.groupby(results_df.image_name == "t1").cc.mean()
    assert mean_cc[True] >= 0.97 and mean_cc[False] >= 0.9
    store = Store(spark, tmp_path / "registration")
    aligned = store.read("images").where("status = 'ok'").collect()
    assert all(
        np.allclose(np.dot(row.affine, row.inverse), np.eye(4))
        for row in aligned + store.read("run_links").collect()
    )
    correlations = [
        np.corrcoef(row.mask, row.vox)[0, 1]
        for row in aligned
        if row.mask and max(row.mask) > 0.5
    ]
    assert len(correlations) > 150 and np.median(correlations) > 0.9
    assert store.read("unfinished").count() >= (results_df.status != "ok").sum() > 0


def test_downstream_jobs_can_read_realigned_volumes(spark, moved_study, tmp_path):
    images.realign_volumes(spark, moved_study, tmp_path)
    before = (
        images.time_difference_analysis(spark, moved_study)
        .where("run = 'GNG2'")
        .groupBy()
        .max("volume_diff")
    )
    output_path = tmp_path / "realigned" / "volumes"
    with setting(spark, f"{INPUT_SETTING}.bold_volumes", output_path):
        after = (
            images.time_difference_analysis(spark, moved_study)
            .where("run = 'GNG2'")
            .groupBy()
            .max("volume_diff")
        )
    assert after.first()[0] < before.first()[0] / 4
    with setting(spark, f"{INPUT_SETTING}.motion_params", output_path):
        outliers_df = outliers.fd_outliers(spark, moved_study, threshold=1).where(
            "is_outlier"
        )
    assert set(outliers_df.select("run", "t").collect()) == {("GNG2", 3), ("GNG2", 4)}
