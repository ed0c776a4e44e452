"""Tests for local correlation against a per-window reference, and on a warped image with one injected defect."""

import numpy as np
import pytest

from tests.support.awkward_study import image_columns
from tests.support.tables import write_study
from voxelmill.functions.windows import window_correlations
from voxelmill.plans.anatomy import local_template_correlation, template_similarity
from voxelmill.sinks.store import Store


@pytest.mark.parametrize("radius", [0, 1, 2, 50])
@pytest.mark.parametrize("low, high", [(-32768, 32767), (32766, 32767)])
def test_summed_area_tables_match_per_window_correlations(radius, low, high):
    image, template = np.random.default_rng(radius).integers(
        low, high, (2, 5, 8, 7), np.int16, endpoint=True
    )
    image[:, :3], template[:, 5:] = high, low
    expected = []
    for centre in np.ndindex(image.shape):
        window = tuple(
            slice(max(coord - radius, 0), coord + radius + 1) for coord in centre
        )
        image_patch, template_patch = (
            values[window].astype(float).ravel() for values in (image, template)
        )
        expected.append(
            np.nan
            if not np.ptp(template_patch)
            else (
                np.corrcoef(image_patch, template_patch)[0, 1]
                if np.ptp(image_patch)
                else 0
            )
        )
    actual = window_correlations(image, template, radius, np.ones(image.shape, bool))
    assert np.allclose(actual, expected, rtol=0, atol=1e-12, equal_nan=True)


def test_detects_local_defect_missed_by_global_correlation(spark, tmp_path):
    template = np.pad(np.random.default_rng(0).integers(900, 1100, (16, 16, 16)), 3)
    defective_image = template.copy()
    defective_image[6:11, 8:13, 10:15] = 2000 - template[6:11, 8:13, 10:15]
    warps = [
        ("child", template * 3 + 40),
        ("child", defective_image),
        ("child", 0 * template),
        ("adult", template),
    ]
    images = [
        {"session_id": i, "image_kind": f"to_{target}"} | image_columns(warp)
        for i, (target, warp) in enumerate(warps)
    ]
    templates_by_name = {"child": template, "adult": 0 * template}
    templates = [
        {"template_name": name} | image_columns(image)
        for name, image in templates_by_name.items()
    ]
    data_dir = write_study(
        tmp_path / "data", {"anat_images": images * 2, "std_templates": templates}
    )

    scaled, defective, blank_image, blank_template = sorted(
        local_template_correlation(spark, data_dir, tmp_path).collect()
    )
    assert (
        template_similarity(spark, data_dir).where("session_id = 1").first().cc > 0.999
    )
    assert defective[4:] == (pytest.approx(-1), 12, 10, 8)
    assert scaled[2:] == (
        16**3,
        pytest.approx(1),
        pytest.approx(1),
        3,
        3,
        3,
    ) and blank_image[2:] == (16**3, 0, 0, 3, 3, 3)
    assert blank_template[2:] == (0, *[None] * 5)
    scores = (
        Store(spark, tmp_path / "local_correlation")
        .read("maps")
        .where("session_id = 1")
        .first()
        .score
    )
    assert np.reshape(scores, template.shape)[8, 10, 12] == defective.worst_cc
