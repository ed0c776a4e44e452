"""Jobs for structural image processing and registration to standard space."""

from pyspark.sql import DataFrame, SparkSession

from voxelmill.functions.columns import derive_columns, literals
from voxelmill.operators import anatomy, regions, registration, segmentation, stripping
from voxelmill.plans.models import load_or_fit_first_level_maps
from voxelmill.plans.scans import MASKS, Scans
from voxelmill.protocol import (
    CORRELATION_RADIUS,
    MASK_THRESHOLD,
    RUN_KEY,
    STUDY_TEMPLATE,
)
from voxelmill.sinks.store import Outputs
from voxelmill.sources.study import Study


def tissue_masks_from_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build white-matter, CSF and grey-matter masks from each label image, and erode them by one voxel.

    Writes the original and eroded masks as binary images to ``tissue_masks/masks``.
    """
    with Outputs(spark, out_dir).store("tissue_masks").batch() as batch:
        masks = batch.write(
            "masks", anatomy.tissue_masks(Study(spark, data_dir)["anat_images"])
        )
    return anatomy.tissue_voxels(masks)


def build_run_masks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, eroded: bool = False
) -> DataFrame:
    """Resample the brain, white-matter and CSF masks from each label image to the grid of every run.

    Writes ``run_masks/masks``, which other jobs can read in place of the supplied masks. Returns one row per imaged
    run and region, with the agreement between the derived and supplied masks and a ``status`` that reports why a mask
    is missing (``blank``, ``no_t1``, ``no_labels``) or that it is ``empty``. If ``eroded`` is set, the tissue masks are
    eroded first; a tissue that then covers less than half of every voxel keeps only its highest-coverage voxels.
    """
    study = Study(spark, data_dir)
    structural_masks = anatomy.tissue_masks(study["anat_images"])
    peaks = dict.fromkeys(MASKS, 1.0)
    if eroded:
        peaks |= dict.fromkeys(regions.TISSUES, MASK_THRESHOLD)
        structural_masks = derive_columns(
            structural_masks, **{roi: f"{roi}_core" for roi in regions.TISSUES}
        )
    with Outputs(spark, out_dir).store("run_masks").batch() as batch:
        transforms = batch.write(
            "links", _register_functional_images(study).drop("vox")
        )
        masks = batch.write(
            "masks", registration.resample_masks(structural_masks, transforms, peaks)
        )
        expected_masks = transforms.selectExpr(
            *RUN_KEY, f"explode(array({literals(MASKS)})) AS roi", "status"
        )
        scores = expected_masks.join(
            regions.compare_masks(masks, study["run_masks"]), [*RUN_KEY, "roi"], "left"
        )
        status_sql = """
            CASE WHEN status != 'ok' THEN status WHEN n_voxels IS NULL THEN 'no_labels'
                 WHEN n_voxels = 0 THEN 'empty' ELSE 'ok' END"""
        return batch.write("report", derive_columns(scores, status=status_sql))


def _register_functional_images(study: Study) -> DataFrame:
    return registration.register_functional_images(
        stripping.compute_mean_images(Scans(study).slabs), study["anat_images"]
    )


def tissue_segmentation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Segment each structural brain image into CSF, grey matter and white matter by intensity.

    Writes the three probability images and the white-matter mask to ``segmentation/images``, and the sessions whose
    fit did not converge to ``segmentation/unfinished``.
    """
    with Outputs(spark, out_dir).store("segmentation").batch() as batch:
        images = batch.write(
            "images",
            segmentation.segment_tissues(Study(spark, data_dir)["anat_images"]),
        )
        batch.add("unfinished", images.where("NOT converged").select("session_id"))
    return segmentation.explode_segmented_voxels(images)


def skull_strip_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the agreement between each structural image's two brain masks to detect failed skull stripping."""
    return anatomy.mask_agreement(Study(spark, data_dir)["anat_images"])


def template_similarity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute similarity metrics between each warped structural image and its template.

    Writes ``similarity/scores`` and a CSV copy to ``similarity/text``.
    """
    study = Study(spark, data_dir)
    with Outputs(spark, out_dir).store("similarity").batch() as batch:
        scores = batch.write(
            "scores",
            anatomy.template_similarity(study["anat_images"], study["std_templates"]),
        )
        batch.add_csv(
            "text", scores.withColumnsRenamed({"msq": "MSQ", "cc": "CC", "mi": "MI"})
        )
    return scores


def local_template_correlation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    radius: int = CORRELATION_RADIUS,
) -> DataFrame:
    """Compute the windowed correlation of each warped structural image with its template, and locate the worst match.

    A local misalignment barely affects the whole-image correlation. Writes ``local_correlation/maps``.
    """
    study = Study(spark, data_dir)
    with Outputs(spark, out_dir).store("local_correlation").batch() as batch:
        maps = batch.write(
            "maps",
            anatomy.local_correlation(
                study["anat_images"], study["std_templates"], radius
            ),
        )
    return maps.drop(*anatomy.SHAPE, "score", "has_window")


def study_template(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a study-specific template: the mean and spread of the warped brains across all subjects.

    Writes ``study_template/voxels``, and the mean and spread images to ``study_template/images``.
    """
    study = Study(spark, data_dir)
    with Outputs(spark, out_dir).store("study_template").batch() as batch:
        voxels = batch.write(
            "voxels",
            anatomy.study_template(study["anat_images"], study["std_templates"]),
        )
        batch.add("images", anatomy.template_images(voxels))
    return voxels


def register_to_template(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    maps_from: str | None = None,
) -> DataFrame:
    """Register structural images and runs to the templates, and resample the contrast maps to standard space.

    Writes to the ``registration`` store: aligned images and brain masks with their affines and inverses (``images``),
    functional-to-structural transforms (``run_links``), and images that were skipped or did not converge
    (``unfinished``). First-level maps are written to ``maps`` on the standard grid and to ``study_maps`` on the study
    template grid. Returns the affine and fit quality for each image and template. First-level models are fitted
    unless ``maps_from`` names a store to load the maps from.
    """
    study = Study(spark, data_dir)
    templates = study["std_templates"]
    with Outputs(spark, out_dir).store("registration").batch() as batch:
        structural = batch.cache(
            registration.register_structural_images(study["anat_images"], templates)
        )
        functional = batch.cache(_register_functional_images(study))
        images_future = batch.add(
            "images",
            registration.resample_to_templates(
                structural, functional, templates, study["run_masks"]
            ),
        )
        native_maps = load_or_fit_first_level_maps(study, maps_from)
        images = images_future.result()
        batch.add("run_links", registration.with_inverse_affine(functional))
        batch.add("unfinished", registration.get_failed_registrations(images))
        study_maps_future = batch.add(
            "study_maps",
            registration.resample_maps(native_maps, images, STUDY_TEMPLATE),
        )
        maps = batch.write("maps", registration.resample_maps(native_maps, images))
    return registration.build_alignment_report(
        images, maps.union(study_maps_future.result())
    )
