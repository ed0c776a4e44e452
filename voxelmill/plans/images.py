"""Jobs that measure or transform functional images. Images are written as slabs (see ``operators.slabs``)."""

from pyspark.sql import DataFrame, SparkSession

from voxelmill.operators import (
    despiking,
    differences,
    intensity,
    motion,
    realignment,
    regions,
    smoothing,
    stripping,
    timing,
    voxel_maps,
)
from voxelmill.operators.slabs import (
    GRID_COLUMNS,
    check_run_integrity,
    to_voxels,
    with_masks,
)
from voxelmill.plans.scans import Scans
from voxelmill.protocol import (
    DUMMY_VOLUMES,
    RUN_KEY,
    SLICE_ORDER,
    SMOOTHING_HALF_WIDTH_MM,
)
from voxelmill.sinks.store import Outputs, materialise
from voxelmill.sources.study import Study


def image_integrity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    write_intact: bool = False,
) -> DataFrame:
    """Check each run for missing, wrongly shaped, duplicate and blank volumes.

    Jobs that only measure images fail on an invalid run. If ``write_intact`` is set, the volumes of valid runs are
    written to ``integrity/volumes``, which those jobs can read in place of ``bold_volumes``. Writes ``integrity/runs``.
    """
    volumes = Study(spark, data_dir)["bold_volumes"]
    with Outputs(spark, out_dir).store("integrity").batch() as batch:
        runs = batch.write("runs", check_run_integrity(volumes))
        if write_intact:
            invalid_runs = batch.write("broken", runs.where("problem IS NOT NULL"))
            batch.add("volumes", volumes.join(invalid_runs, list(RUN_KEY), "anti"))
    return runs


def skull_strip_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Skull-strip each run using a brain mask computed from its mean image.

    Writes ``skull_stripped/masks``, which other jobs can read in place of ``run_masks``, the stripped ``images``, and
    the runs whose mask is ``empty``. Returns each voxel's mean and whether it is inside the brain mask.
    """
    slabs = Scans(Study(spark, data_dir)).slabs
    with Outputs(spark, out_dir).store("skull_stripped").batch() as batch:
        brain_masks = batch.write(
            "means", stripping.compute_brain_masks(stripping.compute_mean_images(slabs))
        )
        batch.add("masks", stripping.to_run_masks(brain_masks))
        batch.add(
            "images",
            stripping.strip(
                with_masks(slabs, stripping.to_run_masks(brain_masks), "brain")
            ),
        )
        batch.add(
            "empty",
            brain_masks.where("NOT array_contains(is_brain, true)").select(*RUN_KEY),
        )
    return to_voxels(brain_masks, "mean_value", "is_brain")


def tsnr_maps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each run's temporal mean, standard deviation, maximum and tSNR maps. Writes ``tsnr/maps``."""
    with Outputs(spark, out_dir).store("tsnr").batch() as batch:
        maps = batch.write(
            "maps",
            voxel_maps.compute_temporal_maps(Scans(Study(spark, data_dir)).slabs),
        )
    return to_voxels(maps, *voxel_maps.TEMPORAL_MAPS)


def voxel_variance_maps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each run's temporal, volume-to-volume and peak variance maps. Writes ``variance/maps``."""
    with Outputs(spark, out_dir).store("variance").batch() as batch:
        maps = batch.write(
            "maps",
            voxel_maps.compute_variance_maps(Scans(Study(spark, data_dir)).slabs),
        )
    return to_voxels(maps, *voxel_maps.VARIANCE_MAPS)


def time_difference_analysis(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    write_images: bool = False,
) -> DataFrame:
    """Compute the time series of mean intensity and volume-to-volume variance for each run.

    Writes ``time_differences/volumes`` and ``time_differences/slices``. If ``write_images`` is set, also writes
    the squared difference of each pair of consecutive volumes to ``time_differences/images``.
    """
    slabs = Scans(Study(spark, data_dir)).slabs
    with Outputs(spark, out_dir).store("time_differences").batch() as batch:
        if write_images:
            batch.add("images", differences.difference_images(slabs))
        slices = batch.write("slices", differences.slice_series(slabs))
        return batch.write("volumes", differences.volume_differences(slices))


def slice_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each slice's mean squared difference between consecutive volumes."""
    return differences.slice_differences(
        differences.slice_series(Scans(Study(spark, data_dir)).slabs)
    )


def slice_variance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each slice's minimum, mean and maximum change over time, and the volume where the change peaks."""
    return differences.slice_profiles(
        differences.slice_series(Scans(Study(spark, data_dir)).slabs)
    )


def intensity_normalisation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each run's robust intensity threshold, automatic mask and median brain intensity.

    Writes the automatic masks and their in-mask intensity histograms to ``intensity/masks``.
    """
    masks = intensity.analysis_masks(Scans(Study(spark, data_dir)).slabs)
    with Outputs(spark, out_dir).store("intensity").batch() as batch:
        return intensity.normalisation(batch.write("masks", masks))


def approx_intensity_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's intensity percentiles and robust threshold in one pass, without sorting or shuffling images.

    Uses a histogram with one bin per intensity level, so the estimates have no rank error.
    """
    volumes = Scans(Study(spark, data_dir)).volumes
    return intensity.percentiles(
        volumes, materialise(intensity.find_duplicate_volumes(volumes))
    )


def tissue_mean_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the mean white-matter and CSF signals from each volume.

    Writes both series per run to ``tissue_means/series``, and missing or empty masks to
    ``tissue_means/unusable_masks``.
    """
    scans = Scans(Study(spark, data_dir))
    with Outputs(spark, out_dir).store("tissue_means").batch() as batch:
        batch.add("unusable_masks", regions.unusable_masks(scans.lengths, scans.masks))
        return regions.tissue_series(batch.write("series", scans.tissue_means))


def masked_voxel_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write brain voxels in long format to ``voxel_table/voxels``, and return mass and centre of mass as a check."""
    with Outputs(spark, out_dir).store("voxel_table").batch() as batch:
        voxels = batch.write(
            "voxels", regions.brain_voxels(Scans(Study(spark, data_dir)).brain_slabs)
        )
    return regions.centres_of_mass(voxels)


def out_of_body_signal(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the background signal outside the body, where scanner spikes are visible.

    Writes the out-of-body mask and the masked image to ``out_of_body/images``.
    """
    scans = Scans(Study(spark, data_dir))
    with Outputs(spark, out_dir).store("out_of_body").batch() as batch:
        background = batch.write(
            "images",
            regions.measure_outside_body(
                regions.with_outside_mask(scans.slabs, scans.masks)
            ),
        )
    return regions.outside_signal(background)


def despike_voxels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Shrink spikes in each brain voxel's time series towards its median, and measure its spikiness.

    Writes the despiked and spikiness images to ``despiked/images``.
    """
    with Outputs(spark, out_dir).store("despiked").batch() as batch:
        images = batch.write(
            "images", despiking.despike(Scans(Study(spark, data_dir)).brain_slabs)
        )
    return to_voxels(images, *despiking.DESPIKE_MAPS, inside="brain")


def despike_about_trend(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a robust low-frequency trend to each brain voxel and shrink spikes towards it, preserving drift.

    Writes the despiked and spikiness images to ``trend_despiked/images``. Runs too short to fit a trend pass through
    unchanged and are reported in ``trend_despiked/runs``. Unconverged fits are listed in ``trend_despiked/unconverged``.
    """
    with Outputs(spark, out_dir).store("trend_despiked").batch() as batch:
        images = batch.write(
            "images",
            despiking.despike_about_trend(Scans(Study(spark, data_dir)).brain_slabs),
        )
        batch.add("runs", despiking.trend_report(images))
        batch.add(
            "unconverged", to_voxels(images, "abs_residual", inside="unconverged")
        )
    return to_voxels(images, *despiking.TREND_MAPS, inside="fitted")


def smooth_volumes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    half_width_mm: float = SMOOTHING_HALF_WIDTH_MM,
) -> DataFrame:
    """Apply edge-preserving smoothing to each volume within the brain mask. Writes ``smoothed/images``."""
    scans = Scans(Study(spark, data_dir))
    with Outputs(spark, out_dir).store("smoothed").batch() as batch:
        brain_slabs = with_masks(scans.halo_slabs, scans.masks, "brain")
        images = batch.write("images", smoothing.smooth(brain_slabs, half_width_mm))
    return to_voxels(images, *smoothing.SMOOTH_MAPS, inside="brain")


def slice_timing_correction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    slice_order: timing.SliceOrder = SLICE_ORDER,
) -> DataFrame:
    """Shift each slice in time to the start of its volume. Writes ``slice_timed/images``."""
    with Outputs(spark, out_dir).store("slice_timed").batch() as batch:
        images = batch.write(
            "images",
            timing.correct_slice_timing(
                Scans(Study(spark, data_dir)).slabs, slice_order
            ),
        )
    return timing.summarise_timing_shifts(images)


def realign_volumes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    slice_order: timing.SliceOrder = SLICE_ORDER,
) -> DataFrame:
    """Correct head motion and slice timing across all runs of a task, and return the motion estimates.

    Writes each realigned volume with its six motion parameters to ``realigned/volumes``, which other jobs can
    read in place of both ``bold_volumes`` and ``motion_params``. Each run's ``.par`` file is written under
    ``realigned/text``, and volumes with unreliable motion estimates are listed in ``realigned/doubtful``.
    """
    with Outputs(spark, out_dir).store("realigned").batch() as batch:
        volumes = batch.write(
            "volumes",
            realignment.realign(Study(spark, data_dir)["bold_volumes"], slice_order),
        )
        batch.add_text("text", motion.estimate_files(realignment.pose_series(volumes)))
        batch.add("doubtful", realignment.find_failed_realignments(volumes))
    return volumes.drop("subject_id", "acquired_at", "vox", *GRID_COLUMNS)


def merge_task_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_dummies: int = DUMMY_VOLUMES,
) -> DataFrame:
    """Concatenate runs into one image per session and task, dropping their dummy volumes.

    Writes ``merged_runs/images``, and the source of each volume to ``merged_runs/index``.
    """
    volumes = Study(spark, data_dir)["bold_volumes"]
    with Outputs(spark, out_dir).store("merged_runs").batch() as batch:
        merged = batch.write("images", timing.concatenate_task_runs(volumes, n_dummies))
        return batch.write("index", timing.build_merged_index(merged, n_dummies))
