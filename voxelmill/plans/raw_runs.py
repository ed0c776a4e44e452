"""Jobs that produce preprocessed images and outlier regressors from unaligned scanner images alone."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from voxelmill.functions.columns import derive_columns, literal, aliased_columns
from voxelmill.functions.labels import run_to_task
from voxelmill.functions.shuffles import merge_join
from voxelmill.operators import (
    components,
    despiking,
    intensity,
    motion,
    outliers,
    outline,
    poses,
    preparation,
    realignment,
    regions,
    slabs,
    stripping,
)
from voxelmill.operators.fingerprints import fingerprint
from voxelmill.operators.timing import SliceOrder
from voxelmill.plans.incremental import compute_image_digests, refresh_stale_keys
from voxelmill.plans.outliers import write_noise_components
from voxelmill.plans.scans import Scans
from voxelmill.protocol import (
    BODY_EROSION_MM,
    BODY_MARGIN_MM,
    MOTION_PARAMETERS,
    PREPROCESSING_SETTINGS,
    RUN_KEY,
    SLICE_ORDER,
    TASK_KEY,
    VOLUME_KEY,
    WHOLE_HEAD_RADIUS_MM,
)
from voxelmill.sinks.store import Batch, Outputs, materialise
from voxelmill.sources.study import Study


@dataclass(frozen=True)
class _PreprocessingConfig:
    """Preprocessing options. ``background`` returns the raw slabs with the ``outside`` mask used for noise detection."""

    slice_order: SliceOrder
    background: Callable[[Scans], DataFrame]
    despike: despiking.Despiker = despiking.despike_series
    with_rms: bool = False
    # Additional fingerprint inputs; changing any of them invalidates the stored runs.
    settings: tuple[float, ...] = ()


def preprocess_raw_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    slice_order: SliceOrder = SLICE_ORDER,
) -> DataFrame:
    """Realign, mask, despike and smooth the runs in ``raw_volumes``, and detect their outlier volumes.

    Head poses, brain masks and noise components are all estimated from the images. The store ``raw_prepared`` holds the
    ``realigned`` volumes with their poses, the ``masks``, the masked, despiked and smoothed ``images``, metrics
    for all ``volumes``, and the ``runs`` with their outlier lists and ``status``. Each run's ``.par`` file and spike
    regressors go under ``text``. An invalid run does not block the others, and up-to-date tasks are skipped.

    Returns the per-volume metrics. ``residual_mad`` measures the variation left in brain voxels after realignment.
    """
    config = _PreprocessingConfig(slice_order, _mask_background_by_intensity)
    return _refresh_runs(
        Study(spark, data_dir), Outputs(spark, out_dir), "raw_prepared", config
    )


def preprocess_restless_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    slice_order: SliceOrder = SLICE_ORDER,
    erosion_mm: float = BODY_EROSION_MM,
    margin_mm: float = BODY_MARGIN_MM,
) -> DataFrame:
    """Run the ``preprocess_raw_runs`` pipeline with methods suited to high head motion and scanner drift.

    Scanner spikes are detected outside the margin from ``body_outline_margin``, voxels are despiked as in
    ``despike_about_trend``, and every volume gets ``fdrms`` and ``abs_rms`` from the run's own realignment, as in
    ``pose_rms_outliers``. The store ``restless_prepared`` has the same tables, plus both series as files under ``rms``.
    Runs with no voxels outside their outline have no scanner spikes; runs too short to fit a trend are not despiked.
    """
    config = _PreprocessingConfig(
        slice_order,
        partial(_mask_background_by_margin, erosion_mm=erosion_mm, margin_mm=margin_mm),
        despiking.despike_series_about_trend,
        with_rms=True,
        settings=(float(erosion_mm), float(margin_mm), WHOLE_HEAD_RADIUS_MM),
    )
    return _refresh_runs(
        Study(spark, data_dir), Outputs(spark, out_dir), "restless_prepared", config
    )


def body_outline_margin(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    erosion_mm: float = BODY_EROSION_MM,
    margin_mm: float = BODY_MARGIN_MM,
) -> DataFrame:
    """Compute each unaligned run's body outline, with a margin that excludes the head's edge from noise detection.

    The store ``body_outline`` holds the ``outlines``, the out-of-body ``masks``, the ``images`` restricted to them, and
    the ``unusable`` runs that have an empty core or no voxels outside the body.
    """
    volumes = Study(spark, data_dir)["raw_volumes"]
    with Outputs(spark, out_dir).store("body_outline").batch() as batch:
        outlines = batch.write(
            "outlines",
            outline.body_outlines(
                _compute_unaligned_brain_masks(volumes), erosion_mm, margin_mm
            ),
        )
        batch.add("masks", outline.out_of_body_masks(outlines))
        batch.add(
            "images",
            regions.measure_outside_body(
                outline.with_outside_mask(slabs.to_slabs(volumes), outlines)
            ),
        )
        batch.add("unusable", outline.unusable_outlines(outlines))
    return slabs.to_voxels(outlines, *outline.OUTLINE_MAPS)


def scanner_noise_beyond_margin(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    erosion_mm: float = BODY_EROSION_MM,
    margin_mm: float = BODY_MARGIN_MM,
) -> DataFrame:
    """Detect scanner spikes in the unaligned runs as in ``scanner_noise_ica``, but only outside the body margin.

    Writes the same ``components``, ``lists`` and ``unfinished`` tables to ``margin_noise``. A run with no voxels
    outside its outline produces no rows.
    """
    study = Study(spark, data_dir)
    scans = Scans(study.with_tables(bold_volumes=study["raw_volumes"]))
    with Outputs(spark, out_dir).store("margin_noise").batch() as batch:
        return write_noise_components(
            batch,
            _mask_background_by_margin(scans, erosion_mm, margin_mm),
            scans.lengths,
        )


def _refresh_runs(
    study: Study, outputs: Outputs, name: str, config: _PreprocessingConfig
) -> DataFrame:
    """Preprocess runs that are missing or stale in the store ``name``, and return per-volume metrics for all runs."""
    store = outputs.store(name, RUN_KEY)
    settings = [config.slice_order, *PREPROCESSING_SETTINGS, *config.settings]

    def process_batch(batch: Batch, pending_runs: DataFrame) -> None:
        _preprocess_runs(batch, study, pending_runs, config)

    # A task's runs share a realignment target, so a change to one run invalidates them all.
    runs = derive_columns(
        compute_image_digests(
            study, "raw_volumes", outputs.store("raw_digests", RUN_KEY)
        ),
        task=run_to_task(),
    )
    task_fingerprints = fingerprint(
        TASK_KEY, derive_columns(runs, settings=literal(repr(settings)))
    )
    refresh_stale_keys(
        store,
        runs.drop("fingerprint").join(task_fingerprints, list(TASK_KEY)),
        process_batch,
        values=slabs.RUN_VALUE_COUNT_SQL,
    )
    return store.read("volumes").join(runs, list(RUN_KEY), "semi")


def _compute_unaligned_brain_masks(
    volumes: DataFrame, brightness: float = stripping.BRAIN_INTENSITY_FRACTION
) -> DataFrame:
    mean_images = stripping.compute_mean_images_from_volumes(
        volumes, materialise(intensity.find_duplicate_volumes(volumes))
    )
    return stripping.compute_brain_masks(mean_images, brightness)


def _preprocess_runs(
    batch: Batch, study: Study, pending_runs: DataFrame, config: _PreprocessingConfig
) -> None:
    """Preprocess runs with three image shuffles: by slab for noise detection, by time for realignment, then by slab."""
    volumes = study["raw_volumes"].join(pending_runs, list(RUN_KEY), "semi")
    integrity = batch.write("integrity", slabs.check_run_integrity(volumes))
    # Safe to broadcast: the row count is bounded by the number of keys in the batch.
    valid_runs = broadcast(
        materialise(integrity.where("problem IS NULL").select(*RUN_KEY))
    )
    unaligned = Scans(
        study.with_tables(bold_volumes=study["raw_volumes"]), among=valid_runs
    )
    noise_components = components.decompose(config.background(unaligned), "outside")
    noise_future = batch.add(
        "noise", components.course_spikes(noise_components).where("is_outlier")
    )

    realigned = batch.write(
        "realigned", realignment.realign(unaligned.volumes, config.slice_order)
    )
    study = study.with_tables(bold_volumes=realigned, motion_params=realigned)
    masks = batch.write(
        "masks",
        stripping.to_run_masks(
            stripping.compute_brain_masks(
                stripping.compute_mean_images_from_volumes(realigned)
            )
        ),
    )
    scans = Scans(study.with_tables(run_masks=masks))
    images = batch.write(
        "images",
        preparation.prepare_slabs(
            scans.with_all_masks(scans.halo_slabs), despike=config.despike
        ),
    )

    signals = batch.cache(preparation.run_signals(images))
    dvars = outliers.flag_steps(signals.where("steps IS NOT NULL"), "dvars")
    run_outliers = outliers.run_outliers(
        integrity, outliers.flags_by_source(dvars, scans.fd, noise_future.result())
    )
    runs = batch.write(
        "runs", _build_run_report(run_outliers, realigned, images, signals)
    )

    text_files = motion.estimate_files(realignment.pose_series(realigned)).union(
        outliers.spike_matrix_files(runs)
    )
    batch.add_text("text", text_files)
    series = merge_join(
        volumes.select(*VOLUME_KEY).distinct(),
        realigned.select(*VOLUME_KEY, *MOTION_PARAMETERS),
        scans.fd.select(*VOLUME_KEY, "fd"),
        dvars.select(*VOLUME_KEY, "dvars"),
        on=VOLUME_KEY,
    )
    if config.with_rms:
        series = merge_join(series, _write_rms(batch, scans), on=VOLUME_KEY)
    source_flags = {
        f"by_{source}": f"array_contains({source}_spikes, t)"
        for source in ("fd", "dvars", "noise")
    }
    output_columns = [
        *series.columns,
        *aliased_columns(**source_flags, spike_no=outliers.SPIKE_NO),
        "n_brain",
        "residual_mad",
    ]
    batch.add("volumes", merge_join(series, runs, on=RUN_KEY).select(*output_columns))


def _mask_background_by_intensity(unaligned: Scans) -> DataFrame:
    """Add a mask of the voxels the head never occupies. Uses unaligned images because spikes occur in scanner space."""
    body_masks = materialise(
        stripping.to_run_masks(
            _compute_unaligned_brain_masks(
                unaligned.volumes, stripping.BODY_INTENSITY_FRACTION
            )
        )
    )
    return regions.with_outside_mask(unaligned.slabs, body_masks)


def _mask_background_by_margin(
    unaligned: Scans, erosion_mm: float, margin_mm: float
) -> DataFrame:
    outlines = materialise(
        outline.body_outlines(
            _compute_unaligned_brain_masks(unaligned.volumes), erosion_mm, margin_mm
        )
    )
    return outline.with_outside_mask(unaligned.slabs, outlines)


def _write_rms(batch: Batch, scans: Scans) -> DataFrame:
    """Write each run's RMS displacement as text, and return the per-volume values."""
    runs = batch.cache(poses.rms_displacement(scans.motion))
    batch.add_text("rms", poses.series_files(runs))
    return outliers.flag_steps(runs, "fdrms", alongside=["abs_rms"]).select(
        *VOLUME_KEY, "fdrms", "abs_rms"
    )


def _build_run_report(
    run_outliers: DataFrame, realigned: DataFrame, images: DataFrame, signals: DataFrame
) -> DataFrame:
    failure_counts = (
        realignment.find_failed_realignments(realigned)
        .groupBy(*RUN_KEY)
        .agg(*aliased_columns(n_doubtful_poses="count(*)"))
    )
    metrics = (
        signals.select(*RUN_KEY, "n_brain"),
        preparation.residual_deviations(images),
        failure_counts,
    )
    runs = merge_join(run_outliers, *metrics, on=RUN_KEY).fillna(
        0, ["n_brain", "n_doubtful_poses"]
    )
    status_sql = """
        CASE WHEN problem IS NOT NULL THEN problem WHEN n_blank = n_volumes THEN 'blank'
             WHEN n_brain = 0 THEN 'no_mask' ELSE 'ok' END"""
    return derive_columns(runs, status=status_sql).drop("problem")
