"""Jobs that detect outlier volumes and convert them to regressors.

Where supported, ``n_dummies`` drops that many volumes from the start of each run and reindexes the rest from 0.
``mask`` selects the ``automatic`` intensity mask, the ``supplied`` brain mask, or their intersection (``both``).
"""

from pyspark.sql import DataFrame, SparkSession

from voxelmill.functions.columns import derive_columns, literal
from voxelmill.operators import (
    components,
    intensity,
    motion,
    outliers,
    poses,
    preparation,
    regions,
    run_files,
)
from voxelmill.plans.scans import Scans
from voxelmill.protocol import (
    DUMMY_VOLUMES,
    FD_THRESHOLD_MM,
    RUN_KEY,
    VOLUME_KEY,
    WHOLE_HEAD_RADIUS_MM,
)
from voxelmill.sinks.store import Batch, Outputs, Store
from voxelmill.sinks.text_files import read_text_files, write_text_files
from voxelmill.sources import work_files
from voxelmill.sources.study import Study

# Displacements within this tolerance count as stationary, even in a run with no other motion.
_STATIONARY_TOLERANCE_MM = 1e-5


def _write_metric(batch: Batch, series: DataFrame) -> DataFrame:
    stored_series = batch.write("series", series)
    batch.add("flagged", outliers.flagged_volumes(stored_series))
    return stored_series


def fd_outliers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: float | None = FD_THRESHOLD_MM,
    n_dummies: int = 0,
) -> DataFrame:
    """Flag volumes with a framewise displacement (FD) of at least ``threshold`` millimetres.

    Uses the box-plot rule if ``threshold`` is None. Writes ``fd_outliers/series``, and each run's threshold
    and outlier list to ``fd_outliers/flagged``.
    """
    runs = Scans(Study(spark, data_dir), n_dummies=n_dummies).motion
    if threshold is None:
        series = outliers.flag_steps(
            motion.displacement_steps(motion.framewise_displacement(runs)), "fd"
        )
    else:
        series = derive_columns(
            motion.framewise_displacement(runs, threshold),
            cutoff=literal(float(threshold)),
        )
    with Outputs(spark, out_dir).store("fd_outliers").batch() as batch:
        return _write_metric(batch, series).drop("cutoff")


def dvars_outliers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: float | None = None,
    n_dummies: int = 0,
    mask: str = "both",
) -> DataFrame:
    """Flag outliers in volume-to-volume brain intensity change (DVARS), using the box-plot rule or a threshold.

    Writes ``dvars_outliers/series``, and each run's cutoff and outlier list to ``dvars_outliers/flagged``.
    """
    steps = intensity.dvars(
        *Scans(Study(spark, data_dir), n_dummies=n_dummies).for_metric(mask)
    )
    with Outputs(spark, out_dir).store("dvars_outliers").batch() as batch:
        return _write_metric(batch, outliers.flag_steps(steps, "dvars", threshold))


def fdrms_outliers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: float | None = None,
) -> DataFrame:
    """Flag outliers in the relative motion series that a realignment tool wrote to the working directories.

    Unreadable files are listed in ``fdrms_outliers/unreadable``.
    """
    files = work_files.parse_relative_movement(Study(spark, data_dir)["work_files"])
    with Outputs(spark, out_dir).store("fdrms_outliers").batch() as batch:
        batch.add("unreadable", files.where("fault IS NOT NULL").drop("steps"))
    return outliers.flag_steps(
        files.where("fault IS NULL"), "fdrms", threshold, slack="1e-12"
    )


def pose_rms_outliers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: float | None = None,
    radius_mm: float = WHOLE_HEAD_RADIUS_MM,
    poses_from: str | None = None,
) -> DataFrame:
    """Flag outliers in RMS head displacement (FD-RMS), computed directly from the poses.

    Poses come from ``motion_params``, unless ``poses_from`` specifies a ``realigned`` or ``raw_prepared`` store.
    ``abs_rms`` is the distance from the run's middle pose. Writes ``pose_rms/series``, each run's cutoff and outlier
    list to ``pose_rms/flagged``, and both series as text under ``pose_rms/text``.
    """
    study = Study(spark, data_dir)
    if poses_from is not None:
        study = study.with_tables(
            motion_params=Store(spark, poses_from).read("volumes")
        )
    with Outputs(spark, out_dir).store("pose_rms").batch() as batch:
        runs = batch.cache(poses.rms_displacement(Scans(study).motion, radius_mm))
        batch.add_text("text", poses.series_files(runs))
        series = outliers.flag_steps(
            runs,
            "fdrms",
            threshold,
            "1e-9",
            alongside=["abs_rms"],
            negligible=_STATIONARY_TOLERANCE_MM,
        )
        return _write_metric(
            batch,
            series.select(*VOLUME_KEY, "fdrms", "abs_rms", "cutoff", "is_outlier"),
        )


def refrms_outliers(
    spark: SparkSession,
    data_dir: str,
    threshold: float | None = None,
    n_dummies: int = 0,
    mask: str = "automatic",
) -> DataFrame:
    """Flag sudden changes in the RMS distance from a run's middle volume, by default within its automatic mask."""
    scans = Scans(Study(spark, data_dir), n_dummies=n_dummies)
    distances = intensity.distance_from_middle(*scans.for_metric(mask), root=True)
    return outliers.flag_steps(
        distances, "refrms", threshold, alongside=["ref_distance"]
    )


def refmse_outliers(
    spark: SparkSession,
    data_dir: str,
    threshold: float | None = None,
    n_dummies: int = DUMMY_VOLUMES,
    mask: str = "supplied",
) -> DataFrame:
    """Flag sudden changes in the mean squared distance from a run's middle volume, by default within its brain mask."""
    scans = Scans(Study(spark, data_dir), n_dummies=n_dummies)
    distances = intensity.distance_from_middle(*scans.for_metric(mask), root=False)
    return outliers.flag_steps(
        distances, "refmse", threshold, alongside=["ref_distance"]
    )


def scanner_noise_outliers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Detect scanner spikes in the supplied time courses of out-of-body noise components.

    Writes ``scanner_noise/spikes``, and each run's sorted spike list to ``scanner_noise/lists``.
    """
    with Outputs(spark, out_dir).store("scanner_noise").batch() as batch:
        spikes = batch.write("spikes", Scans(Study(spark, data_dir)).noise_spikes)
        batch.add("lists", outliers.volume_lists(spikes))
    return spikes


def scanner_noise_ica(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_components: int | None = None,
) -> DataFrame:
    """Run ICA on the out-of-body voxels, and flag volumes where a component exceeds six standard deviations.

    Unless ``n_components`` is given, each run uses the number of components above its noise floor.
    Writes the maps and time courses to ``noise_ica/components``, each run's spike volumes to ``noise_ica/lists``
    and the runs without a usable decomposition to ``noise_ica/unfinished``.
    """
    scans = Scans(Study(spark, data_dir))
    images = regions.with_outside_mask(scans.slabs, scans.masks)
    with Outputs(spark, out_dir).store("noise_ica").batch() as batch:
        return write_noise_components(batch, images, scans.lengths, n_components)


def write_noise_components(
    batch: Batch,
    background_slabs: DataFrame,
    lengths: DataFrame,
    n_components: int | None = None,
) -> DataFrame:
    """Fit and write ICA components within the slabs' ``outside`` mask, and return each volume's highest peak."""
    ica_components = batch.write(
        "components", components.decompose(background_slabs, "outside", n_components)
    )
    batch.add(
        "unfinished", components.find_failed_decompositions(lengths, ica_components)
    )
    volumes = components.course_spikes(ica_components)
    batch.add("lists", outliers.volume_lists(volumes.where("is_outlier")))
    return volumes


def all_outliers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge intensity, motion and scanner noise outliers into one list of distinct volumes per run.

    Writes ``all_outliers/volumes``, and each run's sorted outlier list to ``all_outliers/lists``.
    """
    with Outputs(spark, out_dir).store("all_outliers").batch() as batch:
        volumes = batch.write(
            "volumes", outliers.merge_flags(Scans(Study(spark, data_dir)).flags)
        )
        batch.add("lists", outliers.volume_lists(volumes))
    return volumes


def spike_regressors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a one-hot regressor for each outlier volume, and report the percentage of censored volumes.

    Writes each run's matrix under ``spike_regressors/text``, its outliers and their percentage to
    ``spike_regressors/runs``, and outliers past the last volume to ``spike_regressors/beyond_image``.
    """
    with Outputs(spark, out_dir).store("spike_regressors").batch() as batch:
        runs = batch.write("runs", Scans(Study(spark, data_dir)).outliers)
        batch.add_text("text", outliers.spike_matrix_files(runs))
        batch.add(
            "beyond_image",
            runs.selectExpr(*RUN_KEY, "n_volumes", "explode(beyond_image) AS t"),
        )
    return outliers.spike_matrix(runs)


def export_run_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, mask: str = "both"
) -> DataFrame:
    """Export each run's metric values, thresholds, outlier lists and tissue series as text for external tools.

    Files go to ``run_files/text/<session>/<task>/``. Re-exporting replaces all of a run's files and moves the old ones
    to ``run_files/text.superseded``. ``run_files/files`` lists every file, with a reason for each one skipped.
    Returns the entries read back from the files.
    """
    scans = Scans(Study(spark, data_dir))
    store = Outputs(spark, out_dir).store("run_files", RUN_KEY)
    dvars = outliers.flag_steps(intensity.dvars(*scans.for_metric(mask)), "dvars")
    tissue_means = preparation.despiked_tissue_means(scans.with_all_masks(scans.slabs))
    with store.batch(replacing=scans.volumes) as batch:
        files = batch.write(
            "files",
            run_files.file_texts(
                scans.lengths, dvars, scans.fd, scans.noise_spikes, tissue_means
            ),
        )
        write_text_files(files, f"{store.path}/text")
    return run_files.explode_file_entries(
        read_text_files(files.where("reason IS NULL"), f"{store.path}/text")
    )


def metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise FD and DVARS for each run: range, peak, cutoff and outlier count."""
    scans = Scans(Study(spark, data_dir))
    return outliers.summarise_metrics(scans.fd, scans.dvars)
