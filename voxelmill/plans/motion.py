"""Head motion jobs."""

from pyspark.sql import DataFrame, SparkSession

from voxelmill.operators import motion
from voxelmill.plans.scans import Scans
from voxelmill.protocol import RUN_KEY
from voxelmill.sinks.store import Outputs
from voxelmill.sources import work_files
from voxelmill.sources.study import Study


def displacement_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute absolute and relative head displacement at every time point."""
    return motion.displacement(Scans(Study(spark, data_dir)).motion)


def motion_24_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the six motion parameters to 24 regressors: values, temporal differences and the squares of both."""
    return motion.expand_to_24(Scans(Study(spark, data_dir)).motion)


def motion_long_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the motion parameters in long format for plotting, both raw and z-scored within each run."""
    return motion.long_z_scores(Scans(Study(spark, data_dir)).motion)


def motion_first_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first principal component of each run's six motion series, and of their temporal differences."""
    components = motion.first_components(Scans(Study(spark, data_dir)).motion)
    return components.selectExpr(
        *RUN_KEY, "series_kind", "posexplode(pc1) AS (t, pc1)", "pc1_percent"
    )


def motion_regressors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarise each run's head motion, and export its time series as regressors.

    Writes ``motion_regressors/statistics`` and, under ``motion_regressors/text``, the files ``_abs_disp``,
    ``_rel_disp``, ``_abs_pc1`` and ``_rel_pc1`` for every run.
    """
    runs = Scans(Study(spark, data_dir)).motion
    with Outputs(spark, out_dir).store("motion_regressors").batch() as batch:
        series = batch.cache(motion.displacement(runs))
        components = batch.cache(motion.first_components(runs))
        batch.add_text("text", motion.series_files(series, components))
        return batch.write("statistics", motion.motion_statistics(series, components))


def motion_file_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new six-column motion files into the motion table, replacing whole runs.

    Writes the merged table to ``motion_store/motion``, invalid files with their rejection reason to
    ``motion_store/rejects``, and the runs loaded from files as text under ``motion_store/text``.
    """
    study = Study(spark, data_dir)
    with Outputs(spark, out_dir).store("motion_store").batch() as batch:
        files = batch.cache(work_files.parse_motion_files(study["work_files"]))
        valid_files = files.where("fault IS NULL")
        batch.add("rejects", files.where("fault IS NOT NULL").drop("points"))
        batch.add_text("text", motion.estimate_files(valid_files))
        return batch.write(
            "motion", motion.upsert_estimates(Scans(study).motion, valid_files)
        )
