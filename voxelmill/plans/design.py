"""Jobs that build and inspect the design matrix: task regressors and nuisance regressors."""

from pyspark.sql import DataFrame, SparkSession

from voxelmill.operators import design, nuisance
from voxelmill.plans.scans import Scans
from voxelmill.sinks.store import Outputs
from voxelmill.sources.study import Study


def event_volume_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each volume is covered by the events of each condition."""
    scans = Scans(Study(spark, data_dir))
    return design.volume_overlap(scans.events, scans.lengths)


def task_design_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the task regressors by mapping events to the volume grid and convolving with the response kernel.

    Writes one row per run to ``task_design/designs``.
    """
    with Outputs(spark, out_dir).store("task_design").batch() as batch:
        return design.design_rows(
            batch.write("designs", Scans(Study(spark, data_dir)).task_designs)
        )


def task_motion_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find task regressors that correlate with head motion, which would bias their estimates."""
    scans = Scans(Study(spark, data_dir))
    return design.motion_correlation(scans.task_designs, scans.fd)


def events_lost_to_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events per condition that fall on outlier volumes or outside the scan."""
    scans = Scans.of_tasks(Study(spark, data_dir))
    return design.count_lost_events(scans.events, scans.outliers)


def nuisance_regressors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build each run's nuisance regressors: CSF and white-matter signal, six motion parameters and spikes.

    Writes ``nuisance/runs``, each run's full matrix under ``nuisance/text``, and series that are missing
    or do not match the image to ``nuisance/problems``.
    """
    with Outputs(spark, out_dir).store("nuisance").batch() as batch:
        runs = batch.write(
            "runs",
            Scans(Study(spark, data_dir)).nuisance.select(*nuisance.NUISANCE_COLUMNS),
        )
        batch.add_text("text", nuisance.matrix_files(runs))
        batch.add("problems", nuisance.find_series_mismatches(runs))
    return nuisance.volume_rows(runs)


def design_column_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape of each run's nuisance matrix and the peak-to-peak range of each column."""
    return nuisance.column_ranges(Scans(Study(spark, data_dir)).nuisance)
