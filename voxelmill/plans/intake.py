"""Jobs that ingest and catalogue scanner exports and the files in the working folders."""

from pyspark.sql import DataFrame, SparkSession

from voxelmill.operators import bookkeeping, event_files
from voxelmill.sinks.store import Outputs
from voxelmill.sources import folders, scan_headers, work_files
from voxelmill.sources.study import Study


def import_folders(
    spark: SparkSession, data_dir: str, sessions_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the scheduled sessions' folders into tables and return the file count per folder.

    Writes ``imported/scan_headers``, ``imported/log_drops`` and ``imported/work_files``, which other jobs
    can read in place of the inputs of the same names.
    """
    with Outputs(spark, out_dir).store("imported").batch() as batch:
        files = batch.cache(
            folders.session_files(Study(spark, data_dir)["scan_sessions"], sessions_dir)
        )
        for name, table in folders.as_input_tables(files).items():
            batch.add(name, table)
        return batch.write("counts", files.groupBy("session_id", "folder").count())


def session_intake(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign scan names to incoming scanner exports and upsert the latest version of each scan into the catalogue.

    Writes ``scan_catalogue/scans``, and unmatched files to ``unnamed_scans/files`` for manual review. A stored scan
    is replaced only by a newer delivery, so the job is idempotent.
    """
    headers = Study(spark, data_dir)["scan_headers"]
    outputs = Outputs(spark, out_dir)
    catalogue_store = outputs.store("scan_catalogue", scan_headers.SCAN_KEY)
    unnamed_store = outputs.store("unnamed_scans", ["file_id"])
    files = scan_headers.catalogue(headers)
    newer_scans = catalogue_store.newer_than(
        "scans", files.where("status = 'kept'"), scan_headers.DELIVERY_ORDER
    )
    unnamed_files = unnamed_store.not_in(
        "files",
        scan_headers.name_scans(headers).where("scan_name IS NULL"),
        on=["file_id"],
    )
    with catalogue_store.batch(
        replacing=newer_scans
    ) as catalogue_batch, unnamed_store.batch(replacing=unnamed_files) as unnamed_batch:
        catalogue_batch.add(
            "scans",
            newer_scans.drop("status").sortWithinPartitions("folder", "session_id"),
            split_by=["folder"],
        )
        unnamed_batch.add("files", unnamed_files.drop("scan_name"))
    return files.select("file_id", "session_id", "scan_name", "status", "folder")


def scan_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the 18 acquisition parameters from each scanner header."""
    return scan_headers.read_parameters(
        Study(spark, data_dir)["scan_headers"].select("file_id", "session_id", "body")
    )


def event_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the event files and their marker files in the working folders."""
    files = work_files.build_event_inventory(Study(spark, data_dir)["work_files"])
    return files.select("file_id", "session_id", "task", "file_name", "file_role")


def event_file_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse manually timed three-column event files into an event table, retaining malformed lines."""
    return work_files.parse_event_files(Study(spark, data_dir)["work_files"])


def event_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each model variable has an event file or an empty marker in the working folders."""
    study = Study(spark, data_dir)
    return event_files.file_status(
        work_files.build_event_inventory(study["work_files"]), study["model_evs"]
    )


def rebuild_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the outputs in the working folders that are missing or older than their inputs."""
    return bookkeeping.stale_outputs(Study(spark, data_dir)["work_files"])


def run_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the expected runs of each scheduled session, and whether their log, image and motion parameters exist.

    Writes ``run_manifest/runs`` and the warning list ``run_manifest/missing_images``.
    """
    study = Study(spark, data_dir)
    inputs = (
        study[table]
        for table in ("scan_sessions", "trial_log", "bold_volumes", "motion_params")
    )
    with Outputs(spark, out_dir).store("run_manifest").batch() as batch:
        runs = batch.write("runs", bookkeeping.run_manifest(*inputs))
        batch.add(
            "missing_images",
            runs.where("n_volumes = 0").select("session_id", "run", "folder", "status"),
        )
    return runs
