"""Trial log jobs: raw file validation, ingestion, corrections and structural checks."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from voxelmill.functions.columns import aliased_columns
from voxelmill.functions.concurrency import cached
from voxelmill.operators import events, full_log, trials
from voxelmill.protocol import SESSION_KEY
from voxelmill.sinks.store import MAX_LIVE_BATCHES, Outputs
from voxelmill.sources import raw_logs
from voxelmill.sources.schemas import LOG_COLUMNS
from voxelmill.sources.study import Study

# Substring of the normalised names of both timing columns of every filler picture.
FILLER_PATTERN = "SimpsonOnset"


@contextmanager
def validated_logs(drops: DataFrame, outputs: Outputs) -> Iterator[DataFrame]:
    """Validate incoming logs, cache the result for the ``with`` block, and write rejects to ``log_quarantine/rejects``."""
    quarantine = outputs.store("log_quarantine", ["file_id"])
    with quarantine.batch(replacing=drops) as batch:
        validated = batch.cache(raw_logs.judge_files(drops))
        batch.add("rejects", raw_logs.quarantine(validated))
        yield validated
    quarantine.compact(MAX_LIVE_BATCHES)


def log_file_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate every incoming log and its lines, and select each session's current file.

    Writes ``log_validation/files``; invalid files and malformed lines go to ``log_quarantine/rejects``.
    """
    outputs = Outputs(spark, out_dir)
    report_columns = (
        "file_id",
        "session_id",
        "status",
        "n_good",
        "n_ragged",
        "n_mistyped",
        "is_current",
    )
    with validated_logs(Study(spark, data_dir)["log_drops"], outputs) as validated:
        with outputs.store("log_validation").batch() as batch:
            return batch.write("files", validated.select(*report_columns))


def log_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every raw header in the incoming logs to its normalised name and trial column."""
    study = Study(spark, data_dir)
    return raw_logs.header_names(study["log_drops"], study["column_key"])


def clean_log_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse each session's current log into typed, corrected trial rows.

    Writes them to the table ``clean_logs/trials`` and as CSV to ``clean_logs/text``.
    """
    outputs = Outputs(spark, out_dir)
    with validated_logs(Study(spark, data_dir)["log_drops"], outputs) as validated:
        with outputs.store("clean_logs").batch() as batch:
            clean_trials = batch.write(
                "trials",
                trials.apply_corrections(
                    raw_logs.read_trials(validated.where("is_current"))
                ),
            )
            batch.add_csv("text", clean_trials)
    return clean_trials


def full_width_clean_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one clean log with the merged schema of all sessions, and profile the undeclared columns per session.

    ``full_log/trials`` is the ``clean_log_files`` table plus the undeclared columns, each with the narrowest type
    that fits all files. ``full_log/columns`` records their stored names, and ``full_log/files`` records which of
    them each log contains. Also writes ``<session>/behavior/clean_log.csv`` under ``full_log/text`` for every session.
    """
    outputs = Outputs(spark, out_dir)
    with validated_logs(Study(spark, data_dir)["log_drops"], outputs) as validated:
        current_logs = validated.where("is_current")
        extra_columns = full_log.resolve_extra_columns(
            full_log.infer_type_widths(current_logs)
        )
        with outputs.store("full_log").batch() as batch:
            batch.add(
                "columns",
                spark.range(1).select(
                    inline(full_log.columns_to_literal(extra_columns))
                ),
            )
            layouts = batch.add(
                "files", full_log.file_layouts(current_logs, extra_columns)
            )
            full_trials = batch.write(
                "trials", full_log.full_trials(current_logs, extra_columns)
            )
            batch.add_text(
                "text", full_log.session_files(full_trials, layouts.result())
            )
    return full_log.describe_extra_columns(full_trials, layouts.result(), extra_columns)


def log_columns_by_pattern(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    patterns: Sequence[str] = (FILLER_PATTERN, "RecallITI"),
) -> DataFrame:
    """Select cells from each session's current log by column name substring, including undeclared columns.

    This picks up screens and filler pictures that were added to a task later. Writes the events of all filler
    pictures in these logs to ``log_columns/filler_events``.
    """
    outputs = Outputs(spark, out_dir)
    output_columns = (
        *trials.LINE_KEY,
        "clean_name",
        "procedure_block",
        "log_column",
        "cell_text",
    )
    with validated_logs(Study(spark, data_dir)["log_drops"], outputs) as validated:
        current_logs = validated.where("is_current")
        with outputs.store("log_columns").batch() as batch:
            batch.add(
                "filler_events",
                events.discover_filler_events(
                    raw_logs.matching_cells(current_logs, [FILLER_PATTERN])
                ),
            )
            cells = trials.rename_blocks(
                raw_logs.matching_cells(current_logs, patterns)
            )
            return batch.write("cells", cells.select(*output_columns))


def trial_log_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected logs into the stored trial table, replacing whole sessions.

    ``trial_store/trials`` is seeded from ``trial_log``, and a session is replaced only by a newer valid file.
    ``sessions`` records each session's source file, and ``changes`` records how it differs from ``trial_log``.
    """
    study = Study(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    store = outputs.store("trial_store", SESSION_KEY)
    baseline = trials.deduplicate_lines(study["trial_log"])
    with validated_logs(study["log_drops"], outputs) as validated, cached(baseline):
        newer_files = store.newer_than(
            "sessions", validated.where("is_current"), raw_logs.FILE_VERSION
        )
        file_versions = newer_files.select("session_id", *raw_logs.FILE_VERSION)
        updates = raw_logs.read_trials(newer_files)
        seed_rows = store.not_in("sessions", baseline, on=SESSION_KEY).join(
            file_versions, "session_id", "anti"
        )
        with store.batch(
            replacing=file_versions.select("session_id").union(
                seed_rows.select("session_id")
            )
        ) as batch:
            batch.add(
                "changes",
                trials.count_line_changes(
                    baseline.join(file_versions, "session_id", "semi"), updates
                ),
            )
            merged = batch.write(
                "trials", seed_rows.unionByName(updates.drop("file_id"))
            )
            row_counts = merged.groupBy("session_id").agg(
                *aliased_columns(n_rows="count(*)")
            )
            batch.add("sessions", row_counts.join(file_versions, "session_id", "left"))
    count_columns = ["n_inserted", "n_updated", "n_deleted"]
    sessions = (
        store.read("sessions")
        .join(store.read("changes"), "session_id", "left")
        .fillna(0, count_columns)
    )
    return sessions.select("session_id", "file_id", "n_rows", *count_columns)


def recode_trial_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trial log corrections: the split go/no-go block, and accuracy derived from reaction times."""
    accuracy_columns = (
        "gng_cue_acc",
        "jittered_iti_acc",
        "gng_combined_acc",
        "gng_acc",
    )
    corrected = trials.apply_corrections(Study(spark, data_dir)["trial_log"])
    return corrected.select(
        *trials.LINE_KEY, "procedure_block", *accuracy_columns
    ).distinct()


def split_task_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the corrected log into one narrow table per task, and summarise each table by session.

    Writes CSV to ``task_tables/<task>``. Raises ValueError before writing anything if the
    column key lists a column that is missing from the log.
    """
    study = Study(spark, data_dir)
    stored_columns = study.stored_columns("trial_log")
    columns_by_task = trials.get_task_columns(
        study["column_key"], [name for name in LOG_COLUMNS if name in stored_columns]
    )
    with Outputs(spark, out_dir).store("task_tables").batch() as batch:
        corrected = batch.cache(
            trials.apply_corrections(trials.deduplicate_lines(study["trial_log"]))
        )
        for task, columns in columns_by_task.items():
            batch.add_csv(task, trials.build_task_table(corrected, task, columns))
        return batch.write(
            "sizes", trials.describe_task_tables(corrected, columns_by_task)
        )


def block_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trial and filler rows per log and block name, to detect malformed logs."""
    return trials.count_block_rows(Study(spark, data_dir)["trial_log"])


def trigger_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs with missing or multiple triggers, and report how much the choice of trigger shifts onsets."""
    return trials.compute_trigger_offsets(Study(spark, data_dir)["trial_log"])


def column_usage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each block's expected log columns with those that are actually populated."""
    study = Study(spark, data_dir)
    return trials.compare_column_usage(study["trial_log"], study["column_key"])
