"""Jobs that transform trial logs into events, event files and behavioural scores."""

from pyspark.sql import DataFrame, SparkSession

from voxelmill.functions.columns import aliased_columns
from voxelmill.operators import behaviour, event_files, event_rules, events
from voxelmill.operators.trials import deduplicate_lines
from voxelmill.plans.incremental import INPUTS_TABLE, refresh_stale_keys
from voxelmill.plans.logs import validated_logs
from voxelmill.protocol import SESSION_KEY
from voxelmill.sinks.store import Batch, Outputs, Store, materialise
from voxelmill.sinks.text_files import write_text_files
from voxelmill.sources import raw_logs
from voxelmill.sources.study import Study

# Writing one session's files takes about as long as preprocessing this many image values.
_VALUES_PER_SESSION = 2_000_000


def write_events(batch: Batch, trials: DataFrame, zero: str = "rt") -> DataFrame:
    """Write valid events to ``events``, partitioned by task, and rejected events with their reason to ``left_out``."""
    validated_events = batch.cache(events.extract_validated_events(trials, zero))
    batch.add("left_out", validated_events.where("reason IS NOT NULL"))
    return batch.write(
        "events", events.filter_valid_events(validated_events), split_by=["task"]
    )


def upsert_session_events(store: Store, logs: DataFrame) -> None:
    """Upsert the events of each session whose current log file is newer than the one recorded in ``sessions``."""
    newer_logs = store.newer_than(
        "sessions", logs.where("is_current"), raw_logs.FILE_VERSION
    )
    with store.batch(replacing=newer_logs) as batch:
        batch.add("sessions", newer_logs.select("session_id", *raw_logs.FILE_VERSION))
        write_events(batch, raw_logs.read_trials(newer_logs))


def extract_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, zero: str = "rt"
) -> DataFrame:
    """Extract one event table from all trial logs: onset, duration and amplitude per run and condition.

    Writes ``events/events`` and ``events/left_out``, overwriting existing rows for the logged sessions.
    ``zero`` selects the time origin: the scanner trigger (``rt``) or the start of the wait for it (``onset``).
    """
    trials = Study(spark, data_dir)["trial_log"]
    with Outputs(spark, out_dir).store("events", SESSION_KEY).batch(
        replacing=trials
    ) as batch:
        return write_events(batch, trials, zero)


def event_store_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh ``event_store`` from ``log_drops`` and return the event diff.

    Sessions missing from the store are first backfilled from the loaded trial log. After that, only
    sessions with a newer valid file are re-extracted, so the refresh is idempotent.
    """
    study = Study(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    store = outputs.store("event_store", SESSION_KEY)
    with validated_logs(study["log_drops"], outputs) as logs:
        trials = study["trial_log"]
        backfill_trials = (
            trials
            if store.is_empty()
            else store.not_in("sessions", deduplicate_lines(trials), on=SESSION_KEY)
        )
        with store.batch(replacing=backfill_trials) as batch:
            null_version_columns = aliased_columns(
                arrived_at="cast(NULL AS timestamp_ntz)", file_id="bigint(NULL)"
            )
            batch.add(
                "sessions",
                backfill_trials.select("session_id", *null_version_columns).distinct(),
            )
            write_events(batch, backfill_trials)
        previous_events = store.read("events")
        upsert_session_events(store, logs)
    return events.diff_events(previous_events, store.read("events"))


def raw_logs_to_event_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert raw logs to the three-column event files used for model setup.

    Writes to ``event_files/text/<session>/<task>/``. Once all of a session's files are written, a ``_DONE`` marker
    containing the source log's id is added to its folder. A session is rebuilt only for a newer log, so a restart
    skips completed sessions. Replaced files, including markers, are moved to ``event_files/text.superseded``.
    """
    outputs = Outputs(spark, out_dir)
    store = outputs.store("event_files", SESSION_KEY)
    with validated_logs(Study(spark, data_dir)["log_drops"], outputs) as logs:
        current_logs = logs.where("is_current")

        def build_batch(batch: Batch, sessions: DataFrame) -> None:
            batch_logs = current_logs.join(sessions, "session_id", "semi")
            batch_events = events.extract_events(raw_logs.read_trials(batch_logs))
            files = batch.write(
                "files",
                event_files.file_texts(
                    batch_events, batch_logs.select("session_id", "file_id")
                ),
            )
            write_text_files(
                event_files.session_folders(files), f"{store.path}/text", order="stage"
            )

        log_versions = materialise(
            current_logs.select("session_id", *raw_logs.FILE_VERSION)
        )
        refresh_stale_keys(
            store,
            store.newer_than(INPUTS_TABLE, log_versions, raw_logs.FILE_VERSION),
            build_batch,
            values=str(_VALUES_PER_SESSION),
        )
    return store.read("files").join(log_versions, "session_id", "semi").drop("file_id")


def wm_events(spark: SparkSession, data_dir: str, zero: str = "rt") -> DataFrame:
    """Extract block events for both working-memory tasks and flag unpaired blocks."""
    return events.memory_events(Study(spark, data_dir)["trial_log"], zero)


def threat_events(
    spark: SparkSession,
    data_dir: str,
    zero: str = "rt",
    sub_trials: int = event_rules.THREAT_SUB_TRIALS,
    tail_ms: int = event_rules.THREAT_TAIL_MS,
) -> DataFrame:
    """Extract block events for the threat task and flag unpaired blocks."""
    return events.threat_events(
        Study(spark, data_dir)["trial_log"], zero, sub_trials, tail_ms
    )


def gng_events(
    spark: SparkSession, data_dir: str, zero: str = "rt", missed_order: str = "text"
) -> DataFrame:
    """Extract go/no-go trial events by load, cue and outcome, plus the list of all missed go trials."""
    return events.gng_events(Study(spark, data_dir)["trial_log"], zero, missed_order)


def recall_events(
    spark: SparkSession, data_dir: str, zero: str = "rt", combined: str = "sum"
) -> DataFrame:
    """Extract image, response and combined events for each trial of the recall task."""
    return events.recall_events(
        Study(spark, data_dir)["trial_log"], combined, zero=zero
    ).drop("end_diff_s")


def recall_events_by_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract recall events separately for answered and unanswered trials; the combined duration is the full span."""
    return events.recall_events(
        Study(spark, data_dir)["trial_log"], combined="span", by_response=True
    )


def filler_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one event per filler picture shown."""
    return events.filler_events(Study(spark, data_dir)["trial_log"])


def block_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive stimulus block timing from the logged counters to detect missing or extra sub-trials."""
    return events.block_integrity(Study(spark, data_dir)["trial_log"])


def ev_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find the model's event variables that have no events and must be disabled.

    Writes ``ev_status/variables`` for the model stage.
    """
    study = Study(spark, data_dir)
    trials = study["trial_log"]
    status = event_files.variable_status(
        events.extract_events(trials), trials, study["model_evs"]
    )
    with Outputs(spark, out_dir).store("ev_status").batch() as batch:
        return batch.write("variables", status)


def recall_behaviour(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score the recall task per run and stimulus: response rate, threat rating and reaction time.

    Writes ``recall_behaviour/scores``.
    """
    with Outputs(spark, out_dir).store("recall_behaviour").batch() as batch:
        return batch.write(
            "scores", behaviour.recall_scores(Study(spark, data_dir)["trial_log"])
        )


def memory_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the memory test: response rate, accuracy and reaction time for correct responses."""
    return behaviour.memory_scores(Study(spark, data_dir)["trial_log"])


def gng_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the go/no-go task per session: accuracy and reaction time by load and cue."""
    return behaviour.gng_scores(Study(spark, data_dir)["trial_log"])


def subject_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each subject's threat ratings across visits and compare their rating gap with the cohort's."""
    return behaviour.subject_ratings(Study(spark, data_dir)["trial_log"])
