"""Correct the trial log, split it by task and validate its structure."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame

from voxelmill.functions.columns import (
    derive_columns,
    literal,
    literals,
    lookup,
    aliased_columns,
    struct,
)
from voxelmill.functions.labels import block_to_run
from voxelmill.protocol import RUN_KEY, TASK_KEY, TASKS
from voxelmill.sources.schemas import BLOCK_FLAGS, FILLERS, LOG_COLUMNS

LINE_KEY = ("session_id", "line_no")
ID_COLUMNS = ("session_id", "subject_id", "line_no")

# The last two go/no-go runs are logged under the same name; only the block counter distinguishes them.
BLOCK_RENAMES = {8: "GNGRun2", 9: "GNGRun3"}

HAS_FILLER_ONSET_SQL = (
    "coalesce("
    + " OR ".join(f"{name}_simpson_onset_time > 0" for name in FILLERS)
    + ", false)"
)
HAS_FILLER_LABEL_SQL = "coalesce(contains(procedure_trial, 'Simpson'), false)"


def deduplicate_lines(trials: DataFrame) -> DataFrame:
    """Deduplicate log lines by ``LINE_KEY``. Select the required columns first, as unused ones are not pruned."""
    packed = trials.select(*LINE_KEY, *aliased_columns(line="struct(*)"))
    output_columns = [
        f"line.{name}" if name not in LINE_KEY else name for name in trials.columns
    ]
    return packed.dropDuplicates(list(LINE_KEY)).selectExpr(*output_columns)


def rename_blocks(
    trials: DataFrame, names: Mapping[int, str] = BLOCK_RENAMES
) -> DataFrame:
    """Rename ``procedure_block`` for the given values of the block counter."""
    return derive_columns(
        trials, procedure_block=f"coalesce({lookup('block', names)}, procedure_block)"
    )


def recode_accuracy(trials: DataFrame) -> DataFrame:
    """Recompute go/no-go accuracy from reaction times, because the logged values are unreliable.

    A button press is correct on a Go trial and incorrect on a NoGo trial, both during the cue and during the
    following inter-trial interval. A trial is correct (``gng_acc`` 1) if either period is correct.
    """

    def accuracy_sql(period: str) -> str:
        return f"""
            CASE WHEN condition_log_level5 IN ('Go', 'NoGo') AND {period}_rt >= 0
                 THEN bigint(({period}_rt > 0) = (condition_log_level5 = 'Go'))
                 ELSE {period}_acc END"""

    recoded = derive_columns(
        trials,
        gng_cue_acc=accuracy_sql("gng_cue"),
        jittered_iti_acc=accuracy_sql("jittered_iti"),
    )
    combined = derive_columns(
        recoded, gng_combined_acc="gng_cue_acc + jittered_iti_acc"
    )
    return derive_columns(
        combined,
        gng_acc="CASE WHEN gng_combined_acc >= 0 THEN int(gng_combined_acc > 0) END",
    )


def apply_corrections(trials: DataFrame) -> DataFrame:
    """Rename blocks and recode accuracy. All downstream steps rely on both corrections."""
    return recode_accuracy(rename_blocks(trials))


def get_task_run_trials(trials: DataFrame) -> DataFrame:
    """Return the corrected log lines of task runs, with their ``run`` label. Duplicates are not removed."""
    return derive_columns(
        apply_corrections(trials), run=block_to_run("procedure_block")
    ).where("run IS NOT NULL")


def run_column_sql(column: str) -> str:
    """Return SQL that selects ``column``, or its ``2``-suffixed variant for a task's second run."""
    return f"if(endswith(run, '2'), {column}2, {column})"


def trigger_time_sql(trigger_event: str = "rt") -> str:
    """Return SQL for a line's reference time: the scanner start (``rt``) or the start of the wait for it (``onset``)."""
    if trigger_event not in ("rt", "onset"):
        raise ValueError(f"the trigger is 'rt' or 'onset', not {trigger_event!r}")
    return f"if(startswith(run, 'GNG'), trigger_wait_{trigger_event}_time_trial, trigger_wait_{trigger_event}_time_block)"


def drop_fillers(trials: DataFrame) -> DataFrame:
    """Drop the lines during which a filler picture was shown."""
    return trials.where(f"NOT {HAS_FILLER_ONSET_SQL}")


def count_block_rows(trials: DataFrame) -> DataFrame:
    """Count trial and filler lines per session and block name."""
    lines = rename_blocks(trials).select(
        *LINE_KEY,
        *aliased_columns(
            block_name="coalesce(procedure_block, '(none)')",
            timed=HAS_FILLER_ONSET_SQL,
            labelled=HAS_FILLER_LABEL_SQL,
        ),
    )
    counts = aliased_columns(
        n_rows="count(*)",
        n_filler_timed="count_if(timed)",
        n_trials="count_if(NOT timed)",
        n_filler_labelled="count_if(labelled)",
    )
    return lines.distinct().groupBy("session_id", "block_name").agg(*counts)


def compute_trigger_offsets(trials: DataFrame) -> DataFrame:
    """Return each run's trigger count and the range of trigger offsets from the start of the wait."""
    lines = get_task_run_trials(trials).select(
        *LINE_KEY,
        "run",
        *aliased_columns(
            started=trigger_time_sql("rt"), waiting=trigger_time_sql("onset")
        ),
    )
    aggs = aliased_columns(
        n_triggers="count(DISTINCT started)",
        n_without="count_if(started IS NULL)",
        min_shift_s="min(started - waiting) / 1000",
        max_shift_s="max(started - waiting) / 1000",
    )
    return lines.distinct().groupBy(*RUN_KEY).agg(*aggs)


def count_line_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Count the lines that ``incoming`` inserts, updates and deletes per session. Both logs must be deduplicated."""
    row_struct = f"struct({', '.join(LOG_COLUMNS)})"
    old = existing.select(*LINE_KEY, *aliased_columns(old=row_struct))
    new = incoming.select(*LINE_KEY, *aliased_columns(new=row_struct))
    counts = aliased_columns(
        n_inserted="count_if(old IS NULL)",
        n_updated="count_if(old != new)",
        n_deleted="count_if(new IS NULL)",
    )
    return old.join(new, list(LINE_KEY), "full").groupBy("session_id").agg(*counts)


def unpivot_column_key(column_key: DataFrame) -> DataFrame:
    """Unpivot the column key to long format: ``block_name``, ``log_column`` and ``is_expected``."""
    flags = ", ".join(
        struct(block_name=literal(block), is_expected=f"{flag} = 1")
        for flag, block in BLOCK_FLAGS.items()
    )
    return column_key.selectExpr("log_column", f"inline(array({flags}))")


def compare_column_usage(trials: DataFrame, column_key: DataFrame) -> DataFrame:
    """Compare the columns that each block is expected to populate with those it actually populates."""
    # A bitmask with one bit per log column keeps rows narrow while deduplicating and counting null patterns.
    non_null_bitmask = " | ".join(
        f"if({name} IS NULL, 0L, {1 << bit}L)" for bit, name in enumerate(LOG_COLUMNS)
    )
    bitmask_counts = (
        trials.where(f"procedure_block IN ({literals(BLOCK_FLAGS.values())})")
        .select(
            *LINE_KEY,
            *aliased_columns(block_name="procedure_block", filled=non_null_bitmask),
        )
        .distinct()
        .groupBy("block_name", "filled")
        .count()
    )
    usage = (
        bitmask_counts.selectExpr(
            "*", f"posexplode(array({literals(LOG_COLUMNS)})) AS (bit, log_column)"
        )
        .groupBy("block_name", "log_column")
        .agg(
            *aliased_columns(
                n_rows="sum(count)", n_filled="sum(count * bit_get(filled, bit))"
            )
        )
    )
    return derive_columns(
        unpivot_column_key(column_key)
        .join(usage, ["block_name", "log_column"], "left")
        .fillna(0),
        finding="""
            CASE WHEN NOT is_expected AND n_filled > 0 THEN 'unexpected'
                 WHEN is_expected AND n_filled = 0 THEN 'never_filled'
                 ELSE 'ok' END""",
    )


def get_task_columns(
    column_key: DataFrame, available_columns: Collection[str]
) -> dict[str, list[str]]:
    """Return the log columns of each task. Raises ValueError if any is missing from ``available_columns``.

    The column key is schema metadata with one row per log column, so it is safe to collect at any study size.
    """
    expected_rows = unpivot_column_key(column_key).where("is_expected").collect()
    missing = sorted({row.log_column for row in expected_rows} - set(available_columns))
    if missing:
        raise ValueError(
            f"the column key lists columns that are not in the trial log: {', '.join(missing)}"
        )
    task_column_pairs = {
        (task, row.log_column)
        for task in TASKS
        for row in expected_rows
        if row.block_name.startswith(task)
    }
    return {
        task: [name for name in available_columns if (task, name) in task_column_pairs]
        for task in TASKS
    }


def build_task_table(
    corrected: DataFrame, task: str, columns: Sequence[str]
) -> DataFrame:
    """Return the lines whose block name contains the task name, keeping only that task's columns."""
    return corrected.where(f"contains(procedure_block, {literal(task)})").selectExpr(
        *_get_table_columns(task, columns)
    )


def describe_task_tables(
    corrected: DataFrame, columns_by_task: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute each task table's size and non-null count per session, in one pass over the log."""
    task_structs = ", ".join(
        struct(
            task=literal(task),
            n_columns=str(len(_get_table_columns(task, names))),
            n_filled=" + ".join(["0", *(f"int({name} IS NOT NULL)" for name in names)]),
        )
        for task, names in columns_by_task.items()
    )
    lines = corrected.selectExpr(
        *LINE_KEY, "procedure_block", f"inline(array({task_structs}))"
    )
    aggs = aliased_columns(
        n_rows="count(*)",
        n_columns="max(n_columns)",
        n_filled="sum(n_filled)",
        first_line="min(line_no)",
        last_line="max(line_no)",
    )
    return lines.where("contains(procedure_block, task)").groupBy(*TASK_KEY).agg(*aggs)


def _get_table_columns(task: str, columns: Sequence[str]) -> list[str]:
    return [*ID_COLUMNS, *columns, *(["gng_acc"] if task == "GNG" else [])]
