"""Extract each condition's events from trial logs, with a duration and an onset relative to the start of the run.

The ``event_rules`` of all tasks are applied in a single scan of the log. The resulting markers are numbered in log
order, and block start and end markers with the same sequence number are paired into one event.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from voxelmill.functions.columns import derive_columns, literal, aliased_columns, over
from voxelmill.functions.labels import run_to_task
from voxelmill.functions.text import ascii_lower, number
from voxelmill.operators import event_rules
from voxelmill.operators.trials import get_task_run_trials, trigger_time_sql
from voxelmill.protocol import RUN_KEY

CONDITION_KEY = (*RUN_KEY, "ev_name")
EVENT_KEY = (*CONDITION_KEY, "seq")
EVENT_COLUMNS = (*EVENT_KEY, "task", "onset_s", "duration_s", "amplitude")

_MISSED_SORT_KEYS = {"text": "string(at_ms * 0.001)", "number": "at_ms"}


def _extract_markers(
    trials: DataFrame, rules: Sequence[str], zero: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct markers in a log, with ``at_ms`` relative to each log line's trigger time."""
    line_columns = [*RUN_KEY, "line_no", *keep]
    lines = get_task_run_trials(trials).select(
        *line_columns,
        *aliased_columns(
            zero_ms=trigger_time_sql(zero), marks=f"concat({', '.join(rules)})"
        ),
    )
    # Using inline instead of inline_outer would make Spark re-evaluate the rules to filter out lines without markers.
    markers = lines.selectExpr(*line_columns, "zero_ms", "inline_outer(marks)").where(
        "edge IS NOT NULL"
    )
    return derive_columns(markers.distinct(), at_ms="clock_ms - zero_ms")


def _build_events(
    trials: DataFrame, rules: Sequence[str], zero: str, missed_order: str = "text"
) -> DataFrame:
    """Number the markers per condition and edge, then aggregate those with the same number into one event."""
    missed_sort_key = f"CASE WHEN ev_name = '{event_rules.ALL_MISSED}' THEN {_MISSED_SORT_KEYS[missed_order]} END"
    order_by = f"{missed_sort_key} NULLS LAST, line_no, clock_ms, filler"
    markers = (
        _extract_markers(trials, rules, zero)
        .where("edge != 'inside'")
        .repartition(*RUN_KEY)
    )
    numbered = derive_columns(
        markers, seq=f"row_number() {over([*CONDITION_KEY, 'edge'], order_by)}"
    )
    start_ms = "max(at_ms) FILTER (WHERE edge != 'closing')"
    end_ms = "max(at_ms) FILTER (WHERE edge = 'closing')"
    aggregations = aliased_columns(
        onset_s=f"{start_ms} / 1000",
        duration_s=f"coalesce(max(length_ms), {end_ms} - {start_ms}) / 1000",
        pair_ok="count_if(edge = 'opening') = count_if(edge = 'closing')",
        filler="max(filler)",
        end_diff_s="max(end_diff_ms) / 1000",
    )
    return numbered.groupBy(*EVENT_KEY).agg(*aggregations)


def memory_events(trials: DataFrame, zero: str = "rt") -> DataFrame:
    """Extract working-memory blocks by pairing each condition's n-th opening and n-th closing sub-trial."""
    return _build_events(trials, event_rules.memory_rules(), zero).select(
        *EVENT_KEY, "onset_s", "duration_s", "pair_ok"
    )


def threat_events(
    trials: DataFrame,
    zero: str = "rt",
    sub_trials: int = event_rules.THREAT_SUB_TRIALS,
    tail_ms: int = event_rules.THREAT_TAIL_MS,
) -> DataFrame:
    """Extract threat blocks by pairing each emotion's n-th opening and n-th closing sub-trial.

    Override ``sub_trials`` or ``tail_ms`` for task versions with a different block length or final face duration.
    """
    events = _build_events(trials, event_rules.threat_rules(sub_trials, tail_ms), zero)
    return events.select(*EVENT_KEY, "onset_s", "duration_s", "pair_ok")


def gng_events(
    trials: DataFrame, zero: str = "rt", missed_order: str = "text"
) -> DataFrame:
    """Extract go/no-go events by load, cue and outcome, plus a condition pooling the missed go trials of all loads.

    ``missed_order`` sorts the pooled events by onset, either as ``text`` (100.5 before 20.1) or as a ``number``.
    """
    if missed_order not in _MISSED_SORT_KEYS:
        raise ValueError(
            f"missed_order must be one of {', '.join(_MISSED_SORT_KEYS)}, not {missed_order!r}"
        )
    return _build_events(trials, event_rules.gng_rules(), zero, missed_order).select(
        *EVENT_KEY, "onset_s", "duration_s"
    )


def recall_events(
    trials: DataFrame,
    combined: str = "sum",
    by_response: bool = False,
    zero: str = "rt",
) -> DataFrame:
    """Extract an image, a response and a combined event for each recall trial.

    The combined event's duration is the ``sum`` of both parts, their ``span``, or the difference between their end
    times (``end_diff``). With ``by_response``, names end in ``_R`` or ``_NR`` for trials with or without a response.
    """
    events = _build_events(
        trials, event_rules.recall_rules(combined, by_response), zero
    )
    return events.select(*EVENT_KEY, "onset_s", "duration_s", "end_diff_s")


def filler_events(trials: DataFrame, zero: str = "rt") -> DataFrame:
    """Extract one event per filler picture shown."""
    return _build_events(trials, event_rules.filler_rules(), zero).select(
        *EVENT_KEY, "filler", "onset_s", "duration_s"
    )


def discover_filler_events(cells: DataFrame, zero: str = "rt") -> DataFrame:
    """Like ``filler_events``, but discover the pictures in the raw logs' ``matching_cells``, including unknown ones."""
    onset_pattern, duration_pattern = (
        f"{event_rules.FILLER}{suffix}" for suffix in ("OnsetTime", "OnsetToOnsetTime")
    )
    parsed_cells = derive_columns(
        get_task_run_trials(cells).where("NOT startswith(run, 'GNG')"),
        picture=f"regexp_replace(clean_name, '{onset_pattern}|{duration_pattern}', '')",
        zero_ms=trigger_time_sql(zero),
        ms=number("cell_text"),
    )
    aggregations = aliased_columns(
        clock_ms=f"max(ms) FILTER (WHERE contains(clean_name, '{onset_pattern}'))",
        length_ms=f"max(ms) FILTER (WHERE contains(clean_name, '{duration_pattern}'))",
    )
    fillers = (
        parsed_cells.groupBy(*RUN_KEY, "line_no", "zero_ms", "picture")
        .agg(*aggregations)
        .where("clock_ms > 0")
    )
    columns = aliased_columns(
        ev_name=literal(event_rules.FILLER),
        seq=f"row_number() {over(RUN_KEY, 'line_no, clock_ms, filler, picture')}",
        filler="filler",
        onset_s="(clock_ms - zero_ms) / 1000",
        duration_s="length_ms / 1000",
    )
    return derive_columns(fillers, filler=ascii_lower("picture")).select(
        *RUN_KEY, *columns
    )


def extract_validated_events(trials: DataFrame, zero: str = "rt") -> DataFrame:
    """Extract the events of all tasks, each with a rejection ``reason`` (null for valid events).

    A missing block boundary misaligns every later pair, so it invalidates all events of that condition.
    """
    reason_sql = f"""
        CASE WHEN NOT min(pair_ok) {over(CONDITION_KEY)} THEN 'unpaired_blocks'
             WHEN onset_s IS NULL THEN 'no_onset'
             WHEN duration_s IS NULL THEN 'no_duration' END"""
    events = _build_events(trials, event_rules.all_task_rules(), zero)
    return events.select(
        *EVENT_KEY, "onset_s", "duration_s", *aliased_columns(reason=reason_sql)
    )


def filter_valid_events(validated_events: DataFrame) -> DataFrame:
    """Build the event table from the valid rows of ``extract_validated_events``, renumbered consecutively."""
    numbered = derive_columns(
        validated_events.where("reason IS NULL"),
        seq=f"row_number() {over(CONDITION_KEY, 'seq')}",
        task=run_to_task(),
        amplitude="1D",
    )
    return numbered.select(*EVENT_COLUMNS)


def extract_events(trials: DataFrame, zero: str = "rt") -> DataFrame:
    """Build the event table from an uncorrected trial log."""
    return filter_valid_events(extract_validated_events(trials, zero))


def block_integrity(trials: DataFrame, zero: str = "rt") -> DataFrame:
    """Compute stimulus block timing per ``block`` and ``trial``, and check that each sub-trial occurs exactly once."""
    markers = _extract_markers(
        trials,
        [*event_rules.memory_rules(), *event_rules.threat_rules()],
        zero,
        keep=("block", "trial", "sub_trial"),
    )
    expected_count = f"if(startswith(run, 'WM'), {event_rules.MEMORY_SUB_TRIALS}, {event_rules.THREAT_SUB_TRIALS})"
    sub_trial_bitmask = f"bit_or(if(sub_trial BETWEEN 1 AND {expected_count}, shiftleft(1L, int(sub_trial)), 0L))"
    start_ms = "min(at_ms) FILTER (WHERE edge = 'opening')"
    end_ms = "max(at_ms) FILTER (WHERE edge = 'closing')"
    aggregations = aliased_columns(
        n_rows="count(*)",
        is_complete=f"count(*) = {expected_count} AND bit_count({sub_trial_bitmask}) = {expected_count}",
        onset_s=f"{start_ms} / 1000",
        duration_s=f"({end_ms} - {start_ms}) / 1000",
    )
    block_markers = markers.where("block IS NOT NULL AND trial IS NOT NULL")
    return block_markers.groupBy(*CONDITION_KEY, "block", "trial").agg(*aggregations)


def diff_events(old_events: DataFrame, new_events: DataFrame) -> DataFrame:
    """Compare two event tables by event key, at millisecond precision."""
    old_timings = old_events.select(
        *EVENT_KEY, *aliased_columns(old_onset_s="onset_s", old_duration_s="duration_s")
    )
    change_kind_sql = """
        CASE WHEN old_onset_s IS NULL THEN 'added'
             WHEN onset_s IS NULL THEN 'removed'
             WHEN greatest(abs(onset_s - old_onset_s), abs(duration_s - old_duration_s)) > 0.0005D THEN 'changed'
             ELSE 'same' END"""
    joined = old_timings.join(new_events, list(EVENT_KEY), "full")
    return joined.select(
        *EVENT_KEY,
        *aliased_columns(change_kind=change_kind_sql),
        "onset_s",
        "duration_s",
    )
