"""Event extraction rules for each task.

A *rule* is a SQL expression that maps one row of ``get_task_run_trials`` to an array of *markers*. A marker holds a
condition name and a timestamp on the log clock. Its ``edge`` is ``whole`` for a complete event, which also has
a duration, or ``opening``, ``closing`` or ``inside`` for its position in a stimulus block.
"""

from voxelmill.functions.columns import literal, literals, lookup, struct
from voxelmill.operators.trials import HAS_FILLER_ONSET_SQL, run_column_sql
from voxelmill.sources.schemas import FILLERS

# Block designs: conditions, sub-trials per block, and duration of the last stimulus.
FACE_CONDITIONS = ("calm", "angry")
SHAPE_CONDITIONS = ("low", "high")
MEMORY_SUB_TRIALS, MEMORY_TAIL_MS = 5, 1500
EMOTIONS = ("C", "S", "F")
THREAT_SUB_TRIALS, THREAT_TAIL_MS = 36, 500

# Event-related designs: mappings from log labels to condition names.
GO_LOADS = {"TwoGoProc": "Two", "ThreeGoProc": "Three", "FourGoProc": "Four"}
CUES = ("Go", "NoGo")
OUTCOMES = {1: "Correct", 0: "Incorrect"}
ALL_MISSED = "ALL_Go_Incorrect"
RECALL_STIMULI = {"CSPlus_Threat": "CSPlus", "CSMinus_Threat": "CSMinus"}
RECALL_PARTS = ("Image", "Response", "ImageResponse")
FILLER = "Simpson"

# Every condition that a task can produce.
TASK_CONDITIONS = {
    "ExtinctionRecall": (
        *(
            f"{stimulus}_{part}"
            for stimulus in RECALL_STIMULI.values()
            for part in RECALL_PARTS
        ),
        FILLER,
    ),
    "ThreatReactivity": (*EMOTIONS, FILLER),
    "WMShapes": (*SHAPE_CONDITIONS, FILLER),
    "WMFaces": (*FACE_CONDITIONS, FILLER),
    "GNG": (
        *(
            f"{load}_{cue}_{outcome}"
            for load in GO_LOADS.values()
            for cue in CUES
            for outcome in OUTCOMES.values()
        ),
        ALL_MISSED,
    ),
}

GO_LOAD = lookup("procedure_sub_trial", GO_LOADS)
IS_GNG_TRIAL = (
    f"startswith(run, 'GNG') AND procedure_sub_trial IN ({literals(GO_LOADS)})"
    f" AND condition_log_level5 IN ({literals(CUES)}) AND gng_acc IS NOT NULL"
)
RECALL_TYPE = lookup("stimulus_trial", RECALL_STIMULI)
IS_RECALL_TRIAL = f"startswith(run, 'ExtinctionRecall') AND stimulus_trial IN ({literals(RECALL_STIMULI)})"


def _marker_sql(
    ev_name: str,
    clock_ms: str,
    length_ms: str = "NULL",
    edge: str = "'whole'",
    filler: str = "NULL",
    end_diff_ms: str = "NULL",
) -> str:
    return struct(
        ev_name=ev_name,
        edge=edge,
        clock_ms=clock_ms,
        length_ms=f"bigint({length_ms})",
        filler=f"string({filler})",
        end_diff_ms=f"bigint({end_diff_ms})",
    )


def _rule_sql(predicate: str, *markers: str) -> str:
    return f"if({predicate}, array({', '.join(markers)}), array())"


def _block_rule_sql(
    predicate: str, ev_name: str, start_ms: str, end_ms: str, sub_trials: int
) -> str:
    edge = f"CASE sub_trial WHEN 1 THEN 'opening' WHEN {sub_trials} THEN 'closing' ELSE 'inside' END"
    return _rule_sql(
        predicate,
        _marker_sql(ev_name, f"if(sub_trial = 1, {start_ms}, {end_ms})", edge=edge),
    )


def memory_rules() -> list[str]:
    """Build rules for blocks that start at the first preparation screen and end a fixed time after the last probe."""
    rules = []
    for task, prefix, conditions in (
        ("WMFaces", "", FACE_CONDITIONS),
        ("WMShapes", "wms_", SHAPE_CONDITIONS),
    ):
        predicate = (
            f"run = '{task}1' AND procedure_trial IN ({literals(conditions)})"
            f" OR run = '{task}2' AND procedure_trial IN ({literals(name + '2' for name in conditions)})"
        )
        start_ms = run_column_sql(f"{prefix}prep_onset_time")
        end_ms = f"{run_column_sql(f'{prefix}probe_onset_time')} + {MEMORY_TAIL_MS}"
        ev_name = "trim(TRAILING '2' FROM procedure_trial)"
        rules.append(
            _block_rule_sql(predicate, ev_name, start_ms, end_ms, MEMORY_SUB_TRIALS)
        )
    return rules


def threat_rules(
    sub_trials: int = THREAT_SUB_TRIALS, tail_ms: int = THREAT_TAIL_MS
) -> list[str]:
    """Build rules for blocks timed by the onset of the inter-trial interval (ITI) before their first and last face."""
    predicate = (
        f"startswith(run, 'ThreatReactivity') AND emotion IN ({literals(EMOTIONS)})"
    )
    iti_onset = run_column_sql("reactivity_iti_onset_time")
    return [
        _block_rule_sql(
            predicate, "emotion", iti_onset, f"{iti_onset} + {tail_ms}", sub_trials
        )
    ]


def gng_rules() -> list[str]:
    """Build rules that emit an event per scored trial, plus a pooled ``ALL_MISSED`` event per missed go trial."""
    ev_name = f"concat_ws('_', {GO_LOAD}, condition_log_level5, {lookup('gng_acc', OUTCOMES)})"
    timing = ("gng_cue_onset_time", "gng_cue_onset_to_onset_time")
    is_missed = f"{IS_GNG_TRIAL} AND condition_log_level5 = 'Go' AND gng_acc = 0"
    return [
        _rule_sql(IS_GNG_TRIAL, _marker_sql(ev_name, *timing)),
        _rule_sql(is_missed, _marker_sql(literal(ALL_MISSED), *timing)),
    ]


def recall_rules(combined: str = "sum", by_response: bool = False) -> list[str]:
    """Build rules that emit an image, a response and a combined event for each trial."""
    image_onset = run_column_sql("cs_image_recall_onset_time")
    image_duration = run_column_sql("cs_image_recall_onset_to_onset_time")
    response_onset = run_column_sql("threat_resp_onset_time")
    response_duration = run_column_sql("threat_resp_onset_to_onset_time")
    durations = {
        "sum": f"{image_duration} + {response_duration}",
        "span": f"{response_onset} + {response_duration} - {image_onset}",
        "end_diff": f"{response_onset} + {response_duration} - {image_onset} - {image_duration}",
    }
    if combined not in durations:
        raise ValueError(
            f"combined must be one of {', '.join(durations)}, not {combined!r}"
        )
    predicate, suffix = IS_RECALL_TRIAL, "''"
    if by_response:
        reaction_time = run_column_sql("threat_resp_rt")
        predicate, suffix = (
            f"{predicate} AND {reaction_time} >= 0",
            f"if({reaction_time} > 0, '_R', '_NR')",
        )
    image_name, response_name, combined_name = (
        f"concat({RECALL_TYPE}, '_{part}', {suffix})" for part in RECALL_PARTS
    )
    return [
        _rule_sql(
            predicate,
            _marker_sql(image_name, image_onset, image_duration),
            _marker_sql(response_name, response_onset, response_duration),
            _marker_sql(
                combined_name,
                image_onset,
                durations[combined],
                end_diff_ms=durations["end_diff"],
            ),
        )
    ]


def filler_rules() -> list[str]:
    """Build rules that emit an event per filler picture with a positive onset; one log line may contain several."""
    timings = {
        name: (f"{name}_simpson_onset_time", f"{name}_simpson_onset_to_onset_time")
        for name in FILLERS
    }
    markers = ", ".join(
        _marker_sql(literal(FILLER), *timing, filler=literal(name))
        for name, timing in timings.items()
    )
    valid_markers = f"filter(array({markers}), mark -> mark.clock_ms > 0)"
    return [
        f"if({HAS_FILLER_ONSET_SQL} AND NOT startswith(run, 'GNG'), {valid_markers}, array())"
    ]


def all_task_rules() -> list[str]:
    """Combine all rules for the event table. Most log lines are inside a block, so a prefilter skips them early."""
    rules = ", ".join(
        [
            *memory_rules(),
            *threat_rules(),
            *gng_rules(),
            *recall_rules(),
            *filler_rules(),
        ]
    )
    prefilter = (
        f"sub_trial IN (1, {MEMORY_SUB_TRIALS}, {THREAT_SUB_TRIALS}) OR condition_log_level5 IS NOT NULL"
        f" OR stimulus_trial IS NOT NULL OR {HAS_FILLER_ONSET_SQL}"
    )
    return [f"if({prefilter}, concat({rules}), array())"]
