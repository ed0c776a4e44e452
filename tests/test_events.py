"""Tests for event timing against hand-computed values, and for non-default job options."""

import pytest

from tests.support.tables import arrow_table
from voxelmill.operators import events, trials
from voxelmill.plans.events import extract_events

TRIGGERS = {
    "trigger_wait_rt_time_block": 10_000,
    "trigger_wait_onset_time_block": 7_000,
}
CALM_TRIAL = {"procedure_block": "WMFacesRun1", "procedure_trial": "calm"}
FIRST_SUB_TRIAL = CALM_TRIAL | {"sub_trial": 1, "prep_onset_time": 12_000}
LAST_SUB_TRIAL = CALM_TRIAL | {"sub_trial": 5, "probe_onset_time": 30_000}
RECALL_TRIAL = {
    "procedure_block": "ExtinctionRecallRun2",
    "stimulus_trial": "CSPlus_Threat",
    "cs_image_recall_onset_time2": 20_000,
    "cs_image_recall_onset_to_onset_time2": 2_000,
    "threat_resp_onset_time2": 22_500,
    "threat_resp_onset_to_onset_time2": 2_000,
}


def make_log_rows(*lines, session_id=1):
    return [
        {"session_id": session_id, "subject_id": 1, "line_no": i} | TRIGGERS | line
        for i, line in enumerate(lines)
    ]


def make_log_df(spark, *lines):
    return spark.createDataFrame(arrow_table("trial_log", make_log_rows(*lines)))


@pytest.mark.parametrize("zero, onset", [("rt", 2.0), ("onset", 5.0)])
def test_block_spans_first_sub_trial_to_end_of_last(spark, zero, onset):
    events_df = events.memory_events(
        make_log_df(spark, FIRST_SUB_TRIAL, LAST_SUB_TRIAL, FIRST_SUB_TRIAL), zero
    ).orderBy("seq")
    assert events_df.select("onset_s", "duration_s", "pair_ok").collect() == [
        (onset, 19.5, True),
        (onset, None, False),
    ]


@pytest.mark.parametrize(
    "combined, seconds", [("sum", 4.0), ("span", 4.5), ("end_diff", 2.5)]
)
def test_combined_recall_event_duration(spark, combined, seconds):
    events_df = events.recall_events(make_log_df(spark, RECALL_TRIAL), combined).select(
        "ev_name", "onset_s", "duration_s"
    )
    individual_events = {("CSPlus_Image", 10, 2), ("CSPlus_Response", 12.5, 2)}
    assert set(events_df.collect()) == {
        *individual_events,
        ("CSPlus_ImageResponse", 10, seconds),
    }


def test_invalid_options_raise_value_error(spark):
    with pytest.raises(ValueError, match="combined must be"):
        events.recall_events(make_log_df(spark, RECALL_TRIAL), "mean")
    with pytest.raises(ValueError, match="trigger"):
        events.extract_events(make_log_df(spark, RECALL_TRIAL), "offset")


def test_threat_events_support_custom_block_length(spark):
    face_trial = {"procedure_block": "ThreatReactivityRun1", "emotion": "F"}
    log_df = make_log_df(
        spark,
        *(
            face_trial
            | {"sub_trial": i, "reactivity_iti_onset_time": 14_000 + i * 1000}
            for i in (1, 20)
        ),
    )
    assert events.threat_events(log_df, sub_trials=20, tail_ms=0).select(
        "onset_s", "duration_s"
    ).collect() == [(5, 19)]


@pytest.mark.parametrize(
    "order, later", [("text", [100.5, 20.1]), ("number", [20.1, 100.5])]
)
def test_missed_go_trial_sort_order(spark, order, later):
    missed_trial = {
        "block": 9,
        "procedure_sub_trial": "TwoGoProc",
        "condition_log_level5": "Go",
    }
    missed_trial |= {
        "trigger_wait_rt_time_trial": 0,
        "gng_cue_rt": 0,
        "jittered_iti_rt": 0,
    }
    log_df = make_log_df(
        spark,
        *(
            missed_trial | {"gng_cue_onset_time": onset_ms}
            for onset_ms in (None, 20_100, 100_500, 0, -500)
        ),
    )
    pooled_df = events.gng_events(log_df, missed_order=order).where(
        "run = 'GNG3' AND ev_name = 'ALL_Go_Incorrect'"
    )
    assert [row.onset_s for row in pooled_df.orderBy("seq").collect()] == [
        -0.5,
        0,
        *later,
        None,
    ]


def test_no_go_trial_is_correct_if_one_period_has_no_response(spark):
    response_times = [(0, 0), (0, 200), (200, 200), (None, 0)]
    lines = [
        {
            "condition_log_level5": "NoGo",
            "gng_cue_rt": cue_rt,
            "jittered_iti_rt": iti_rt,
        }
        for cue_rt, iti_rt in response_times
    ]
    corrected_df = trials.apply_corrections(make_log_df(spark, *lines)).orderBy(
        "line_no"
    )
    assert [row.gng_acc for row in corrected_df.collect()] == [1, 1, 0, None]


def test_drop_fillers_removes_filler_rows(spark):
    log_df = make_log_df(
        spark, {"bart_simpson_onset_time": 5}, {"homer_simpson_onset_time": 0}, {}
    )
    assert sorted(row.line_no for row in trials.drop_fillers(log_df).collect()) == [
        1,
        2,
    ]
