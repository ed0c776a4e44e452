"""Declared schemas of the input tables."""

# Cartoon characters shown as filler stimuli; each is logged in its own pair of columns.
FILLERS = ("maggie", "bart", "homer", "ned", "marge", "rod", "tod", "lisa", "baz")

COUNTER_COLUMNS = ("block", "trial", "sub_trial", "log_level5")
LABEL_COLUMNS = (
    "procedure_block",
    "procedure_trial",
    "procedure_sub_trial",
    "emotion",
    "condition_log_level5",
    "stimulus_trial",
)
# Times in milliseconds, ratings and accuracies. Columns with the suffix 2 are populated by a task's second run.
MEASURE_COLUMNS = (
    *"""
    threat_rating
    trigger_wait_rt_time_block trigger_wait_onset_time_block
    trigger_wait_rt_time_trial trigger_wait_onset_time_trial
    prep_onset_time prep_onset_time2 probe_onset_time probe_onset_time2
    wms_prep_onset_time wms_prep_onset_time2 wms_probe_onset_time wms_probe_onset_time2
    reactivity_iti_onset_time reactivity_iti_onset_time2
    cs_image_recall_onset_time cs_image_recall_onset_to_onset_time
    cs_image_recall_onset_time2 cs_image_recall_onset_to_onset_time2
    threat_resp_onset_time threat_resp_onset_to_onset_time threat_resp_rt
    threat_resp_onset_time2 threat_resp_onset_to_onset_time2 threat_resp_rt2
    memory_resp_acc memory_resp_rt
    gng_cue_onset_time gng_cue_onset_to_onset_time gng_cue_rt gng_cue_acc
    jittered_iti_rt jittered_iti_acc
    """.split(),
    *(
        f"{name}_simpson_{measure}"
        for name in FILLERS
        for measure in ("onset_time", "onset_to_onset_time")
    ),
)
LOG_COLUMNS = {
    **dict.fromkeys(COUNTER_COLUMNS, "bigint"),
    **dict.fromkeys(LABEL_COLUMNS, "string"),
    **dict.fromkeys(MEASURE_COLUMNS, "bigint"),
}

# Maps each flag column of column_key to its block name in the log.
BLOCK_FLAGS = {
    "extinction_recall_run1": "ExtinctionRecallRun1",
    "extinction_recall_run2": "ExtinctionRecallRun2",
    "threat_reactivity_run1": "ThreatReactivityRun1",
    "threat_reactivity_run2": "ThreatReactivityRun2",
    "wm_shapes_run1": "WMShapesRun1",
    "wm_shapes_run2": "WMShapesRun2",
    "wm_faces_run1": "WMFacesRun1",
    "wm_faces_run2": "WMFacesRun2",
    "gng_run1": "GNGRun1",
    "gng_run2and3": "GNGRun2and3",
}

_VOLUME_SCHEMA = (
    "session_id bigint, subject_id bigint, run string, t int, acquired_at timestamp_ntz,"
    " nx int, ny int, nz int, voxel_mm double, vox array<smallint>"
)

SCHEMAS = {
    "scan_sessions": (
        "session_id bigint, subject_id bigint, site string, scanned_at timestamp_ntz, failed_runs array<string>"
    ),
    "scan_headers": (
        "file_id bigint, session_id bigint, subject_code string, file_name string, arrived_at timestamp_ntz,"
        " body string"
    ),
    "log_drops": (
        "file_id bigint, session_id bigint, subject_id bigint, file_name string, arrived_at timestamp_ntz,"
        " body string"
    ),
    "trial_log": (
        "session_id bigint, subject_id bigint, line_no int, "
        + ", ".join(f"{name} {data_type}" for name, data_type in LOG_COLUMNS.items())
    ),
    "bold_volumes": _VOLUME_SCHEMA,
    "raw_volumes": _VOLUME_SCHEMA,
    "motion_params": (
        "session_id bigint, subject_id bigint, run string, t int, acquired_at timestamp_ntz,"
        " rx double, ry double, rz double, tx double, ty double, tz double"
    ),
    "run_masks": "session_id bigint, run string, roi string, weights array<float>",
    "work_files": "file_id bigint, session_id bigint, file_name string, modified_at timestamp_ntz, body string",
    "anat_images": (
        "session_id bigint, subject_id bigint, image_kind string, nx int, ny int, nz int, vox array<smallint>"
    ),
    "std_templates": "template_name string, nx int, ny int, nz int, vox array<smallint>",
    "model_evs": "task string, n_runs int, ev_no int, ev_name string, weights array<double>",
    "column_key": "log_column string, "
    + ", ".join(f"{flag} int" for flag in BLOCK_FLAGS),
}
