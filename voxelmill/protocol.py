"""Study protocol constants: the runs in a session and their processing settings."""

# Tasks in acquisition order, with the number of runs of each.
TASK_RUN_COUNTS = {
    "ExtinctionRecall": 2,
    "ThreatReactivity": 2,
    "WMShapes": 2,
    "WMFaces": 2,
    "GNG": 3,
}
TASKS = tuple(TASK_RUN_COUNTS)
TASK_RUNS = tuple(
    f"{task}{run_no}"
    for task, count in TASK_RUN_COUNTS.items()
    for run_no in range(1, count + 1)
)
REST = "Rest"
RUN_LABELS = (*TASK_RUNS, REST)
STRUCTURAL_SCAN = "MPRAGE"

# Acquisition and processing settings.
TR_MS = 2000
SLICE_ORDER = "ascending"
DUMMY_VOLUMES = 3
HEAD_RADIUS_MM = 50
WHOLE_HEAD_RADIUS_MM = 80.0
FD_THRESHOLD_MM = 3.0
NOISE_SPIKE_THRESHOLD = 6.0
SMOOTHING_HALF_WIDTH_MM = 3.0
MASK_THRESHOLD = 0.5
CLUSTER_THRESHOLD = 2.3
BODY_EROSION_MM = 4.0
BODY_MARGIN_MM = 12.0
CORRELATION_RADIUS = 2

# Preprocessed runs are rebuilt when one of these changes.
PREPROCESSING_SETTINGS = (
    MASK_THRESHOLD,
    FD_THRESHOLD_MM,
    NOISE_SPIKE_THRESHOLD,
    SMOOTHING_HALF_WIDTH_MM,
)

# Head position: rotations in radians, translations in millimetres.
ROTATIONS = ("rx", "ry", "rz")
TRANSLATIONS = ("tx", "ty", "tz")
MOTION_PARAMETERS = (*ROTATIONS, *TRANSLATIONS)

# Brain images are registered to the child template, which in turn is registered to the adult standard space.
STUDY_TEMPLATE = "child"
STANDARD_TEMPLATE = "adult"

SESSION_KEY = ("session_id",)
RUN_KEY = ("session_id", "run")
TASK_KEY = ("session_id", "task")
VOLUME_KEY = ("session_id", "run", "t")
