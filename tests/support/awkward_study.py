"""A small study covering as many edge cases as possible. All names, logs and corrupted files are synthetic."""

import random
from datetime import datetime, timedelta

import numpy as np
from voxelmill.protocol import MOTION_PARAMETERS, RUN_LABELS
from voxelmill.sources.schemas import FILLERS, LOG_COLUMNS

# Just before a daylight saving time gap in the test session's time zone.
START = datetime(2021, 3, 28, 1, 59)
# Session 4 is only on the roster, 5 only has logs, 3 has no log, and 2 and 7 contain the edge-case runs.
SUBJECTS = {1: 10, 2: 10, 3: 11, 4: 12, 5: 13, 6: 14, 7: 10, 8: 10}

LOADS = ("Two", "Three", "Four")
MODEL_VARIABLES = {
    "ExtinctionRecall": ["CSPlus_ImageResponse", "CSMinus_ImageResponse", "Simpson"],
    "ThreatReactivity": ["F", "C", "S", "Simpson"],
    "WMShapes": ["low", "high", "Simpson"],
    "WMFaces": ["calm", "angry", "Simpson"],
    "GNG": [
        *(
            f"{load}_{outcome}"
            for outcome in ("NoGo_Correct", "Go_Correct", "NoGo_Incorrect")
            for load in LOADS
        ),
        "ALL_Go_Incorrect",
    ],
}


def _make_roster() -> list[dict]:
    sites = {
        1: "north",
        2: "north",
        3: None,
        4: "süd",
        6: "north",
        7: "süd",
        8: "north",
    }
    day_offsets = {1: 3, 2: 3, 7: 40, 8: 0}
    failed_runs = {1: [], 2: ["GNG1", "Rest", "gng2"], 6: ["WMFaces1"], 7: ["GNG3"]}
    return [
        {
            "session_id": session,
            "subject_id": SUBJECTS[session],
            "site": site,
            "scanned_at": START + timedelta(days=day_offsets.get(session, 1)),
            "failed_runs": failed_runs.get(session),
        }
        for session, site in sites.items()
    ]


def trial_log(session: int, dirty: bool = False, seed: int = 0) -> list[dict]:
    rng = random.Random(session * 100 + seed)
    lines = []

    def sample_reaction_time() -> int:
        return rng.choice([0, 0, 310, 455, 720])

    for run_no, suffix in ((1, ""), (2, "2")):
        run_start = 100_000 * run_no
        timing = {
            "trigger_wait_rt_time_block": run_start,
            "trigger_wait_onset_time_block": run_start - 4321,
            "block": run_no,
        }
        for trial in range(8):
            onset = run_start + trial * 9000 + rng.randrange(-3000, 3000)
            lines.append(
                timing
                | {
                    "procedure_block": f"ExtinctionRecallRun{run_no}",
                    "trial": trial,
                    "stimulus_trial": rng.choice(["CSPlus_Threat", "CSMinus_Threat"]),
                    f"cs_image_recall_onset_time{suffix}": onset,
                    f"cs_image_recall_onset_to_onset_time{suffix}": 2000,
                    f"threat_resp_onset_time{suffix}": onset + 2150,
                    f"threat_resp_onset_to_onset_time{suffix}": 1990 + trial,
                    f"threat_resp_rt{suffix}": sample_reaction_time(),
                    "threat_rating": rng.randint(1, 5),
                }
            )
            lines.append(
                {
                    "procedure_block": f"ExtinctionRecallMemory{run_no}",
                    "stimulus_trial": rng.choice(["CSPlus_Memory", "CSMinus_Memory"]),
                    "memory_resp_acc": rng.randint(0, 1),
                    "memory_resp_rt": sample_reaction_time(),
                }
            )
        blocks = [
            ("WMFaces", "", ("calm", "angry")),
            ("WMShapes", "wms_", ("low", "high")),
        ]
        for task, prefix, labels in blocks:
            for trial in range(4):
                for sub_trial in range(1, 6):
                    onset = (
                        run_start
                        + trial * 19_000
                        + sub_trial * 1500
                        + rng.randrange(400)
                    )
                    lines.append(
                        timing
                        | {
                            "procedure_block": f"{task}Run{run_no}",
                            "procedure_trial": labels[trial % 2] + suffix,
                            "trial": trial,
                            "sub_trial": sub_trial,
                            f"{prefix}prep_onset_time{suffix}": onset,
                            f"{prefix}probe_onset_time{suffix}": onset + 700,
                        }
                    )
        for trial, emotion in enumerate("CSFC"):
            for sub_trial in range(1, 37) if trial == 0 else (1, 17, 36):
                lines.append(
                    timing
                    | {
                        "procedure_block": f"ThreatReactivityRun{run_no}",
                        "emotion": emotion,
                        "trial": trial,
                        "sub_trial": sub_trial,
                        f"reactivity_iti_onset_time{suffix}": run_start
                        + trial * 20_000
                        + sub_trial * 250,
                    }
                )
    for block, name in ((7, "GNGRun1"), (8, "GNGRun2and3"), (9, "GNGRun2and3")):
        for trial in range(24):
            lines.append(
                {
                    "block": block,
                    "procedure_block": name,
                    "procedure_sub_trial": rng.choice(
                        ["TwoGoProc", "ThreeGoProc", "FourGoProc"]
                    ),
                    "condition_log_level5": rng.choice(["Go", "Go", "NoGo"]),
                    "trigger_wait_rt_time_trial": 500_000,
                    "trigger_wait_onset_time_trial": 498_000 + trial // 12,
                    "gng_cue_onset_time": 499_500 + trial * 5050,
                    "gng_cue_onset_to_onset_time": 500,
                    "gng_cue_rt": sample_reaction_time(),
                    "jittered_iti_rt": rng.choice([0, 0, 0, 120]),
                    "gng_cue_acc": rng.randint(0, 1),
                    "jittered_iti_acc": rng.randint(0, 1),
                }
            )
    for line in rng.sample(lines, 14):
        line.setdefault("procedure_trial", "SimpsonProc")
        for name in rng.sample(FILLERS, 2):
            filler_onset = line.get("trigger_wait_rt_time_block", 0) + rng.choice(
                [30_000, 30_000, 51_500]
            )
            line[f"{name}_simpson_onset_time"] = rng.choice(
                [0, filler_onset, filler_onset]
            )
            line[f"{name}_simpson_onset_to_onset_time"] = rng.choice([0, 1500, 4000])
    if dirty:
        lines = [_corrupt_line(line, rng) for line in lines if rng.random() > 0.06]
    ids = {"session_id": session, "subject_id": SUBJECTS[session]}
    return [ids | {"line_no": line_no} | line for line_no, line in enumerate(lines)]


def _corrupt_line(line: dict, rng: random.Random) -> dict:
    column = rng.choice(list(line))
    if rng.random() < 0.6:
        return line
    if isinstance(line[column], str):
        return line | {
            column: rng.choice(
                [None, "", line[column].lower(), f" {line[column]}", "WMFacesGNG"]
            )
        }
    return line | {column: rng.choice([None, None, -line[column] - 1, 0, 8, 9])}


def raw_header(column: str) -> str:
    """Convert a log column name to the header format used by the stimulus software."""
    slots = {
        "ned": "SimpsonsITI4a",
        "rod": "SimpsonsITI4b",
        "tod": "SimpsonsITI5a",
        "baz": "SimpsonsITI5b",
    }
    object_names = {
        f"{name}_simpson": slot
        for name, slot in (slots | {"lisa": "LisaSimpsonITI"}).items()
    }
    object_names |= {
        "prep": "prep",
        "probe": "probe",
        "wms_prep": "WMSprep",
        "wms_probe": "WMSprobe",
    }
    object_names |= {
        "reactivity_iti": "ReactivityITI",
        "cs_image_recall": "CSImageRecall",
        "threat_resp": "ThreatResp",
    }
    for prefix, name in object_names.items():
        if column.startswith(prefix):
            measure = (
                column.removeprefix(prefix).removesuffix("2").title().replace("_", "")
            )
            return f"{name}{'2' if column.endswith('2') else ''}.{measure}"
    first, _, rest = column.title().partition("_")
    return f"{first}[{rest.replace('_', '')}]" if rest else first


def log_text(lines: list[dict], columns=tuple(LOG_COLUMNS)) -> list[str]:
    """Format a raw log as TSV lines with a header, adding one column that is not in the trial table schema."""
    rows = [["Display.Note", *map(raw_header, columns)]]
    rows += [
        [
            'say "hi',
            *("" if line.get(name) is None else str(line[name]) for name in columns),
        ]
        for line in lines
    ]
    return ["\t".join(row) for row in rows]


def drop(file_id: int, session: int, arrival_minute: int, body: str | None) -> dict:
    ids = {"file_id": file_id, "session_id": session, "subject_id": SUBJECTS[session]}
    return ids | {
        "file_name": "log.txt",
        "arrived_at": START + timedelta(minutes=arrival_minute),
        "body": body,
    }


def _make_log_drops() -> list[dict]:
    corrected = trial_log(1)[:-5]
    corrected[0] |= {
        "threat_resp_onset_time": corrected[0]["threat_resp_onset_time"] + 1
    }
    malformed = log_text(
        trial_log(3, dirty=True), columns=list(reversed(LOG_COLUMNS))[2:]
    )
    malformed[5:5] = [
        "",
        malformed[0],
        malformed[4],
        malformed[6] + "\t",
        malformed[7][:20],
        " ",
    ]
    malformed[20:20] = [
        malformed[20] + suffix for suffix in (" ", ".0", "٣", "1234567890", "\r\r")
    ]
    return [
        drop(1, 1, 0, "\n".join(log_text(trial_log(1, seed=1))) + "\n"),
        drop(2, 1, 5, "\N{BYTE ORDER MARK}\r\n" + "\r\n".join(log_text(corrected))),
        drop(3, 1, 9, "Block;Procedure[Block]\n1;GNGRun1\n"),
        drop(4, 3, 2, "\n".join(log_text(trial_log(3, seed=1)))),
        drop(5, 3, 2, "\n".join(malformed)),
        drop(6, 2, 1, None),
        drop(7, 2, 2, ""),
        drop(
            8,
            2,
            3,
            "Block\tProcedure[Block]\t\tTrialListThreat2.Cycle\tX1prep2\tBloc\N{KELVIN SIGN}\n\n",
        ),
        drop(9, 2, 4, "Block\tProcedure[Block]\nx\tGNGRun1\n1\n"),
        drop(10, 5, 0, "BLOCK\tProcedure[Block]\tBlock\n1\tPractice\t2\n"),
        drop(11, 6, 0, "\n".join(log_text(trial_log(6) + trial_log(6, seed=2)[:9]))),
    ]


def head(
    shape: tuple[int, int, int], shift=(0.0, 0.0, 0.0), scale: float = 1.0
) -> np.ndarray:
    """Generate a smooth, asymmetric head phantom indexed [z, y, x]; ``shift`` is in voxels along x, y and z."""
    z, y, x = (
        (axis - (size - 1) / 2 - offset) / (size * scale / 2)
        for axis, size, offset in zip(np.indices(shape), shape, shift[::-1])
    )
    envelope = np.clip(1 - (x * x + y * y + z * z) / 0.7, 0, None) ** 2
    return (
        1000
        * envelope
        * (1 + 0.5 * np.sin(4 * x + 1) * np.cos(3 * y) + 0.4 * np.sin(3 * z + 2 * y))
    )


def image_columns(image: np.ndarray) -> dict:
    nz, ny, nx = image.shape
    return {
        "nx": nx,
        "ny": ny,
        "nz": nz,
        "vox": np.rint(image).astype(int).ravel().tolist(),
    }


def volume_rows(
    session: int, run: str, series: np.ndarray, voxel_mm: float = 3.0
) -> list[dict]:
    ids = {
        "session_id": session,
        "subject_id": SUBJECTS.get(session, session),
        "run": run,
        "voxel_mm": voxel_mm,
    }
    return [
        ids
        | {
            "t": t,
            "acquired_at": START + timedelta(seconds=2 * t),
            **image_columns(image),
        }
        for t, image in enumerate(series)
    ]


def _make_functional_tables() -> dict[str, list[dict]]:
    faults_by_session = {
        2: "one_volume two_volumes four_volumes all_zero no_masks empty_brain null_motion short_motion long_motion"
        " no_motion still_head twin_motion",
        7: "twin_motion frozen lost_slice all_brain no_wm no_brain_row constant no_image few_volumes wm_outside"
        " empty_csf one_volume",
    }
    tables = {"bold_volumes": [], "motion_params": [], "run_masks": []}
    for session, shape in {
        1: (5, 3, 4),
        2: (3, 6, 5),
        3: (1, 1, 1),
        6: (4, 4, 3),
        7: (6, 3, 3),
        8: (5, 3, 4),
    }.items():
        faults = (
            faults_by_session[session].split()
            if session in faults_by_session
            else [None] * len(RUN_LABELS)
        )
        for run_index, (run, fault) in enumerate(zip(RUN_LABELS, faults)):
            series, motion, masks = _simulate_run(
                np.random.default_rng(session * 100 + run_index), shape, fault
            )
            ids = {"session_id": session, "subject_id": SUBJECTS[session], "run": run}
            tables["bold_volumes"] += volume_rows(session, run, series, 2 + session / 4)
            tables["motion_params"] += [
                ids
                | {"t": t, "acquired_at": START}
                | dict(zip(MOTION_PARAMETERS, params))
                for t, params in enumerate(np.where(np.isnan(motion), None, motion))
            ]
            tables["run_masks"] += [
                ids | {"roi": roi, "weights": mask.ravel().tolist()}
                for roi, mask in masks.items()
            ]
    return tables


def _simulate_run(
    rng: np.random.Generator, shape: tuple[int, int, int], fault: str | None
) -> tuple:
    n = {"one_volume": 1, "two_volumes": 2, "four_volumes": 4, "few_volumes": 11}.get(
        fault, 48
    )
    brain = rng.choice([0, 0.3, 0.5, 0.9, 1], shape, p=[0.1, 0.1, 0.1, 0.3, 0.4])
    brain[:, 1:, 0] = 0
    masks = {
        "brain": brain,
        "wm": brain * (rng.random(shape) < 0.4),
        "csf": brain * (rng.random(shape) < 0.3),
    }
    series = np.where(
        brain > 0, rng.choice([20, 500, 600, 700], shape), 3
    ) + rng.normal(0, 6, (n, *shape))
    series += (
        30 * rng.laplace(size=(n, 1, 1, 1)) * (rng.random(shape) < 0.3) * (brain > 0)
    )
    series[n // 3] += rng.normal(0, 80, shape)
    series[:, -1, 0, 1:2] = 4095
    motion = np.cumsum(
        rng.normal(0, [0.001] * 3 + [0.05] * 3, (n + 6, 6)), axis=0
    ).round(5)
    motion[[n // 2, n + 2], 3] += 4
    motion = motion[
        : {"short_motion": n - 7, "long_motion": n + 6, "no_motion": 0}.get(fault, n)
    ]
    match fault:
        case "all_zero":
            series[:] = 0
        case "constant":
            series[:] = 77
        case "frozen":
            series[5:45] = series[5]
        case "lost_slice":
            series[:, 1], series[7, 3], series[9] = 0, 0, 0
        case "no_image":
            series = series[:0]
        case "no_masks":
            masks = {}
        case "no_wm" | "no_brain_row":
            del masks["wm" if fault == "no_wm" else "brain"]
        case "empty_brain" | "empty_csf":
            masks[fault.removeprefix("empty_")] = np.full(shape, 0.49)
        case "all_brain" | "wm_outside":
            masks["brain" if fault == "all_brain" else "wm"] = np.ones(shape)
        case "null_motion":
            motion[0, 1] = motion[20, 4] = np.nan
        case "still_head":
            motion[:] = 0.1
        case "twin_motion":
            motion[:, 5], motion[:, 0] = 2 * motion[:, 4], 0.003
    return np.clip(series, 0, 4095), motion, masks


def _make_scan_headers() -> list[dict]:
    row = " ".join("2" if field == 26 else f"{field}.5" for field in range(1, 39))
    text = "\n".join(
        [
            "# made-up export",
            ".    Patient name                       :   DT17",
            ".    Examination date/time              :   2021.03.28 / 02:30:00",
            ".    Scan Duration [sec]                :   96",
            ".    Max. number of slices/locations    :   5",
            ".    Max. number of dynamics            :   48",
            ".    Preparation direction              :   ",
            ".    Scan resolution  (x, y)            :   4  3",
            ".    Repetition time [ms]               :   2000.000  ",
            ".    FOV (ap,fh,rl) [mm]                :   12.0  9.0  15.0",
            ".    Water Fat shift [pixels]           :   12,375",
            ".    EPI factor                         :   35",
            ".    EPI factor                         :   99",
            f" {row}",
            "",
            "# end",
        ]
    )
    bodies = [
        text,
        text + "\n",
        text.replace("\n", "\r\n") + "\r\n",
        text + "\nextra\n",
    ]
    bodies += [text[:333], None, "", "\n", "# FOV\n" + text]
    scan_labels = """
        ExtRecall1 Ext_Recall_2 FaceReactivity1 Face_Reactivity_2 WMShape1 WMShapes2 WMFACE1 WM_Face_2 GNG1 GNG_2 GNG3
        RS_eyes MPRAGE GNG1 GNG1 DTI32 Scout WMFace12 WMFaceé gng1 _
    """.split()
    file_names = [
        f"DT17_WIP_{label}_SENSE_{9 - index % 9}_1.PAR"
        for index, label in enumerate(scan_labels)
    ]
    file_names += [
        "DT18_WIP_GNG1_SENSE_1_1.PAR",
        "DT17_WIP_GNG2_SENSE_7.PAR",
        "xDT17_WIP_GNG3.PAR",
    ]
    file_names += ["DT17_WIP_", "DT17_WIP_A.PAR.par"]
    files = [
        (session, name)
        for session, count in ((1, len(file_names)), (2, 9))
        for name in file_names[:count]
    ] + [(5, "x")]
    return [
        {
            "file_id": file_id,
            "session_id": session,
            "subject_code": "17",
            "file_name": name,
            "arrived_at": START
            + timedelta(minutes=file_id % 5 * 10, microseconds=file_id % 5),
            "body": bodies[file_id % len(bodies)],
        }
        for file_id, (session, name) in enumerate(files)
    ]


def _make_anatomy_rows() -> list[dict]:
    rows = []
    for session in (1, 2, 3, 6, 7):
        rng = np.random.default_rng(session)
        phantom = head((9, 11, 10), scale=1.4)
        labels = np.select(
            [phantom > 1100, phantom > 400, phantom > 0],
            [rng.choice([4, 43], phantom.shape), 2, 1001],
        )
        labels[:, :, 5:][labels[:, :, 5:] == 2] = 41
        t1 = np.select(
            [phantom > 1100, phantom > 400, phantom > 0], [50, 200, 125]
        ) * rng.normal(1, 0.04, phantom.shape)
        images = {
            "t1": t1 * session * (session != 3),
            "labels": labels,
            "alt_mask": (phantom > 50 * (session - 1)) * (session != 3),
            "to_child": head((5, 6, 5), rng.normal(0, 0.4, 3)) * (session != 2),
            "to_adult": head((4, 7, 6), rng.normal(0, 0.4, 3)) - 3 * (session == 6),
            "to_nowhere": phantom,
        }
        ids = {"session_id": session, "subject_id": SUBJECTS[session]}
        kinds = ["t1", "to_adult"] if session == 7 else images
        rows += [
            ids | {"image_kind": kind, **image_columns(images[kind])} for kind in kinds
        ]
    return rows
