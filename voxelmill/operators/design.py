"""Map events to volumes and build the task regressors of the design matrix.

Each event is exploded to only the volumes it overlaps, which avoids a range join.
"""

from functools import partial
from math import exp, factorial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from voxelmill.functions.arrays import collect_ordered
from voxelmill.functions.columns import (
    derive_columns,
    derive_columns_once,
    aliased_columns,
)
from voxelmill.functions.kernels import map_rows
from voxelmill.functions.labels import run_to_task
from voxelmill.functions.shuffles import merge_join
from voxelmill.operators.events import CONDITION_KEY
from voxelmill.operators.motion import displacement_steps
from voxelmill.protocol import RUN_KEY, TR_MS

RESPONSE_SECONDS = 32

_ONSET_MS = "bigint(rint(onset_s * 1000))"
_END_MS = f"{_ONSET_MS} + bigint(rint(duration_s * 1000))"
_OVERLAP_MS = (
    f"least(end_ms, (t + 1L) * {TR_MS}) - greatest(start_ms, bigint(t) * {TR_MS})"
)


def response_kernel() -> list[float]:
    """Return the double-gamma haemodynamic response (HRF), sampled once per volume and normalised to sum to 1."""
    times_s = [
        step * TR_MS / 1000 for step in range(RESPONSE_SECONDS * 1000 // TR_MS + 1)
    ]
    hrf = [
        exp(-s) * (s**5 / factorial(5) - s**15 / (6 * factorial(15))) for s in times_s
    ]
    return [value / sum(hrf) for value in hrf]


def _clip_to_scan(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Join events to imaged runs, round their times to milliseconds and clip them to the scan duration."""
    return derive_columns(
        merge_join(events, runs, on=RUN_KEY, how="inner"),
        start_ms=f"greatest({_ONSET_MS}, 0)",
        end_ms=f"least({_END_MS}, n_volumes * {TR_MS}L)",
    )


def volume_overlap(events: DataFrame, run_lengths: DataFrame) -> DataFrame:
    """Count overlapping events and sum their overlap in milliseconds, per condition and volume."""
    volumes_sql = f"explode(sequence(int(start_ms div {TR_MS}), int((end_ms - 1) div {TR_MS}))) AS t"
    overlaps = (
        _clip_to_scan(events, run_lengths)
        .where("end_ms > start_ms")
        .selectExpr("*", volumes_sql)
    )
    return overlaps.groupBy(*CONDITION_KEY, "t").agg(
        *aliased_columns(n_events="count(*)", covered_ms=f"sum({_OVERLAP_MS})")
    )


def task_designs(
    events: DataFrame, run_lengths: DataFrame, model_evs: DataFrame
) -> DataFrame:
    """Return one row per task run in ``run_lengths``, with its model's ``ev_names``, ``ev_nos`` and ``weights``.

    For each explanatory variable (EV), ``coverages`` holds the amplitude-weighted fraction of each volume covered by
    its events, and ``regressors`` holds that series convolved with the HRF. Both are all 0 for an EV without events.
    """
    ev_columns = {"ev_names": "ev_name", "ev_nos": "ev_no", "weights": "weights"}
    task_evs = model_evs.groupBy("task").agg(
        *aliased_columns(
            **{k: collect_ordered(v, "ev_no") for k, v in ev_columns.items()}
        )
    )
    # Manually timed events may have fractional milliseconds; the rounding only removes floating-point error.
    interval_sql = "round(onset_s * 1000, 7) AS start_ms, round((onset_s + duration_s) * 1000, 7) AS end_ms"
    aggregations = aliased_columns(
        events=f"sort_array(collect_list(struct(ev_name, {interval_sql}, amplitude)))"
    )
    runs = derive_columns(
        merge_join(
            run_lengths, events.groupBy(*RUN_KEY).agg(*aggregations), on=RUN_KEY
        ),
        task=run_to_task(),
        names="events.ev_name",
        starts_ms="events.start_ms",
        ends_ms="events.end_ms",
        amplitudes="events.amplitude",
    )
    # Safe to broadcast: one row per protocol task, regardless of study size.
    runs = runs.join(broadcast(task_evs), "task")
    output_schema = "coverages array<array<double>>, regressors array<array<double>>"
    return map_rows(
        runs,
        partial(_convolve, kernel=response_kernel()),
        output_schema,
        keep=[*RUN_KEY, *ev_columns],
    )


def _convolve(
    n_volumes: int,
    ev_names: np.ndarray,
    names: np.ndarray | None,
    starts_ms: np.ndarray | None,
    ends_ms: np.ndarray | None,
    amplitudes: np.ndarray | None,
    *,
    kernel: list[float],
) -> dict:
    coverages = np.zeros((len(ev_names), n_volumes))
    if names is not None:
        edges = TR_MS * np.arange(n_volumes + 1.0)
        overlaps = np.minimum(ends_ms[:, None], edges[1:]) - np.maximum(
            starts_ms[:, None], edges[:-1]
        )
        coverages = (
            (ev_names[:, None] == names) * amplitudes @ np.maximum(overlaps, 0) / TR_MS
        )
    return {
        "coverages": coverages,
        "regressors": np.array(
            [np.convolve(row, kernel)[:n_volumes] for row in coverages]
        ),
    }


def design_rows(designs: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode ``task_designs`` into one row per EV and volume, adding the SQL expressions in ``extra_columns``."""
    evs = designs.selectExpr("*", "posexplode(ev_names) AS (place, ev_name)")
    volumes = evs.selectExpr("*", "posexplode(coverages[place]) AS (t, coverage)")
    return volumes.selectExpr(
        *CONDITION_KEY,
        "t",
        "ev_nos[place] AS ev_no",
        "coverage",
        "regressors[place][t] AS regressor",
        *extra_columns,
    )


def motion_correlation(designs: DataFrame, fd: DataFrame) -> DataFrame:
    """Correlate each regressor from ``task_designs`` with framewise displacement; null if either is constant."""
    pairs = design_rows(
        merge_join(designs, displacement_steps(fd), on=RUN_KEY),
        "get(steps, t - 1) AS fd",
    )
    pairs = derive_columns(pairs, paired="if(fd IS NULL, NULL, regressor)")
    correlation_sql = """
        CASE WHEN count(fd) >= 3 AND least(max(fd) - min(fd), max(paired) - min(paired)) >= 1e-9
             THEN greatest(-1D, least(1D, covar_pop(paired, fd) / (stddev_pop(paired) * stddev_pop(fd)))) END"""
    return pairs.groupBy(*CONDITION_KEY).agg(
        *aliased_columns(n_pairs="count(fd)", correlation=correlation_sql)
    )


def count_lost_events(events: DataFrame, outliers: DataFrame) -> DataFrame:
    """Count, per condition, the events that overlap a spike from ``run_outliers`` and those that overlap no volume."""
    lost_ms_sql = (
        f"aggregate(spikes, 0L, (so_far, t) -> so_far + greatest({_OVERLAP_MS}, 0))"
    )
    spike_overlaps = derive_columns_once(
        _clip_to_scan(events, outliers), lost=lost_ms_sql
    )
    aggregations = aliased_columns(
        n_events="count(*)",
        n_hit="count_if(lost > 0)",
        n_unseen="count_if(end_ms <= start_ms)",
        n_clean="count_if(end_ms > start_ms AND lost = 0)",
        lost_ms="sum(lost)",
    )
    return spike_overlaps.groupBy(*CONDITION_KEY).agg(*aggregations)
