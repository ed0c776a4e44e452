"""Compute head motion metrics: displacement series, expanded regressors and the first principal component.

``by_run`` shuffles the motion table once, into one row per run. A run is a single continuous scan, so that row
stays small regardless of study size. All other operators build on it and need no further shuffle.
"""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame

from voxelmill.functions.arrays import collect_ordered
from voxelmill.functions.columns import (
    derive_columns,
    literal,
    aliased_columns,
    over,
    struct,
)
from voxelmill.functions.kernels import map_rows
from voxelmill.functions.labels import run_file_path
from voxelmill.functions.shuffles import merge_join
from voxelmill.functions.text import fixed_point, join_lines
from voxelmill.protocol import (
    FD_THRESHOLD_MM,
    HEAD_RADIUS_MM,
    MOTION_PARAMETERS,
    ROTATIONS,
    RUN_KEY,
    TRANSLATIONS,
    VOLUME_KEY,
)

_IN_RUN = over(RUN_KEY)


def by_run(motion: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Collect each run's ``points`` in time order, deduplicating them before the shuffle."""
    points_expr = f"sort_array(collect_set(struct(t, {', '.join(MOTION_PARAMETERS)})))"
    return motion.groupBy(*RUN_KEY, *keep).agg(*aliased_columns(points=points_expr))


def time_points(runs: DataFrame) -> DataFrame:
    """Explode ``points`` into one row per run and ``t`` with the six motion parameters."""
    return runs.selectExpr(*RUN_KEY, "inline(points)")


def _with_previous_point(runs: DataFrame) -> DataFrame:
    """Explode ``points`` into rows with the current point (``now``) and the previous one (``before``)."""
    points = runs.selectExpr("*", "posexplode(points) AS (place, now)")
    return points.selectExpr("*", "now.t", "get(points, place - 1) AS before")


def _delta_sql(name: str) -> str:
    """Build SQL for a parameter's change from t - 1: 0 at the start, and null after a gap."""
    return f"CASE WHEN t = 0 THEN 0D WHEN before.t = t - 1 THEN now.{name} - before.{name} END"


def _displacement_sql(param_to_sql: Callable[[str], str]) -> str:
    """Build SQL for the total displacement in mm, converting rotations to arc lengths on a head-sized sphere."""
    rotation_expr, translation_expr = (
        " + ".join(f"abs({param_to_sql(name)})" for name in names)
        for names in (ROTATIONS, TRANSLATIONS)
    )
    return f"({HEAD_RADIUS_MM} * ({rotation_expr}) + {translation_expr})"


def backward_differences(runs: DataFrame) -> DataFrame:
    """Return the six motion parameters with their backward differences ``d_rx`` to ``d_tz``."""
    value_exprs = (f"now.{name}" for name in MOTION_PARAMETERS)
    delta_exprs = (f"{_delta_sql(name)} AS d_{name}" for name in MOTION_PARAMETERS)
    return _with_previous_point(runs).selectExpr(
        *VOLUME_KEY, *value_exprs, *delta_exprs
    )


def framewise_displacement(
    runs: DataFrame, threshold_mm: float = FD_THRESHOLD_MM, keep: Sequence[str] = ()
) -> DataFrame:
    """Compute framewise displacement ``fd`` (Power et al. 2012) and flag values at or above the threshold."""
    series = _with_previous_point(runs).selectExpr(
        *VOLUME_KEY, *keep, f"{_displacement_sql(_delta_sql)} AS fd"
    )
    return derive_columns(
        series, is_outlier=f"coalesce(fd >= {literal(threshold_mm - 1e-9)}, false)"
    )


def displacement_steps(fd: DataFrame) -> DataFrame:
    """Aggregate ``framewise_displacement`` into one row per run, with the values from t = 1 onwards as ``steps``."""
    return fd.groupBy(*RUN_KEY).agg(
        *aliased_columns(steps=f"slice({collect_ordered('fd', 't')}, 2, int(count(*)))")
    )


def displacement(runs: DataFrame) -> DataFrame:
    """Compute ``abs_disp``, the head's distance from its zero position, and ``rel_disp``, its absolute change."""
    current_expr = _displacement_sql("now.{}".format)
    previous_expr = _displacement_sql("before.{}".format)
    return _with_previous_point(runs).selectExpr(
        *VOLUME_KEY,
        f"{current_expr} AS abs_disp",
        f"abs({current_expr} - {previous_expr}) AS rel_disp",
    )


def displacement_statistics(series: DataFrame) -> DataFrame:
    """Compute the mean and maximum of both ``displacement`` series per run."""
    aggregations = aliased_columns(
        n_points="int(count(*))",
        mean_abs="avg(abs_disp)",
        max_abs="max(abs_disp)",
        mean_rel="avg(rel_disp)",
        max_rel="max(rel_disp)",
    )
    return series.groupBy(*RUN_KEY).agg(*aggregations)


def expand_to_24(runs: DataFrame) -> DataFrame:
    """Return the six motion parameters, their backward differences, and the squares of both."""
    linear_terms = [*MOTION_PARAMETERS, *(f"d_{name}" for name in MOTION_PARAMETERS)]
    return derive_columns(
        backward_differences(runs),
        **{f"sq_{name}": f"{name} * {name}" for name in linear_terms},
    )


def long_z_scores(runs: DataFrame) -> DataFrame:
    """Unpivot to one row per time point and parameter, with the raw value and its within-run z-score."""
    z_score_exprs = {
        f"z_{name}": f"""
            CASE WHEN {name} IS NULL THEN NULL
                 WHEN min({name}) {_IN_RUN} = max({name}) {_IN_RUN} THEN 0D
                 ELSE try_divide({name} - avg({name}) {_IN_RUN}, stddev_pop({name}) {_IN_RUN}) END"""
        for name in MOTION_PARAMETERS
    }
    row_structs = ", ".join(
        struct(
            param=literal(name),
            motion_kind=literal("rotation" if name in ROTATIONS else "translation"),
            volume_no="t + 1",
            raw_value=name,
            z_score=f"z_{name}",
        )
        for name in MOTION_PARAMETERS
    )
    return derive_columns(time_points(runs), **z_score_exprs).selectExpr(
        *VOLUME_KEY, f"inline(array({row_structs}))"
    )


def first_components(runs: DataFrame) -> DataFrame:
    """Compute the first principal component ``pc1`` of each run's positions (``abs``) and differences (``rel``).

    Runs with a missing parameter and series with zero variance have no component.
    """
    matrix_expr = f"transform(points, point -> array({', '.join(f'point.{name}' for name in MOTION_PARAMETERS)}))"
    series_by_kind = runs.selectExpr(
        *RUN_KEY,
        f"{matrix_expr} AS points",
        "explode(array('abs', 'rel')) AS series_kind",
    )
    schema = "pc1 array<double>, pc1_percent double"
    return map_rows(
        series_by_kind, _first_component, schema, keep=[*RUN_KEY, "series_kind"]
    )


def _first_component(points: np.ndarray, series_kind: str) -> dict | None:
    if not np.isfinite(points).all():
        return None
    series = (
        np.diff(points, axis=0, prepend=points[:1]) if series_kind == "rel" else points
    )
    has_variance = np.ptp(series, axis=0) > 0
    scaled = np.divide(
        series - series.mean(axis=0),
        series.std(axis=0),
        out=np.zeros_like(series),
        where=has_variance,
    )
    u, singular_values, vt = np.linalg.svd(
        scaled - scaled.mean(axis=1, keepdims=True), full_matrices=False
    )
    power = singular_values**2
    if power.sum() < 1e-12:
        return None
    abs_loadings = np.abs(vt[0])
    dominant_index = np.argmax(abs_loadings >= abs_loadings.max() - 1e-9)
    return {
        "pc1": u[:, 0] * np.sign(vt[0, dominant_index]),
        "pc1_percent": 100 * power[0] / power.sum(),
    }


def motion_statistics(series: DataFrame, components: DataFrame) -> DataFrame:
    """Join ``displacement_statistics`` with the percentage of variance explained by both ``first_components``."""
    variance_exprs = {
        f"{kind}_pc1_percent": f"max(if(series_kind = '{kind}', pc1_percent, NULL))"
        for kind in ("abs", "rel")
    }
    explained_variance = components.groupBy(*RUN_KEY).agg(
        *aliased_columns(**variance_exprs)
    )
    return merge_join(displacement_statistics(series), explained_variance, on=RUN_KEY)


def series_files(series: DataFrame, components: DataFrame) -> DataFrame:
    """Format both ``displacement`` series and both ``first_components`` as text files with one value per line."""
    aggregations = aliased_columns(
        absolute=collect_ordered("abs_disp", "t"),
        relative=collect_ordered("rel_disp", "t"),
    )
    unpivot_expr = "stack(2, 'abs_disp', absolute, 'rel_disp', slice(relative, 2, size(relative))) AS (name, series)"
    displacements = (
        series.groupBy(*RUN_KEY).agg(*aggregations).selectExpr(*RUN_KEY, unpivot_expr)
    )
    pc1_series = components.select(
        *RUN_KEY, *aliased_columns(name="series_kind || '_pc1'", series="pc1")
    )
    file_columns = aliased_columns(
        file_path=run_file_path("'_' || name || '.txt'"),
        file_text=join_lines(f"transform(series, value -> {fixed_point('value', 4)})"),
    )
    return displacements.unionByName(pc1_series).select(*file_columns)


def upsert_estimates(runs: DataFrame, estimates: DataFrame) -> DataFrame:
    """Upsert whole runs. ``estimates`` has one row per run, with ``points`` in time order."""
    value_exprs = {
        name: f"point[{index}]" for index, name in enumerate(MOTION_PARAMETERS)
    }
    updates = estimates.selectExpr(*RUN_KEY, "posexplode(points) AS (t, point)")
    unchanged = time_points(merge_join(runs, estimates, on=RUN_KEY, how="anti"))
    return derive_columns(unchanged, from_file="false").unionByName(
        updates.select(*VOLUME_KEY, *aliased_columns(**value_exprs, from_file="true"))
    )


def estimate_files(estimates: DataFrame) -> DataFrame:
    """Format each run's ``points`` as a six-column text file."""
    lines_expr = f"transform(points, point -> array_join(transform(point, value -> {fixed_point('value', 10)}), ' '))"
    return estimates.select(
        *aliased_columns(
            file_path=run_file_path("'.par'"), file_text=join_lines(lines_expr)
        )
    )
