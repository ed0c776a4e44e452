"""Head motion measured as root mean square (RMS) displacement over all points of the head (Jenkinson 1999).

A pose maps a point p to ``R p + s``, with R given as a rotation vector. Over a solid sphere of radius r centred on the
origin, the distance between two poses is ``sqrt(r^2 / 5 * |R1 - R2|^2 + |s1 - s2|^2)``. In terms of unit quaternions,
the squared matrix norm is ``2 |q1 - q2|^2 |q1 + q2|^2``, which is numerically stable when the poses are close.
"""

from pyspark.sql import DataFrame

from voxelmill.functions.columns import (
    derive_columns_once,
    literal,
    aliased_columns,
    struct,
)
from voxelmill.functions.labels import run_file_path
from voxelmill.functions.text import fixed_point, join_lines
from voxelmill.protocol import ROTATIONS, RUN_KEY, TRANSLATIONS, WHOLE_HEAD_RADIUS_MM

_QUATERNION = ("qw", "qx", "qy", "qz")


def rms_displacement(
    runs: DataFrame, radius_mm: float = WHOLE_HEAD_RADIUS_MM
) -> DataFrame:
    """Compute relative and absolute RMS displacement from the output of ``motion.by_run``.

    ``steps`` is each pose's distance from the previous pose, and ``abs_rms`` its distance from the middle pose.
    A distance is null if either pose has a missing value.
    """
    angle = f"hypot(hypot(point.{ROTATIONS[0]}, point.{ROTATIONS[1]}), point.{ROTATIONS[2]})"
    scale = f"if({angle} = 0, 0.5D, sin({angle} / 2) / {angle})"
    quaternion = dict(
        zip(
            _QUATERNION,
            [f"cos({angle} / 2)", *(f"point.{name} * {scale}" for name in ROTATIONS)],
        )
    )
    pose = struct(**quaternion, **{name: f"point.{name}" for name in TRANSLATIONS})
    distance_cols = aliased_columns(
        steps=f"transform(slice(poses, 2, size(poses)), (pose, t) -> {_pose_distance_sql('pose', 'poses[t]', radius_mm)})",
        abs_rms=f"transform(poses, pose -> {_pose_distance_sql('pose', 'poses[int(size(poses) div 2)]', radius_mm)})",
    )
    return derive_columns_once(
        runs, poses=f"transform(points, point -> {pose})"
    ).select(*RUN_KEY, *distance_cols)


def series_files(displacement: DataFrame) -> DataFrame:
    """Format the two ``rms_displacement`` series as the files ``<run>_rel.rms`` and ``<run>_abs.rms``."""
    unpivoted = displacement.selectExpr(
        *RUN_KEY, "stack(2, '_rel.rms', steps, '_abs.rms', abs_rms) AS (suffix, series)"
    )
    text = join_lines(f"transform(series, value -> {fixed_point('value', 6)})")
    return unpivoted.select(
        *aliased_columns(file_path=run_file_path("suffix"), file_text=text)
    )


def _pose_distance_sql(left: str, right: str, radius_mm: float) -> str:
    def squared_norm_sql(fields: tuple[str, ...], operator: str) -> str:
        return (
            "("
            + " + ".join(
                f"pow({left}.{field} {operator} {right}.{field}, 2)" for field in fields
            )
            + ")"
        )

    rotation_term = f"{literal(2 * radius_mm**2 / 5)} * {squared_norm_sql(_QUATERNION, '-')} * {squared_norm_sql(_QUATERNION, '+')}"
    return f"sqrt({rotation_term} + {squared_norm_sql(TRANSLATIONS, '-')})"
