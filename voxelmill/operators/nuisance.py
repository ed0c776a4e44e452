"""Build each run's confound table: CSF and white-matter signals, six motion parameters and spike regressors."""

from pyspark.sql import DataFrame

from voxelmill.functions.arrays import indices
from voxelmill.functions.columns import (
    derive_columns,
    derive_columns_once,
    literal,
    aliased_columns,
    struct,
)
from voxelmill.functions.labels import run_file_path
from voxelmill.functions.shuffles import merge_join
from voxelmill.functions.text import join_lines
from voxelmill.operators.outliers import SPIKE_NO, spike_cells
from voxelmill.operators.regions import TISSUES
from voxelmill.protocol import MOTION_PARAMETERS, RUN_KEY, VOLUME_KEY

CONFOUND_SERIES = (*TISSUES, *MOTION_PARAMETERS)
NUISANCE_COLUMNS = (
    *RUN_KEY,
    "n_volumes",
    "image_voxels",
    "n_motion_points",
    "confounds",
    "spikes",
    "is_complete",
)


def assemble_nuisance(
    outliers: DataFrame, tissue: DataFrame, motion: DataFrame
) -> DataFrame:
    """Join ``run_outliers``, the tissue series and the motion ``by_run`` into one row per imaged run.

    ``confounds`` has a row per volume with the eight ``CONFOUND_SERIES``, null where missing; motion past the last
    volume is ignored. ``is_complete`` is true if all values are non-null and finite. Spikes remain an array of indices.
    """
    runs = merge_join(outliers, tissue, motion, on=RUN_KEY)
    row_expr = f"array(get(csf, t), get(wm, t), {', '.join(f'get(points, t).{name}' for name in MOTION_PARAMETERS)})"
    runs = derive_columns_once(
        runs, confounds=f"transform({indices('n_volumes')}, t -> {row_expr})"
    )
    return derive_columns(
        runs,
        n_motion_points="coalesce(array_size(points), 0)",
        is_complete="forall(flatten(confounds), value -> abs(value) < double('inf')) IS TRUE",
    ).drop("points")


def volume_rows(nuisance: DataFrame) -> DataFrame:
    """Return one row per volume with its eight confounds, its spike number and the run's column count."""
    volumes = nuisance.selectExpr(
        *RUN_KEY, "spikes", "posexplode(confounds) AS (t, row)"
    )
    value_exprs = {name: f"row[{index}]" for index, name in enumerate(CONFOUND_SERIES)}
    return volumes.select(
        *VOLUME_KEY,
        *aliased_columns(
            **value_exprs,
            spike_no=SPIKE_NO,
            n_columns=f"{len(CONFOUND_SERIES)} + size(spikes)",
        ),
    )


def matrix_files(nuisance: DataFrame) -> DataFrame:
    """Format each run's full matrix as tab-separated text, with missing values written as ``nan``."""
    line_expr = rf"concat_ws('\t', array_join(cast(row AS array<string>), '\t', 'nan'), nullif({spike_cells()}, ''))"
    text_expr = join_lines(f"transform(confounds, (row, t) -> {line_expr})")
    return nuisance.select(
        *aliased_columns(
            file_path=run_file_path("'_nuisance_regressors.txt'"), file_text=text_expr
        )
    )


def find_series_mismatches(nuisance: DataFrame) -> DataFrame:
    """Validate each run's series against its image, returning one row per run and failed check."""
    has_null_expr = f"exists(slice(row, {len(TISSUES) + 1}, {len(MOTION_PARAMETERS)}), value -> value IS NULL)"
    checks = {
        **{
            f"no_{roi}_series": f"confounds[0][{index}] IS NULL"
            for index, roi in enumerate(TISSUES)
        },
        "no_motion": "n_motion_points = 0",
        "motion_shorter_than_image": "n_motion_points > 0 AND n_motion_points < n_volumes",
        "motion_longer_than_image": "n_motion_points > n_volumes",
        "null_motion_values": f"NOT is_complete AND exists(slice(confounds, 1, n_motion_points), row -> {has_null_expr})",
    }
    problem_exprs = ", ".join(
        f"CASE WHEN {check} THEN '{problem}' END" for problem, check in checks.items()
    )
    check_results = nuisance.selectExpr(
        *RUN_KEY,
        "n_volumes",
        "n_motion_points",
        f"explode(array({problem_exprs})) AS problem",
    )
    return check_results.where("problem IS NOT NULL")


def column_ranges(nuisance: DataFrame) -> DataFrame:
    """Return one row per run and nuisance column with the matrix shape, null count and peak-to-peak range."""
    column_exprs = {
        f"{name}_column": f"transform(confounds, row -> row[{index}])"
        for index, name in enumerate(CONFOUND_SERIES)
    }
    confound_structs = ", ".join(
        struct(
            label=literal(name),
            n_missing=f"n_volumes - size(array_compact({name}_column))",
            height=f"array_max({name}_column) - array_min({name}_column)",
        )
        for name in CONFOUND_SERIES
    )
    spike_struct = struct(
        label="concat('spike_', place + 1)",
        n_missing="0",
        height="if(n_volumes > 1, 1D, 0D)",
    )
    stats_expr = f"concat(array({confound_structs}), transform(spikes, (t, place) -> {spike_struct}))"
    column_stats = derive_columns_once(nuisance, **column_exprs).selectExpr(
        "*", f"posexplode({stats_expr}) AS (place, described)"
    )
    return column_stats.select(
        *RUN_KEY,
        *aliased_columns(
            column_no="place + 1",
            column_label="described.label",
            n_columns=f"{len(CONFOUND_SERIES)} + size(spikes)",
            n_points="n_volumes",
            n_missing="described.n_missing",
            peak_to_peak="described.height",
        ),
    )
