"""Build the per-run sidecar text files that external tools expect."""

from pyspark.sql import DataFrame

from voxelmill.functions.arrays import collect_ordered
from voxelmill.functions.columns import derive_columns, literal, aliased_columns, struct
from voxelmill.functions.labels import run_file_path
from voxelmill.functions.shuffles import merge_join
from voxelmill.functions.text import fixed_point, join_lines, number, tokens
from voxelmill.operators.outliers import SOURCES, volume_lists
from voxelmill.operators.regions import TISSUES
from voxelmill.protocol import FD_THRESHOLD_MM, RUN_KEY

_DECIMALS = 10


def file_texts(
    runs: DataFrame,
    dvars: DataFrame,
    fd: DataFrame,
    noise_spikes: DataFrame,
    tissue_means: DataFrame,
) -> DataFrame:
    """Return ten rows per run, each with ``file_path`` and either ``file_text`` or the ``reason`` it is missing.

    The inputs are the outlier-flagged DVARS and framewise displacement series, the noise spikes and
    ``despiked_tissue_means``.
    """

    def aggregate_by_run(
        series: DataFrame, metric: str, **extra_aggs: str
    ) -> DataFrame:
        outlier_volumes_sql = "sort_array(collect_list(t) FILTER (WHERE is_outlier))"
        array_aggs = {
            f"{metric}_values": collect_ordered(metric, "t"),
            f"{metric}_volumes": outlier_volumes_sql,
        }
        return series.groupBy(*RUN_KEY).agg(
            *aliased_columns(**array_aggs, **extra_aggs)
        )

    def format_as_lines(values: str) -> str:
        lines = join_lines(
            f"transform({values}, value -> {fixed_point('value', _DECIMALS)})"
        )
        return (
            f"CASE WHEN exists({values}, value -> value IS NOT NULL) THEN {lines} END"
        )

    def format_as_single_line(volumes: str) -> str:
        return join_lines(
            f"array(nullif(concat_ws(' ', CAST({volumes} AS array<string>)), ''))"
        )

    joined = merge_join(
        runs.select(*RUN_KEY),
        aggregate_by_run(dvars, "dvars", cutoff="max(cutoff)"),
        aggregate_by_run(fd, "fd"),
        volume_lists(noise_spikes).withColumnRenamed("volumes", "noise_volumes"),
        tissue_means.where("n_brain > 0"),
        on=RUN_KEY,
    )
    outlier_columns = [f"{source}_volumes" for source in SOURCES]
    all_outliers_sql = (
        f"array_sort(array_distinct(concat({', '.join(outlier_columns)})))"
    )
    file_specs = {
        "_dvars_vals": (format_as_lines("dvars_values"), "'no_signal_in_mask'"),
        "_dvars_thresh": (
            format_as_lines("array(cutoff)"),
            "if(dvars_values IS NULL, 'no_signal_in_mask', 'single_volume')",
        ),
        "_dvars_spike_vols": (format_as_single_line("dvars_volumes"), "NULL"),
        "_fd_vals": (format_as_lines("fd_values"), "'no_motion'"),
        "_fd_thresh": (join_lines(f"'{FD_THRESHOLD_MM:g}'"), "NULL"),
        "_fd_spike_vols": (format_as_single_line("fd_volumes"), "NULL"),
        "_SN_outliers.txt": (
            join_lines("CAST(noise_volumes AS array<string>)"),
            "NULL",
        ),
        "_all_outliers.txt": (
            join_lines(f"CAST({all_outliers_sql} AS array<string>)"),
            "NULL",
        ),
        **{
            f"_{roi}.txt": (
                format_as_lines(roi),
                f"if(n_brain > 0, 'no_{roi}_mask', 'no_mask')",
            )
            for roi in TISSUES
        },
    }
    file_structs = (
        struct(suffix=literal(suffix), file_text=text, why=f"string({reason})")
        for suffix, (text, reason) in file_specs.items()
    )
    null_filled = derive_columns(
        joined, **{name: f"coalesce({name}, array())" for name in outlier_columns}
    )
    output_columns = aliased_columns(
        file_path=run_file_path("suffix"),
        file_text="file_text",
        reason="if(file_text IS NULL, why, NULL)",
    )
    return null_filled.selectExpr(
        *RUN_KEY, f"inline(array({', '.join(file_structs)}))"
    ).select(*RUN_KEY, *output_columns)


def explode_file_entries(files: DataFrame) -> DataFrame:
    """Return one row per number in each file, indexed from 1. An empty file yields one row with ``entry_no`` 0."""
    entries = files.selectExpr(
        "file_path", f"posexplode_outer({tokens('file_text')}) AS (place, token)"
    )
    columns = aliased_columns(
        session_id="bigint(substring_index(file_path, '/', 1))",
        file_path="substring_index(file_path, '/', -2)",
        entry_no="coalesce(place + 1, 0)",
        entry_value=number("token"),
    )
    return entries.select(*columns)
