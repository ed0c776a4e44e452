"""Flag outlier volumes by metric, merge the flags across sources and convert them to spike regressors."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from voxelmill.functions.arrays import indices, quantile, upper_fence
from voxelmill.functions.columns import (
    derive_columns,
    derive_columns_once,
    literal,
    aliased_columns,
    over,
)
from voxelmill.functions.labels import run_file_path
from voxelmill.functions.shuffles import merge_join
from voxelmill.functions.text import join_lines
from voxelmill.protocol import (
    FD_THRESHOLD_MM,
    NOISE_SPIKE_THRESHOLD,
    RUN_KEY,
    VOLUME_KEY,
)

SOURCES = ("dvars", "fd", "noise")

# The 1-based position of volume ``t`` in the run's ``spikes``; null if it is not a spike.
SPIKE_NO = "nullif(int(array_position(spikes, t)), 0)"


def flag_steps(
    runs: DataFrame,
    metric: str,
    threshold: float | None = None,
    slack: str = "1e-9 * cutoff",
    alongside: Sequence[str] = (),
    negligible: float = 0.0,
) -> DataFrame:
    """Explode each run's ``steps`` (a metric from t = 1 onwards) into one row per volume and flag the outliers.

    The first volume is padded with 0, which does not affect the ``cutoff``: the ``threshold`` if given, otherwise the
    upper box-plot fence of the run's steps. A value is an outlier if it is at least ``cutoff - slack`` and exceeds
    ``negligible``. Array columns named in ``alongside`` hold one value per volume and are exploded too.
    """
    fence_expr = upper_fence(quantile("ranked", 0.25), quantile("ranked", 0.75))
    runs = derive_columns_once(
        runs,
        ranked="sort_array(array_compact(steps))",
        from_zero="array_prepend(steps, 0D)",
    )
    runs = derive_columns(
        runs, cutoff=fence_expr if threshold is None else literal(float(threshold))
    )
    return runs.selectExpr("*", f"posexplode(from_zero) AS (t, {metric})").selectExpr(
        *VOLUME_KEY,
        *(f"{name}[t] AS {name}" for name in alongside),
        metric,
        "cutoff",
        f"coalesce({metric} > {literal(negligible)} AND {metric} >= cutoff - {slack}, false) AS is_outlier",
    )


def flagged_volumes(series: DataFrame) -> DataFrame:
    """Aggregate a flagged series into each run's ``cutoff`` and sorted array of outlier ``volumes``."""
    aggregations = aliased_columns(
        cutoff="max(cutoff)",
        volumes="sort_array(collect_list(t) FILTER (WHERE is_outlier))",
    )
    return series.groupBy(*RUN_KEY).agg(*aggregations)


def volume_lists(outliers: DataFrame) -> DataFrame:
    """Collect each run's outlier ``volumes`` in ascending order."""
    return outliers.groupBy(*RUN_KEY).agg(
        *aliased_columns(volumes="sort_array(collect_list(t))")
    )


def component_spikes(
    components: DataFrame, threshold: float = NOISE_SPIKE_THRESHOLD
) -> DataFrame:
    """Return the volumes where a noise component's absolute ``value`` exceeds the threshold."""
    spikes = components.where(f"abs(value) > {literal(float(threshold))}")
    return spikes.groupBy(*VOLUME_KEY).agg(
        *aliased_columns(n_components="int(count(*))", peak="max(abs(value))")
    )


def flags_by_source(dvars: DataFrame, fd: DataFrame, noise: DataFrame) -> DataFrame:
    """Union the outlier flags into one row per flagged volume and ``source``."""
    flagged_dfs = (dvars.where("is_outlier"), fd.where("is_outlier"), noise)
    labelled_dfs = (
        df.selectExpr(*VOLUME_KEY, f"'{name}' AS source")
        for name, df in zip(SOURCES, flagged_dfs)
    )
    return reduce(lambda acc, df: acc.union(df), labelled_dfs)


def merge_flags(flags: DataFrame) -> DataFrame:
    """Return one row per outlier volume, numbered within its run, with the sources that flagged it."""
    volumes = flags.groupBy(*VOLUME_KEY).agg(
        *aliased_columns(
            **{f"by_{name}": f"any(source = '{name}')" for name in SOURCES}
        )
    )
    row_number_expr = f"row_number() {over(RUN_KEY, 't')} AS outlier_no"
    return volumes.selectExpr(
        *VOLUME_KEY, row_number_expr, *(f"by_{name}" for name in SOURCES)
    )


def run_outliers(run_lengths: DataFrame, flags: DataFrame) -> DataFrame:
    """Add arrays of outlier volumes, in ascending order, to each imaged run.

    ``spikes`` holds the outliers within the image, and ``dvars_spikes``, ``fd_spikes`` and ``noise_spikes``
    break them down by source. ``beyond_image`` holds the outliers past the last volume.
    """
    flags_by_run = flags.groupBy(*RUN_KEY).agg(
        *aliased_columns(flags="sort_array(collect_list(struct(t, source)))")
    )

    def build_volumes_expr(condition: str) -> str:
        return (
            f"coalesce(array_distinct(filter(flags, flag -> {condition}).t), array())"
        )

    runs = derive_columns(
        merge_join(run_lengths, flags_by_run, on=RUN_KEY),
        spikes=build_volumes_expr("flag.t < n_volumes"),
        beyond_image=build_volumes_expr("flag.t >= n_volumes"),
        **{
            f"{name}_spikes": build_volumes_expr(
                f"flag.t < n_volumes AND flag.source = '{name}'"
            )
            for name in SOURCES
        },
    )
    return derive_columns(
        runs.drop("flags"), percent_outliers="100D * size(spikes) / n_volumes"
    )


def spike_cells() -> str:
    """Build SQL for volume ``t``'s row of the one-hot ``spikes`` matrix, as tab-separated text."""
    one_hot_expr = rf"concat(repeat('0\t', {SPIKE_NO} - 1), '1', repeat('\t0', size(spikes) - {SPIKE_NO}))"
    return rf"coalesce({one_hot_expr}, substr(repeat('\t0', size(spikes)), 2))"


def spike_matrix(runs: DataFrame) -> DataFrame:
    """Explode ``run_outliers`` into one row per volume with its spike number and regressor matrix line."""
    volumes = runs.selectExpr("*", f"explode({indices('n_volumes')}) AS t")
    return volumes.select(
        *VOLUME_KEY,
        *aliased_columns(spike_no=SPIKE_NO, matrix_line=spike_cells()),
        "percent_outliers",
    )


def spike_matrix_files(runs: DataFrame) -> DataFrame:
    """Format the regressor matrix of each run in ``run_outliers`` as a text file."""
    lines_expr = f"transform({indices('n_volumes')}, t -> {spike_cells()})"
    return runs.select(
        *aliased_columns(
            file_path=run_file_path("'_outlier_regressors.txt'"),
            file_text=join_lines(lines_expr),
        )
    )


def summarise_metrics(
    fd: DataFrame, dvars: DataFrame, fd_threshold: float = FD_THRESHOLD_MM
) -> DataFrame:
    """Compute the range, peak, cutoff and outlier count of FD and DVARS per run, excluding the leading zero."""
    fd_values = fd.selectExpr(
        *VOLUME_KEY, "'fd' AS metric", "fd AS value", "is_outlier"
    )
    dvars_values = dvars.selectExpr(
        *VOLUME_KEY, "'dvars' AS metric", "dvars AS value", "is_outlier", "cutoff"
    )
    values = derive_columns(fd_values, cutoff=literal(float(fd_threshold))).unionByName(
        dvars_values
    )
    group_key = [*RUN_KEY, "metric"]
    values = derive_columns(
        values.where("t > 0 AND value IS NOT NULL"),
        highest=f"max(value) {over(group_key)}",
    )
    aggregations = aliased_columns(
        n_values="count(*)",
        min_value="min(value)",
        max_value="max(value)",
        mean_value="avg(value)",
        peak_t="min(t) FILTER (WHERE value >= highest - 1e-9)",
        cutoff="max(cutoff)",
        n_outliers="count_if(is_outlier)",
    )
    return values.groupBy(*group_key).agg(*aggregations)
