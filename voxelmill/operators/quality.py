"""Quality control reports: per-run metrics, peer group comparisons and per-subject visit history."""

from pyspark.sql import DataFrame

from voxelmill.functions.arrays import lower_fence, upper_fence
from voxelmill.functions.columns import (
    derive_columns,
    literal,
    literals,
    aliased_columns,
    over,
)
from voxelmill.functions.labels import run_to_task
from voxelmill.functions.quantiles import exact_quantiles
from voxelmill.functions.shuffles import merge_join
from voxelmill.protocol import (
    FD_THRESHOLD_MM,
    RUN_KEY,
    SLICE_ORDER,
    SMOOTHING_HALF_WIDTH_MM,
    STANDARD_TEMPLATE,
    STRUCTURAL_SCAN,
    STUDY_TEMPLATE,
    TR_MS,
)
from voxelmill.sources.scan_headers import PARAMETERS, catalogue, read_parameters

UNKNOWN_SITE = "unknown"
PEER_KEY = ("site", "task")
NORM_PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# Sketch accuracy for motion_norms: percentile rank error of 1/2,000 and distinct count relative error under 1%.
_RANK_ACCURACY, _DISTINCT_SKETCH_BITS = 2000, 14


def run_report(
    outliers: DataFrame, motion_stats: DataFrame, headers: DataFrame
) -> DataFrame:
    """Report scan parameters, settings, ``displacement_statistics`` and ``run_outliers`` for each imaged run."""
    kept_headers = catalogue(read_parameters(headers)).where("status = 'kept'")
    scans = kept_headers.selectExpr(
        "session_id", "scan_name AS run", "file_id AS header_file_id", *PARAMETERS
    )
    setting_cols = aliased_columns(
        tr_s=literal(TR_MS / 1000),
        slice_order=literal(SLICE_ORDER),
        fd_threshold=literal(FD_THRESHOLD_MM),
        half_width_mm=literal(SMOOTHING_HALF_WIDTH_MM),
    )
    source_cols = {
        "fd_list": "fd_spikes",
        "dvars_list": "dvars_spikes",
        "noise_list": "noise_spikes",
        "all_list": "spikes",
    }
    spike_list_cols = aliased_columns(
        **{
            name: f"array_join(cast({source_col} AS array<string>), ' ')"
            for name, source_col in source_cols.items()
        }
    )
    runs = merge_join(outliers, scans, motion_stats, on=RUN_KEY)
    return runs.select(
        *(*RUN_KEY, "n_volumes", "header_file_id", *PARAMETERS, *setting_cols),
        *(
            "mean_abs",
            "max_abs",
            "mean_rel",
            "max_rel",
            *spike_list_cols,
            "percent_outliers",
        ),
    )


def structural_report(
    sessions: DataFrame,
    headers: DataFrame,
    agreement: DataFrame,
    tissue: DataFrame,
    similarity: DataFrame,
) -> DataFrame:
    """Report key structural scan parameters and skull stripping, segmentation and registration metrics per session."""
    structural_headers = catalogue(read_parameters(headers)).where(
        f"status = 'kept' AND scan_name = '{STRUCTURAL_SCAN}'"
    )
    scans = structural_headers.selectExpr(
        "session_id",
        "file_id AS header_file_id",
        "resolution",
        "thickness",
        "orientation",
    )
    tissue_aggs = aliased_columns(
        n_brain="count(*)",
        **{f"{roi}_share": f"avg(p_{roi})" for roi in ("csf", "gm", "wm")},
    )
    similarity_exprs = {
        f"{template}_{metric}": f"max({metric}) FILTER (WHERE template_name = '{template}')"
        for template in (STUDY_TEMPLATE, STANDARD_TEMPLATE)
        for metric in ("cc", "mi")
    }
    return merge_join(
        sessions.select("session_id", "subject_id").dropDuplicates(["session_id"]),
        scans,
        agreement.selectExpr("session_id", "dice AS skull_strip_dice"),
        tissue.groupBy("session_id").agg(*tissue_aggs),
        similarity.groupBy("session_id").agg(*aliased_columns(**similarity_exprs)),
        on=["session_id"],
    )


def with_site(df: DataFrame, roster: DataFrame) -> DataFrame:
    """Add each session's ``site`` from the roster, defaulting to ``unknown``."""
    joined = df.join(roster.select("session_id", "site"), "session_id", "left")
    return derive_columns(joined, site=f"coalesce(site, '{UNKNOWN_SITE}')")


def filter_measured_steps(fd: DataFrame) -> DataFrame:
    """Drop the leading zero and any nulls from a displacement series."""
    return fd.where("t > 0 AND fd IS NOT NULL")


def run_measures(
    runs: DataFrame, roster: DataFrame, fd: DataFrame, median_tsnr: DataFrame
) -> DataFrame:
    """Return the site, task, mean framewise displacement and median temporal SNR for each of the given runs."""
    motion_stats = (
        filter_measured_steps(fd)
        .groupBy(*RUN_KEY)
        .agg(*aliased_columns(mean_fd="avg(fd)"))
    )
    run_metrics = merge_join(
        runs.select(*RUN_KEY), motion_stats, median_tsnr, on=RUN_KEY
    )
    return derive_columns(with_site(run_metrics, roster), task=run_to_task())


def peer_limits(run_metrics: DataFrame) -> DataFrame:
    """Compute box-plot outlier thresholds for ``run_measures`` by site and task, using exact quartiles."""
    unpivoted = run_metrics.selectExpr(
        *PEER_KEY, "stack(2, 'fd', mean_fd, 'tsnr', median_tsnr) AS (measure, value)"
    )
    limit_aggs = aliased_columns(
        fd_limit=f"max({upper_fence('p25', 'p75')}) FILTER (WHERE measure = 'fd')",
        tsnr_limit=f"max({lower_fence('p25', 'p75')}) FILTER (WHERE measure = 'tsnr')",
    )
    return (
        exact_quantiles(unpivoted, [*PEER_KEY, "measure"], {"p25": 0.25, "p75": 0.75})
        .groupBy(*PEER_KEY)
        .agg(*limit_aggs)
    )


def cohort_outliers(run_metrics: DataFrame, limits: DataFrame) -> DataFrame:
    """Flag runs whose ``run_measures`` fall outside their ``peer_limits``.

    Pass ``limits`` as read back from storage, so that Spark has an accurate size estimate for the join.
    """
    flag_cols = aliased_columns(
        high_motion="coalesce(mean_fd - fd_limit > 1e-9, false)",
        low_tsnr="coalesce(tsnr_limit - median_tsnr > 1e-9, false)",
    )
    joined = run_metrics.join(limits, list(PEER_KEY), "left")
    return joined.select(
        *RUN_KEY, "site", "mean_fd", "median_tsnr", "fd_limit", "tsnr_limit", *flag_cols
    )


def motion_history(fd: DataFrame, roster: DataFrame) -> DataFrame:
    """Return each visit's motion metrics with the subject's means for the previous visit and for all earlier visits.

    The number of visits per subject is unbounded, so running totals are computed in two stages: within each
    subject and day, then across the subject's daily totals.
    """
    session_aggs = aliased_columns(
        n_steps="count(*)",
        travel="sum(fd)",
        mean_fd="avg(fd)",
        n_outliers="count_if(is_outlier)",
    )
    sessions = (
        filter_measured_steps(fd)
        .groupBy("session_id")
        .agg(*session_aggs)
        .join(roster, "session_id")
    )
    day_key = ["subject_id", "day"]
    day_window = over(day_key, "scanned_at, session_id")
    subject_window = over(["subject_id"], "day")
    visits = derive_columns(
        derive_columns(sessions, day="to_date(scanned_at)"),
        visit_today=f"row_number() {day_window}",
        steps_today=f"sum(n_steps) {day_window} - n_steps",
        travel_today=f"sum(travel) {day_window} - travel",
        previous_today=f"lag(mean_fd) {day_window}",
    )
    daily_aggs = aliased_columns(
        visits="count(*)",
        steps="sum(n_steps)",
        travel="sum(travel)",
        last="max_by(mean_fd, visit_today)",
    )
    prior_days_cols = aliased_columns(
        visits_before=f"sum(visits) {subject_window} - visits",
        steps_before=f"sum(steps) {subject_window} - steps",
        travel_before=f"sum(travel) {subject_window} - travel",
        previous_day=f"lag(last) {subject_window}",
    )
    daily_history = (
        visits.groupBy(*day_key).agg(*daily_aggs).select(*day_key, *prior_days_cols)
    )
    history_cols = aliased_columns(
        visit_no="int(visits_before + visit_today)",
        n_steps="n_steps",
        mean_fd="mean_fd",
        n_outliers="n_outliers",
        previous_mean_fd="coalesce(previous_today, previous_day)",
        earlier_mean_fd="try_divide(travel_before + travel_today, steps_before + steps_today)",
    )
    return visits.join(daily_history, day_key).select(
        "session_id", "subject_id", *history_cols
    )


def motion_norms(fd: DataFrame) -> DataFrame:
    """Compute approximate framewise displacement percentiles and the resulting outlier cutoff for each task.

    ``fd`` must have a ``subject_id`` column. Only fixed-size sketches are shuffled and merged.
    """
    sketch_aggs = aliased_columns(
        n_steps="count(*)",
        n_subjects=f"hll_sketch_estimate(hll_sketch_agg(subject_id, {_DISTINCT_SKETCH_BITS}))",
        estimates=f"percentile_approx(fd, array({literals(NORM_PERCENTILES.values())}), {_RANK_ACCURACY})",
    )
    task_stats = (
        derive_columns(filter_measured_steps(fd), task=run_to_task())
        .groupBy("task")
        .agg(*sketch_aggs)
    )
    task_stats = derive_columns(
        task_stats,
        **{name: f"estimates[{index}]" for index, name in enumerate(NORM_PERCENTILES)},
    )
    return derive_columns(
        task_stats.drop("estimates"), cutoff=upper_fence("p25", "p75")
    )
