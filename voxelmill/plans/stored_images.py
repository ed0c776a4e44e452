"""Jobs that load runs into the image store (see ``plans.image_store``) and analyse the stored images."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from voxelmill.functions.arrays import total
from voxelmill.functions.columns import literals, aliased_columns
from voxelmill.functions.shuffles import merge_join
from voxelmill.operators import first_level, outliers, preparation, voxel_maps
from voxelmill.operators.event_files import expected_variables
from voxelmill.operators.fingerprints import fingerprint
from voxelmill.operators.slabs import RUN_VALUE_COUNT_SQL
from voxelmill.plans.image_store import FOLDER, ImageStore
from voxelmill.plans.incremental import refresh_stale_keys
from voxelmill.plans.scans import Scans
from voxelmill.protocol import PREPROCESSING_SETTINGS, RUN_KEY, SESSION_KEY, TR_MS
from voxelmill.sinks.store import MAX_LIVE_BATCHES, Batch, Outputs, materialise
from voxelmill.sources.study import Study
from voxelmill.sources.work_files import filter_noise_component_files


def load_image_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_buckets: int | None = None,
) -> DataFrame:
    """Upsert the runs of ``bold_volumes`` into ``image_store`` and return each run's load status.

    Other stored runs are unchanged, and invalid runs are rejected. ``n_buckets`` applies only to a new store; it sets
    the number of Spark tasks in every later analysis.
    """
    store = ImageStore.open_or_create(
        spark, f"{Outputs(spark, out_dir).path}/{FOLDER}", n_buckets
    )
    return store.load(Study(spark, data_dir)["bold_volumes"])


def analyse_stored_images(
    spark: SparkSession, data_dir: str, out_dir: str
) -> DataFrame:
    """Compute outliers, tSNR maps and contrast maps for all runs in ``image_store`` and return a per-run summary.

    Does not read ``bold_volumes`` or shuffle image data. Writes to ``stored_analyses`` the ``dvars`` series,
    ``flagged`` volumes, ``tsnr`` maps, first-level ``maps``, ``fits`` report and ``runs`` summary.
    A run is reprocessed only if its image or another input has changed, and committed results survive an interruption.
    """
    outputs = Outputs(spark, out_dir)
    study = Study(spark, data_dir)
    image_store = ImageStore(spark, f"{outputs.path}/{FOLDER}")
    result_store = outputs.store("stored_analyses", RUN_KEY)

    def build_batch(batch: Batch, pending_df: DataFrame) -> None:
        trials_df = study["trial_log"].join(pending_df, "session_id", "semi")
        with image_store.scans(
            study.with_tables(trial_log=trials_df), among=pending_df
        ) as scans:
            _analyse_runs(batch, scans)

    refresh_stale_keys(
        result_store,
        _fingerprint_analysis_inputs(study, image_store.runs()),
        build_batch,
        values=RUN_VALUE_COUNT_SQL,
    )
    result_store.compact(MAX_LIVE_BATCHES)
    return result_store.read("runs")


def image_store_analyses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_buckets: int | None = None,
) -> DataFrame:
    """Load all functional images once, then run the outlier, signal-to-noise and model analyses from the store.

    Equivalent to ``load_image_store`` followed by ``analyse_stored_images``.
    """
    out_dir = Outputs(spark, out_dir).path
    load_image_store(spark, data_dir, out_dir, n_buckets)
    return analyse_stored_images(spark, data_dir, out_dir)


def _fingerprint_analysis_inputs(study: Study, runs_df: DataFrame) -> DataFrame:
    """Return each run's size and a fingerprint of all its inputs, using the store index instead of the image data."""
    keys_df = runs_df.select(*RUN_KEY)
    fingerprints_df = fingerprint(
        RUN_KEY,
        runs_df.select(
            *RUN_KEY,
            "content",
            *aliased_columns(
                settings=f"array({literals([*PREPROCESSING_SETTINGS, TR_MS])})"
            ),
        ),
        study["run_masks"],
        study["motion_params"],
        filter_noise_component_files(study["work_files"]).select(
            *RUN_KEY, "suffix", "body"
        ),
        keys_df.join(fingerprint(SESSION_KEY, study["trial_log"]), "session_id"),
        keys_df.join(broadcast(expected_variables(study["model_evs"])), "run"),
    )
    return merge_join(
        fingerprints_df,
        runs_df.select(*RUN_KEY, "n_volumes", "image_voxels"),
        on=RUN_KEY,
    )


def _analyse_runs(batch: Batch, scans: Scans) -> None:
    tsnr_future = batch.add(
        "tsnr", voxel_maps.compute_temporal_maps(scans.brain_slabs, keep=["brain"])
    )
    slab_metrics_df = batch.write(
        "signals", preparation.measure_slabs(scans.with_all_masks(scans.slabs))
    )
    signals_df = materialise(preparation.run_signals(slab_metrics_df))
    dvars_future = batch.add(
        "dvars", outliers.flag_steps(signals_df.where("steps IS NOT NULL"), "dvars")
    )
    maps_df = batch.write(
        "maps",
        first_level.fit(
            scans.brain_slabs, scans.task_designs, scans.nuisance_from(signals_df)
        ),
    )
    batch.add("fits", first_level.fit_report(maps_df))
    batch.add("flagged", outliers.flagged_volumes(dvars_future.result()))
    batch.add(
        "runs",
        _summarise_runs(
            scans.lengths, dvars_future.result(), tsnr_future.result(), maps_df
        ),
    )


def _summarise_runs(
    lengths: DataFrame, dvars: DataFrame, tsnr: DataFrame, maps: DataFrame
) -> DataFrame:
    def aggregate_by_run(df: DataFrame, **agg_exprs: str) -> DataFrame:
        return df.groupBy(*RUN_KEY).agg(*aliased_columns(**agg_exprs))

    brain_tsnr_sql = "filter(tsnr, (ratio, place) -> brain[place])"
    runs_df = merge_join(
        lengths,
        aggregate_by_run(
            dvars, max_dvars="max(dvars)", n_dvars_outliers="int(count_if(is_outlier))"
        ),
        aggregate_by_run(
            tsnr,
            value_sum="sum(value_sum)",
            summed=f"sum({total(brain_tsnr_sql)})",
            n_brain=f"sum(size({brain_tsnr_sql}))",
        ),
        aggregate_by_run(
            maps.where("problem IS NULL"),
            n_fits="sum(size(contrast_nos) * size(places))",
            peak_t="max(peak_t)",
        ),
        on=RUN_KEY,
    )
    summary_cols = aliased_columns(
        mean_tsnr="try_divide(summed, n_brain)", n_estimates="coalesce(n_fits, 0)"
    )
    return runs_df.select(
        *RUN_KEY,
        "n_volumes",
        "value_sum",
        "max_dvars",
        "n_dvars_outliers",
        *summary_cols,
        "peak_t",
    )
