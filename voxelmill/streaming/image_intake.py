"""Streaming ingestion of scanner volumes into the image store, handling late, duplicate and out-of-order data.

The stream is stateless. Volumes that cannot be stored yet are staged in a *backlog*, which retains only rejected images
once a run is complete. Each micro-batch commits the image store first and the backlog second. If it is replayed after a
failure between the two commits, its volumes are duplicates of stored ones and are only removed from the backlog.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from voxelmill.functions.columns import derive_columns, aliased_columns
from voxelmill.operators.backlog import (
    NEW,
    STORED,
    WAITING,
    compute_run_readiness,
    split_ready_and_rejected,
)
from voxelmill.plans.image_store import FOLDER, ImageStore
from voxelmill.protocol import RUN_KEY
from voxelmill.sinks.store import Outputs
from voxelmill.sources.study import Study
from voxelmill.streaming.runner import keep_current

BACKLOG_STORE = "image_backlog"


def stream_image_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    n_buckets: int | None = None,
) -> DataFrame:
    """Update ``image_store`` as individual volumes arrive, and return the ingestion progress of each run.

    A run is stored up to its first missing volume. Later volumes stay in ``image_backlog/volumes`` until the gap is
    filled, with no timeout. A volume that conflicts with an earlier one or does not match its run's grid remains there
    with a ``reason``; to correct a stored run, reload it in full with ``load_image_store``. Every micro-batch that
    extends a run rewrites it, so ``every`` should not be much shorter than a scan.
    """
    outputs = Outputs(spark, out_dir)
    image_store = ImageStore.open_or_create(
        spark, f"{outputs.path}/{FOLDER}", n_buckets
    )
    backlog = outputs.store(BACKLOG_STORE, RUN_KEY)
    volumes = Study(spark, data_dir).stream("bold_volumes", files_per_batch)
    keep_current(backlog, volumes, partial(_ingest_volumes, outputs.path), every)
    progress_columns = aliased_columns(
        n_volumes="coalesce(n_volumes, 0)",
        last_acquired_at="array_max(times)",
        n_waiting="n_waiting",
        n_refused="size(refused)",
    )
    return (
        backlog.read("runs")
        .join(image_store.runs(), list(RUN_KEY), "left")
        .select(*RUN_KEY, *progress_columns)
    )


def _ingest_volumes(out_dir: str, arrived: DataFrame) -> None:
    # A micro-batch has its own SparkSession, and the store must configure its layout in that session.
    spark = arrived.sparkSession
    image_store = ImageStore(spark, f"{out_dir}/{FOLDER}")
    backlog = Outputs(spark, out_dir).store(BACKLOG_STORE, RUN_KEY)
    affected_runs = arrived.select(*RUN_KEY).distinct()
    volumes = derive_columns(arrived, seniority=str(NEW))
    if not backlog.is_empty():
        staged = backlog.read("volumes").join(affected_runs, list(RUN_KEY), "semi")
        volumes = volumes.unionByName(
            derive_columns(
                staged, seniority=f"if(reason IS NULL, {WAITING}, {NEW})"
            ).drop("reason")
        )
    with backlog.batch(replacing=affected_runs) as batch:
        if not image_store.is_empty():
            volumes = volumes.unionByName(
                batch.cache(
                    derive_columns(
                        image_store.volumes(affected_runs), seniority=str(STORED)
                    )
                )
            )
        ready, pending_or_rejected = split_ready_and_rejected(
            volumes, batch.write("runs", compute_run_readiness(volumes))
        )
        batch.add("volumes", pending_or_rejected)
        image_store.load(ready)
