"""Persistent store for functional images, which are shuffled only once, at load time.

Images are stored as packed slabs, bucketed by run and slab. Masks, thresholds and designs are shuffled to match the
buckets, so an analysis only scans the images. A small index records which load holds the current version of each run.
It is committed after the slabs, so an interrupted load is never visible to readers::

    <store>/_layout.json            slab size and number of buckets
    <store>/slabs/batch=<n>/        slabs written by one load
    <store>/runs/, inputs/, _log/   the index, a ``Store`` keyed by run
"""

import json
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from voxelmill.functions.columns import derive_columns, aliased_columns
from voxelmill.functions.shuffles import merge_join, n_partitions
from voxelmill.operators import slabs
from voxelmill.plans.incremental import INPUTS_TABLE, refresh_stale_keys
from voxelmill.plans.scans import Scans
from voxelmill.protocol import RUN_KEY, VOLUME_KEY
from voxelmill.session import override_settings
from voxelmill.sinks.buckets import BucketedFiles
from voxelmill.sinks.files import Folder
from voxelmill.sinks.store import MAX_LIVE_BATCHES, Batch, Store, materialise
from voxelmill.sources.study import Study

# Location of the store within a job's output folder.
FOLDER = "image_store"

_LAYOUT_FILE = "_layout.json"
_SLAB_SCHEMA = """
    session_id bigint, run string, slab int, nx int, ny int, nz int, voxel_mm double,
    first_voxel int, n_voxels int, series binary"""
_RUN_IDENTITY_COLUMNS = (*RUN_KEY, "n_volumes", "image_voxels", "content")


class ImageStore:
    """Folder-backed image store. It is independent of its source tables and supports only one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        folder = Folder(spark, path)
        if not folder.has(_LAYOUT_FILE):
            raise FileNotFoundError(f"no image store in {path}")
        layout = json.loads(folder.read(_LAYOUT_FILE))
        self._spark = spark
        self._slab_voxels = layout["slab_voxels"]
        self._n_buckets = layout["n_buckets"]
        self._index = Store(spark, path, RUN_KEY)
        self._files = BucketedFiles(
            spark, f"{path}/slabs", _SLAB_SCHEMA, slabs.SLAB_KEY, self._n_buckets
        )

    @classmethod
    def open_or_create(
        cls, spark: SparkSession, path: str, n_buckets: int | None = None
    ) -> "ImageStore":
        """Open the store at ``path``, creating it if needed.

        The layout is fixed at creation: the Spark session's slab size and, by default, one bucket per shuffle partition.
        """
        folder = Folder(spark, path)
        if not folder.has(_LAYOUT_FILE):
            layout = {
                "slab_voxels": slabs.get_voxels_per_slab(spark),
                "n_buckets": n_buckets or n_partitions(spark),
            }
            folder.publish(_LAYOUT_FILE, json.dumps(layout))
        return cls(spark, path)

    def load(self, volumes: DataFrame) -> DataFrame:
        """Upsert whole runs from ``volumes`` and return the ``outcome`` for each.

        The outcome is ``added``, ``replaced``, ``unchanged``, or the reason the run was rejected. Volumes are hashed
        map-side, and only those of new and changed runs are shuffled. Large inputs are committed in batches; after
        an interruption, runs that were already committed are reported as unchanged.
        """
        runs = _build_run_metadata(volumes)
        outcome_sql = "coalesce(problem, 'added')"
        if not self.is_empty():
            runs = runs.join(
                self.runs().selectExpr(*RUN_KEY, "content AS stored"),
                list(RUN_KEY),
                "left",
            )
            outcome_sql = """
                CASE WHEN problem IS NOT NULL THEN problem WHEN stored IS NULL THEN 'added'
                     WHEN stored = content THEN 'unchanged' ELSE 'replaced' END"""
        incoming_runs = materialise(
            derive_columns(runs, outcome=outcome_sql).drop("stored")
        )
        valid_runs = incoming_runs.where("problem IS NULL").drop("problem", "outcome")

        def build_batch(batch: Batch, pending_keys: DataFrame) -> None:
            batch.add(
                "runs",
                derive_columns(
                    valid_runs.join(pending_keys, list(RUN_KEY), "semi"),
                    load=str(batch.number),
                ),
            )
            self._files.write(
                slabs.pack_slabs(
                    slabs.to_slabs(volumes.join(pending_keys, list(RUN_KEY), "semi"))
                ),
                batch.number,
            )

        with self._own_layout({"spark.sql.shuffle.partitions": self._n_buckets}):
            refresh_stale_keys(
                self._index,
                valid_runs.select(*_RUN_IDENTITY_COLUMNS),
                build_batch,
                values=slabs.RUN_VALUE_COUNT_SQL,
            )
        self._index.compact(MAX_LIVE_BATCHES)
        return incoming_runs.select(*RUN_KEY, "n_volumes", "outcome")

    def compact(self) -> None:
        """Rewrite the current slabs as a single load, bucket by bucket, leaving earlier load folders unreferenced."""
        with self._own_layout(), self._index.batch() as batch:
            batch.add(INPUTS_TABLE, self._index.read(INPUTS_TABLE))
            batch.add("runs", derive_columns(self.runs(), load=str(batch.number)))
            self._files.write(self._current_slabs(), batch.number)

    def is_empty(self) -> bool:
        """Return True if no load has been committed yet."""
        return self._index.is_empty()

    def runs(self, among: DataFrame | None = None) -> DataFrame:
        """Return the index: each stored run with its size, subject, volume acquisition times and ``load``.

        Here and in the methods below, ``among`` holds the run keys to filter on. Loads with no matching run are pruned.
        """
        runs = self._index.read("runs")
        return runs if among is None else runs.join(among, list(RUN_KEY), "semi")

    def volumes(self, among: DataFrame | None = None) -> DataFrame:
        """Reconstruct the source ``bold_volumes`` rows from the stored images, without duplicates."""
        with self._own_layout():
            volumes = derive_columns(
                slabs.to_volumes(self._current_slabs(among)),
                vox="CAST(vox AS array<smallint>)",
            )
        timestamps = self.runs(among).selectExpr(
            *RUN_KEY, "subject_id", "posexplode(times) AS (t, acquired_at)"
        )
        columns = (
            "session_id",
            "subject_id",
            "run",
            "t",
            "acquired_at",
            *slabs.GRID_COLUMNS,
            "vox",
        )
        return merge_join(volumes, timestamps, on=VOLUME_KEY).select(*columns)

    @contextmanager
    def scans(self, study: Study, among: DataFrame | None = None) -> Iterator[Scans]:
        """Yield the study's ``Scans`` backed by the stored images. Plans must be built inside the ``with`` block."""
        runs = self.runs(among)
        with self._own_layout():
            yield _StoredScans(
                study,
                among=among,
                stored_runs=runs,
                stored_slabs=self._current_slabs(among),
            )

    def _own_layout(
        self, extra_settings: dict | None = None
    ) -> AbstractContextManager[None]:
        return override_settings(
            self._spark,
            {slabs.SLAB_VOXELS_SETTING: self._slab_voxels, **(extra_settings or {})},
        )

    def _current_slabs(self, among: DataFrame | None = None) -> DataFrame:
        """Read the current slabs, filtering out superseded versions within each bucket.

        The filter uses ``batch >= load`` because an equality predicate would make ``batch`` a join key.
        """
        runs = self.runs(among)
        load_ids, min_session_id, max_session_id = runs.selectExpr(
            "collect_set(load)", "min(session_id)", "max(session_id)"
        ).first()
        slabs_in_range = self._files.read(load_ids).where(
            col("session_id").between(lit(min_session_id), lit(max_session_id))
        )
        stored_slabs = slabs.mark_bucketed(slabs_in_range, self._n_buckets)
        if len(load_ids) > 1 or among is not None:
            current_versions = slabs.replicate_per_slab(runs, "image_voxels").select(
                *slabs.SLAB_KEY, "load"
            )
            stored_slabs = (
                slabs.join_to_slabs(stored_slabs, current_versions)
                .where("batch >= load")
                .drop("load")
            )
        return derive_columns(
            stored_slabs.drop("batch"), halo_voxels="0", width="n_voxels"
        )


@dataclass(frozen=True, kw_only=True)
class _StoredScans(Scans):
    stored_runs: DataFrame
    stored_slabs: DataFrame

    @cached_property
    def volumes(self) -> DataFrame:
        raise ValueError(
            "stored images come as slabs without a halo; ImageStore.volumes() regroups them"
        )

    @cached_property
    def lengths(self) -> DataFrame:
        return self.stored_runs.select(*RUN_KEY, "n_volumes", "image_voxels")

    @cached_property
    def slabs(self) -> DataFrame:
        return self.stored_slabs


def _build_run_metadata(volumes: DataFrame) -> DataFrame:
    """Return each run's size, integrity ``problem`` (if any), metadata not stored in slabs, and ``content`` hash."""
    checked_runs = slabs.check_run_integrity(
        volumes, content="bit_xor(xxhash64(t, grid, digest))"
    ).drop("n_repeated", "n_blank")
    metadata_aggs = aliased_columns(
        subject_id="min(subject_id)",
        voxel_mm="min(voxel_mm)",
        times="sort_array(collect_set(struct(t, acquired_at))).acquired_at",
    )
    runs = merge_join(
        checked_runs, volumes.groupBy(*RUN_KEY).agg(*metadata_aggs), on=RUN_KEY
    )
    problem_sql = (
        "coalesce(problem, if(size(times) != n_volumes, 'conflicting_copies', NULL))"
    )
    return derive_columns(
        runs,
        problem=problem_sql,
        content="xxhash64(content, subject_id, voxel_mm, times)",
    ).drop("voxel_mm")
