"""Classify out-of-order volumes as ready to store, waiting or rejected.

A run's volumes are ready as long as they are contiguous from ``t = 0``. Classification uses only hashes, so it
shuffles no image data. Conflicts between volumes are resolved by keeping the lowest ``seniority``, with ties broken
by the lowest hash.
"""

from pyspark.sql import DataFrame

from voxelmill.functions.columns import derive_columns, aliased_columns, over
from voxelmill.operators.slabs import GRID_COLUMNS
from voxelmill.protocol import RUN_KEY, VOLUME_KEY

# Values of the ``seniority`` column.
STORED, WAITING, NEW = range(3)

_DIGEST = f"xxhash64(t, subject_id, acquired_at, {', '.join(GRID_COLUMNS)}, vox)"


def compute_run_readiness(volumes: DataFrame) -> DataFrame:
    """Count each run's volumes before (``n_ready``) and after (``n_waiting``) the first gap.

    ``has_grown`` is true if more volumes are ready than already stored. ``refused`` maps each rejected volume's hash
    to a reason: ``ill_fitting`` (voxel count does not match the grid, or ``t`` is invalid), ``other_grid`` or
    ``conflicting_copy``. Exact duplicates are counted once.
    """
    check_columns = aliased_columns(
        digest=_DIGEST,
        grid=f"xxhash64({', '.join(GRID_COLUMNS)})",
        fits="(t >= 0 AND size(vox) = nx * ny * nz) IS TRUE",
    )
    distinct = volumes.groupBy(*VOLUME_KEY, *check_columns).agg(
        *aliased_columns(seniority="min(seniority)")
    )
    run_grid = f"first(grid) {over(RUN_KEY, 'fits DESC, seniority, t, digest')}"
    error_expr = f"CASE WHEN NOT fits THEN 'ill_fitting' WHEN grid != {run_grid} THEN 'other_grid' END"
    row_number = f"row_number() {over([*VOLUME_KEY, 'flaw'], 'seniority, digest')}"
    classified = derive_columns(
        derive_columns(distinct, flaw=error_expr),
        reason=f"coalesce(flaw, if({row_number} > 1, 'conflicting_copy', NULL))",
    )
    aggregates = aliased_columns(
        times="sort_array(collect_list(t) FILTER (WHERE reason IS NULL))",
        n_stored=f"count_if(seniority = {STORED})",
        refused="map_from_entries(collect_list(struct(digest, reason)) FILTER (WHERE reason IS NOT NULL))",
    )
    runs = derive_columns(
        classified.groupBy(*RUN_KEY).agg(*aggregates),
        n_ready="size(filter(times, (t, place) -> t = place))",
    )
    progress = aliased_columns(
        n_waiting="size(times) - n_ready", has_grown="n_ready > n_stored"
    )
    return runs.select(*RUN_KEY, "n_ready", *progress, "refused")


def split_ready_and_rejected(
    volumes: DataFrame, runs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the ready volumes of runs that have grown, and the deduplicated volumes that cannot be stored.

    ``runs`` is the output of ``compute_run_readiness``. The second DataFrame includes a rejection ``reason``, which is
    null for volumes that are only waiting.
    """
    columns = volumes.drop("seniority").columns
    reason = f"if(size(refused) = 0, NULL, try_element_at(refused, {_DIGEST}))"
    classified = derive_columns(volumes.join(runs, list(RUN_KEY)), reason=reason)
    ready = classified.where("has_grown AND reason IS NULL AND t < n_ready")
    not_ready = derive_columns(
        classified.where("reason IS NOT NULL OR t >= n_ready"), digest=_DIGEST
    )
    return ready.select(*columns), not_ready.dropDuplicates(
        [*RUN_KEY, "digest"]
    ).select(*columns, "reason")
