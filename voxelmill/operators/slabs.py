"""Partition 4-D images into slabs, the unit of shuffling, computation and storage.

A *slab* is a stack of whole slices from one run across all time points. It is stored as one row whose ``series``
is a matrix with a row per volume and a column per voxel, starting at offset ``first_voxel`` in the image.
Slab k holds the slices that start in the k-th range of ``spark.voxelmill.slabVoxels`` voxels. A large image is
therefore distributed over many tasks, and no task holds more than one range plus a slice.

Slab numbers depend only on the voxel count. Small per-run inputs, such as masks and design matrices, are
replicated for each slab number and joined on the slab key, so the images are shuffled only once.

Operators that produce a new 4-D image return it packed as binary, which Parquet writes many times faster than
nested arrays; ``to_volumes`` converts it back to one row per volume.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from voxelmill.functions.arrays import collect_ordered, coordinates, indices
from voxelmill.functions.columns import (
    derive_columns,
    derive_columns_once,
    literal,
    literals,
    aliased_columns,
    struct,
)
from voxelmill.functions.kernels import map_rows
from voxelmill.functions.shuffles import merge_join
from voxelmill.protocol import MASK_THRESHOLD, RUN_KEY

SLAB_VOXELS_SETTING = "spark.voxelmill.slabVoxels"
DEFAULT_SLAB_VOXELS = 16384

SLAB_KEY = (*RUN_KEY, "slab")
GRID_COLUMNS = ("nx", "ny", "nz", "voxel_mm")
SLAB_LAYOUT_COLUMNS = (*SLAB_KEY, *GRID_COLUMNS, "first_voxel")

# The total number of voxel values in a run, evaluated on a row of ``compute_run_lengths``.
RUN_VALUE_COUNT_SQL = "bigint(n_volumes) * image_voxels"

_GRID_HASH_SQL = "xxhash64(nx, ny, nz)"


def get_voxels_per_slab(spark: SparkSession) -> int:
    """Return the slab size, in voxels, configured for the Spark session."""
    return int(spark.conf.get(SLAB_VOXELS_SETTING, str(DEFAULT_SLAB_VOXELS)))


def compute_run_lengths(volumes: DataFrame, **extra_aggs: str) -> DataFrame:
    """Return each run's ``n_volumes``, ``image_voxels`` per volume and any ``extra_aggs`` without reading image data."""
    return volumes.groupBy(*RUN_KEY).agg(
        *aliased_columns(
            n_volumes="max(t) + 1", image_voxels="max(nx * ny * nz)", **extra_aggs
        )
    )


def select_time_range(
    series: DataFrame, start: int, length: int | None = None
) -> DataFrame:
    """Select the rows from ``t = start`` onwards and reindex ``t`` from 0. Used to drop dummy volumes."""
    end_condition = "" if length is None else f" AND t < {start + length}"
    return derive_columns(
        series.where(f"t >= {start}{end_condition}"), t=f"t - {start}"
    )


def check_run_integrity(volumes: DataFrame, **extra_aggs: str) -> DataFrame:
    """Return each run's size, duplicate row count, blank volume count and integrity ``problem``, if any.

    Volumes are hashed map-side, so no image data is shuffled. ``extra_aggs`` can reference ``t`` and the
    ``grid`` and ``digest`` hashes of each distinct volume.
    """
    volume_attributes = aliased_columns(
        grid=_GRID_HASH_SQL,
        image_voxels="nx * ny * nz",
        fits="size(vox) <=> nx * ny * nz",
        is_blank="array_max(vox) = 0",
        digest="xxhash64(vox)",
    )
    distinct_volumes = volumes.groupBy(*RUN_KEY, "t", *volume_attributes).count()
    problem_sql = """
        CASE WHEN NOT every(fits) THEN 'wrong_size'
             WHEN min(grid) != max(grid) THEN 'several_grids'
             WHEN count(*) > size(collect_set(t)) THEN 'conflicting_copies'
             WHEN min(t) != 0 OR count(*) != max(t) + 1 THEN 'missing_volumes' END"""
    aggs = aliased_columns(
        n_volumes="max(t) + 1",
        image_voxels="max(image_voxels)",
        n_repeated="sum(count) - count(*)",
        n_blank="count_if(is_blank)",
        problem=problem_sql,
        **extra_aggs,
    )
    return distinct_volumes.groupBy(*RUN_KEY).agg(*aggs)


def replicate_per_slab(df: DataFrame, n_voxels: str = "nx * ny * nz") -> DataFrame:
    """Replicate each row once per ``slab`` of an image with ``n_voxels`` voxels."""
    last_slab = f"int(({n_voxels} - 1) div {get_voxels_per_slab(df.sparkSession)})"
    return df.selectExpr("*", f"explode(sequence(0, {last_slab})) AS slab")


def to_slabs(volumes: DataFrame, halo: int = 0, skip_broken: bool = False) -> DataFrame:
    """Split volume rows into slabs, deduplicating volumes before the shuffle.

    With a ``halo``, ``series`` also covers that many neighbouring slices on each side. The first ``halo_voxels``
    of its ``width`` columns precede the slab's own ``n_voxels``.

    A run is invalid if it has a missing volume, conflicting volumes for the same ``t``, or a volume whose size does
    not match its grid. This raises an error, unless ``skip_broken`` drops those slabs for the caller to report.
    """
    slabs = _group_into_slabs(volumes, halo, RUN_KEY, "t")
    is_valid_sql = f"frames.t = {indices('size(frames)')} AND frames.grid <=> array_repeat({_GRID_HASH_SQL}, size(frames))"
    error_sql = "raise_error(format_string('run %s of session %s has missing or ill-fitting volumes', run, session_id))"
    valid_slabs = slabs.where(
        is_valid_sql if skip_broken else f"if({is_valid_sql}, true, {error_sql})"
    )
    return valid_slabs.selectExpr("* EXCEPT (frames)", "frames.piece AS series")


def to_concatenated_slabs(volumes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Concatenate runs that share a ``key`` and a grid into slabs; ``runs`` and ``times`` give each volume's source."""
    frame_columns = (
        "frames.run AS runs",
        "frames.t AS times",
        "frames.piece AS series",
    )
    return _group_into_slabs(volumes, 0, key, "run, t").selectExpr(
        "* EXCEPT (frames)", *frame_columns
    )


def _group_into_slabs(
    volumes: DataFrame, halo: int, key: Sequence[str], order: str
) -> DataFrame:
    slab_size = get_voxels_per_slab(volumes.sparkSession)
    slice_size = "(nx * ny)"
    slab_start, slab_end = (
        f"int(least(ceil({slab} * {slab_size}L / {slice_size}), nz) * {slice_size})"
        for slab in ("slab", "(slab + 1)")
    )
    halo_start = f"greatest(first_voxel - {halo} * {slice_size}, 0)"
    halo_end = f"(end_voxel + {halo} * {slice_size})"
    chunks = derive_columns_once(
        derive_columns(
            replicate_per_slab(volumes), first_voxel=slab_start, end_voxel=slab_end
        ).where("end_voxel > first_voxel"),
        grid=f"if(size(vox) = nx * ny * nz, {_GRID_HASH_SQL}, NULL)",
        piece=f"if({halo_start} = 0 AND {halo_end} >= size(vox), vox, slice(vox, {halo_start} + 1, {halo_end} - {halo_start}))",
    )
    # A single struct stops column pruning from varying between consumers, so they all reuse the same shuffle.
    layout = struct(
        **{name: name for name in (*GRID_COLUMNS, "first_voxel")},
        n_voxels="end_voxel - first_voxel",
        halo_voxels=f"first_voxel - {halo_start}",
        width=f"least({halo_end}, nx * ny * nz) - {halo_start}",
    )
    aggs = aliased_columns(
        layout=f"first({layout})",
        frames=f"sort_array(collect_set(struct({order}, grid, piece)))",
    )
    return (
        chunks.groupBy(*key, "slab")
        .agg(*aggs)
        .selectExpr(*key, "slab", "layout.*", "frames")
    )


def pack_slabs(slabs: DataFrame) -> DataFrame:
    """Pack each slab's ``series`` as binary."""
    return map_rows(
        slabs, _passthrough_series, "series binary", keep=slabs.drop("series").columns
    )


def mark_bucketed(slabs: DataFrame, n_buckets: int) -> DataFrame:
    """Add bucketing metadata to slabs read from a table bucketed by ``SLAB_KEY``. Assumes the configured slab size."""
    return slabs.withMetadata(
        "slab",
        {"n_buckets": n_buckets, "size": get_voxels_per_slab(slabs.sparkSession)},
    )


def join_to_slabs(
    slabs: DataFrame, replicated_rows: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``replicate_per_slab`` rows to their slabs. Slabs from ``mark_bucketed`` are neither shuffled nor sorted."""
    metadata = slabs.schema["slab"].metadata
    if "n_buckets" not in metadata:
        return merge_join(slabs, replicated_rows, on=SLAB_KEY, how=how)
    if metadata["size"] != get_voxels_per_slab(slabs.sparkSession):
        raise ValueError(
            f"these slabs were stored with {SLAB_VOXELS_SETTING} set to {metadata['size']}"
        )
    # Match the bucket count; otherwise Spark shuffles the side with fewer partitions, even if it holds the images.
    return slabs.join(
        replicated_rows.repartition(metadata["n_buckets"], *SLAB_KEY).hint(
            "shuffle_hash"
        ),
        list(SLAB_KEY),
        how,
    )


def replicate_masks_per_slab(masks: DataFrame, *rois: str) -> DataFrame:
    """Return one boolean image per region for every slab of the runs that have any of the requested masks."""
    selected_masks = masks.where(f"roi IN ({literals(rois)})")
    binary_masks = derive_columns(
        selected_masks,
        members=f"transform(weights, weight -> weight >= {literal(MASK_THRESHOLD)})",
    )
    roi_aggs = {
        roi: f"first(members) FILTER (WHERE roi = {literal(roi)})" for roi in rois
    }
    return (
        replicate_per_slab(binary_masks, "size(members)")
        .groupBy(*SLAB_KEY)
        .agg(*aliased_columns(**roi_aggs))
    )


def with_masks(slabs: DataFrame, masks: DataFrame, *rois: str) -> DataFrame:
    """Add one boolean vector per region, aligned with the columns of ``series``.

    The vector is all false if the mask is missing or its size does not match the image.
    """
    start = "first_voxel - halo_voxels + 1"
    empty_mask = "array_repeat(false, width)"
    sliced_masks = {
        roi: f"if(size({roi}) = nx * ny * nz, slice({roi}, {start}, width), {empty_mask})"
        for roi in rois
    }
    return derive_columns(
        join_to_slabs(slabs, replicate_masks_per_slab(masks, *rois), "left"),
        **sliced_masks,
    )


def to_voxels(
    maps: DataFrame,
    *image_columns: str,
    inside: str | None = None,
    key: Sequence[str] = RUN_KEY,
) -> DataFrame:
    """Explode 3-D maps into one row per voxel with ``x``, ``y`` and ``z``, optionally filtered by the mask ``inside``."""
    position = "first_voxel + place" if "first_voxel" in maps.columns else "place"
    voxels = maps.selectExpr(
        "*", f"posexplode({inside or image_columns[-1]}) AS (place, member)"
    )
    output_columns = aliased_columns(
        **coordinates(position), **{name: f"{name}[place]" for name in image_columns}
    )
    return (voxels.where("member") if inside else voxels).select(*key, *output_columns)


def to_volumes(
    slabs: DataFrame, image_column: str = "series", key: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Reassemble a 4-D image from packed or unpacked slabs into one row per volume."""
    layout_columns = [*key, *GRID_COLUMNS, "slab"]
    unpacked = map_rows(
        derive_columns(slabs, series=image_column),
        _passthrough_series,
        "series array<array<double>>",
        keep=layout_columns,
    )
    chunks = unpacked.selectExpr(*layout_columns, "posexplode(series) AS (t, piece)")
    return chunks.groupBy(*key, "t", *GRID_COLUMNS).agg(
        *aliased_columns(vox=f"flatten({collect_ordered('piece', 'slab')})")
    )


def _passthrough_series(series: np.ndarray) -> dict:
    return {"series": series}
