"""Tests for the staged study job: its results and its incremental recomputation."""

import pyarrow.parquet as pq
import pytest
from tests.support.tables import setting
from voxelmill.plans.images import image_integrity, tsnr_maps
from voxelmill.plans.incremental import refresh_stale_keys
from voxelmill.plans.models import rest_ica
from voxelmill.sinks.store import Store

LINEAGE_COLUMNS = ("fingerprint", "n_volumes", "image_voxels", "stamp")


def get_batch_keys(spark, store_dir, batch_id):
    """Return the keys processed by one batch of a stage."""
    return set(
        spark.read.parquet(str(store_dir / "inputs" / f"batch={batch_id}"))
        .drop(*LINEAGE_COLUMNS)
        .collect()
    )


def list_commits(out_dir):
    return sorted(
        str(path.relative_to(out_dir)) for path in out_dir.glob("*/_log/*.committed")
    )


def test_default_commit_size_is_limited_by_image_value_count(spark, tmp_path):
    quarter_batch_size = 2**26 * spark.sparkContext.defaultParallelism
    inputs_df = spark.range(1000).selectExpr(
        "id AS session_id", f"if(id < 11, {quarter_batch_size}, 1) AS n_values"
    )
    large_key_counts = []
    store = Store(spark, tmp_path, ["session_id"])
    refresh_stale_keys(
        store,
        inputs_df,
        lambda _, keys_df: large_key_counts.append(
            keys_df.where("session_id < 11").count()
        ),
        values="n_values",
    )
    assert large_key_counts == [4, 4, 3] and store.read("inputs").count() == 1000
