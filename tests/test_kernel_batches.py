"""Tests that Python worker memory usage does not grow with partition size."""

import weakref

import numpy as np
import pyarrow as pa
import pytest

from tests.support.memory import measure_peak_memory
from voxelmill.functions import kernels
from voxelmill.plans.design import design_column_ranges
from voxelmill.session import ARROW_BYTES_SETTING


@pytest.mark.parametrize("chosen, most", [(None, 5 << 20), (100_000, 120_000)])
def test_kernel_input_batches_respect_default_or_configured_size(spark, chosen, most):
    session = spark.newSession()
    if chosen:
        session.conf.set(ARROW_BYTES_SETTING, chosen)
    images_df = session.range(1000, numPartitions=1).selectExpr(
        "array_repeat(double(id), 2000) AS vox"
    )
    buffer_sizes = kernels.map_rows(
        images_df, lambda vox: {"n_bytes": vox.base.nbytes}, "n_bytes bigint", keep=[]
    ).collect()
    assert (
        len(buffer_sizes) == 1000 and max(row.n_bytes for row in buffer_sizes) <= most
    )


def test_buffered_slice_does_not_retain_base_array():
    base_refs = []

    def generate_results():
        for i in range(10):
            base_array = np.full(1000, i)
            base_refs.append(weakref.ref(base_array))
            yield {"piece": base_array[:1]}
        assert sum(ref() is not None for ref in base_refs) == 1

    (batch,) = kernels._to_batches(
        generate_results(), pa.schema({"piece": pa.list_(pa.int64())})
    )
    assert batch["piece"].to_pylist() == [[i] for i in range(10)]


def test_kernel_output_batch_size_is_bounded():
    maps = ({"cope": np.zeros(10_000)} for _ in range(200))
    batches = list(
        kernels._to_batches(maps, pa.schema({"cope": pa.list_(pa.float64())}))
    )
    assert (
        sum(map(len, batches)) == 200
        and max(batch.nbytes for batch in batches) <= 3 << 20
    )


@pytest.mark.parametrize("kind", ["binary", "array<double>"])
def test_worker_consumes_all_input_before_yielding_with_bounded_memory(
    spark, monkeypatch, kind
):
    images_df = spark.createDataFrame([], "t int, vox array<double>")
    monkeypatch.setattr(type(images_df), "mapInArrow", lambda df, func, schema: func)
    process_batches = kernels.map_rows(
        images_df, lambda vox: {"series": vox + 1}, f"series {kind}", keep=["t"]
    )
    input_batches = (
        pa.record_batch({"t": [t], "vox": [np.full(1 << 17, float(t))]})
        for t in range(100)
    )

    output_batches = process_batches(input_batches)
    initial_arrow_bytes = pa.total_allocated_bytes()
    first_batch, peak_bytes = measure_peak_memory(next, output_batches)
    assert next(input_batches, None) is None
    assert peak_bytes + pa.total_allocated_bytes() - initial_arrow_bytes < 20 << 20
    rows = [
        (row["t"], row["series"].sum())
        for row in kernels._to_rows([first_batch, *output_batches])
    ]
    assert rows == [(t, (t + 1) << 17) for t in range(100)]
    assert list(process_batches(iter([]))) == []
