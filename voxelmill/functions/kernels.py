"""Apply small numpy functions (kernels) to rows with array columns.

Spark handles partitioning, grouping and joining. A kernel only does the dense arithmetic on one bounded
row, for which Spark's array functions would box every element. Arrays are transferred in Arrow buffers:
``array<T>`` maps to a vector, ``array<array<T>>`` to a matrix and null to ``None``. A ``binary`` column holds a
*packed* array, serialized in numpy's ``.npy`` format, which Spark shuffles and stores as opaque bytes.

A Python worker holds a few copies of one input and one output batch, so batches are limited to a few megabytes. Spark
reads this limit from the session config at execution time; applying a kernel sets it unless it is already configured.

A worker consumes all its input before sending any output. It cannot read while sending, so worker and executor can
deadlock once unread input overflows the connection between them. Buffered batches spill to local disk.
"""

import inspect
import io
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from tempfile import SpooledTemporaryFile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from voxelmill.session import ARROW_BYTES, ARROW_BYTES_SETTING

_OUTPUT_BATCH_BYTES = 2 << 20


def map_rows(
    df: DataFrame,
    kernel: Callable[..., dict | None],
    output_ddl: str,
    keep: Sequence[str],
) -> DataFrame:
    """Call ``kernel`` once per row.

    The kernel's positional parameters name its input columns; keyword-only parameters are options. It returns a dict
    with the columns declared in ``output_ddl``, or None to drop the row. The ``keep`` columns are passed through.
    """
    parameters = inspect.signature(kernel).parameters.values()
    input_cols = [
        parameter.name
        for parameter in parameters
        if parameter.kind is parameter.POSITIONAL_OR_KEYWORD
    ]

    def apply_kernel(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            result = kernel(*(row[name] for name in input_cols))
            if result is not None:
                yield row | result

    return _map_partitions(
        df.selectExpr(*dict.fromkeys([*keep, *input_cols])),
        apply_kernel,
        output_ddl,
        keep,
    )


def reduce_groups(
    df: DataFrame,
    key_cols: Sequence[str],
    kernel: Callable[[Iterator[dict]], dict | None],
    output_ddl: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Reduce each group to one row. ``kernel`` receives a row iterator, so no group is held in memory."""
    return reduce_consecutive_groups(
        df.repartition(*key_cols).sortWithinPartitions(*key_cols, *order),
        key_cols,
        kernel,
        output_ddl,
    )


def reduce_consecutive_groups(
    df: DataFrame,
    key_cols: Sequence[str],
    kernel: Callable[[Iterator[dict]], dict | None],
    output_ddl: str,
) -> DataFrame:
    """Reduce each group of consecutive rows with the same key to one row, without a shuffle."""

    def apply_kernel(rows: Iterator[dict]) -> Iterator[dict]:
        for group_key, group_rows in groupby(
            rows, lambda row: {name: row[name] for name in key_cols}
        ):
            result = kernel(group_rows)
            if result is not None:
                yield group_key | result

    return _map_partitions(df, apply_kernel, output_ddl, key_cols)


def unmask(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Scatter in-mask values back onto the full grid, filling voxels outside the mask with 0."""
    image = np.zeros((*values.shape[:-1], len(mask)), values.dtype)
    image[..., mask] = values
    return image


def _map_partitions(
    df: DataFrame, partition_func: Callable, output_ddl: str, keep: Sequence[str]
) -> DataFrame:
    conf = df.sparkSession.conf
    if conf.get(ARROW_BYTES_SETTING, None) is None:
        conf.set(ARROW_BYTES_SETTING, ARROW_BYTES)
    schema = StructType(
        [*(df.schema[name] for name in keep), *StructType.fromDDL(output_ddl)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_batches(partition_func(_to_rows(batches)), arrow_schema)

    # Packed images can be many times larger than their input, so spool the input when the output has binary columns.
    if any(map(pa.types.is_binary, arrow_schema.types)):
        return df.mapInArrow(
            lambda batches: process_batches(_spool_batches(batches)), schema
        )
    return df.mapInArrow(
        lambda batches: _spool_batches(process_batches(batches)), schema
    )


def _spool_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buffer all batches before yielding any, spilling to an anonymous temporary file unless they are small."""
    if (batch := next(batches, None)) is None:
        return
    spill_dir = os.environ.get("SPARK_LOCAL_DIRS", "").partition(",")[0] or None
    with SpooledTemporaryFile(_OUTPUT_BATCH_BYTES, dir=spill_dir) as spool:
        with pa.ipc.new_stream(spool, batch.schema) as writer:
            while batch is not None:
                writer.write_batch(batch)
                batch = next(batches, None)
        spool.seek(0)
        yield from pa.ipc.open_stream(spool)


def _to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        column_names = batch.schema.names
        for cells in zip(*map(_to_cells, batch.columns)):
            yield dict(zip(column_names, cells))


def _to_cells(column: pa.Array) -> Iterable:
    if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
        return (
            np.load(io.BytesIO(cell.as_py())) if cell.is_valid else None
            for cell in column
        )
    if not pa.types.is_list(column.type):
        return column.to_pylist()
    offsets, values = column.offsets.to_numpy(), column.values
    lengths = np.diff(offsets)
    is_nested = pa.types.is_list(values.type)
    if is_nested and len(values):
        offsets = values.offsets.to_numpy()[offsets]
    flat_values = (values.values if is_nested else values).to_numpy(
        zero_copy_only=False
    )
    cells = [flat_values[start:stop] for start, stop in zip(offsets, offsets[1:])]
    if is_nested:
        cells = [
            cell.reshape(length, cell.size // max(length, 1))
            for cell, length in zip(cells, lengths)
        ]
    return [
        cell if is_valid else None
        for cell, is_valid in zip(cells, column.is_valid().to_pylist())
    ]


def _to_batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    column_names = schema.names
    buffered_rows = []
    buffered_bytes = 0
    for row in rows:
        cells = [_copy_if_view(row.get(name)) for name in column_names]
        buffered_rows.append(cells)
        buffered_bytes += sum(getattr(cell, "nbytes", 0) + 64 for cell in cells)
        if buffered_bytes >= _OUTPUT_BATCH_BYTES:
            yield _to_batch(buffered_rows, schema)
            buffered_rows, buffered_bytes = [], 0
    if buffered_rows:
        yield _to_batch(buffered_rows, schema)


def _copy_if_view(cell: object) -> object:
    """Copy a numpy view so that a buffered row does not retain its base array, which may be a whole input batch."""
    return (
        cell.copy(order="A")
        if isinstance(cell, np.ndarray) and cell.base is not None
        else cell
    )


def _to_batch(rows: list[list], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [_to_column(cells, dtype) for cells, dtype in zip(zip(*rows), schema.types)],
        schema=schema,
    )


def _to_column(cells: Sequence, dtype: pa.DataType) -> pa.Array:
    if pa.types.is_binary(dtype):
        return pa.array(
            [None if cell is None else _serialize_array(cell) for cell in cells], dtype
        )
    if not pa.types.is_list(dtype):
        return pa.array(
            [cell.item() if isinstance(cell, np.generic) else cell for cell in cells],
            dtype,
        )
    non_null_cells = [np.asarray(cell) for cell in cells if cell is not None]
    if not non_null_cells:
        return pa.array(cells, dtype)
    is_nested = pa.types.is_list(dtype.value_type)
    element_type = dtype.value_type.value_type if is_nested else dtype.value_type
    values = pa.array(
        np.concatenate(
            non_null_cells,
            axis=None,
            dtype=element_type.to_pandas_dtype(),
            casting="unsafe",
        ),
        element_type,
    )
    if is_nested:
        widths = np.repeat(
            [cell.shape[-1] for cell in non_null_cells],
            [len(cell) for cell in non_null_cells],
        )
        values = pa.ListArray.from_arrays(_offsets(widths), values, dtype.value_type)
    lengths = [0 if cell is None else len(cell) for cell in cells]
    return pa.ListArray.from_arrays(
        _offsets(lengths),
        values,
        dtype,
        mask=pa.array([cell is None for cell in cells]),
    )


def _serialize_array(array: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()


def _offsets(lengths: Sequence[int]) -> pa.Array:
    return pa.array(
        np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]), pa.int32()
    )
