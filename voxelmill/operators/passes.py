"""Run multi-pass computations in which slabs depend on a run-level aggregate, such as a percentile.

Each *pass* applies a kernel to every slab and optionally reduces the results per run. The next pass receives
those aggregates as extra columns. All passes read the same shuffled slabs, and only the small intermediate
results are exchanged between them.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame

from voxelmill.functions.kernels import reduce_groups, map_rows
from voxelmill.operators.slabs import (
    GRID_COLUMNS,
    SLAB_LAYOUT_COLUMNS,
    join_to_slabs,
    replicate_per_slab,
)
from voxelmill.protocol import RUN_KEY

_RUN_COLUMNS = (*RUN_KEY, *GRID_COLUMNS)


class Pass(NamedTuple):
    """A per-slab kernel for ``map_rows`` and an optional per-run kernel for ``reduce_groups``."""

    per_slab: Callable[..., dict | None]
    slab_columns: str
    per_run: Callable[[Iterator[dict]], dict | None] | None = None
    run_columns: str = ""


def run_passes(slabs: DataFrame, *passes: Pass) -> DataFrame:
    """Run the passes in order and return the results of the last one, per run or per slab."""
    *previous_passes, last_pass = passes
    if previous_passes:
        slabs = join_to_slabs(
            slabs,
            replicate_per_slab(run_passes(slabs, *previous_passes)).drop(*GRID_COLUMNS),
        )
    results = map_rows(
        slabs, last_pass.per_slab, last_pass.slab_columns, keep=SLAB_LAYOUT_COLUMNS
    )
    return (
        reduce_groups(
            results,
            _RUN_COLUMNS,
            last_pass.per_run,
            last_pass.run_columns,
            order=["slab"],
        )
        if last_pass.per_run
        else results
    )
