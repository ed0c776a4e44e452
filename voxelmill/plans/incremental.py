"""Incremental store refresh: only changed keys are rebuilt, and committed batches survive an interruption."""

from collections.abc import Callable, Iterator
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, percentile_approx

from voxelmill.functions.shuffles import merge_join
from voxelmill.operators import slabs
from voxelmill.operators.fingerprints import fingerprint
from voxelmill.protocol import RUN_KEY
from voxelmill.sinks.store import Batch, Store, materialise
from voxelmill.sources.study import Study

INPUTS_TABLE = "inputs"
VALUES_PER_BATCH_SETTING = "spark.voxelmill.valuesPerBatch"

# The default batch size is 512 MiB of image data per core, which takes a few minutes to process.
_VALUES_PER_CORE = 1 << 28
# Number of work units per batch. Each key counts as at least one unit.
_UNITS_PER_BATCH = 100_000


def refresh_stale_keys(
    store: Store,
    inputs: DataFrame,
    build_batch: Callable[[Batch, DataFrame], None],
    values: str = "0",
) -> None:
    """Rebuild the keys whose row in ``inputs`` is new or has changed since their last build.

    ``inputs`` has one row per key, with columns that identify its input version. ``values`` is a SQL expression for
    the number of image values per key. The work is split into session ranges with roughly equal value counts, each
    committed as a separate batch. ``build_batch`` writes the batch for the given keys. The number of keys per batch is
    bounded, so they are passed with a broadcast hint.
    """
    stale_inputs = materialise(store.not_in(INPUTS_TABLE, inputs, on=inputs.columns))
    default_values_per_batch = (
        _VALUES_PER_CORE * store.spark.sparkContext.defaultParallelism
    )
    values_per_unit = (
        int(
            store.spark.conf.get(
                VALUES_PER_BATCH_SETTING, str(default_values_per_batch)
            )
        )
        / _UNITS_PER_BATCH
    )
    units_per_key_sql = (
        f"least(greatest(ceil(({values}) / {values_per_unit}D), 1), {_UNITS_PER_BATCH})"
    )
    work_units = stale_inputs.selectExpr(
        "session_id", f"explode(sequence(1, {units_per_key_sql}))"
    )
    # Write at least one batch to a new store so that its tables are created even when empty.
    n_batches = max(ceil(work_units.count() / _UNITS_PER_BATCH), int(store.is_empty()))
    for predicate in _session_range_predicates(work_units, n_batches):
        batch_inputs = stale_inputs.where(predicate)
        with store.batch(replacing=batch_inputs) as batch:
            batch.add(INPUTS_TABLE, batch_inputs)
            build_batch(batch, broadcast(batch_inputs.select(*store.key)))


def compute_image_digests(study: Study, table: str, store: Store) -> DataFrame:
    """Return the size and ``fingerprint`` of each run's image. Only runs with a new or rewritten file are hashed."""

    def build_batch(batch: Batch, runs: DataFrame) -> None:
        batch.add(
            "digests",
            fingerprint(RUN_KEY, study[table].join(runs, list(RUN_KEY), "semi")),
        )

    run_versions = slabs.compute_run_lengths(
        study.stamped(table), stamp="xxhash64(sort_array(collect_set(stamp)))"
    )
    refresh_stale_keys(
        store, run_versions, build_batch, values=slabs.RUN_VALUE_COUNT_SQL
    )
    return merge_join(run_versions.drop("stamp"), store.read("digests"), on=RUN_KEY)


def _session_range_predicates(rows: DataFrame, n_ranges: int) -> Iterator[str]:
    """Return predicates that split ``rows`` into ``session_id`` ranges with roughly equal row counts.

    Unlike hash predicates, range predicates can be pushed down to Parquet to skip the other ranges.
    """
    bounds = []
    if quantiles := [i / n_ranges for i in range(1, n_ranges)]:
        bounds = sorted(
            set(
                rows.select(
                    percentile_approx("session_id", quantiles, 100 * n_ranges)
                ).first()[0]
            )
        )
    lower_predicates = ["true", *(f"session_id > {bound}" for bound in bounds)]
    upper_predicates = [*(f"session_id <= {bound}" for bound in bounds), "true"]
    return (
        f"{lower} AND {upper}"
        for lower, upper in zip(lower_predicates[:n_ranges], upper_predicates)
    )
