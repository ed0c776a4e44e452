"""Sort-based id assignment: two values get the same integer id if and only if they are equal.

Rows are sorted globally, and a value's id is the position of its first row. To handle skew, a very frequent value can
span as many partitions as needed. Each partition assigns ids independently, and the ids of values that cross a
partition boundary are merged afterwards.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_list,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from voxelmill.llm.batches import release_memory
from voxelmill.sinks.store import materialise


def sort_key(value: str) -> Column:
    """Return the hash that is compared before the raw bytes when sorting.

    It keeps the range partitioner's samples small. Collisions affect performance but not correctness.
    """
    return xxhash64(value)


def assign_value_ids(rows: DataFrame) -> DataFrame:
    """Replace the non-null binary column ``value`` with ``name``, an integer id below 2 ** 57."""
    passthrough = rows.drop("value")
    salt = xxhash64(*passthrough.columns, spark_partition_id())
    partitioned = rows.withColumns(
        {"key": sort_key("value"), "ticket": salt}
    ).repartitionByRange("key", "ticket")
    sorted_rows = partitioned.sortWithinPartitions("key", "value").withColumn(
        "place", monotonically_increasing_id()
    )
    schema = passthrough.schema.toNullable().add("name", "long").add("border", "binary")
    with_ids = materialise(
        sorted_rows.mapInArrow(
            partial(_assign_sorted_ids, schema=to_arrow_schema(schema)), schema
        )
    )

    boundary_ids = (
        with_ids.where("border IS NOT NULL")
        .groupBy("border")
        .agg(collect_list("name").alias("names"))
    )
    aliases = boundary_ids.selectExpr("array_min(names) AS merged", "names").selectExpr(
        "merged", "explode(names) AS name"
    )
    # Small enough to broadcast: one alias per partition boundary, unless different values' sort keys collide there.
    merged = with_ids.where("border IS NULL").join(
        broadcast(aliases.where("name != merged")), "name", "left"
    )
    return merged.select(*passthrough.columns, coalesce("merged", "name").alias("name"))


def _assign_sorted_ids(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield the partition's rows with their ids, then one ``border`` row per value with its minimum or maximum key."""
    min_key, last_value, last_id, boundary_rows = None, None, -1, []
    for batch in filter(len, batches):
        values = batch["value"]
        keys = batch["key"].to_numpy()
        is_new = np.append(
            values[0].as_py() != last_value, pc.not_equal(values[1:], values[:-1])
        )
        ids = np.maximum.accumulate(
            np.where(is_new, batch["place"].to_numpy(), last_id)
        )
        min_key = keys[0] if min_key is None else min_key
        last_value = values[-1].as_py()
        last_id = ids[-1]
        boundary_keys = (min_key, keys[-1])
        boundary_rows = [row for row in boundary_rows if row["key"] in boundary_keys]
        for index in np.flatnonzero(is_new & np.isin(keys, boundary_keys)):
            boundary_rows.append(
                {
                    "key": keys[index],
                    "name": ids[index],
                    "border": values[index].as_py(),
                }
            )
        passthrough = [batch[column] for column in schema.names[:-2]]
        yield pa.record_batch(
            [*passthrough, pa.array(ids), pa.nulls(len(batch), pa.binary())],
            schema=schema,
        )
    yield pa.RecordBatch.from_pylist(boundary_rows, schema)
    release_memory()
