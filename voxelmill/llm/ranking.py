"""Totals and running totals within groups that are too large for one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, shiftright


def with_prefix_sum(
    rows: DataFrame,
    output_col: str,
    value: Column,
    key: str,
    order: str,
    tiebreakers: Sequence[str] = (),
    cell: Column | None = None,
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``value`` within each ``key``. The key must not be null.

    ``order`` is a column of uniformly distributed 64-bit hashes. Its leading bits split each group into roughly one
    bucket per shuffle partition, so only a group's bucket subtotals go to a single task. The result does not depend
    on the bucket count. Any other ``order`` requires ``cell``, a bucket expression that increases monotonically with
    it. ``rows`` is evaluated twice.
    """
    if cell is None:
        cell = shiftright(
            order, 64 - max((_get_shuffle_partitions(rows) - 1).bit_length(), 1)
        )
    bucketed_df = rows.withColumn("cell", cell)
    subtotals_df = bucketed_df.groupBy(key, "cell").agg(F.sum(value).alias("in_cell"))
    running_total = F.sum("in_cell").over(Window.partitionBy(key).orderBy("cell"))
    offsets_df = subtotals_df.select(
        key, "cell", (running_total - col("in_cell")).alias("before_cell")
    )
    bucket_window = (
        Window.partitionBy(key, "cell")
        .orderBy(order, *tiebreakers)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = col("before_cell") + F.sum(value).over(bucket_window) - value
    return bucketed_df.join(offsets_df, [key, "cell"]).select(
        *rows.columns, prefix_sum.alias(output_col)
    )


def with_group_totals(
    rows: DataFrame,
    key: Sequence[str],
    salt: Column,
    **totals: tuple[Callable[..., Column], Column]
) -> DataFrame:
    """Add per-``key`` totals to every row, such as ``size=(F.sum, F.lit(1))``. The key must not be null.

    Each aggregate must be able to merge its own partial results. The hash ``salt`` splits each group into one bucket
    per shuffle partition, so only a group's bucket subtotals go to a single task. ``rows`` is evaluated twice.
    """
    salted_df = rows.withColumn("cell", pmod(salt, lit(_get_shuffle_partitions(rows))))
    subtotals_df = salted_df.groupBy(*key, "cell").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in totals.items())
    )
    group_totals = {
        name: agg_fn(name).over(Window.partitionBy(*key))
        for name, (agg_fn, _) in totals.items()
    }
    return salted_df.join(
        subtotals_df.withColumns(group_totals), [*key, "cell"]
    ).select(*rows.columns, *totals)


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
