"""Exact quantiles of groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from voxelmill.functions.columns import (
    derive_columns,
    literal,
    aliased_columns,
    over,
    struct,
)

# Order-preserving buckets about 0.025 percent wide. The bucket count depends only on the range of the values.
_BUCKET = "bigint(signum(value) * floor(4096 * log1p(least(abs(value), 1e300) * 1e6)))"


def exact_quantiles(
    df: DataFrame, key_cols: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute linearly interpolated quantiles of ``value`` per group, one column per entry in ``probabilities``.

    Spark's ``percentile`` holds all values of a group in one task. This function uses bucket counts to find
    the few buckets that contain the target ranks, and sorts only those. Nulls are ignored.
    """
    values_df = derive_columns(
        df.where("value IS NOT NULL").select(*key_cols, "value"), bucket=_BUCKET
    )
    buckets_df = derive_columns(
        values_df.groupBy(*key_cols, "bucket").agg(*aliased_columns(size="count(*)")),
        before=f"sum(size) {over(key_cols, 'bucket')} - size",
        last_rank=f"sum(size) {over(key_cols)} - 1",
    )
    rank_structs = []
    for name, probability in probabilities.items():
        rank = f"(last_rank * {literal(float(probability))})"
        rank_structs.append(
            struct(name=literal(name), rank=f"floor{rank}", weight=f"1 - {rank} % 1")
        )
        rank_structs.append(
            struct(name=literal(name), rank=f"ceil{rank}", weight=f"{rank} % 1")
        )
    targets = buckets_df.selectExpr("*", f"inline(array({', '.join(rank_structs)}))")
    targets = targets.where("rank - before BETWEEN 0 AND size - 1").groupBy(
        *key_cols, "bucket"
    )
    targets = targets.agg(
        *aliased_columns(
            wanted="collect_list(struct(name, rank - before AS rank, weight))"
        )
    )

    candidates_df = (
        values_df.groupBy(*key_cols, "bucket", "value")
        .agg(*aliased_columns(copies="count(*)"))
        .join(targets, [*key_cols, "bucket"])
    )
    ranked_df = derive_columns(
        candidates_df, end_rank=f"sum(copies) {over([*key_cols, 'bucket'], 'value')}"
    )
    matched_df = ranked_df.selectExpr("*", "inline(wanted)").where(
        "rank BETWEEN end_rank - copies AND end_rank - 1"
    )
    return matched_df.groupBy(*key_cols).agg(
        *aliased_columns(
            **{
                name: f"sum(if(name = '{name}', weight * value, 0))"
                for name in probabilities
            }
        )
    )
