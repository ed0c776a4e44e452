"""Tests for the core utility functions and the row comparison helper used by other tests."""

import numpy as np
import pandas as pd
import pytest

from tests.support.tables import assert_same_rows, setting
from voxelmill.functions import histograms
from voxelmill.functions.columns import literal
from voxelmill.functions.kernels import reduce_groups, map_rows
from voxelmill.functions.quantiles import exact_quantiles
from voxelmill.functions.text import number


@pytest.mark.parametrize(
    "other",
    [
        [("a", 1.0)],
        [("a", 1.0), ("c", None)],
        [("a", 1.00001), ("b", None)],
        [("a", 1), ("b", 0)],
    ],
)
def test_assert_same_rows_detects_differences(other):
    rows = pd.DataFrame([("a", 1.0), ("b", None)])
    assert_same_rows(rows, rows[::-1])
    with pytest.raises(AssertionError):
        assert_same_rows(rows, pd.DataFrame(other))


def test_number_parses_only_finite_decimal_strings(spark):
    valid = {"-1.5": -1.5, "2e-03": 0.002, "+.5": 0.5, "7.": 7}
    invalid = dict.fromkeys(
        ["nan", "inf", "0,25", "1e999", "1f", "0x10", ".", "", " 1", "1\n", "٣"]
    )
    tokens_df = spark.createDataFrame(
        [(token,) for token in valid | invalid], "token string"
    )
    assert (
        dict(tokens_df.selectExpr("token", number("token")).collect())
        == valid | invalid
    )


def test_sql_literals_round_trip(spark):
    values = ["it's", "back\\slash\\n", 1e-12, 3]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


@pytest.mark.parametrize("kind", [np.int16, float])
def test_merged_histograms_give_exact_quantiles(kind):
    values = np.random.default_rng(0).normal(0, 300, 1001).astype(kind)
    merged = histograms.merge(map(histograms.histogram, np.split(values, [0, 1, 400])))
    probabilities = [0, 0.02, 0.3337, 1]
    assert histograms.quantiles(merged, probabilities) == pytest.approx(
        np.quantile(values, probabilities)
    )


def test_distributed_quantiles_are_exact(spark):
    rng = np.random.default_rng(0)
    groups = {
        "spread": rng.normal(0, 50, 3000),
        "crowded": 1 + rng.random(500) * 1e-9,
        "tied": rng.choice([-1.0, 0.0, 2.5], 900),
        "extreme": np.array([-1e308, 1e-300, 1e308, 5]),
        "single": np.array([4.0]),
    }
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values.tolist(), None]
    ] + [("void", None)]
    actual_df = exact_quantiles(
        spark.createDataFrame(rows, "kind string, value double"),
        ["kind"],
        {"low": 0.25, "top": 1},
    )
    expected = [
        dict(kind=name, low=np.quantile(values, 0.25), top=values.max())
        for name, values in groups.items()
    ]
    assert_same_rows(actual_df, expected, rtol=1e-14)


def test_arrays_round_trip_through_numpy(spark):
    array_schema = (
        "flags array<boolean>, matrix array<array<double>>, names array<string>"
    )
    rows = [(0, [True, False], [[1.0, 2.0], [3.0, 4.0]], ["a"]), (1, None, None, None)]
    rows += [(2, [], [], []), (3, [], [[]], [])]
    df = spark.createDataFrame(rows, f"id int, {array_schema}").coalesce(1)

    def echo(flags, matrix, names):
        return {"flags": flags, "matrix": matrix, "names": names}

    for batch_size in (1, 100):
        with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", batch_size):
            assert map_rows(df, echo, array_schema, keep=["id"]).collect() == rows


def test_reduce_groups_preserves_sort_order_across_batches(spark):
    df = spark.range(20).selectExpr("id % 3 AS kind", "19 - id AS place", "id")

    def collect_ids(rows):
        return {"ids": [row["id"] for row in rows]}

    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 2):
        ids_by_kind = dict(
            reduce_groups(
                df, ["kind"], collect_ids, "ids array<bigint>", order=["place"]
            ).collect()
        )
    assert ids_by_kind == {kind: list(range(kind, 20, 3))[::-1] for kind in range(3)}
