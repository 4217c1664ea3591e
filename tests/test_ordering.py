"""Tests for numbering rows and building validity periods across partition boundaries."""

import random
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import desc, expr, row_number

from keymend.operators.ordering import number_rows, to_periods
from tests.support import row_multiset, settings


@pytest.mark.parametrize("groups", [["g"], []])
def test_row_numbers_are_consecutive_across_partitions(spark, groups):
    df = spark.range(3000).selectExpr(
        "if(id % 2 = 0, 0, id % 17) AS g", "hash(id) AS v"
    )
    expected = df.withColumn(
        "n", row_number().over(Window.partitionBy(*groups).orderBy(desc("v")))
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert row_multiset(number_rows(df, groups, [desc("v")], "n")) == row_multiset(
            expected
        )


@pytest.mark.parametrize("slice_width", [1, 2, 5, 1000])
def test_periods_are_independent_of_slice_width(table, slice_width):
    rng = random.Random(slice_width)
    rows, expected = [], []
    for key in range(30):
        times = sorted(rng.sample(range(60), 1 + 2 * key))
        history = [(time, rng.choice("aaab" if key % 2 else "abc")) for time in times]
        rows += [(key, *event) for event in history]
        starts = [next(run) for _, run in groupby(history, lambda event: event[1])]
        ends = [time for time, _ in starts[1:]] + [None]
        expected += [
            (key, time, end, value) for (time, value), end in zip(starts, ends)
        ]
    events = table("k int, t int, v string", rows)
    assert row_multiset(
        to_periods(events, "k", "t", "v", expr(f"t div {slice_width}"))
    ) == row_multiset(expected)
