"""Skew-safe row order within a key against the plain window functions."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from peerlens.operators.sequence import neighbour_values, number_within


def _rows():
    rng = random.Random(7)
    # Made-up rows: key 1 is hot (most rows), NULL is a key too, the rest are small.
    rows = [(1, i, rng.randint(0, 50)) for i in range(400)]
    rows += [(None, i, rng.randint(0, 50)) for i in range(60)]
    rows += [(k, i, rng.randint(0, 50)) for k in range(2, 30) for i in range(rng.randint(1, 6))]
    return rows


def _frame(spark):
    return spark.createDataFrame(_rows(), "k long, t long, v long").repartition(7)


def _expected(df):
    w = Window.partitionBy("k").orderBy("t")
    return df.select("k", "t", "v", F.row_number().over(w).alias("seq"),
                     F.lag("v").over(w).alias("prev_v"), F.lead("t").over(w).alias("next_t"))


def test_numbers_match_row_number_with_a_hot_key(spark):
    df = _frame(spark)
    for hot_rows in (10, 1_000_000):
        got = number_within(df, "k", [F.col("t")], "seq", hot_rows=hot_rows).select("k", "t", "seq")
        assert sorted(got.collect(), key=repr) == sorted(_expected(df).select("k", "t", "seq").collect(), key=repr), hot_rows


def test_previous_and_next_match_lag_and_lead(spark):
    df = _frame(spark)
    for hot_rows in (10, 1_000_000):
        got = neighbour_values(df, "k", [F.col("t")], {"prev_v": ("v", -1), "next_t": ("t", 1)}, hot_rows=hot_rows)
        got = got.select("k", "t", "v", "prev_v", "next_t")
        assert sorted(got.collect(), key=repr) == sorted(_expected(df).drop("seq").collect(), key=repr), hot_rows
