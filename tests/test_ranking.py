"""Ordinal ranks: the split path for large groups equals an ordinary window."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from draftline.operators.ranking import ordinal_rank, split_group_rank


def _frame(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        league = 1 if rnd.random() < 0.6 else rnd.randint(2, 40)  # one league holds most rows
        rows.append((league, rnd.randint(1, 3), rnd.choice([None, *range(0, 15)]), i))
    return spark.createDataFrame(rows, "league long, gw int, pts long, team long")


def _order():
    return [F.col("pts").desc_nulls_last(), F.col("team").asc()]


def _expected(df):
    return df.withColumn("want", F.row_number().over(Window.partitionBy("league", "gw").orderBy(*_order())))


def test_split_path_equals_window(spark):
    df = _frame(spark)
    got = split_group_rank(df, ["league", "gw"], _order(), "rk", num_partitions=13)
    joined = got.join(_expected(df), ["league", "gw", "team"])
    assert joined.count() == df.count()
    assert joined.where("rk <> want").count() == 0


def test_hybrid_sends_only_large_groups_to_split_path(spark):
    df = _frame(spark)
    got = ordinal_rank(df, ["league", "gw"], _order(), "rk", max_group_rows=50, num_partitions=7)
    joined = got.join(_expected(df), ["league", "gw", "team"])
    assert joined.count() == df.count()
    assert joined.where("rk <> want").count() == 0


def test_ranks_are_one_to_n_per_group(spark):
    df = _frame(spark, n=800, seed=3)
    got = ordinal_rank(df, ["league", "gw"], _order(), "rk", max_group_rows=20)
    per_group = got.groupBy("league", "gw").agg(
        F.count("*").alias("n"), F.min("rk").alias("lo"), F.max("rk").alias("hi"), F.countDistinct("rk").alias("d")
    )
    assert per_group.where("lo <> 1 or hi <> n or d <> n").count() == 0


def test_one_partition_and_more_partitions_than_rows(spark):
    df = _frame(spark, n=40, seed=11)
    for parts in (1, 64):
        got = split_group_rank(df, ["league", "gw"], _order(), "rk", num_partitions=parts)
        joined = got.join(_expected(df), ["league", "gw", "team"])
        assert joined.where("rk <> want").count() == 0
