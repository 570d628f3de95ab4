"""Exact ordinal ranks within groups of any size.

``row_number()`` over a window gathers each window partition into one task. A
league table is ranked per (league, gameweek), and one league may hold a large
share of all teams, so that partition is unbounded. ``ordinal_rank`` counts the
rows of every group first (a partial aggregate) and then:

* ranks groups of at most ``max_group_rows`` rows with an ordinary window,
  whose partitions are bounded by that limit;
* ranks the larger groups - at most ``rows / max_group_rows`` of them, so their
  keys are broadcast - without gathering them:

  1. range-partition and sort their rows by (group, order), which splits a
     large group across many tasks;
  2. number the rows of each group within each task, in one pass over the
     sorted task input (an Arrow-batched ``mapInPandas``);
  3. summarise every task by its first group, last group and the number of
     rows of its last group - one row per task;
  4. a group continued from earlier tasks adds the rows it had there; the
     offsets come from the per-task summary (bounded by the partition count, so
     it is broadcast) and are joined back by task.

  The numbered rows are checkpointed before they are summarised and joined, so
  both uses see the same partitioning even if part of the job is recomputed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from draftline.session import checkpoint_root

_PID = "_rank_task"
_LOCAL = "_rank_local"


def _number_within_task(group_cols: Sequence[str]):
    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        prev_key: tuple | None = None
        prev_count = 0
        for pdf in batches:
            if pdf.empty:
                yield pdf.assign(**{_LOCAL: pd.Series([], dtype="int64")})
                continue
            keys = pdf[list(group_cols)]
            changed = np.zeros(len(pdf), dtype=bool)
            changed[0] = True
            for c in group_cols:
                col = keys[c]
                same = (col == col.shift()) | (col.isna() & col.shift().isna())
                changed |= ~same.to_numpy()
            changed[0] = True
            group_no = np.cumsum(changed)
            local = pd.Series(1, index=pdf.index).groupby(group_no).cumsum().to_numpy().astype("int64")
            first_key = tuple(keys.iloc[0].tolist())
            if prev_key is not None and _same_key(first_key, prev_key):
                local[group_no == 1] += prev_count
            last_key = tuple(keys.iloc[-1].tolist())
            prev_key, prev_count = last_key, int(local[-1])
            yield pdf.assign(**{_LOCAL: local})

    return number


def _same_key(a: tuple, b: tuple) -> bool:
    return all((x == y) or (pd.isna(x) and pd.isna(y)) for x, y in zip(a, b))


#: Largest group ranked by an ordinary window; larger groups are split across tasks.
MAX_GROUP_ROWS = 1_000_000


def ordinal_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    out: str,
    max_group_rows: int = MAX_GROUP_ROWS,
    num_partitions: int | None = None,
    materialize_input: bool = True,
    known_group_bound: int | None = None,
) -> DataFrame:
    """Add ``out``: ``row_number()`` over ``partitionBy(group_cols).orderBy(order)``.

    ``order`` must make rows within a group distinct (end it with a key), so the
    numbers do not depend on how ties happen to be split. ``known_group_bound``
    is an upper bound on any group's row count that the caller has proven from
    its inputs; when it is within ``max_group_rows`` the ordinary window is used
    directly. Otherwise the group sizes are counted: ``materialize_input``
    checkpoints ``df`` first, because it is then read more than once (sizes,
    then the ranking); pass False when ``df`` is already cheap to read.
    """
    window = Window.partitionBy(*group_cols).orderBy(*order)
    if known_group_bound is not None and known_group_bound <= max_group_rows:
        return df.withColumn(out, F.row_number().over(window))
    if materialize_input:
        checkpoint_root(df.sparkSession)
        df = df.checkpoint(eager=True)
    large = (
        df.groupBy(*group_cols)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > max_group_rows)
        .select(*group_cols)
    )
    if large.isEmpty():
        return df.withColumn(out, F.row_number().over(window))
    large = F.broadcast(large)
    small_part = df.join(large, list(group_cols), "left_anti").withColumn(out, F.row_number().over(window))
    large_part = split_group_rank(df.join(large, list(group_cols), "left_semi"), group_cols, order, out, num_partitions)
    return small_part.unionByName(large_part.select(*small_part.columns))


def split_group_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    out: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """``row_number()`` per group computed across tasks, for groups too large for one task."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = [F.col(c).asc() for c in group_cols] + list(order)
    ranged = (
        df.repartitionByRange(n, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn(_PID, F.spark_partition_id())
    )
    numbered_schema = T.StructType(ranged.schema.fields + [T.StructField(_LOCAL, T.LongType(), False)])
    numbered = ranged.mapInPandas(_number_within_task(group_cols), numbered_schema).checkpoint(eager=True)

    group = F.struct(*[F.col(c) for c in group_cols])
    summary = numbered.groupBy(_PID).agg(
        F.min(group).alias("_first"),
        F.max(F.struct(group.alias("g"), F.col(_LOCAL).alias("n"))).alias("_last"),
    )
    by_last = Window.partitionBy(F.col("_last.g")).orderBy(_PID).rowsBetween(Window.unboundedPreceding, 0)
    in_task_order = Window.orderBy(_PID)
    offsets = (
        summary.withColumn("_cum", F.sum(F.col("_last.n")).over(by_last))
        .withColumn("_prev_last", F.lag(F.col("_last.g")).over(in_task_order))
        .withColumn("_prev_cum", F.lag("_cum").over(in_task_order))
        .select(
            _PID,
            "_first",
            F.when(F.col("_prev_last") == F.col("_first"), F.col("_prev_cum")).otherwise(F.lit(0)).alias("_offset"),
        )
    )
    ranked = numbered.join(F.broadcast(offsets), _PID).withColumn(
        out,
        (F.col(_LOCAL) + F.when(group == F.col("_first"), F.col("_offset")).otherwise(F.lit(0))).cast("int"),
    )
    return ranked.drop(_PID, _LOCAL, "_first", "_offset")
