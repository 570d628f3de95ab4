"""Row selection helpers: newest snapshot, bounded broadcasts and team-clustered rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Default row bound under which a dimension side is broadcast to every task.
BROADCAST_MAX_ROWS = 2_000_000


def newest_snapshot(df: DataFrame, key: str = "snapshot_id") -> DataFrame:
    """Rows of the snapshot with the greatest ``fetched_at``, ties to the higher ``key``.

    The chosen key is a one-row global aggregate, so broadcasting it is safe at
    any scale.
    """
    newest = df.agg(F.max(F.struct("fetched_at", key)).alias("_newest")).select(F.col(f"_newest.{key}").alias(key))
    return df.join(F.broadcast(newest), key, "left_semi")


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows, else unchanged.

    Beyond the bound the join is left to the planner (sort-merge with adaptive
    skew handling).
    """
    return broadcast_if_small([df], max_rows)[0]


def _row_counts(dfs: dict[int, DataFrame]) -> dict[int, int]:
    """Rows of several frames, counted in one Spark job."""
    if not dfs:
        return {}
    counts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(i).alias("side"), "n") for i, df in dfs.items()]
    return {r["side"]: r["n"] for r in reduce(DataFrame.unionByName, counts).collect()}


def broadcast_if_small(
    dfs: list[DataFrame], max_rows: int = BROADCAST_MAX_ROWS, sources: dict[int, DataFrame] | None = None
) -> list[DataFrame]:
    """``bounded_broadcast`` for several frames, checked together.

    ``sources`` may name, by position, rows that are at least as many as the
    frame's and cheaper to count. The frame itself is counted only when its
    source exceeds the bound.
    """
    sources = sources or {}
    counts = _row_counts({i: sources.get(i, df) for i, df in enumerate(dfs)})
    counts |= _row_counts({i: dfs[i] for i in sources if counts[i] > max_rows})
    return [F.broadcast(df) if counts[i] <= max_rows else df for i, df in enumerate(dfs)]


def gameweek_keyed(df: DataFrame) -> DataFrame:
    """Broadcast a table with at most one row per gameweek (a season has 38)."""
    return F.broadcast(df)


#: Squad documents of one task. Its slots are sorted in memory several times, so tasks stay this size as tables grow.
DOCUMENTS_PER_TASK = 25_000
#: Slots that a document has as a rule.
SQUAD_SLOTS = 15


def by_team(rows: DataFrame, rows_per_task: int = DOCUMENTS_PER_TASK) -> DataFrame:
    """``rows`` hash-partitioned by (league_id, team_id), in as many partitions as their number needs."""
    return rows.repartition(max(2, -(-rows.count() // rows_per_task)), "league_id", "team_id")


#: Score lines, or other rows for a player and gameweek, of one task.
PLAYER_WEEKS_PER_TASK = 100_000


def by_player(rows: DataFrame, key: str, player_weeks: int) -> DataFrame:
    """``rows`` hash-partitioned by the player ``key``, in as many partitions as ``player_weeks`` rows need."""
    return rows.repartition(max(2, -(-player_weeks // PLAYER_WEEKS_PER_TASK)), key)


#: The part of a gameweek that ``by_gameweek`` puts a row in.
GW_PART = "_gw_part"


def by_gameweek(docs: DataFrame) -> DataFrame:
    """Squad documents partitioned by ``gw`` and ``GW_PART``, which splits large gameweeks by team."""
    size = docs.agg(F.count(F.lit(1)).alias("docs"), F.count_distinct("gw").alias("gws")).first()
    tasks = max(2, -(-size["docs"] // DOCUMENTS_PER_TASK))
    parts = -(-tasks // max(1, size["gws"]))
    return docs.withColumn(GW_PART, F.pmod(F.xxhash64("league_id", "team_id"), F.lit(parts))).repartition(tasks, "gw", GW_PART)
