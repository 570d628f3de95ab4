"""Load jobs: landed feeds into the store, one table at a time.

Each job writes its table into ``store`` (by default a fresh store folder under
the session's checkpoint directory) and returns the stored rows read back.
Fact loads replace the gameweek partitions of their range and leave the others
as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftline.functions.columns import is_decimal_text
from draftline.operators import loaders
from draftline.session import scratch_dir, session_time_zone
from draftline.sources.landed import Landing
from draftline.sources.store import Store

def _store(spark: SparkSession, store: str | None) -> Store:
    return Store(spark, store or scratch_dir(spark, "store"))


def closed_range(store: Store, landing: Landing, lo: int | None, hi: int | None) -> tuple[int, int]:
    """``lo..hi`` with an open end set to the first or last gameweek that is landed or stored."""
    if lo is not None and hi is not None:
        return lo, hi
    feeds = landing.pick_docs().select("gw").unionByName(landing.live_stats().select("gw"))
    found = [gw for gw in feeds.agg(F.min("gw"), F.max("gw")).first() if gw is not None]
    known = found + store.stored_gws("player_picks") + store.stored_gws("player_stats")
    return (min(known, default=1) if lo is None else lo, max(known, default=0) if hi is None else hi)


def _replace(st: Store, landing: Landing, table: str, rows: DataFrame, lo: int | None, hi: int | None) -> DataFrame:
    """Replace a range of a fact table, or without a range the whole table; returns the stored rows."""
    if lo is None and hi is None:
        st.overwrite_facts(table, rows)
        return st.read(table)
    lo, hi = closed_range(st, landing, lo, hi)
    st.replace_gws(table, rows, lo, hi)
    return st.read(table).where(F.col("gw").between(lo, hi))


def load_player_picks(
    spark: SparkSession, root: str, lo: int | None = None, hi: int | None = None, store: str | None = None
) -> DataFrame:
    """Squad documents into ``player_picks``: one row per slot of each counted document."""
    landing = Landing(spark, root)
    return _replace(_store(spark, store), landing, "player_picks", loaders.player_picks(landing.pick_docs(), lo, hi), lo, hi)


def unreadable_ratings(live_stats: DataFrame) -> DataFrame:
    """Lines whose rating text is not a decimal number; they load with a null rating."""
    rating = F.col("stats.rating")
    return (
        live_stats.where(rating.isNotNull() & ~F.coalesce(is_decimal_text(rating), F.lit(False)))
        .dropDuplicates(["fetch_id", "id"])
        .select("fetch_id", "id", "gw", "batch", F.lit("bad_rating").alias("problem"), rating.alias("rating"))
    )


def load_player_stats(
    spark: SparkSession,
    root: str,
    lo: int | None = None,
    hi: int | None = None,
    store: str | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Live-score lines into ``player_stats``, flattened and typed.

    Lines with an unreadable rating are listed in ``quarantine`` (by default
    ``_quarantine/ratings`` in the store) before the load, which stores their
    rating as null.
    """
    st = _store(spark, store)
    landing = Landing(spark, root)
    lines = landing.live_stats()
    asked = lines.where(F.col("gw").between(*closed_range(st, landing, lo, hi))) if (lo, hi) != (None, None) else lines
    unreadable_ratings(asked).write.mode("overwrite").parquet(quarantine or st.path("_quarantine/ratings"))
    return _replace(st, landing, "player_stats", loaders.player_stats(lines, lo, hi), lo, hi)


def all_stat_fields(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Every stat of the score feed, also undeclared ones, as one row per player, gameweek and stat.

    The store's ``every_stat`` table holds them side by side, with the columns that the feed has at the time.
    """
    st = _store(spark, store)
    every = loaders.every_stat(loaders.stats_lines(Landing(spark, root).live_stats_as_landed()))
    every.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("gw").parquet(st.path("every_stat"))
    stored = spark.read.schema(every.schema).parquet(st.path("every_stat"))
    stats = [name for name in every.columns if name not in ("id", "gw")]
    if not stats:
        return stored.select("id", "gw", F.lit("").alias("stat"), F.lit(0.0).alias("value")).where("false")
    escaped = [F.col(f"`{name}`") for name in stats]
    return stored.unpivot(["id", "gw"], escaped, "stat", "value")


def load_draft_players(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    st = _store(spark, store)
    st.write_snapshot("draft_player_info", loaders.draft_player_info(Landing(spark, root).draft_players()))
    return st.read("draft_player_info")


def load_fantasy_players(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    st = _store(spark, store)
    st.write_snapshot("fantasy_player_info", loaders.fantasy_player_info(Landing(spark, root).fantasy_players()))
    return st.read("fantasy_player_info")


def load_deadlines(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    st = _store(spark, store)
    calendar = loaders.deadlines(Landing(spark, root).deadline_feed(), session_time_zone(spark))
    st.write_snapshot("deadlines", calendar)
    return st.read("deadlines")


def load_managers(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    st = _store(spark, store)
    st.write_snapshot("managers", loaders.managers(Landing(spark, root).league_teams()))
    return st.read("managers")


def load_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows each load writes: per gameweek for the fact tables, one count per snapshot table."""
    landing = Landing(spark, root)
    parts = [
        loaders.fact_row_counts(loaders.player_stats(landing.live_stats()), "player_stats"),
        loaders.fact_row_counts(loaders.player_picks(landing.pick_docs()), "player_picks"),
        loaders.snapshot_row_count(loaders.draft_player_info(landing.draft_players()), "draft_player_info"),
        loaders.snapshot_row_count(loaders.fantasy_player_info(landing.fantasy_players()), "fantasy_player_info"),
        loaders.snapshot_row_count(loaders.deadlines(landing.deadline_feed(), session_time_zone(spark)), "deadlines"),
        loaders.snapshot_row_count(loaders.managers(landing.league_teams()), "managers"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("rows") > 0)
