"""Streaming ingest: keep the fact tables current as squad and score documents land.

The landed feeds are watched with Structured Streaming file sources. A
micro-batch only tells which gameweeks received new rows; those gameweeks are
rebuilt from *all* their landed rows with the batch loaders and their
partitions replaced. Rebuilding from the landing (rather than merging the new
rows into the stored ones) keeps the result equal to a full reload whatever the
arrival order, restatements or repeats, and makes a replayed micro-batch
harmless. Progress lives in the checkpoint folder, so a stopped query resumes
where it left off.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftline.operators import loaders
from draftline.session import scratch_dir
from draftline.sources.landed import Landing
from draftline.sources.store import Store

FEEDS = {"pick_docs": "player_picks", "live_stats": "player_stats"}


def changed_gameweeks(landing: Landing, feeds: tuple[str, ...], max_files_per_trigger: int | None = None) -> DataFrame:
    """One stream of ``(feed, gw)`` change notes over the chosen feeds."""
    streams = [
        landing.stream(feed, max_files_per_trigger).select(F.lit(feed).alias("feed"), "gw")
        for feed in feeds
    ]
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def rebuild_gameweeks(landing: Landing, store: Store, feed: str, gws: list[int]) -> DataFrame:
    """Reload the stored table of ``feed`` for ``gws`` from everything landed."""
    squads = feed == "pick_docs"
    if squads:
        rows = loaders.player_picks(landing.pick_docs().where(F.col("gw").isin(gws)), by_gw=True)
    else:
        rows = loaders.player_stats(landing.live_stats().where(F.col("gw").isin(gws)))
    return store.replace_gw_set(FEEDS[feed], rows, gws, gathered=squads)


def apply_changes(landing: Landing, store: Store, after: Callable[[dict[str, list[int]]], None] | None = None):
    """The ``foreachBatch`` function: rebuild every gameweek a micro-batch touched."""

    def apply(batch: DataFrame, epoch_id: int) -> None:
        # At most one row per feed and gameweek: the season's gameweek count bounds it.
        touched: dict[str, list[int]] = {}
        for row in batch.select("feed", "gw").distinct().collect():
            if row["gw"] is not None:
                touched.setdefault(row["feed"], []).append(row["gw"])
        for feed, gws in touched.items():
            rebuild_gameweeks(landing, store, feed, sorted(gws))
        if after is not None and touched:
            after(touched)

    return apply


def run_ingest(
    spark: SparkSession,
    root: str,
    feeds: tuple[str, ...],
    store: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    after: Callable[[dict[str, list[int]]], None] | None = None,
) -> Store:
    """Process everything landed so far (``availableNow``) and stop; rerun to resume."""
    base = scratch_dir(spark, "stream")
    st_ = Store(spark, store or f"{base}/store")
    landing = Landing(spark, root)
    query = (
        changed_gameweeks(landing, feeds, max_files_per_trigger)
        .writeStream.foreachBatch(apply_changes(landing, st_, after))
        .option("checkpointLocation", checkpoint or f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return st_


def stored_counts(store: Store, tables: tuple[str, ...]) -> DataFrame:
    parts = [store.row_counts(t) for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def streaming_picks_ingest(spark: SparkSession, root: str, store: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Squad documents as a stream into ``player_picks``; returns the stored table."""
    return run_ingest(spark, root, ("pick_docs",), store, checkpoint).read("player_picks")


def streaming_stats_ingest(spark: SparkSession, root: str, store: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Live-score lines as a stream into ``player_stats``; returns the stored table."""
    return run_ingest(spark, root, ("live_stats",), store, checkpoint).read("player_stats")


def streaming_refresh(spark: SparkSession, root: str, store: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Both fact tables kept current from one stream; returns rows per table and gameweek."""
    st_ = run_ingest(spark, root, ("pick_docs", "live_stats"), store, checkpoint)
    return stored_counts(st_, ("player_stats", "player_picks"))
