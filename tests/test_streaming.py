"""Streaming ingest equals the batch loaders, whatever the arrival order, and survives a restart."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from draftline.operators import loaders, standings
from draftline.operators.crosswalk import crosswalk
from draftline.operators.scoring import scored_picks
from draftline.sources.landed import Landing
from draftline.sources.store import Store
from draftline.streaming import ingest
from draftline.streaming import standings as streaming


def _land(df, path, parts):
    """Land ``df`` as several files, newest fetches first, to scramble arrival order."""
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(F.col("fetched_at").desc())))
    for p in range(1, parts + 1):
        ordered.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(path)


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def _copy_snapshots(source: Landing, root: str):
    for name in ("draft_players", "fantasy_players", "deadline_feed", "game_state", "league_teams"):
        source.table(name).write.parquet(f"{root}/{name}.parquet")


def test_stream_with_restart_equals_batch_load(spark, data_dir, scratch):
    source = Landing(spark, f"{data_dir}/sf0.001")
    docs, lines = source.pick_docs(), source.live_stats()
    root = f"{scratch}/landing"
    _copy_snapshots(source, root)
    # First arrivals: the later half of the squad documents and all score lines.
    cut = docs.agg(F.expr("percentile_approx(unix_micros(fetched_at), 0.5)")).first()[0]
    late = docs.where(F.expr(f"unix_micros(fetched_at) > {cut}"))
    early = docs.where(F.expr(f"unix_micros(fetched_at) <= {cut}"))
    _land(late, f"{root}/pick_docs.parquet", 3)
    _land(lines, f"{root}/live_stats.parquet", 2)
    store, ck = f"{scratch}/store", f"{scratch}/ck"
    ingest.run_ingest(spark, root, ("pick_docs", "live_stats"), store, ck, max_files_per_trigger=1)
    # Then the earlier documents land, plus a repeated landing of everything.
    _land(early, f"{root}/pick_docs.parquet", 2)
    _land(docs, f"{root}/pick_docs.parquet", 1)
    ingest.run_ingest(spark, root, ("pick_docs", "live_stats"), store, ck, max_files_per_trigger=2)
    st = Store(spark, store)
    assert _sorted(st.read("player_picks")) == _sorted(loaders.player_picks(docs))
    assert _sorted(st.read("player_stats")) == _sorted(loaders.player_stats(lines))
    # A rerun with nothing new changes nothing.
    ingest.run_ingest(spark, root, ("pick_docs", "live_stats"), store, ck)
    assert _sorted(st.read("player_picks")) == _sorted(loaders.player_picks(docs))


def test_streaming_standings_equal_batch(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    landing = Landing(spark, root)
    got = streaming.streaming_standings(spark, root, store=f"{scratch}/store", checkpoint=f"{scratch}/ck")
    pairs = crosswalk(loaders.draft_player_info(landing.draft_players()), loaders.fantasy_player_info(landing.fantasy_players()))
    want = standings.standings(
        scored_picks(
            loaders.player_picks(landing.pick_docs()),
            pairs,
            loaders.player_stats(landing.live_stats()),
            loaders.deadlines(landing.deadline_feed()),
        )
    )
    assert _sorted(got) == _sorted(want.select(*got.columns))
