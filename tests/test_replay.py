"""Replaying the refresh schedule: equal to the single runs, and resumed after a stop."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from draftline.plans import refresh
from draftline.sources.landed import Landing
from draftline.sources.store import Store

FACTS = ("player_stats", "player_picks")


@pytest.fixture()
def landing(spark, data_dir, scratch):
    """The smallest landing with three of its calendar fetches."""
    source = Landing(spark, f"{data_dir}/sf0.001")
    fetches = source.deadline_feed().select("fetched_at", "snapshot_id").distinct().orderBy("fetched_at", "snapshot_id").collect()
    kept = [fetches[len(fetches) * k // 8] for k in (2, 4, 6)]
    root = f"{scratch}/landing"
    for name in ("pick_docs", "live_stats", "draft_players", "fantasy_players", "game_state", "league_teams"):
        source.table(name).write.parquet(f"{root}/{name}.parquet")
    source.deadline_feed().where(F.col("snapshot_id").isin([r.snapshot_id for r in kept])).write.parquet(f"{root}/deadline_feed.parquet")
    return root, kept


def _rows(store, table):
    return sorted(map(str, store.read(table).collect()))


def test_replay_equals_the_single_runs_and_resumes(spark, scratch, landing, monkeypatch):
    root, fetches = landing
    single, replayed = Store(spark, f"{scratch}/single"), Store(spark, f"{scratch}/replayed")
    refresh.bootstrap_load(spark, root, now=fetches[0].fetched_at, store=single.root)
    for before, fetch in zip(fetches, fetches[1:], strict=False):
        refresh.incremental_refresh(spark, root, stored=before.snapshot_id, now=fetch.fetched_at, store=single.root)

    written, write = [], Store.overwrite_facts

    def stopped(self, table, rows):
        if table == "player_picks" and table not in written:
            written.append(table)
            raise InterruptedError
        written.append(table)
        return write(self, table, rows)

    monkeypatch.setattr(Store, "overwrite_facts", stopped)
    with pytest.raises(InterruptedError):
        refresh.catch_up_refresh(spark, root, store=replayed.root)
    refresh.catch_up_refresh(spark, root, store=replayed.root)
    assert written == ["player_stats", "player_picks", "player_picks"]
    for table in FACTS:
        assert _rows(replayed, table) == _rows(single, table) != []
    refresh.catch_up_refresh(spark, root, store=replayed.root)
    assert written[3:] == list(FACTS)


def test_a_stat_without_a_declared_type_is_named(spark, data_dir, scratch):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/live_stats.parquet").limit(5)
    lines.withColumn("stats", F.col("stats").withField("tackles", F.lit(1))).write.parquet(f"{scratch}/live_stats.parquet")
    with pytest.raises(ValueError, match="tackles"):
        Landing(spark, scratch).live_stats()
