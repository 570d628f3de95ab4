"""Store writes replace partitions, never append, and leave other gameweeks alone."""

from __future__ import annotations

from pyspark.sql import functions as F

from draftline import schemas
from draftline.sources.store import Store


def _picks(spark, rows):
    return spark.createDataFrame(
        [(1, t, gw, e, 1, True, False, False) for t, gw, e in rows], schemas.PLAYER_PICKS
    )


def _content(store):
    return sorted((r.team_id, r.gw, r.element) for r in store.read("player_picks").collect())


def test_replace_range_keeps_other_partitions(spark, scratch):
    store = Store(spark, f"{scratch}/store")
    store.replace_gws("player_picks", _picks(spark, [(1, 1, 10), (1, 2, 20), (1, 3, 30)]), 1, 3)
    counts = store.replace_gws("player_picks", _picks(spark, [(1, 2, 21), (1, 2, 22), (1, 5, 50)]), 2, 2)
    assert _content(store) == [(1, 1, 10), (1, 2, 21), (1, 2, 22), (1, 3, 30)]
    assert [(r.gw, r.rows) for r in counts.collect()] == [(2, 2)]


def test_rerun_gives_same_store(spark, scratch):
    store = Store(spark, f"{scratch}/store")
    rows = _picks(spark, [(1, 1, 10), (2, 1, 11), (1, 2, 20)])
    store.replace_gws("player_picks", rows, 1, 2)
    first = _content(store)
    store.replace_gws("player_picks", rows, 1, 2)
    assert _content(store) == first


def test_gameweek_without_rows_reads_back_empty(spark, scratch):
    store = Store(spark, f"{scratch}/store")
    store.replace_gws("player_picks", _picks(spark, [(1, 1, 10), (1, 2, 20)]), 1, 2)
    store.replace_gws("player_picks", _picks(spark, [(1, 1, 11)]), 1, 2)
    assert _content(store) == [(1, 1, 11)]
    assert store.read("player_picks").where(F.col("gw") == 2).count() == 0


def test_snapshot_overwrite_replaces_rows_and_schema(spark, scratch):
    store = Store(spark, f"{scratch}/store")
    df = spark.createDataFrame([(1, 1, "Ann")], schemas.MANAGERS)
    store.write_snapshot("managers", df)
    store.write_snapshot("managers", spark.createDataFrame([(1, 2, "Bo"), (1, 3, None)], schemas.MANAGERS))
    assert sorted((r.team_id, r.manager) for r in store.read("managers").collect()) == [(2, "Bo"), (3, None)]


def test_empty_store(spark, scratch):
    store = Store(spark, f"{scratch}/nothing")
    assert store.is_empty()
    assert store.read("player_stats").count() == 0
