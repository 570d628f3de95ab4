"""Refresh window cases and the batch refresh jobs on the hand-computed league."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from draftline import schemas
from draftline.operators import loaders
from draftline.plans import refresh
from draftline.sources.landed import Landing
from draftline.sources.store import Store
from tests import golden

# Deadlines of gameweek g: 2031-08-01 + 7 (g - 1) days, 17:30 UTC.
BASE = dt.datetime(2031, 8, 1, 17, 30)


def deadline(gw: int) -> dt.datetime:
    return BASE + dt.timedelta(days=7 * (gw - 1))


def calendar_rows(snapshot_id: int, fetched_at: dt.datetime, finished_to: int):
    return [
        (snapshot_id, fetched_at, gw, f"Gameweek {gw}", deadline(gw).strftime("%Y-%m-%dT%H:%M:%SZ"), gw <= finished_to)
        for gw in range(1, 39)
    ]


def landing_with(spark, root, calendars, states):
    tables = golden.tables(spark)
    tables["deadline_feed"] = spark.createDataFrame(calendars, schemas.DEADLINE_FEED)
    tables["game_state"] = spark.createDataFrame(states, schemas.GAME_STATE)
    for name, df in tables.items():
        df.write.parquet(f"{root}/{name}.parquet")
    return root


def window(spark, root, stored=None, now=None):
    row = refresh.refresh_window(spark, root, stored, now).first()
    return (row.bootstrap, row.start_gw, row.end_gw)


@pytest.fixture()
def two_calendars(spark, scratch):
    stored_at = deadline(3) - dt.timedelta(days=2)
    calendars = calendar_rows(1, stored_at, 2) + calendar_rows(2, deadline(6) + dt.timedelta(days=3), 6)
    states = [(1, stored_at, 2, True, 3), (2, deadline(6) + dt.timedelta(days=3), 6, True, 7)]
    return landing_with(spark, scratch, calendars, states)


def test_before_and_at_next_deadline_reload_last_finished(spark, two_calendars):
    assert window(spark, two_calendars, 1, deadline(3) - dt.timedelta(hours=1)) == (False, 2, 2)
    assert window(spark, two_calendars, 1, deadline(3)) == (False, 2, 2)


def test_after_next_deadline_adds_one_gameweek(spark, two_calendars):
    assert window(spark, two_calendars, 1, deadline(3) + dt.timedelta(seconds=1)) == (False, 2, 3)


def test_default_stored_is_second_newest_calendar(spark, two_calendars):
    assert window(spark, two_calendars) == (False, 2, 3)


def test_window_extends_to_newest_finished(spark, two_calendars):
    d = refresh.decide(Landing(spark, two_calendars), 1, deadline(6) + dt.timedelta(days=3))
    assert (d.start_gw, d.end_gw, d.load_hi) == (2, 3, 6)


def test_end_of_season(spark, scratch):
    at = deadline(38) + dt.timedelta(days=5)
    root = landing_with(spark, scratch, calendar_rows(1, at, 38) + calendar_rows(2, at + dt.timedelta(hours=1), 38), [(1, at, 38, True, None)])
    assert window(spark, root) == (False, 38, 38)


def test_bootstrap_uses_current_gameweek(spark, scratch):
    at = deadline(3) + dt.timedelta(days=1)
    root = landing_with(spark, scratch, calendar_rows(1, at - dt.timedelta(days=30), 0) + calendar_rows(2, at, 2), [(1, at, 3, False, 4)])
    assert window(spark, root) == (True, 1, 3)


def test_bootstrap_before_the_season_loads_snapshots_only(spark, scratch):
    at = BASE - dt.timedelta(days=10)
    root = landing_with(spark, scratch, calendar_rows(1, at, 0), [(1, at, None, None, 1)])
    assert window(spark, root) == (True, None, None)
    counts = refresh.bootstrap_load(spark, root, store=f"{scratch}/store")
    assert sorted(r.table_name for r in counts.collect()) == ["deadlines", "draft_player_info", "fantasy_player_info", "managers"]


def test_bootstrap_twice_gives_same_store_and_output(spark, scratch):
    root = golden.write(spark, f"{scratch}/landing")
    store = f"{scratch}/store"
    first = sorted(tuple(r) for r in refresh.bootstrap_load(spark, root, store=store).collect())
    picks = sorted(tuple(r) for r in Store(spark, store).read("player_picks").collect())
    second = sorted(tuple(r) for r in refresh.bootstrap_load(spark, root, store=store).collect())
    assert first == second
    assert sorted(tuple(r) for r in Store(spark, store).read("player_picks").collect()) == picks
    expected = sorted(tuple(r) for r in loaders.player_picks(Landing(spark, root).pick_docs()).collect())
    assert picks == expected


def test_backfill_replaces_only_its_range(spark, scratch):
    root = golden.write(spark, f"{scratch}/landing")
    store = f"{scratch}/store"
    refresh.bootstrap_load(spark, root, store=store)
    before = Store(spark, store).read("player_stats").where(F.col("gw") != 2).collect()
    counts = refresh.backfill_gameweeks(spark, root, 2, 2, store=store)
    assert sorted((r.table_name, r.gw) for r in counts.collect()) == [("player_picks", 2), ("player_stats", 2)]
    after = Store(spark, store).read("player_stats").where(F.col("gw") != 2).collect()
    assert sorted(map(tuple, before)) == sorted(map(tuple, after))


def test_catch_up_store_equals_full_load_when_every_week_was_reloaded(spark, scratch):
    root = golden.write(spark, f"{scratch}/landing")
    out = refresh.catch_up_refresh(spark, root, store=f"{scratch}/store")
    # The golden landing has a single calendar fetch with all four weeks finished
    # and game state 4: one bootstrap of gameweeks 1-4.
    assert sorted((r.table_name, r.gw) for r in out.collect() if r.gw is not None) == [
        ("player_picks", g) for g in range(1, 5)
    ] + [("player_stats", g) for g in range(1, 5)]
    drift = refresh.refresh_drift(spark, root, store=f"{scratch}/store2")
    assert drift.count() == 0


def test_store_consistency_finds_no_duplicates(spark, scratch):
    root = golden.write(spark, f"{scratch}/landing")
    problems = refresh.store_consistency(spark, root)
    assert problems.where(F.col("problem").startswith("duplicate")).count() == 0
