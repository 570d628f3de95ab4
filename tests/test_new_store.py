"""Refresh jobs on new, reused and restated stores."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from draftline.operators import loaders, reports
from draftline.operators.scoring import scored_picks
from draftline.operators.standings import STANDINGS_COLUMNS, standings
from draftline.plans import loads, refresh
from draftline.plans.model import League
from draftline.sources.landed import Landing
from draftline.sources.store import Store
from draftline.streaming.standings import refresh_standings


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


def _gws(df):
    return [r[0] for r in df.select("gw").distinct().orderBy("gw").collect()]


def _rows(df):
    return sorted(map(str, df.collect()))


def test_first_hourly_run_publishes_the_whole_season(spark, scratch, root):
    store = Store(spark, f"{scratch}/store")
    first = refresh.hourly_run(spark, root, store=store.root, out=f"{scratch}/out")
    window = {r.gw for r in first.where("stage = 'refresh' and gw is not null").collect()}
    published = spark.read.parquet(f"{scratch}/out/standings")
    assert _gws(published) == _gws(store.read("player_picks")) == list(range(1, max(window) + 1))
    assert len(window) < len(_gws(published))
    assert _rows(published) == _rows(League.from_store(store).standings.select(*published.columns))
    before = _rows(published)
    refresh.hourly_run(spark, root, store=store.root, out=f"{scratch}/out")
    assert _rows(spark.read.parquet(f"{scratch}/out/standings")) == before


def test_bootstrap_leaves_nothing_of_an_older_store(spark, scratch, root):
    store = Store(spark, f"{scratch}/store")
    loads.load_player_picks(spark, root, store=store.root)
    early = spark.read.parquet(f"{root}/game_state.parquet").where("current_event = 4").agg(F.max("fetched_at")).first()[0]
    refresh.bootstrap_load(spark, root, now=early, store=store.root)
    assert max(_gws(store.read("player_picks"))) <= 4


def test_gameweeks_beyond_a_usual_season_are_loaded(spark, scratch, root):
    docs = spark.read.parquet(f"{root}/pick_docs.parquet")
    docs.where("gw in (1, 31)").withColumn("gw", F.when(F.col("gw") == 31, 39).otherwise(F.col("gw")).cast("int")).write.parquet(
        f"{scratch}/landing/pick_docs.parquet"
    )
    lines = spark.read.parquet(f"{root}/live_stats.parquet")
    lines.where("gw = 1").write.parquet(f"{scratch}/landing/live_stats.parquet")
    assert _gws(loads.load_player_picks(spark, f"{scratch}/landing")) == [1, 39]
    assert _gws(loads.load_player_picks(spark, f"{scratch}/landing", lo=2)) == [39]


def test_clock_with_a_zone_gives_the_same_window(spark, root):
    plain = spark.read.parquet(f"{root}/deadline_feed.parquet").agg(F.max("fetched_at")).first()[0]
    zoned = plain.astimezone(dt.timezone(dt.timedelta(hours=5)))
    assert refresh.refresh_window(spark, root, now=zoned).collect() == refresh.refresh_window(spark, root, now=plain).collect()


def test_standings_of_a_gameweek_restated_to_nothing_go(spark, scratch, root):
    store = Store(spark, f"{scratch}/store")
    loads.load_player_picks(spark, root, store=store.root)
    loads.load_player_stats(spark, root, store=store.root)
    landing = Landing(spark, root)
    refresh_standings(landing, store, 1)
    store.replace_gws("player_picks", store.read("player_picks").where("false"), 4, 4)
    refresh_standings(landing, store, 4)
    left = _gws(spark.read.parquet(store.path("standings")))
    assert 4 not in left and {3, 5} <= set(left)


def test_equal_rating_totals_rank_alike_in_any_row_order(spark):
    # Made-up ratings whose binary sums depend on the order of the rows.
    rows = [(1, 7, gw, r) for gw, r in enumerate((0.1, 0.2, 0.3, 6.4))] + [(1, 3, gw, r) for gw, r in enumerate((6.4, 0.3, 0.2, 0.1))]
    table = spark.createDataFrame(rows, "league int, fantasy_id long, gw int, stats_rating double").withColumn("web_name", F.lit("x"))
    for order in ("gw", "stats_rating"):
        best = reports.stat_leaders(table.coalesce(1).sortWithinPartitions(order), "stats_rating").collect()
        assert [(r.fantasy_id, r.value) for r in best] == [(3, 7.0), (7, 7.0)]


def test_second_hourly_run_keeps_the_quarantine(spark, scratch, root):
    feeds = {"pick_docs": ["doc_id"], "live_stats": ["fetch_id", "id"]}

    def run():
        refresh.hourly_run(spark, root, store=f"{scratch}/store", out=f"{scratch}/out")
        return {f: sorted(map(tuple, spark.read.parquet(f"{scratch}/store/_quarantine/{f}").select(keys).collect())) for f, keys in feeds.items()}

    first = run()
    assert all(first.values()) and run() == first


def test_schedule_from_an_empty_store(spark, scratch, root):
    feed = spark.read.parquet(f"{root}/deadline_feed.parquet")
    times = [r[0] for r in feed.select("fetched_at").distinct().orderBy("fetched_at").collect()]
    runs = [times[len(times) // 3], times[len(times) // 2], times[-1]]
    store = Store(spark, f"{scratch}/store")
    got = refresh.new_store_run(spark, root, runs=runs[::-1], store=store.root)
    assert _rows(got) == _rows(League.from_store(store).standings)
    # Each gameweek is as it was known at the last run that loaded it.
    landing, loaded, finished = Landing(spark, root), {}, None
    for now in runs:
        calendar = feed.where(F.col("fetched_at") <= F.lit(now))
        newest = calendar.orderBy(F.desc("fetched_at"), F.desc("snapshot_id")).first()["snapshot_id"]
        rows = calendar.where(F.col("snapshot_id") == newest).withColumn("due", F.col("deadline_time").cast("timestamp")).collect()
        done = max(r["id"] for r in rows if r["finished"])
        if finished is None:
            state = landing.game_state().where(F.col("fetched_at") <= F.lit(now)).orderBy(F.desc("fetched_at")).first()
            window = range(1, max(state["current_event"] or 0, done) + 1)
        else:
            due = [r["due"] for r in before if r["id"] == finished + 1]
            window = range(finished, max(done, finished + bool(due and now > due[0])) + 1)
        loaded |= dict.fromkeys(window, now)
        finished, before = done, rows
    assert _gws(store.read("player_picks")) == sorted(loaded)
    for gw, now in loaded.items():
        seen = landing.as_of(now)
        assert _rows(store.read("player_picks").where(F.col("gw") == gw)) == _rows(loaders.player_picks(seen.pick_docs(), gw, gw))
    with pytest.raises(ValueError, match="not empty"):
        refresh.new_store_run(spark, root, store=store.root)


def test_late_change_reads_no_squads_of_earlier_months(spark, scratch, root):
    store, landing = Store(spark, f"{scratch}/store"), Landing(spark, root)
    loads.load_player_picks(spark, root, store=store.root)
    loads.load_player_stats(spark, root, store=store.root)
    refresh_standings(landing, store, 1)
    calendar = {r["id"]: r["month"] for r in loaders.deadlines(landing.deadline_feed()).collect()}
    late = 30
    start = min(gw for gw in calendar if calendar[gw] == calendar[late])
    assert 1 < start < late
    # Half the players of the late gameweek score more. Its month's peaks change in the earlier weeks of the month too.
    stats = store.read("player_stats").where(F.col("gw") == late)
    more = stats.withColumn("stats_total_points", F.when(F.col("id") % 2 == 0, F.col("stats_total_points") + 40).otherwise(F.col("stats_total_points")))
    store.replace_gws("player_stats", spark.createDataFrame(more.collect(), more.schema), late, late)
    league = League.from_landing(landing)
    scored = scored_picks(store.read("player_picks"), league.pairs, store.read("player_stats"), league.calendar)
    want = _rows(standings(scored))
    store.replace_gws("player_picks", store.read("player_picks").where("false"), 1, start - 1)
    refresh_standings(landing, store, late)
    assert _rows(spark.read.parquet(store.path("standings")).select(*STANDINGS_COLUMNS)) == want


def test_settled_prizes_stay_as_they_were_when_the_month_ended(spark, scratch, root):
    landing = Landing(spark, root)
    got = refresh.settled_prizes(spark, root, store=f"{scratch}/store")
    first = _rows(got)
    assert {r.changed for r in got.collect()} == {True, False}
    for row in got.select("month", "settled_at").distinct().collect():
        winners = reports.month_winners(League.from_landing(landing.as_of(row.settled_at)).monthly_tables).where(F.col("month") == row.month)
        settled = got.where((F.col("month") == row.month) & F.col("settled_team_id").isNotNull())
        assert _rows(settled.select("league_id", "settled_team_id", "settled_points")) == _rows(
            winners.select("league_id", F.col("team_id").alias("settled_team_id"), F.col("monthly_points").alias("settled_points"))
        )
        break
    # The next run settles nothing again: a winner that is changed in the table for this test stays.
    path = f"{scratch}/store/settled_prizes/month=August"
    august = spark.read.parquet(path)
    spark.createDataFrame([(*r[:2], 77, 5) for r in august.collect()], august.schema).write.mode("overwrite").parquet(path)
    again = refresh.settled_prizes(spark, root, store=f"{scratch}/store")
    assert {r.settled_team_id for r in again.where("month = 'August'").collect()} == {77}
    assert _rows(again.where("month != 'August'")) == [r for r in first if "month='August'" not in r]
