"""Squad decisions, head-to-head matches and open-ended stats on small made-up leagues."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from draftline.operators import  squads
from draftline.plans import loads
from draftline.plans import squads as squad_jobs
from draftline.plans.model import League

SQUAD = "league_id long, team_id long, gw int, element long, played boolean, scores long, points long"


def _best_by_trying(players):
    """The greatest sum over every eleven with one of type 1, three or more of 2, one or more of 4, and none unknown."""
    best = None
    for eleven in combinations([p for p in players if p[0] in (1, 2, 3, 4)], 11):
        kinds = [kind for kind, _ in eleven]
        if kinds.count(1) == 1 and kinds.count(2) >= 3 and kinds.count(4) >= 1:
            best = max(sum(points for _, points in eleven), -999 if best is None else best)
    return best


def test_best_eleven_equals_trying_every_eleven(spark):
    rng = random.Random(4)
    squads_by_gw = {}
    for gw in range(1, 31):
        kinds = [1] * rng.randint(0, 2) + [2] * rng.randint(2, 6) + [4] * rng.randint(0, 3) + [None]
        kinds += [3] * max(0, 14 - len(kinds))
        squads_by_gw[gw] = [(kind, rng.randint(-3, 12)) for kind in kinds]
    rows, info = [], []
    for gw, players in squads_by_gw.items():
        for i, (kind, points) in enumerate(players):
            element = 100 * gw + i
            rows.append((1, 5, gw, element, i < 11, 1, points))
            if kind is not None:
                info.append((element, kind))
    got = squads.bench_regret(spark.createDataFrame(rows, SQUAD), spark.createDataFrame(info, "id long, element_type int")).collect()
    want = {}
    for gw, players in squads_by_gw.items():
        best, starters = _best_by_trying(players), sum(points for _, points in players[:11])
        want[gw] = (starters, best, None if best is None else best - starters)
    assert {r.gw: (r.starter_points, r.best_points, r.points_left) for r in got} == want
    assert any(best is None for _, best, _ in want.values()) and any(best is not None for _, best, _ in want.values())


def test_spells_end_with_an_absence_but_not_with_a_week_without_a_squad(spark):
    # Team 5 has no squad in gameweek 3; player 8 is away in gameweek 5.
    held = {1: (7, 8), 2: (7, 8), 4: (7, 8), 5: (7,), 6: (7, 8)}
    rows = [(1, 5, gw, element, element == 7, 1, gw) for gw, elements in held.items() for element in elements]
    info = spark.createDataFrame([(7, "Ash")], "id long, web_name string")
    got = squads.squad_spells(spark.createDataFrame(rows, SQUAD), info)
    columns = ["element", "first_gw", "last_gw", "player", "weeks", "started", "opening", "current", "points", "starter_points"]
    assert sorted(map(tuple, got.select(columns).collect())) == [
        (7, 1, 6, "Ash", 5, 5, True, True, 18, 18),
        (8, 1, 4, None, 3, 0, True, False, 7, 0),
        (8, 6, 6, None, 1, 0, False, True, 6, 0),
    ]


def test_free_agents_compare_no_league_with_every_player(spark, data_dir):
    plan = squad_jobs.free_agents(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_free_agents_of_a_league_with_few_players_left(spark):
    info = spark.createDataFrame([(i, f"p{i}", 3, None if i == 1 else 9 - i) for i in range(1, 7)], "id long, web_name string, element_type int, draft_rank long")
    weeks = spark.createDataFrame([(4, 3), (4, 2), (2, None), (6, -1)], "draft_id long, stats_total_points long")
    # League 1 dropped player 4 after gameweek 1; player 99 is in no list. League 2 holds nobody that the list knows.
    picks = spark.createDataFrame([(1, 1, 4), (1, 2, 5), (1, 2, 2), (1, 2, 99), (2, 1, 99)], "league_id long, gw int, element long")
    got = squads.free_agents(picks, weeks, info, k=3).orderBy("league_id", "pos")
    assert [tuple(r)[:3] + (r.points,) for r in got.collect()] == [(1, 1, 4, 5), (1, 2, 3, 0), (1, 3, 1, 0), (2, 1, 4, 5), (2, 2, 5, 0), (2, 3, 3, 0)]


@pytest.fixture()
def wider_feed(spark, data_dir, scratch):
    """The score feed with fields of several kinds that nobody declared, made up for the test."""
    lines = spark.read.parquet(f"{data_dir}/sf0.001/live_stats.parquet")
    stats = F.col("stats").dropFields("bonus")
    for name, value in {"saves": F.col("gw") * 2, "form": F.lit(" 1.5 "), "hurt": F.col("gw") == 3, "teams": F.array(F.lit(1))}.items():
        stats = stats.withField(name, value)
    lines.withColumn("stats", stats).write.parquet(f"{scratch}/live_stats.parquet")
    return scratch


def test_undeclared_stats_are_kept(spark, data_dir, wider_feed):
    got = loads.all_stat_fields(spark, wider_feed)
    names = {r.stat for r in got.select("stat").distinct().collect()}
    assert {"stats_saves", "stats_form", "stats_hurt", "stats_total_points"} <= names
    assert not names & {"stats_bonus", "stats_teams"}
    for wrong in ("stat = 'stats_saves' and value != gw * 2", "stat = 'stats_form' and value != 1.5", "stat = 'stats_hurt' and value != int(gw = 3)"):
        assert got.where(wrong).isEmpty()
    players = loads.load_player_stats(spark, f"{data_dir}/sf0.001").select("id", "gw")
    assert got.count() == len(names) * players.count() and got.join(players, ["id", "gw"], "left_anti").isEmpty()


def test_forecasts_are_no_worse_than_own_means_and_ignore_later_weeks(spark, data_dir):
    league = League.from_root(spark, f"{data_dir}/sf0.01")
    stats = league.stats.select("id", "gw", F.coalesce("stats_total_points", F.lit(0)).alias("points")).toPandas()
    for gw in (2, 10, 25, 31):
        forecast = squads.expected_points(league.stats, league.pairs, gw).toPandas().set_index("element")["expected_points"]
        links = league.pairs.toPandas().groupby("draft_id").filter(lambda rows: len(rows) == 1).set_index("fantasy_id")["draft_id"]
        now = stats[(stats.gw == gw) & stats.id.isin(links.index)]
        own = now.id.map(stats[stats.gw < gw].groupby("id").points.mean()).fillna(0)
        error = ((now.id.map(links).map(forecast) - now.points) ** 2).mean()
        assert error <= 1.05 * ((own - now.points) ** 2).mean()
    advice = squads.lineup_advice(league.picks, league.stats, league.pairs, league.draft_info, 10)
    past = squads.lineup_advice(league.picks.where("gw < 10"), league.stats.where("gw < 10"), league.pairs, league.draft_info, 10)
    assert sorted(map(str, advice.collect())) == sorted(map(str, past.collect()))
    starters = advice.groupBy("league_id", "team_id").agg(F.count_if("start").alias("n"))
    assert {r.n for r in starters.select("n").distinct().collect()} <= {0, 11}
    assert squad_jobs.lineup_advice(spark, f"{data_dir}/sf0.001", gw=1).isEmpty()
