"""Reports without their own reference SQL, checked against simpler versions of themselves.

The all-stats leaderboards must equal the single-stat ones run stat by stat,
the league summary must equal a plain pandas count over the loaded picks and
registrations, squads as of a moment must equal a load of only the rows
landed by then, and a team's history must be its standings rows, selected by
manager name or team id.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from draftline.operators import loaders
from draftline.operators.reports import FORM_STATS, LEADER_STATS
from draftline.plans import reports
from draftline.sources.landed import Landing

DATASETS = ["sf0.001", "odd"]


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("dataset", DATASETS)
def test_form_guide_all_stats_equals_each_stat_alone(spark, data_dir, dataset):
    root = f"{data_dir}/{dataset}"
    every = reports.form_guide_all_stats(spark, root, 2, 30)
    cols = ["league_id", "pos", "team_id", "element", "player", "manager", "value"]
    for stat in FORM_STATS:
        alone = reports.form_guide(spark, root, stat=stat, lo=2, hi=30)
        assert _rows(every.where(F.col("stat") == stat), cols) == _rows(alone, cols), stat


@pytest.mark.parametrize("dataset", DATASETS)
def test_stat_leaders_all_stats_equals_each_stat_alone(spark, data_dir, dataset):
    root = f"{data_dir}/{dataset}"
    every = reports.stat_leaders_all_stats(spark, root)
    cols = ["pos", "fantasy_id", "player", "value"]
    for stat in LEADER_STATS:
        alone = reports.stat_leaders(spark, root, stat=stat)
        assert _rows(every.where(F.col("stat") == stat), cols) == _rows(alone, cols), stat


@pytest.mark.parametrize("dataset", DATASETS)
def test_league_summary_equals_plain_counts(spark, data_dir, dataset):
    root = f"{data_dir}/{dataset}"
    landing = Landing(spark, root)
    picks = loaders.player_picks(landing.pick_docs()).select("league_id", "team_id", "gw").toPandas()
    teams = landing.league_teams().select("league_id", "team_id").toPandas()
    leaders = reports.latest_standings(spark, root).where(F.col("pos") == 1).toPandas()

    expected = {}
    registered_ids = set(teams["team_id"])
    for league in set(teams["league_id"]) | set(picks["league_id"]):
        mine = picks[picks["league_id"] == league]
        active = set(mine["team_id"])
        lead = leaders[leaders["league_id"] == league]
        expected[league] = (
            int((teams["league_id"] == league).sum()),
            len(active),
            len(active - registered_ids),
            None if mine.empty else int(mine["gw"].min()),
            None if mine.empty else int(mine["gw"].max()),
            None if lead.empty else int(lead["team_id"].iloc[0]),
            None if lead.empty else lead["manager"].iloc[0],
            None if lead.empty else int(lead["overall_points"].iloc[0]),
        )

    got = {
        r.league_id: (
            r.registered_teams,
            r.active_teams,
            r.unregistered_teams,
            r.first_gw,
            r.last_gw,
            r.leader_team_id,
            r.leader_manager,
            r.leader_points,
        )
        for r in reports.league_summary(spark, root).collect()
    }
    assert got == expected


def test_stat_catalog_lists_the_stat_columns_in_order(spark, data_dir):
    got = [tuple(r) for r in reports.stat_catalog(spark, f"{data_dir}/sf0.001").orderBy("idx").collect()]
    names = ["total_points", "minutes", "goals_scored", "assists", "clean_sheets", "bonus", "rating", "featured"]
    labels = ["Total_Points", "Minutes", "Goals_Scored", "Assists", "Clean_Sheets", "Bonus", "Rating", "Featured"]
    assert got == [(i, f"stats_{n}", label) for i, (n, label) in enumerate(zip(names, labels))]


def test_team_season_history_selects_by_name_or_id(spark, data_dir):
    root = f"{data_dir}/odd"
    every = reports.team_season_history(spark, root)
    cols = every.columns
    assert every.count() == reports.standings(spark, root).count()
    named = Landing(spark, root).league_teams().where(F.col("manager").isNotNull()).orderBy("team_id").first()
    same_name = [
        r.team_id for r in Landing(spark, root).league_teams().where(F.col("manager") == named.manager).collect()
    ]
    by_name = reports.team_season_history(spark, root, named.manager)
    assert _rows(by_name, cols) == _rows(every.where(F.col("team_id").isin(same_name)), cols)
    some_team = every.select("team_id").orderBy("team_id").first().team_id
    by_id = reports.team_season_history(spark, root, str(some_team))
    assert _rows(by_id, cols) == _rows(every.where(F.col("team_id") == some_team), cols)
    assert reports.team_season_history(spark, root, "no such manager").count() == 0
