"""Reports of the hand-computed league in ``tests/golden.py`` against values worked out by hand."""

from __future__ import annotations

import pytest

from draftline.plans import reports
from tests import golden


@pytest.fixture(scope="module")
def league_root(spark, tmp_path_factory):
    return golden.write(spark, str(tmp_path_factory.mktemp("golden")))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_standings(spark, league_root):
    got = rows(
        reports.standings(spark, league_root),
        "team_id", "gw", "points", "overall_points", "overall_rank", "cum_pts_month", "eom_pts", "monthly_rank",
    )
    assert got == [
        (10, 1, 10, 10, 1, 10, 12, 1),
        (10, 2, 2, 12, 2, 12, 12, 2),
        (10, 3, 9, 21, 1, 9, 9, 1),
        (10, 4, -3, 18, 2, 6, 9, 2),
        (20, 1, 10, 10, 2, 10, 13, 2),
        (20, 2, 3, 13, 1, 13, 13, 1),
        (20, 3, 1, 14, 2, 1, 6, 2),
        (20, 4, 5, 19, 1, 6, 6, 1),
    ]


def test_monthly_tables(spark, league_root):
    got = rows(
        reports.monthly_tables_all_months(spark, league_root),
        "month", "pos", "manager", "monthly_points", "top_scorer", "points",
    )
    assert got == [
        ("August", 1, "Bo", 13, "Dale", 14),
        ("August", 2, "Ann", 12, "Birch", 5),
        ("September", 1, "Bo", 6, "Cedar", 6),
        ("September", 2, "Ann", 9, "Elm", 6),
    ]


def test_default_monthly_table_is_latest_month(spark, league_root):
    got = rows(reports.default_monthly_table(spark, league_root), "month", "pos", "manager")
    assert got == [("September", 1, "Bo"), ("September", 2, "Ann")]
    assert rows(reports.monthly_table(spark, league_root, "August"), "pos", "manager") == [(1, "Bo"), (2, "Ann")]
    assert reports.monthly_table(spark, league_root, "Smarch").count() == 0


def test_top_scorers_defaults(spark, league_root):
    got = rows(reports.top_scorers(spark, league_root), "pos", "manager", "player", "points")
    assert got == [(1, "Bo", "Cedar", 19), (2, "Bo", "Dale", 16), (3, "Ann", "Birch", 11), (4, "Ann", "Ash", 10), (5, "Ann", "Elm", 8)]


def test_top_scorers_selection(spark, league_root):
    got = rows(reports.top_scorers(spark, league_root, months=["August"], teams=["Ann"]), "pos", "player", "points")
    assert got == [(1, "Ash", 10), (2, "Birch", 5), (3, "Elm", 2)]
    by_id = rows(reports.top_scorers(spark, league_root, teams=["20"]), "pos", "player")
    assert by_id == [(1, "Cedar"), (2, "Dale")]


def test_form_guide_points_gw2_to_3(spark, league_root):
    got = rows(reports.form_guide(spark, league_root, "points", 2, 3), "pos", "player", "manager", "value")
    assert got == [(1, "Elm", "Ann", 11.0), (2, "Birch", "Ann", 9.0), (3, "Dale", "Bo", 8.0), (4, "Cedar", "Bo", 4.0)]
    assert reports.form_guide(spark, league_root, "points", 3, 2).count() == 0


def test_stat_leaders_whole_range(spark, league_root):
    got = rows(reports.stat_leaders(spark, league_root, "stats_total_points", 1, 4), "pos", "player", "value")
    assert got == [(1, None, 36.0), (2, "Cedar", 19.0), (3, "Ash", 17.0), (4, "Dale", 16.0), (5, "Birch", 11.0), (6, "Elm", 8.0)]


def test_unmatched_player_is_reported(spark, league_root):
    gaps = rows(reports.crosswalk_gaps(spark, league_root), "draft_id", "matches", "null_key")
    assert gaps == [(6, 0, False)]
    unscored = rows(reports.unscored_picks(spark, league_root), "team_id", "gw", "element", "reason")
    assert unscored == [(10, 4, 6, "no_crosswalk")]


def test_squad_breakdown_counts_bench(spark, league_root):
    got = rows(reports.squad_points_breakdown(spark, league_root), "team_id", "gw", "starter_points", "bench_points")
    assert got[:4] == [(10, 1, 10, 2), (10, 2, 2, 3), (10, 3, 9, 6), (10, 4, -3, 0)]


def test_rank_movement(spark, league_root):
    got = rows(reports.league_rank_movement(spark, league_root), "team_id", "gw", "prev_overall_rank", "overall_change", "monthly_change")
    assert got == [
        (10, 1, None, None, None),
        (10, 2, 1, -1, -1),
        (10, 3, 2, 1, 1),
        (10, 4, 1, -1, -1),
        (20, 1, None, None, None),
        (20, 2, 2, 1, 1),
        (20, 3, 1, -1, -1),
        (20, 4, 2, 1, 1),
    ]
