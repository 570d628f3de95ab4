"""Tasks stay small however many squads have landed."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from draftline.functions.selection import by_player, by_team
from draftline.operators import loaders, scoring, standings
from draftline.operators import reports as tables
from draftline.plans import refresh, reports, squads
from draftline.plans.model import League
from draftline.sources.landed import Landing
from draftline.sources.store import Store


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_more_squads_are_dealt_to_more_tasks(spark):
    rows = spark.range(100).select(F.lit(1).alias("league_id"), F.col("id").alias("team_id"))
    assert [by_team(rows, per_task).rdd.getNumPartitions() for per_task in (1000, 25, 5)] == [2, 4, 20]


def test_squad_slots_are_not_grouped(spark, data_dir):
    plan = _plan(loaders.player_picks(Landing(spark, f"{data_dir}/sf0.001").pick_docs()))
    keys = re.findall(r"Aggregate\(keys?=\[([^\]]*)\]", plan)
    assert keys and all("element" not in key for key in keys), keys


def test_repeated_elements_keep_their_lowest_known_slot(spark):
    picks = [(7, 12), (7, None), (7, 3), (None, 4), (None, 5), (8, None), (8, None), (9, 2)]
    docs = spark.createDataFrame(
        [(1, 2, 3, picks, [(7, 9)])],
        "league_id long, team_id long, gw int, picks array<struct<element:long,position:int>>, subs array<struct<element_in:long,element_out:long>>",
    )
    slots = loaders.document_slots(docs).select("element", "position", "played", "sub_in", "sub_out")
    assert sorted(map(tuple, slots.collect())) == [(7, 3, True, True, False), (8, None, False, False, False), (9, 2, True, False, True)]


def test_many_stats_do_not_shuffle_the_squad_slots(spark):
    weeks = 30
    stats = spark.range(70_001 * weeks).select((F.col("id") / weeks).cast("long").alias("id"), (F.col("id") % weeks + 1).cast("int").alias("gw"))
    stats = stats.withColumns({"stats_total_points": F.col("id") + F.col("gw"), **{c: F.lit(1) for c in scoring.OTHER_STATS}})
    pairs = spark.range(10).select(F.col("id").alias("draft_id"), (F.col("id") + 100).alias("fantasy_id"), F.lit("A").alias("web_name"), F.lit(1).alias("draft_rank"))
    picks = spark.createDataFrame([(1, 2, 3, 4, 5, True), (1, 2, 31, 4, 5, True)], "league_id long, team_id long, gw int, element long, position int, played boolean")
    calendar = spark.createDataFrame([(3, "August"), (31, "March")], "id int, month string")
    scored = scoring.scored_picks(by_team(picks), pairs, stats, calendar)
    slot_shuffles = re.findall(r"Exchange hashpartitioning\(fantasy_id[^)]*gw", _plan(scored))
    assert not slot_shuffles
    assert [tuple(r) for r in scored.select("gw", "fantasy_id", "points", "month").collect()] == [(3, 104, 107, "August")]


def test_one_shuffle_of_the_documents_serves_the_monthly_table(spark, data_dir):
    plan = _plan(reports.monthly_table(spark, f"{data_dir}/sf0.001"))
    shuffled = re.findall(r"Exchange hashpartitioning\([^\n]*REPARTITION_BY_NUM[^\n]*\n[^\n]*Project ([^\n]*)\n[^\n]*Filter ([^\n]*)", plan)
    # Spark runs equal shuffles of one plan once.
    assert len(shuffled) > 1 and len({re.sub(r"#\d+", "", str(rows)) for rows in shuffled}) == 1, shuffled


def test_squad_slots_get_their_points_without_being_grouped(spark, data_dir):
    league = League.from_root(spark, f"{data_dir}/sf0.001")
    for slots in (league.squad_scores, league.unscored):
        keys = re.findall(r"Aggregate\(keys?=\[([^\]]*)\]", _plan(slots))
        assert keys and not any("team_id" in key and "element" in key for key in keys), keys


def test_actions_meet_a_team_and_player_once_a_season(spark, data_dir):
    keys = re.findall(r"Aggregate\(keys?=\[([^\]]*)\]", _plan(squads.points_by_action(spark, f"{data_dir}/sf0.001")))
    assert any("team_id" in key and "fantasy_id" in key and "gw" not in key for key in keys), keys


def test_published_reports_gather_the_squads_once(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    seasons = tables.squad_seasons(League.from_root(spark, root).scored)
    assert not re.findall(r"Exchange hashpartitioning\(league_id[^)]*element", _plan(seasons))
    refresh.publish_reports(spark, root, store=None, out=scratch)
    for name in ("top_scorers_by_month", "top_scorers", "form_guide_all_stats", "month_list", "standings"):
        direct = getattr(reports, name)(spark, root)
        published = spark.read.parquet(f"{scratch}/{name}").select(*direct.columns)
        assert published.dtypes == direct.dtypes
        assert sorted(map(repr, published.collect())) == sorted(map(repr, direct.collect())), name


def test_a_checked_store_is_not_searched_for_duplicates_again(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    problems = refresh.store_consistency(spark, root)
    assert "element" not in _plan(problems)
    refresh.bootstrap_load(spark, root, store=scratch)
    picks = Store(spark, scratch).read("player_picks")
    picks.where("gw = 1").limit(1).write.mode("append").partitionBy("gw").parquet(f"{scratch}/player_picks")
    listed = refresh.store_consistency(spark, root, store=scratch, fail_on_duplicates=False)
    assert [r["rows"] for r in listed.where("problem = 'duplicate_pick'").collect()] == [2]
    with pytest.raises(refresh.DuplicateRowsError):
        refresh.store_consistency(spark, root, store=scratch)


def test_more_player_weeks_are_dealt_to_more_tasks(spark):
    rows = spark.range(10)
    assert [by_player(rows, "id", weeks).rdd.getNumPartitions() for weeks in (10, 300_000, 2_000_001)] == [2, 3, 21]


def test_ranking_tasks_grow_with_the_team_weeks(spark, data_dir):
    scored = League.from_root(spark, f"{data_dir}/sf0.001").scored
    table = standings.standings(scored, 100, team_weeks=1_200_000)
    assert re.search(r"Exchange hashpartitioning\(league_id[^,]*, gw[^,]*, 12\), REPARTITION_BY_NUM", _plan(table))


def test_settling_a_month_ranks_only_its_weeks(spark, data_dir):
    league = League.from_root(spark, f"{data_dir}/sf0.001")
    table = league.monthly_tables_of(["October"])
    assert re.search(r"Filter [^\n]*month#\d+ = October", _plan(table).split("Window [row_number()")[-1]), _plan(table)
    assert sorted(map(repr, table.collect())) == sorted(map(repr, league.monthly_tables.where("month = 'October'").collect()))
