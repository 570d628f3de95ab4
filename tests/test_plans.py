"""Physical plan checks: one shuffle of the squad rows, pruning, no Python in the hot path."""

from __future__ import annotations

import re

from pyspark.sql import Window
from pyspark.sql import functions as F

from draftline.operators import standings as st
from draftline.operators import loaders
from draftline.plans.model import League
from draftline.sources.landed import Landing
from draftline.sources.store import Store
from draftline.plans import loads


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_team_scoped_steps_share_one_shuffle_of_the_squad_rows(spark, data_dir):
    league = League.from_root(spark, f"{data_dir}/sf0.001")
    weeks = st._team_weeks(league.scored).withColumn(
        "overall_points",
        F.sum("points").over(Window.partitionBy("league_id", "team_id").orderBy("gw").rowsBetween(Window.unboundedPreceding, 0)),
    )
    plan = _plan(weeks)
    shuffles = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    on_teams = [s for s in shuffles if s.startswith("league_id") and "team_id" in s]
    assert len(on_teams) == 1, shuffles
    # The only other hash shuffles are of the stats lines and the per-gameweek batch maxima.
    assert all(s.startswith(("id", "gw", "league_id")) for s in shuffles), shuffles
    assert "BroadcastHashJoin" in plan


def test_no_python_in_standings_for_ordinary_leagues(spark, data_dir):
    league = League.from_root(spark, f"{data_dir}/sf0.001")
    plan = _plan(league.standings)
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_stats_scan_prunes_unread_columns(spark, data_dir):
    league = League.from_root(spark, f"{data_dir}/sf0.001")
    scans = [line for line in _plan(league.scored).splitlines() if "FileScan parquet" in line and "fetch_id" in line]
    assert scans and all("explain" not in line for line in scans)


def test_squad_scan_reads_only_the_stored_slot_fields(spark, data_dir):
    usual = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = _plan(loaders.player_picks(Landing(spark, f"{data_dir}/sf0.001").pick_docs()))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", usual)
    assert re.search(r"ReadSchema: .*picks:array<struct<element:\w+,position:\w+>>", plan), plan


def test_gameweek_filter_prunes_store_partitions(spark, data_dir, scratch):
    store = f"{scratch}/store"
    loads.load_player_stats(spark, f"{data_dir}/sf0.001", store=store)
    plan = _plan(Store(spark, store).read("player_stats").where(F.col("gw") == 3))
    assert re.search(r"PartitionFilters: \[[^\]]*gw[^\]]*= 3", plan), plan


def test_landing_filters_reach_the_scan(spark, data_dir):
    docs = Landing(spark, f"{data_dir}/sf0.001").pick_docs().where(F.col("gw").between(3, 4))
    plan = _plan(docs)
    assert "PushedFilters: [IsNotNull(gw), GreaterThanOrEqual(gw,3), LessThanOrEqual(gw,4)]" in plan


def test_landed_documents_bound_the_rank_groups(spark, data_dir):
    league = League.from_root(spark, f"{data_dir}/sf0.001")
    bound = st.league_week_bound(Landing(spark, f"{data_dir}/sf0.001").pick_docs())
    largest = league.standings.groupBy("league_id", "gw").count().agg(F.max("count")).first()[0]
    assert largest <= bound
    counted = st.standings(league.scored)
    assert sorted(map(tuple, counted.collect())) == sorted(map(tuple, league.standings.collect()))


def test_document_versions_do_not_read_the_squads(spark, data_dir):
    from draftline.operators import audit

    plan = _plan(audit.latest_document_versions(Landing(spark, f"{data_dir}/sf0.001").pick_docs()))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("picks" not in line.split("]")[0] and "subs" not in line.split("]")[0] for line in scans)
