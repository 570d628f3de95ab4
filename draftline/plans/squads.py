"""Jobs about squad decisions over a landing folder: bench points, spells in a squad and free agents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftline.operators import loaders, squads
from draftline.operators import standings as st
from draftline.plans.model import League
from draftline.sources.landed import Landing


def bench_regret(spark: SparkSession, root: str) -> DataFrame:
    """Points that each team left on its bench in each gameweek, against its best allowed eleven."""
    league = League.from_root(spark, root)
    return squads.bench_regret(league.squad_scores, league.draft_info)


def squad_spells(spark: SparkSession, root: str) -> DataFrame:
    """Every unbroken spell of a player in a team's squad, with the points it brought."""
    league = League.from_root(spark, root)
    return squads.squad_spells(league.squad_scores, league.draft_info)


def free_agents(spark: SparkSession, root: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """The ten best players that no team of a league holds, by their points in a gameweek range (default: all)."""
    league = League.from_root(spark, root)
    weeks = league.gameweeks
    if lo is not None:
        weeks = weeks.where(F.col("gw") >= lo)
    if hi is not None:
        weeks = weeks.where(F.col("gw") <= hi)
    return squads.free_agents(league.picks, weeks, league.draft_info)


def lineup_advice(spark: SparkSession, root: str, gw: int | None = None) -> DataFrame:
    """Whom every team should start in ``gw`` (default: the first unfinished gameweek), from expected points."""
    league = League.from_root(spark, root)
    if gw is None:
        gw = league.calendar.where("not finished").agg(F.min("id")).first()[0]
    return squads.lineup_advice(league.picks, league.stats, league.pairs, league.draft_info, gw or 0)


def points_by_action(spark: SparkSession, root: str) -> DataFrame:
    """Where each team's points came from: every action that the live scores explain, and the rest."""
    lines = loaders.stats_lines(Landing(spark, root).live_stats(), payload="explain")
    return st.points_by_action(League.from_root(spark, root).scored, lines)
