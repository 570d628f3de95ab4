"""Jobs that link the players of the two games for the whole season, over a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from draftline.operators import crosswalk as xw
from draftline.operators import standings as st
from draftline.plans.model import League
from draftline.sources.landed import Landing


def season_player_links(spark: SparkSession, root: str) -> DataFrame:
    """Each draft player's fantasy id, despite club moves and differences in spelling form."""
    landing = Landing(spark, root)
    return xw.season_links(landing.draft_players(), landing.fantasy_players())


def corrected_season_table(spark: SparkSession, root: str) -> DataFrame:
    """How far season totals and places are off because players were not matched, or matched twice."""
    league = League.from_root(spark, root)
    table = st.corrected_table(league.squad_scores, season_player_links(spark, root), league.stats, league.calendar)
    return table.select("league_id", "team_id", "reported_points", "corrected_points", "unlinked", "reported_pos", "corrected_pos")
