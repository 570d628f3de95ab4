"""Report jobs over a landing folder. Each takes ``(spark, root, ...)`` and returns a DataFrame.

``root`` is the folder holding the landed feed tables. Optional parameters
default to what the dashboard opens with: every month, every registered team,
the whole loaded gameweek range and the latest month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftline.operators import crosswalk as xw
from draftline.operators import reports
from draftline.operators import standings as st
from draftline.plans.model import League
from draftline.sources.landed import Landing


def _league(spark: SparkSession, root: str) -> League:
    return League.from_root(spark, root)


# base tables ------------------------------------------------------------------


def player_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """Draft-to-fantasy id pairs with equal names, position and club (newest lists)."""
    return _league(spark, root).pairs


def crosswalk_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Draft players whose points would be lost (no match) or multiplied (several matches)."""
    lg = _league(spark, root)
    return xw.gaps(lg.draft_info, lg.pairs)


def crosswalk_near_misses(spark: SparkSession, root: str) -> DataFrame:
    """Pairs that miss the exact match only through case, surrounding space or Unicode form."""
    lg = _league(spark, root)
    return xw.near_misses(lg.draft_info, lg.fantasy_info, lg.pairs)


def scored_picks(spark: SparkSession, root: str) -> DataFrame:
    """Each counted squad slot with its player, stats and month: the base of the league reports."""
    return _league(spark, root).scored


def player_gameweeks(spark: SparkSession, root: str) -> DataFrame:
    """Every player's stats per gameweek, owned or not, named where the crosswalk knows them."""
    return _league(spark, root).gameweeks


def unscored_picks(spark: SparkSession, root: str) -> DataFrame:
    """Counted picks that drop out of the points reports, with the reason."""
    return _league(spark, root).unscored


def team_gw_points(spark: SparkSession, root: str) -> DataFrame:
    """Starters' points per team and gameweek."""
    return st.team_gw_points(_league(spark, root).scored).select("league_id", "team_id", "gw", "month", "points")


def player_month_running(spark: SparkSession, root: str) -> DataFrame:
    """A player's month-to-date points for the team holding them, each week in its squad."""
    return st.player_month_running(_league(spark, root).scored).select(
        "league_id", "team_id", "gw", "element", "fantasy_id", "month", "web_name", "points", "player_cum_pts"
    )


def player_ownership(spark: SparkSession, root: str) -> DataFrame:
    """Squads of each league holding each player in each gameweek."""
    return reports.player_ownership(_league(spark, root).picks)


def squad_points_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Starter and bench points and counts per team and gameweek, with substitutions."""
    lg = _league(spark, root)
    return st.squad_points_breakdown(lg.scored, lg.picks)


# standings and monthly tables -----------------------------------------------


def standings(spark: SparkSession, root: str) -> DataFrame:
    """Per team and gameweek: points, running totals, both ranks and the month's top scorer."""
    return _league(spark, root).standings


def league_rank_movement(spark: SparkSession, root: str) -> DataFrame:
    """Places each team gained or lost in both league tables since its previous scored gameweek."""
    return st.rank_movement(_league(spark, root).standings)


def team_month_peak(spark: SparkSession, root: str) -> DataFrame:
    """Each team's peak and final month-to-date points per month."""
    return st.team_month_peak(_league(spark, root).standings).select(
        "league_id", "team_id", "month", "weeks", "last_gw", "peak_pts", "final_pts"
    )


def monthly_tables_all_months(spark: SparkSession, root: str) -> DataFrame:
    """Every league's monthly table for every month: the archive of monthly prizes."""
    return _league(spark, root).monthly_tables


def monthly_table(spark: SparkSession, root: str, month: str | None = None) -> DataFrame:
    """One month's table per league; the default month is the latest with scored picks."""
    lg = _league(spark, root)
    tables = lg.monthly_tables
    if month is None:
        tables = tables.join(lg.month_list.where(F.col("ord") == 1).select("month"), "month", "left_semi")
    else:
        tables = tables.where(F.col("month") == month)
    return tables.drop("month")


def default_monthly_table(spark: SparkSession, root: str) -> DataFrame:
    """The monthly table the dashboard opens with: the latest month with scored picks."""
    lg = _league(spark, root)
    latest = lg.month_list.where(F.col("ord") == 1).select("month")
    return lg.monthly_tables.join(latest, "month", "left_semi").select(
        "month", "league_id", "pos", "team_id", "manager", "monthly_points", "top_scorer", "points"
    )


def month_winners(spark: SparkSession, root: str) -> DataFrame:
    """The monthly prize winner of every league and month."""
    return reports.month_winners(_league(spark, root).monthly_tables)


def latest_standings(spark: SparkSession, root: str) -> DataFrame:
    """Each league's season table at its latest scored gameweek."""
    lg = _league(spark, root)
    return reports.latest_standings(lg.standings, lg.managers)


def month_list(spark: SparkSession, root: str) -> DataFrame:
    """Months with scored picks, latest first."""
    return _league(spark, root).month_list


# leaderboards ---------------------------------------------------------------


def resolve_team_selection(managers: DataFrame, teams: Sequence[str]) -> DataFrame:
    """Map manager names (exact) or raw team ids to ``(value, team_id, league_id, matched)``.

    A value equal to a registered manager maps to that manager's teams; any
    other value that reads as an integer is taken as a team id.
    """
    spark = managers.sparkSession
    values = spark.createDataFrame([(v,) for v in dict.fromkeys(teams)], "value string")
    by_name = values.join(
        managers.select(F.col("manager").alias("value"), "team_id", "league_id"), "value"
    ).withColumn("matched", F.lit(True))
    unnamed = values.join(by_name.select("value"), "value", "left_anti").select(
        "value", F.col("value").try_cast("long").alias("team_id")
    ).where(F.col("team_id").isNotNull())
    by_id = unnamed.join(managers.select("team_id", "league_id").dropDuplicates(["team_id"]), "team_id", "left").select(
        "value", "team_id", "league_id", F.lit(False).alias("matched")
    )
    return by_name.select("value", "team_id", "league_id", "matched").unionByName(by_id)


def resolve_managers(spark: SparkSession, root: str, teams: Sequence[str] | None = None) -> DataFrame:
    """Team ids for a selection of manager names or ids; by default every registered manager name."""
    managers = Landing(spark, root).league_teams().select("league_id", "team_id", "manager")
    if teams is None:
        values = managers.where(F.col("manager").isNotNull()).select(F.col("manager").alias("value")).distinct()
        return values.join(
            managers.select(F.col("manager").alias("value"), "team_id", "league_id"), "value"
        ).select("value", "team_id", "league_id", F.lit(True).alias("matched"))
    return resolve_team_selection(managers, teams)


def top_scorers(
    spark: SparkSession, root: str, months: Sequence[str] | None = None, teams: Sequence[str] | None = None
) -> DataFrame:
    """Five best (team, player) pairs per league over the chosen months and managers."""
    lg = _league(spark, root)
    selection = resolve_team_selection(lg.managers, teams) if teams else None
    return reports.top_scorers(lg.scored, lg.managers, months, selection).select(
        "league_id", "pos", "team_id", "element", "manager", "player", "points"
    )


def top_scorers_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Five best (team, player) pairs of every league for every month."""
    lg = _league(spark, root)
    return reports.top_scorers(lg.scored, lg.managers, by_month=True).select(
        "league_id", "month", "pos", "team_id", "element", "manager", "player", "points"
    )


def form_guide(
    spark: SparkSession, root: str, stat: str = "points", lo: int | None = None, hi: int | None = None
) -> DataFrame:
    """Ten best (team, player) pairs per league for a stat over a gameweek range, weeks owned."""
    lg = _league(spark, root)
    return reports.form_guide(lg.scored, lg.managers, stat, lo, hi)


def form_guide_all_stats(spark: SparkSession, root: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    lg = _league(spark, root)
    return reports.form_guide_all_stats(lg.scored, lg.managers, lo, hi)


def stat_leaders(
    spark: SparkSession, root: str, stat: str = "stats_total_points", lo: int | None = None, hi: int | None = None
) -> DataFrame:
    """Ten best players of the whole game for a stat over a gameweek range."""
    return reports.stat_leaders(_league(spark, root).gameweeks, stat, lo, hi)


def stat_leaders_all_stats(spark: SparkSession, root: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    return reports.stat_leaders_all_stats(_league(spark, root).gameweeks, lo, hi)


def owned_player_totals(spark: SparkSession, root: str) -> DataFrame:
    lg = _league(spark, root)
    return reports.owned_player_totals(lg.scored, lg.managers)


def player_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.player_totals(_league(spark, root).gameweeks)


def player_month_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.player_month_totals(_league(spark, root).gameweeks)


def gw_bounds(spark: SparkSession, root: str) -> DataFrame:
    """The loaded gameweek range, the default range of the form guide and stat leaders."""
    stats = _league(spark, root).stats
    return stats.agg(
        F.min("gw").alias("min_gw"), F.max("gw").alias("max_gw"), F.countDistinct("gw").alias("gameweeks")
    )


def stat_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The stats table's selectable stat columns, in column order, with display labels."""
    return reports.stat_catalog(_league(spark, root).stats)


def league_summary(spark: SparkSession, root: str) -> DataFrame:
    """One line per league: registered and active teams, gameweek span and current leader."""
    lg = _league(spark, root)
    registered = lg.managers.groupBy("league_id").agg(F.count(F.lit(1)).alias("registered_teams"))
    active = lg.picks.select("league_id", "team_id", "gw").groupBy("league_id", "team_id").agg(
        F.min("gw").alias("first_gw"), F.max("gw").alias("last_gw")
    )
    active = active.join(
        lg.managers.select("team_id", F.lit(True).alias("_registered")).dropDuplicates(["team_id"]), "team_id", "left"
    )
    activity = active.groupBy("league_id").agg(
        F.count(F.lit(1)).alias("active_teams"),
        F.count_if(F.col("_registered").isNull()).alias("unregistered_teams"),
        F.min("first_gw").alias("first_gw"),
        F.max("last_gw").alias("last_gw"),
    )
    leaders = reports.latest_standings(lg.standings, lg.managers).where(F.col("pos") == 1).select(
        "league_id",
        F.col("team_id").alias("leader_team_id"),
        F.col("manager").alias("leader_manager"),
        F.col("overall_points").alias("leader_points"),
    )
    return (
        registered.join(activity, "league_id", "full")
        .join(leaders, "league_id", "left")
        .select(
            "league_id",
            F.coalesce("registered_teams", F.lit(0)).cast("long").alias("registered_teams"),
            F.coalesce("active_teams", F.lit(0)).cast("long").alias("active_teams"),
            F.coalesce("unregistered_teams", F.lit(0)).cast("long").alias("unregistered_teams"),
            "first_gw",
            "last_gw",
            "leader_team_id",
            "leader_manager",
            "leader_points",
        )
    )


def team_season_history(spark: SparkSession, root: str, team: str | None = None) -> DataFrame:
    """A manager's week-by-week record; by default every team's."""
    lg = _league(spark, root)
    table = lg.standings
    if team is not None:
        table = table.join(resolve_team_selection(lg.managers, [team]).select("team_id"), "team_id", "left_semi")
    bench = st.squad_points_breakdown(lg.scored, lg.picks).select("league_id", "team_id", "gw", "bench_points")
    return reports.label_managers(table.join(bench, ["league_id", "team_id", "gw"], "left"), lg.managers).select(
        "league_id",
        "team_id",
        "manager",
        "gw",
        "month",
        "points",
        "bench_points",
        "overall_points",
        "overall_rank",
        "monthly_rank",
        "month_top_scorer",
    )
