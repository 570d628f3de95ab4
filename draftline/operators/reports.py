"""League reports built on the scored picks and the standings.

Top-k reports number candidates with ``row_number() <= k`` per league; Spark
plans that as a window group limit that already keeps only ``k`` rows per
league inside every map task, so a large league never reaches the final window
with more than ``k`` rows per task. Manager names come from a join on
``team_id`` (the lookup grows with the number of teams, so it is not forced
into a broadcast); unknown teams show their id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from draftline.functions.columns import stat_label, team_label
from draftline.operators.scoring import OTHER_STATS

#: Stats the form guide can rank by, in menu order ("points" is the total with null as 0).
FORM_STATS = ["points", *OTHER_STATS]
#: Stats the game-wide leaderboard can rank by, in menu order.
LEADER_STATS = ["stats_total_points", *OTHER_STATS]

SUM_STATS = ["stats_minutes", "stats_goals_scored", "stats_assists", "stats_clean_sheets", "stats_bonus"]


def label_managers(df: DataFrame, managers: DataFrame) -> DataFrame:
    """Add ``manager``: the registered name, or the team id as text."""
    names = managers.select("team_id", F.col("manager").alias("_manager"))
    return df.join(names, "team_id", "left").withColumn("manager", team_label(F.col("team_id"), F.col("_manager"))).drop(
        "_manager"
    )


def top_k(df: DataFrame, partition: Sequence[str], order: Sequence[Column], k: int, out: str = "pos") -> DataFrame:
    """The ``k`` first rows of each partition in ``order``, numbered 1..k in ``out``."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w)).where(F.col(out) <= k)


# monthly and season tables ----------------------------------------------------


def monthly_tables(table: DataFrame, managers: DataFrame, months: Sequence[str] | None = None) -> DataFrame:
    """The league table of each month at its latest gameweek, per league.

    The latest gameweek is the greatest any team of the league has in that
    month. All rows of one league and gameweek share that gameweek's month, and
    ``monthly_rank`` already numbers them 1..n by the table's order, so it is
    the position.
    """
    if months is not None:
        table = table.where(F.col("month").isin(list(months)))
    latest = table.groupBy("league_id", "month").agg(F.max("gw").alias("gw"))
    rows = table.join(latest, ["league_id", "month", "gw"], "left_semi")
    return label_managers(rows, managers).select(
        "league_id",
        "month",
        F.col("monthly_rank").alias("pos"),
        "team_id",
        "manager",
        F.col("eom_pts").alias("monthly_points"),
        F.col("month_top_scorer").alias("top_scorer"),
        F.col("player_cum_pts").alias("points"),
    )


def latest_standings(table: DataFrame, managers: DataFrame) -> DataFrame:
    """Each league's season table at the latest gameweek any of its teams has."""
    latest = table.groupBy("league_id").agg(F.max("gw").alias("gw"))
    rows = table.join(latest, ["league_id", "gw"], "left_semi")
    return label_managers(rows, managers).select(
        "league_id", "gw", F.col("overall_rank").alias("pos"), "team_id", "manager", "overall_points"
    )


def month_winners(tables: DataFrame) -> DataFrame:
    return tables.where(F.col("pos") == 1).select("league_id", "month", "team_id", "manager", "monthly_points")


def month_list(scored: DataFrame) -> DataFrame:
    """Months with scored picks, latest first (at most one row per calendar month)."""
    months = scored.groupBy("month").agg(F.min("gw").alias("first_gw"), F.max("gw").alias("last_gw"))
    w = Window.orderBy(F.col("first_gw").desc())
    return months.select(F.row_number().over(w).alias("ord"), "month", "first_gw", "last_gw")


# leaderboards -----------------------------------------------------------------


def selected_teams(managers: DataFrame, resolved: DataFrame | None) -> DataFrame:
    """Team ids a report covers: the resolved selection, or every registered team."""
    if resolved is None:
        return managers.select("team_id").distinct()
    return resolved.select("team_id").distinct()


def top_scorers(
    scored: DataFrame,
    managers: DataFrame,
    months: Sequence[str] | None = None,
    teams: DataFrame | None = None,
    k: int = 5,
    by_month: bool = False,
) -> DataFrame:
    """The ``k`` best (team, player) pairs by points per league over the selection, bench included."""
    rows = scored
    if months:
        rows = rows.where(F.col("month").isin(list(months)))
    group = ["league_id", "month"] if by_month else ["league_id"]
    # Teams are selected after the sums, so that no squad slot is shuffled for it.
    pairs = rows.groupBy(*group, "team_id", "element").agg(
        F.sum("points").cast("long").alias("points"),
        F.min("web_name").alias("player"),
        F.min("draft_rank").alias("draft_rank"),
    )
    return best_scorers(pairs, managers, group, teams, k)


def best_scorers(
    pairs: DataFrame, managers: DataFrame, group: Sequence[str] = ("league_id",), teams: DataFrame | None = None, k: int = 5
) -> DataFrame:
    """The ``k`` best of each ``group`` among (team, player) pairs with their points."""
    best = top_k(
        pairs.join(selected_teams(managers, teams), "team_id", "left_semi"),
        group,
        [F.col("points").desc(), F.col("draft_rank").asc_nulls_last(), F.col("team_id"), F.col("element")],
        k,
    )
    return label_managers(best, managers).select(
        *group, "pos", "team_id", "element", "manager", "player", "points"
    )


def _gw_window(df: DataFrame, lo: int | None, hi: int | None) -> DataFrame:
    if lo is not None:
        df = df.where(F.col("gw") >= lo)
    if hi is not None:
        df = df.where(F.col("gw") <= hi)
    return df


def _exact_sum(stat: str) -> Column:
    return F.sum(F.coalesce(F.col(stat).cast("decimal(20,6)"), F.lit(0)))


def _stat_sum(stat: str) -> Column:
    """Sum of a stat; exact, so equal totals stay equal whatever order the rows are added in."""
    return _exact_sum(stat).cast("double")


def squad_seasons(scored: DataFrame) -> DataFrame:
    """One row per (team, player) pair with its ``months`` and the season's sums, from which every leaderboard is ranked.

    Each month has its points, first and last gameweek. ``scored`` is clustered by team, so nothing is shuffled.
    """
    pair = ["league_id", "team_id", "element"]
    months = scored.groupBy(*pair, "month").agg(
        F.sum("points").cast("long").alias("month_points"),
        F.min("web_name").alias("player"),
        F.min("draft_rank").alias("draft_rank"),
        F.min("gw").alias("first_gw"),
        F.max("gw").alias("last_gw"),
        F.count_if("played").alias("starts"),
        *[_exact_sum(s).alias(s) for s in FORM_STATS],
    )
    return months.groupBy(*pair).agg(
        F.min("player").alias("player"),
        F.min("draft_rank").alias("draft_rank"),
        F.sum("starts").alias("starts"),
        *[F.sum(s).cast("double").alias(s) for s in FORM_STATS],
        F.collect_list(F.struct("month", F.col("month_points").alias("points"), "player", "draft_rank", "first_gw", "last_gw")).alias("months"),
    )


def stat_catalog(stats: DataFrame) -> DataFrame:
    """The stat columns of the stored stats table, in column order, with display labels."""
    columns = [c for c in stats.columns if "stats" in c]
    filled = stats.agg(*[F.count(c).alias(c) for c in columns]).unpivot([], columns, "column_name", "filled")
    place = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column_name")) - 1
    return filled.select(place.cast("int").alias("idx"), "column_name", stat_label(F.col("column_name")).alias("label"))


def form_guide(
    scored: DataFrame,
    managers: DataFrame,
    stat: str = "points",
    lo: int | None = None,
    hi: int | None = None,
    k: int = 10,
) -> DataFrame:
    """The ``k`` best (team, player) pairs per league for a stat over a gameweek range, weeks owned only."""
    stat = "points" if stat == "stats_total_points" else stat
    if stat not in FORM_STATS:
        raise ValueError(f"unknown stat {stat!r}; expected one of {FORM_STATS}")
    pairs = (
        _gw_window(scored, lo, hi)
        .groupBy("league_id", "team_id", "element")
        .agg(_stat_sum(stat).alias("value"), F.min("web_name").alias("player"))
    )
    best = top_k(pairs, ["league_id"], [F.col("value").desc(), F.col("element"), F.col("team_id")], k)
    return label_managers(best, managers).select(
        "league_id", "pos", "team_id", "element", "player", "manager", "value"
    )


def _unpivot_stats(df: DataFrame, keys: Sequence[str], stats: Sequence[str]) -> DataFrame:
    return df.unpivot(list(keys), list(stats), "stat", "value")


def form_guide_all_stats(
    scored: DataFrame, managers: DataFrame, lo: int | None = None, hi: int | None = None, k: int = 10
) -> DataFrame:
    """The form guide for every stat at once: one aggregate, then one ranking per (stat, league)."""
    sums = (
        _gw_window(scored, lo, hi)
        .groupBy("league_id", "team_id", "element")
        .agg(F.min("web_name").alias("player"), *[_stat_sum(s).alias(s) for s in FORM_STATS])
    )
    return best_form(sums, managers, k)


def best_form(sums: DataFrame, managers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best (team, player) pairs of each league for every stat, given the sums of each pair."""
    long = _unpivot_stats(sums, ["league_id", "team_id", "element", "player"], FORM_STATS)
    best = top_k(long, ["stat", "league_id"], [F.col("value").desc(), F.col("element"), F.col("team_id")], k)
    return label_managers(best, managers).select(
        "stat",
        stat_label(F.col("stat")).alias("label"),
        "league_id",
        "pos",
        "team_id",
        "element",
        "player",
        "manager",
        "value",
    )


def stat_leaders(
    gameweeks: DataFrame, stat: str = "stats_total_points", lo: int | None = None, hi: int | None = None, k: int = 10
) -> DataFrame:
    """The ``k`` best players of the whole game for a stat over a gameweek range, owned or not."""
    if stat not in LEADER_STATS:
        raise ValueError(f"unknown stat {stat!r}; expected one of {LEADER_STATS}")
    players = (
        _gw_window(gameweeks, lo, hi)
        .groupBy("fantasy_id")
        .agg(_stat_sum(stat).alias("value"), F.min("web_name").alias("player"))
    )
    order = [F.col("value").desc(), F.col("fantasy_id")]
    best = players.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("pos"), "fantasy_id", "player", "value")


def stat_leaders_all_stats(
    gameweeks: DataFrame, lo: int | None = None, hi: int | None = None, k: int = 10
) -> DataFrame:
    sums = (
        _gw_window(gameweeks, lo, hi)
        .groupBy("fantasy_id")
        .agg(F.min("web_name").alias("player"), *[_stat_sum(s).alias(s) for s in LEADER_STATS])
    )
    long = _unpivot_stats(sums, ["fantasy_id", "player"], LEADER_STATS)
    best = top_k(long, ["stat"], [F.col("value").desc(), F.col("fantasy_id")], k)
    return best.select("stat", stat_label(F.col("stat")).alias("label"), "pos", "fantasy_id", "player", "value")


# season totals ----------------------------------------------------------------


def _stat_totals() -> list[Column]:
    return [
        *[F.coalesce(F.sum(s), F.lit(0)).cast("long").alias(s) for s in SUM_STATS],
        F.coalesce(F.sum("stats_rating"), F.lit(0.0)).cast("double").alias("stats_rating"),
        F.count_if(F.col("stats_featured")).cast("long").alias("stats_featured"),
    ]


def owned_player_totals(scored: DataFrame, managers: DataFrame) -> DataFrame:
    """Season totals per team and owned player, counting only the weeks owned."""
    totals = scored.groupBy("league_id", "team_id", "element").agg(
        F.min("web_name").alias("player"),
        F.count(F.lit(1)).alias("weeks"),
        F.sum("points").cast("long").alias("points"),
        *_stat_totals(),
    )
    return label_managers(totals, managers).select(
        "league_id", "team_id", "element", "manager", "player", "weeks", "points", *SUM_STATS, "stats_rating", "stats_featured"
    )


def player_totals(gameweeks: DataFrame) -> DataFrame:
    """Season totals per player of the whole game, owned or not."""
    return gameweeks.groupBy("fantasy_id").agg(
        F.min("web_name").alias("player"),
        F.count(F.lit(1)).alias("gameweeks"),
        F.coalesce(F.sum("stats_total_points"), F.lit(0)).cast("long").alias("stats_total_points"),
        *_stat_totals(),
    )


def player_month_totals(gameweeks: DataFrame) -> DataFrame:
    return gameweeks.groupBy("fantasy_id", "month").agg(
        F.min("web_name").alias("player"),
        F.count(F.lit(1)).alias("gameweeks"),
        F.coalesce(F.sum("stats_total_points"), F.lit(0)).cast("long").alias("points"),
    )


def player_ownership(picks: DataFrame) -> DataFrame:
    """Squads per league holding each player in each gameweek (picks are unique per team, so a count)."""
    return picks.groupBy("league_id", "gw", "element").agg(
        F.count(F.lit(1)).alias("teams"),
        F.count_if(F.col("played")).alias("starters"),
    )
