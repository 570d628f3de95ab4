"""Attach players, stats and the calendar to squad slots.

Squad rows grow with the number of teams; the crosswalk, the stats table and
the calendar grow only with the player count and the season length. The stats
are gathered to one row a player, with a list per stat, so that they stay small
enough to broadcast for hundreds of thousands of players. The squad rows then
keep the (league_id, team_id) partitioning they got when the counted documents
were chosen, and the standings windows that follow need no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftline.functions.selection import broadcast_if_small, by_player, gameweek_keyed

OTHER_STATS = [
    "stats_minutes",
    "stats_goals_scored",
    "stats_assists",
    "stats_clean_sheets",
    "stats_bonus",
    "stats_rating",
    "stats_featured",
]

SCORED_COLUMNS = [
    "league_id",
    "team_id",
    "gw",
    "element",
    "fantasy_id",
    "position",
    "played",
    "web_name",
    "draft_rank",
    "month",
    "points",
    *OTHER_STATS,
]


#: Players whose seasons are broadcast. A season with every stat takes about 1.5 kB, one with the points alone 0.5 kB.
MAX_SEASONS = 500_000
#: Gameweeks that a player has at most, as a rule.
SEASON_GAMEWEEKS = 38


def _with_seasons(picks: DataFrame, players: DataFrame, pairs: DataFrame, how: str) -> DataFrame:
    """Join ``players``, one row per element or pair, to squad slots, with ``_at``: the slot's place in the list ``_gws``."""
    (players,) = broadcast_if_small([players], MAX_SEASONS, sources={0: pairs})
    return picks.join(players, "element", how).withColumn("_at", F.array_position("_gws", F.col("gw")).cast("int") - 1)


def player_seasons(pairs: DataFrame, stats: DataFrame, columns: list[str]) -> DataFrame:
    """Each crosswalk pair that has stats, with its gameweeks in ``_gws`` and each stat as a list in their order.

    ``stats`` has one row per player and gameweek.
    """
    weeks = stats.groupBy("id").agg(F.collect_list(F.struct("gw", *columns)).alias("_weeks"))
    lists = weeks.select(F.col("id").alias("fantasy_id"), F.col("_weeks.gw").alias("_gws"), *[F.col(f"_weeks.{c}").alias(c) for c in columns])
    return pairs.withColumnRenamed("draft_id", "element").join(lists, "fantasy_id")


def scored_picks(picks: DataFrame, pairs: DataFrame, stats: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per pick, crosswalk match, stats row and calendar row.

    Picks lacking any of the three vanish; a draft id with several fantasy
    matches yields several rows. ``points`` is the total with null as 0.
    """
    columns = ["stats_total_points", *OTHER_STATS]
    players = player_seasons(pairs.select("draft_id", "fantasy_id", "web_name", "draft_rank"), stats, columns)
    months = gameweek_keyed(calendar.select(F.col("id").alias("gw"), "month"))
    slots = picks.select("league_id", "team_id", "gw", "element", "position", "played")
    joined = _with_seasons(slots, players, pairs, "inner").where("_at >= 0").join(months, "gw")
    joined = joined.withColumns({c: F.get(c, F.col("_at")) for c in columns})
    return joined.withColumn("points", F.coalesce(F.col("stats_total_points"), F.lit(0)).cast("long")).select(
        *SCORED_COLUMNS
    )


def squad_scores(picks: DataFrame, pairs: DataFrame, stats: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every squad slot with ``scores``, its number of scored rows, and their ``points`` (0 without any)."""
    totals = stats.select(F.col("id").alias("fantasy_id"), "gw", F.coalesce("stats_total_points", F.lit(0)).alias("_points"))
    known = gameweek_keyed(calendar.select(F.col("id").alias("gw")))
    linked = pairs.select(F.col("draft_id").alias("element"), "fantasy_id").join(totals, "fantasy_id").join(known, "gw")
    linked = by_player(linked, "element", pairs.count() * SEASON_GAMEWEEKS)
    weeks = linked.groupBy("element", "gw").agg(F.count(F.lit(1)).alias("scores"), F.sum("_points").cast("long").alias("points"))
    seasons = weeks.groupBy("element").agg(F.collect_list(F.struct("gw", "scores", "points")).alias("_weeks"))
    players = seasons.select("element", F.col("_weeks.gw").alias("_gws"), F.col("_weeks.scores").alias("_scores"), F.col("_weeks.points").alias("_points"))
    slots = _with_seasons(picks.select("league_id", "team_id", "gw", "element", "played"), players, pairs, "left")
    return slots.select(
        "league_id",
        "team_id",
        "gw",
        "element",
        "played",
        F.coalesce(F.get("_scores", F.col("_at")), F.lit(0)).alias("scores"),
        F.coalesce(F.get("_points", F.col("_at")), F.lit(0)).alias("points"),
    )


def player_gameweeks(stats: DataFrame, pairs: DataFrame, calendar: DataFrame, checked: bool = False) -> DataFrame:
    """Every stats row with a calendar row, named where the crosswalk knows the player."""
    if not checked:
        (pairs,) = broadcast_if_small([pairs])
    months = gameweek_keyed(calendar.select(F.col("id").alias("gw"), "month"))
    players = pairs.select("fantasy_id", "draft_id", "web_name", "draft_rank")
    return (
        stats.withColumnRenamed("id", "fantasy_id")
        .join(months, "gw")
        .join(players, "fantasy_id", "left")
        .select(
            "fantasy_id",
            "gw",
            "month",
            "draft_id",
            "web_name",
            "draft_rank",
            "stats_total_points",
            *OTHER_STATS,
        )
    )


def unscored_picks(picks: DataFrame, pairs: DataFrame, stats: DataFrame, calendar: DataFrame) -> DataFrame:
    """Picks that yield no scored row, with the first reason that applies."""
    linked = pairs.select(F.col("draft_id").alias("element"), F.col("fantasy_id").alias("id"))
    weeks = linked.join(stats.select("id", "gw"), "id", "left")
    weeks = by_player(weeks, "element", pairs.count() * SEASON_GAMEWEEKS)
    players = weeks.groupBy("element").agg(F.collect_set("gw").alias("_gws"))
    gws = gameweek_keyed(calendar.select(F.col("id").alias("gw"), F.lit(True).alias("_has_calendar")).distinct())
    keys = ["league_id", "team_id", "gw", "element"]
    checked = _with_seasons(picks.select(*keys, "played"), players, pairs, "left").join(gws, "gw", "left")
    reason = (
        F.when(F.col("_gws").isNull(), F.lit("no_crosswalk"))
        .when(F.col("_at") < 0, F.lit("no_stats"))
        .when(F.col("_has_calendar").isNull(), F.lit("no_calendar"))
    )
    return checked.select(*keys, "played", reason.alias("reason")).where(F.col("reason").isNotNull())
