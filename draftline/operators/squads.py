"""Squad decisions: the best eleven, spells in a squad, and players that nobody holds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from draftline.functions.selection import broadcast_if_small
from draftline.operators.ranking import ordinal_rank
from draftline.operators.standings import TEAM

#: Players that an eleven needs at least, by position code: a goalkeeper, three defenders and a forward.
NEEDED = {1: 1, 2: 3, 4: 1}
#: Position codes of the other six: defenders, midfielders and forwards.
OTHERS = (2, 3, 4)
ELEVEN = 11


def choose_eleven(squads: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Add ``chosen``: true for the allowed eleven with the greatest sum of ``value``.

    ``squads`` has one row per element of each group of ``keys``, with its ``element_type``. The best of every needed
    position are in some best eleven, and so are the best six of the others. Equal values go to the lower element. A
    squad that allows no eleven has nobody chosen.
    """
    kind = F.col("element_type")
    by_value = [value.desc(), F.col("element")]
    place = F.row_number().over(Window.partitionBy(*keys, "element_type").orderBy(*by_value))
    least = F.coalesce(*[F.when(kind == code, F.lit(count)) for code, count in NEEDED.items()], F.lit(0))
    needed = squads.withColumn("_needed", place <= least).withColumn("_other", ~F.col("_needed") & F.coalesce(kind.isin(*OTHERS), F.lit(False)))
    next_best = F.row_number().over(Window.partitionBy(*keys, "_other").orderBy(*by_value))
    picked = needed.withColumn("_picked", F.col("_needed") | (F.col("_other") & (next_best <= ELEVEN - sum(NEEDED.values()))))
    complete = F.count_if("_picked").over(Window.partitionBy(*keys)) == ELEVEN
    return picked.withColumn("chosen", F.col("_picked") & complete).drop("_needed", "_other", "_picked")


def with_players(rows: DataFrame, draft_info: DataFrame, *fields: str) -> DataFrame:
    """Add fields of the draft player list to rows with an ``element``; null for players it lacks."""
    (players,) = broadcast_if_small([draft_info.select(F.col("id").alias("element"), *fields)])
    return rows.join(players, "element", "left")


def bench_regret(squad_scores: DataFrame, draft_info: DataFrame) -> DataFrame:
    """Per team and gameweek: the starters' points, those of the best eleven its squad allowed, and the difference."""
    keys = [*TEAM, "gw"]
    squads = choose_eleven(with_players(squad_scores, draft_info, "element_type"), keys, F.col("points"))
    weeks = squads.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(F.col("played"), F.col("points"))), F.lit(0)).alias("starter_points"),
        F.sum(F.when(F.col("chosen"), F.col("points"))).alias("best_points"),
        F.sum("scores").alias("_scores"),
    )
    return weeks.where("_scores > 0").select(*keys, "starter_points", "best_points", (F.col("best_points") - F.col("starter_points")).alias("points_left"))


#: Gameweeks of the average player of a position that a forecast counts besides the player's own.
PRIOR_WEEKS = 5


def expected_points(stats: DataFrame, pairs: DataFrame, gw: int) -> DataFrame:
    """element, expected_points: each linked player's points in ``gw``, forecast from the earlier gameweeks.

    The forecast is the player's mean, drawn towards that of all players in the same position. A player linked to
    several ids has their sum, as in every report.
    """
    earlier = stats.where(F.col("gw") < gw).groupBy(F.col("id").alias("fantasy_id")).agg(
        F.count("*").alias("_weeks"), F.coalesce(F.sum("stats_total_points"), F.lit(0)).alias("_points")
    )
    players = pairs.select(F.col("draft_id").alias("element"), "fantasy_id", "element_type").join(earlier, "fantasy_id", "left")
    players = players.fillna(0, ["_weeks", "_points"])
    position = Window.partitionBy("element_type")
    usual = F.coalesce(F.sum("_points").over(position) / F.nullif(F.sum("_weeks").over(position), F.lit(0)), F.lit(0.0))
    forecast = (F.col("_points") + PRIOR_WEEKS * usual) / (F.col("_weeks") + PRIOR_WEEKS)
    return players.withColumn("_forecast", forecast).groupBy("element").agg(F.sum("_forecast").alias("expected_points"))


def lineup_advice(picks: DataFrame, stats: DataFrame, pairs: DataFrame, draft_info: DataFrame, gw: int) -> DataFrame:
    """Each team's squad before ``gw`` with the players' expected points, and whom to start."""
    before = picks.where(F.col("gw") < gw)
    latest = before.withColumn("_last", F.max("gw").over(Window.partitionBy(*TEAM))).where("gw = _last")
    (forecasts,) = broadcast_if_small([expected_points(stats, pairs, gw)])
    squads = with_players(latest.select(*TEAM, "element").join(forecasts, "element", "left"), draft_info, "element_type")
    advised = choose_eleven(squads, TEAM, F.coalesce("expected_points", F.lit(0.0)))
    return advised.select(*TEAM, "element", "expected_points", F.col("chosen").alias("start"))


def squad_spells(squad_scores: DataFrame, draft_info: DataFrame) -> DataFrame:
    """Every unbroken spell of a player in a squad, with its weeks and points.

    A team's gameweeks are numbered in its own order, so a week without a squad breaks nothing. Within a spell that
    number grows like the number of the player's weeks; every gap between spells shifts the two apart.
    """
    team = Window.partitionBy(*TEAM)
    weeks = squad_scores.withColumn("_week", F.dense_rank().over(team.orderBy("gw")))
    weeks = weeks.withColumn("_last", F.max("_week").over(team))
    nth = F.row_number().over(Window.partitionBy(*TEAM, "element").orderBy("gw"))
    spells = (
        weeks.withColumn("_shift", F.col("_week") - nth)
        .groupBy(*TEAM, "element", "_shift")
        .agg(
            F.min("gw").alias("first_gw"),
            F.max("gw").alias("last_gw"),
            F.count(F.lit(1)).alias("weeks"),
            F.count_if("played").alias("started"),
            (F.min("_week") == 1).alias("opening"),
            (F.max("_week") == F.max("_last")).alias("current"),
            F.sum("points").alias("points"),
            F.coalesce(F.sum(F.when(F.col("played"), F.col("points"))), F.lit(0)).alias("starter_points"),
        )
    )
    return with_players(spells, draft_info, "web_name").select(
        *TEAM, "element", "first_gw", "last_gw", F.col("web_name").alias("player"), "weeks", "started", "opening", "current", "points", "starter_points"
    )


def free_agents(picks: DataFrame, gameweeks: DataFrame, draft_info: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best players by points that no squad of a league holds at the league's latest gameweek.

    All players are ranked once, for all leagues. A league that holds n of them finds its best free ones among the
    first n + k ranks, so it is compared with as many players as it holds and not with the whole list.
    """
    points = gameweeks.groupBy(F.col("draft_id").alias("element")).agg(F.sum("stats_total_points").alias("points"))
    players = draft_info.select(F.col("id").alias("element"), F.col("web_name").alias("player"), "element_type", "draft_rank")
    scored = players.join(points, "element", "left").withColumn("points", F.coalesce("points", F.lit(0)).cast("long"))
    best_first = [F.col("points").desc(), F.col("draft_rank").asc_nulls_last(), F.col("element")]
    ranked = ordinal_rank(scored.withColumn("_list", F.lit(0)), ["_list"], best_first, "_rank").drop("_list", "draft_rank")

    latest = picks.groupBy("league_id").agg(F.max("gw").alias("gw"))
    held = picks.select("league_id", "gw", "element").join(latest, ["league_id", "gw"], "left_semi").select("league_id", "element").distinct()
    ranks = held.join(ranked.select("element", "_rank"), "element", "left").groupBy("league_id").agg(F.collect_list("_rank").alias("_held"))
    free = F.slice(F.array_except(F.sequence(F.lit(1), F.size("_held") + k), F.col("_held")), 1, k)
    places = ranks.select("league_id", F.posexplode(free).alias("_at", "_rank"))
    return places.join(ranked, "_rank").select("league_id", (F.col("_at") + 1).alias("pos"), "element", "player", "element_type", "points")
