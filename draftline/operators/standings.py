"""League standings: points per team and gameweek, running totals, ranks and top scorers.

Everything scoped to one team (running totals, the month's top scorer) is a
window or aggregate clustered by (league_id, team_id), which the scored rows
already are, so these steps add no shuffle. Ranks compare all teams of a league
in one gameweek; a league may hold a large share of all teams, so they use
``ordinal_rank``, which never gathers a whole group into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from draftline.functions.selection import broadcast_if_small, gameweek_keyed
from draftline.operators.ranking import ordinal_rank
from draftline.operators.scoring import MAX_SEASONS

TEAM = ["league_id", "team_id"]
RUNNING = (Window.unboundedPreceding, Window.currentRow)

STANDINGS_COLUMNS = [
    "league_id",
    "team_id",
    "gw",
    "month",
    "points",
    "overall_points",
    "overall_rank",
    "cum_pts_month",
    "eom_pts",
    "monthly_rank",
    "month_top_scorer",
    "player_cum_pts",
]


def player_month_running(scored: DataFrame) -> DataFrame:
    """Each scored row with the player's month-to-date points for that team, bench included."""
    w = (
        Window.partitionBy(*TEAM, "element", "month")
        .orderBy("gw", "fantasy_id")
        .rowsBetween(*RUNNING)
    )
    return scored.withColumn("player_cum_pts", F.sum("points").over(w))


def team_gw_points(scored: DataFrame) -> DataFrame:
    """Points per team and gameweek, starters only; teams without a scored starter have no row."""
    return (
        scored.where(F.col("played"))
        .groupBy(*TEAM, "gw", "month")
        .agg(F.sum("points").cast("long").alias("points"))
    )


def _team_weeks(scored: DataFrame) -> DataFrame:
    """Team points and the month's top scorer per gameweek, in one team-clustered aggregate."""
    running = player_month_running(scored)
    # Smallest key wins: most month-to-date points, then better draft rank
    # (unranked players last), then lower element and fantasy id.
    best_first = F.struct(
        (-F.col("player_cum_pts")).alias("neg_pts"),
        F.col("draft_rank").isNull().alias("unranked"),
        F.col("draft_rank"),
        F.col("element"),
        F.col("fantasy_id"),
    )
    weeks = running.groupBy(*TEAM, "gw", "month").agg(
        F.sum(F.when(F.col("played"), F.col("points"))).cast("long").alias("points"),
        F.count_if(F.col("played")).alias("_starters"),
        F.min_by(F.struct("web_name", "player_cum_pts"), best_first).alias("_top"),
    )
    return weeks.where(F.col("_starters") > 0).select(
        *TEAM,
        "gw",
        "month",
        "points",
        F.col("_top.web_name").alias("month_top_scorer"),
        F.col("_top.player_cum_pts").cast("long").alias("player_cum_pts"),
    )


#: Team weeks ranked by one task.
TEAM_WEEKS_PER_TASK = 100_000


def league_week_sizes(pick_docs: DataFrame) -> tuple[int, int]:
    """``league_week_bound`` and the number of all rows, counted together."""
    weeks = pick_docs.groupBy("league_id", "gw").agg(F.count(F.lit(1)).alias("n"))
    sizes = weeks.agg(F.max("n").alias("largest"), F.sum("n").alias("rows")).first()
    return int(sizes["largest"] or 0), int(sizes["rows"] or 0)


def league_week_bound(pick_docs: DataFrame) -> int:
    """An upper bound on the teams of any league in any gameweek: its landed squad documents.

    Every standings row of a (league, gameweek) comes from at least one landed
    document of that league and gameweek, so this count (repeats and
    restatements included) bounds the rank groups. It is a partial aggregate
    over two columns of the landing.
    """
    return league_week_sizes(pick_docs)[0]


def standings(
    scored: DataFrame,
    group_bound: int | None = None,
    earlier: DataFrame | None = None,
    team_weeks: int | None = None,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Per team and gameweek: points, season and month running totals, ranks and top scorer.

    ``overall_rank`` orders a league's teams in a gameweek by season points,
    ties to the lower team id. ``monthly_rank`` orders them by month-to-date
    points, ties to the better overall rank. ``eom_pts`` is the peak of the
    month-to-date total over the team's weeks of that month. ``group_bound``
    is a proven upper bound on the teams of a league in one gameweek (see
    ``league_week_bound``); without it the rank groups are counted first.
    ``earlier`` has the ``overall_points`` that teams had before the weeks in
    ``scored``, which must then start with a month. ``team_weeks`` is about the
    number of result rows; when they are too many for the session's usual
    number of tasks, more tasks rank them. With ``months`` only their weeks
    are ranked and returned; the season totals still count all weeks.
    """
    season = Window.partitionBy(*TEAM).orderBy("gw").rowsBetween(*RUNNING)
    month_running = Window.partitionBy(*TEAM, "month").orderBy("gw").rowsBetween(*RUNNING)
    month_whole = Window.partitionBy(*TEAM, "month")
    totals = (
        _team_weeks(scored)
        .withColumn("overall_points", F.sum("points").over(season).cast("long"))
        .withColumn("cum_pts_month", F.sum("points").over(month_running).cast("long"))
        .withColumn("eom_pts", F.max("cum_pts_month").over(month_whole))
    )
    if earlier is not None:
        before = earlier.select(*TEAM, F.col("overall_points").alias("_before"))
        totals = totals.join(before, TEAM, "left").withColumn(
            "overall_points", F.col("overall_points") + F.coalesce("_before", F.lit(0))
        )
    if months is not None:
        totals = totals.where(F.col("month").isin(list(months)))
    tasks = -(-(team_weeks or 0) // TEAM_WEEKS_PER_TASK)
    if tasks > int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        totals = totals.repartition(tasks, "league_id", "gw")
    ranked = ordinal_rank(
        totals,
        ["league_id", "gw"],
        [F.col("overall_points").desc(), F.col("team_id").asc()],
        "overall_rank",
        known_group_bound=group_bound,
    )
    ranked = ordinal_rank(
        ranked,
        ["league_id", "gw"],
        [F.col("cum_pts_month").desc(), F.col("overall_rank").asc()],
        "monthly_rank",
        materialize_input=False,
        known_group_bound=group_bound,
    )
    return ranked.select(*STANDINGS_COLUMNS)


def rank_movement(table: DataFrame) -> DataFrame:
    """Each team's overall and monthly rank change since its previous scored gameweek.

    Positive numbers are places gained. A team's first week has no previous
    rank; a new month compares the monthly rank with the last week of the
    previous month, as the table shown that week did.
    """
    prev = Window.partitionBy(*TEAM).orderBy("gw")
    return table.select(
        *TEAM,
        "gw",
        "month",
        "overall_rank",
        F.lag("gw").over(prev).alias("prev_gw"),
        F.lag("overall_rank").over(prev).alias("prev_overall_rank"),
        (F.lag("overall_rank").over(prev) - F.col("overall_rank")).alias("overall_change"),
        "monthly_rank",
        (F.lag("monthly_rank").over(prev) - F.col("monthly_rank")).alias("monthly_change"),
    )


def team_month_peak(table: DataFrame) -> DataFrame:
    """Per team and month: weeks, last gameweek, peak and final month-to-date points."""
    return table.groupBy(*TEAM, "month").agg(
        F.count(F.lit(1)).alias("weeks"),
        F.max("gw").alias("last_gw"),
        F.max("cum_pts_month").alias("peak_pts"),
        F.max_by("cum_pts_month", "gw").alias("final_pts"),
    )


def squad_points_breakdown(scored: DataFrame, picks: DataFrame) -> DataFrame:
    """Starter and bench points and counts per team and gameweek, with substitution counts."""
    keys = [*TEAM, "gw"]
    scores = scored.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(F.col("played"), F.col("points"))), F.lit(0)).cast("long").alias("starter_points"),
        F.coalesce(F.sum(F.when(~F.col("played"), F.col("points"))), F.lit(0)).cast("long").alias("bench_points"),
        F.count_if(F.col("played")).alias("starters"),
        F.count_if(~F.col("played")).alias("bench"),
    )
    subs = picks.groupBy(*keys).agg(
        F.count_if(F.col("sub_in")).alias("subs_in"),
        F.count_if(F.col("sub_out")).alias("subs_out"),
    )
    return scores.join(subs, keys, "left").select(
        *keys,
        "starter_points",
        "bench_points",
        "starters",
        "bench",
        F.coalesce("subs_in", F.lit(0)).cast("long").alias("subs_in"),
        F.coalesce("subs_out", F.lit(0)).cast("long").alias("subs_out"),
    )


def corrected_table(squad_scores: DataFrame, links: DataFrame, stats: DataFrame, calendar: DataFrame) -> DataFrame:
    """Season totals and places as reported, and as they are when every starter counts once.

    ``links`` gives each element its only fantasy id. Elements without one are counted in ``unlinked``.
    """
    weeks = stats.groupBy(F.col("id").alias("fantasy_id")).agg(F.collect_list(F.struct("gw", "stats_total_points")).alias("_weeks"))
    seasons = links.select(F.col("draft_id").alias("element"), "fantasy_id").join(weeks, "fantasy_id", "left")
    seasons = seasons.select("element", "fantasy_id", F.col("_weeks.gw").alias("_gws"), F.col("_weeks.stats_total_points").alias("_totals"))
    (seasons,) = broadcast_if_small([seasons], MAX_SEASONS, sources={0: links})
    dated = gameweek_keyed(calendar.select(F.col("id").alias("gw"), F.lit(True).alias("_dated")))
    starters = squad_scores.join(seasons, "element", "left").join(dated, "gw", "left")
    starters = starters.withColumn("_total", F.get("_totals", F.array_position("_gws", F.col("gw")).cast("int") - 1))
    counts = F.col("played") & F.col("_dated").isNotNull()
    teams = starters.groupBy(*TEAM).agg(
        F.coalesce(F.sum(F.when(F.col("played"), F.col("points"))), F.lit(0)).alias("reported_points"),
        F.coalesce(F.sum(F.when(counts, F.col("_total"))), F.lit(0)).cast("long").alias("corrected_points"),
        F.count_if(counts & F.col("fantasy_id").isNull()).alias("unlinked"),
    )
    for name in ("reported", "corrected"):
        teams = ordinal_rank(teams, ["league_id"], [F.col(f"{name}_points").desc(), F.col("team_id")], f"{name}_pos")
    return teams


def points_by_action(scored: DataFrame, explained: DataFrame) -> DataFrame:
    """Each team's points by the action that the live scores explain them with; the rest has a null action.

    ``explained`` has the counted ``explain`` list of every player and gameweek.
    """
    given = F.filter(F.flatten(F.filter(F.transform("explain", lambda fixture: fixture["stats"]), F.isnotnull)), lambda entry: entry.isNotNull())
    entries = F.transform(given, lambda entry: F.struct(entry["identifier"].alias("action"), entry["points"].cast("long").alias("points")))
    known = F.filter(entries, lambda entry: entry["action"].isNotNull() & entry["points"].isNotNull())
    # A player stays in a squad for many weeks, so a team's weeks with a player meet the player's season as one row.
    seasons = explained.select("id", "gw", known.alias("_known")).groupBy("id").agg(F.collect_list(F.struct("gw", "_known")).alias("_weeks"))
    seasons = seasons.select(F.col("id").alias("fantasy_id"), F.col("_weeks.gw").alias("_gws"), F.col("_weeks._known").alias("_lists"))
    spells = scored.where("played").groupBy(*TEAM, "fantasy_id").agg(F.collect_list("gw").alias("_started"), F.sum("points").alias("points"))
    none = F.array().cast("array<struct<action:string,points:bigint>>")
    lists = F.transform("_started", lambda gw: F.coalesce(F.get("_lists", F.array_position("_gws", gw).cast("int") - 1), none))
    starters = spells.join(seasons, "fantasy_id", "left").withColumn("_known", F.flatten(lists))
    unexplained = F.aggregate("_known", F.col("points"), lambda left, entry: left - entry["points"])
    rest = F.struct(F.lit(None).cast("string").alias("action"), unexplained.alias("points"))
    parts = starters.select(*TEAM, F.inline(F.array_append("_known", rest)))
    return parts.groupBy(*TEAM, "action").agg(F.sum("points").alias("points"))
