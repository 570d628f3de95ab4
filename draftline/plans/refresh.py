"""Refresh jobs: keep the store in step with the landed feeds.

The hourly refresh reloads a window of gameweeks: from the last finished
gameweek of the calendar stored by the previous run, to the next one once its
deadline has passed (only the last gameweek at the end of the season), extended
to the newest calendar's last finished gameweek so no finished week is skipped.
Rereading the last finished gameweek picks up late corrections. Facts are
written before the snapshots and the calendar goes last, so a run that stops
midway is repaired by running it again: every write replaces, none appends.

The refresh decision reads only the calendar and game-state fetches, which
arrive on a schedule (a few per hour), never the facts.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from draftline import schemas
from draftline.functions.columns import month_name, parse_instant
from draftline.functions.selection import DOCUMENTS_PER_TASK, SQUAD_SLOTS, by_team
from draftline.operators import audit, loaders, reports
from draftline.plans.audit import set_aside_live_stats, set_aside_pick_docs
from draftline.plans.loads import closed_range
from draftline.plans.model import League
from draftline.session import scratch_dir, session_time_zone
from draftline.sources.landed import Landing
from draftline.sources.store import Store, path_exists

SEASON_GAMEWEEKS = 38

STAGE_ROWS = T.StructType(
    [
        T.StructField("stage", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("gw", T.IntegerType()),
        T.StructField("rows", T.LongType()),
    ]
)

WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("bootstrap", T.BooleanType()),
        T.StructField("start_gw", T.IntegerType()),
        T.StructField("end_gw", T.IntegerType()),
    ]
)


def _store(spark: SparkSession, store: str | None) -> Store:
    return Store(spark, store or scratch_dir(spark, "store"))


# the refresh decision -----------------------------------------------------------


def refresh_steps(deadline_feed: DataFrame, game_state: DataFrame, season: int = SEASON_GAMEWEEKS) -> DataFrame:
    """The refresh window of every scheduled run, one row per calendar fetch.

    Run ``k`` happens at the fetch time of calendar ``k`` (``now``) with
    calendar ``k - 1`` stored. Columns: ``snapshot_id``, ``prev_snapshot_id``,
    ``seq``, ``now``, ``bootstrap``, ``start_gw``, ``end_gw`` (the rule's end)
    and ``load_hi`` (the end extended to the newest calendar's last finished
    gameweek; the bootstrap end otherwise). The fetch lists are ordered in
    single windows: they grow with the schedule, not with the data.
    """
    progress = audit.calendar_progress(deadline_feed)
    steps = audit.snapshot_sequence(deadline_feed).withColumnRenamed("fetched_at", "now")
    stored = progress.select(
        F.col("snapshot_id").alias("prev_snapshot_id"),
        F.col("last_finished").alias("stored_finished"),
        F.col("next_deadline").alias("stored_next_deadline"),
    )
    steps = steps.join(stored, "prev_snapshot_id", "left")

    # Newest game state at or before each run: one timeline of fetches and runs.
    timeline = game_state.select(
        F.col("fetched_at").alias("t"),
        F.lit(0).alias("kind"),
        F.col("fetch_id").alias("k"),
        F.struct("current_event").alias("gs"),
        F.lit(None).cast("long").alias("snapshot_id"),
    ).unionByName(
        steps.select(
            F.col("now").alias("t"),
            F.lit(1).alias("kind"),
            F.col("snapshot_id").alias("k"),
            F.lit(None).cast("struct<current_event:int>").alias("gs"),
            "snapshot_id",
        )
    )
    running = Window.orderBy("t", "kind", "k").rowsBetween(Window.unboundedPreceding, 0)
    current = (
        timeline.withColumn("_gs", F.last("gs", ignorenulls=True).over(running))
        .where(F.col("kind") == 1)
        .select("snapshot_id", F.col("_gs.current_event").alias("current_event"))
    )
    # Newest calendar at or before each run (ties in fetch time to the higher id).
    upto = Window.orderBy("fetched_at").rangeBetween(Window.unboundedPreceding, 0)
    newest = progress.select(
        "snapshot_id",
        F.max(F.struct("fetched_at", "snapshot_id", "last_finished")).over(upto)["last_finished"].alias("newest_finished"),
    )
    steps = steps.join(current, "snapshot_id", "left").join(newest, "snapshot_id", "left")

    bootstrap = F.col("stored_finished").isNull()
    start = F.when(bootstrap, F.when(F.col("current_event").isNotNull(), F.lit(1))).otherwise(F.col("stored_finished"))
    rule_end = (
        F.when(bootstrap, F.col("current_event"))
        .when(F.col("stored_finished") >= season, F.lit(season))
        .when(
            F.col("stored_next_deadline").isNotNull() & (F.col("now") > F.col("stored_next_deadline")),
            F.col("stored_finished") + 1,
        )
        .otherwise(F.col("stored_finished"))
    )
    load_hi = F.when(bootstrap, rule_end).otherwise(F.greatest(rule_end, F.coalesce("newest_finished", rule_end)))
    return steps.select(
        "snapshot_id",
        "prev_snapshot_id",
        "seq",
        "now",
        bootstrap.alias("bootstrap"),
        start.cast("int").alias("start_gw"),
        rule_end.cast("int").alias("end_gw"),
        load_hi.cast("int").alias("load_hi"),
    )


@dataclass(frozen=True)
class Decision:
    bootstrap: bool
    start_gw: int | None
    end_gw: int | None
    load_hi: int | None
    now: dt.datetime | None
    stored_at: dt.datetime | None = None


def as_session_clock(now: dt.datetime | None) -> dt.datetime | None:
    """A moment as Spark hands timestamps to Python: without a zone, in the local one."""
    return now if now is None or now.tzinfo is None else now.astimezone().replace(tzinfo=None)


def decide(
    landing: Landing, stored: int | None = None, now: dt.datetime | None = None, season: int = SEASON_GAMEWEEKS
) -> Decision:
    """The window of one run with calendar ``stored`` in the store at ``now``.

    ``stored`` defaults to the second newest calendar fetch and ``now`` to the
    newest calendar fetch time. Returns the decision as plain values, since it
    selects which partitions the run reads and writes.
    """
    feed = landing.deadline_feed()
    seq = audit.snapshot_sequence(feed)
    now = as_session_clock(now)
    if now is None:
        now = feed.agg(F.max("fetched_at")).first()[0]
    if stored is None:
        row = seq.orderBy(F.col("seq").desc()).select("prev_snapshot_id").first()
        stored = None if row is None else row[0]
    progress = audit.calendar_progress(feed)
    stored_row = progress.where(F.col("snapshot_id") == F.lit(stored)).first() if stored is not None else None
    if stored_row is None or stored_row["last_finished"] is None:
        current = current_gameweek(landing, now)
        return Decision(True, 1 if current is not None else None, current, current, now)
    start = stored_row["last_finished"]
    end = window_end(start, stored_row["next_deadline"], now, season)
    return Decision(False, start, end, max(end, newest_finished(landing, now) or 0), now, stored_row["fetched_at"])


def window_end(last_finished: int, next_deadline: dt.datetime | None, now: dt.datetime, season: int = SEASON_GAMEWEEKS) -> int:
    """The last gameweek to reload: the one after the last finished one once its deadline has passed."""
    if last_finished >= season:
        return season
    return last_finished + 1 if next_deadline is not None and now > next_deadline else last_finished


def newest_finished(landing: Landing, now: dt.datetime) -> int | None:
    """The last finished gameweek of the newest calendar at ``now``."""
    seen = audit.calendar_progress(landing.deadline_feed()).where(F.col("fetched_at") <= F.lit(now))
    newest = seen.agg(F.max(F.struct("fetched_at", "snapshot_id", "last_finished")).alias("m")).first()["m"]
    return None if newest is None else newest["last_finished"]


def refresh_window(spark: SparkSession, root: str, stored: int | None = None, now: dt.datetime | None = None) -> DataFrame:
    """Which gameweeks an hourly refresh reloads, from the stored calendar and the clock."""
    d = decide(Landing(spark, root), stored, now)
    return spark.createDataFrame([(d.bootstrap, d.start_gw, d.end_gw)], WINDOW_SCHEMA)


# loads into a store -------------------------------------------------------------------


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _write_snapshots(store: Store, landing: Landing) -> list[DataFrame]:
    """Replace the player lists and managers, then the calendar last."""
    tz = session_time_zone(landing.spark)
    counts = [
        store.write_snapshot("draft_player_info", loaders.draft_player_info(landing.draft_players())),
        store.write_snapshot("fantasy_player_info", loaders.fantasy_player_info(landing.fantasy_players())),
        store.write_snapshot("managers", loaders.managers(landing.league_teams())),
        store.write_snapshot("deadlines", loaders.deadlines(landing.deadline_feed(), tz)),
    ]
    return counts


def _load_facts(store: Store, landing: Landing, lo: int, hi: int) -> list[DataFrame]:
    return [
        store.replace_gws("player_stats", loaders.player_stats(landing.live_stats(), lo, hi), lo, hi),
        store.replace_gws("player_picks", loaders.player_picks(landing.pick_docs(), lo, hi, by_gw=True), lo, hi, gathered=True),
    ]


def _collected(df: DataFrame) -> DataFrame:
    """Row counts as a small in-memory frame, fixed at the moment of the write."""
    rows = df.where(F.col("rows") > 0).collect()
    return df.sparkSession.createDataFrame([tuple(r) for r in rows], schemas.ROW_COUNTS)


def _load_all_facts(store: Store, landing: Landing, lo: int | None = None, hi: int | None = None) -> list[DataFrame]:
    """Replace both fact tables whole with the landed gameweeks, by default all of them."""
    return [
        store.overwrite_facts("player_stats", loaders.player_stats(landing.live_stats(), lo, hi)),
        store.overwrite_facts("player_picks", loaders.player_picks(landing.pick_docs(), lo, hi, by_gw=True), gathered=True),
    ]


def bootstrap_into(store: Store, landing: Landing, end: int | None) -> DataFrame:
    """Gameweeks 1 to ``end`` and the snapshots; what the store held before is gone."""
    if end is None and store.is_empty():
        return _collected(_union(_write_snapshots(store, landing)))
    return _collected(_union(_load_all_facts(store, landing, 1, end or 0) + _write_snapshots(store, landing)))


def current_gameweek(landing: Landing, now: dt.datetime | None) -> int | None:
    state = audit.newest_game_state(landing.game_state(), now).first()
    return None if state is None else state["current_event"]


def bootstrap_load(spark: SparkSession, root: str, now: dt.datetime | None = None, store: str | None = None) -> DataFrame:
    """Fill a store: snapshots, then both fact tables for gameweeks 1 to the current one.

    A store that already holds tables is replaced whole, so no gameweek of an
    older load survives and running it twice leaves the same store.
    """
    landing = Landing(spark, root)
    now = as_session_clock(now) or landing.latest_fetch()
    landing = landing.as_of(now)
    st_ = _store(spark, store)
    counts = bootstrap_into(st_, landing, current_gameweek(landing, now))
    st_.log_loads(counts, now)
    return counts


def incremental_refresh(
    spark: SparkSession,
    root: str,
    stored: int | None = None,
    now: dt.datetime | None = None,
    store: str | None = None,
) -> DataFrame:
    """One hourly refresh: reload the window's gameweeks and replace the snapshots.

    The window assumes a store that the previous run left. A new store is first
    filled as that run would have left it, so no earlier gameweek is missing;
    the result lists the window's rows only.
    """
    landing = Landing(spark, root)
    d = decide(landing, stored, now)
    st_ = _store(spark, store)
    if not d.bootstrap and st_.is_empty():
        before = landing.as_of(d.stored_at)
        # Game states are fetched on their own schedule; the stored calendar may know of later gameweeks.
        bootstrap_into(st_, before, max(current_gameweek(before, d.stored_at) or 0, d.start_gw))
    landing = landing.as_of(d.now)
    if d.bootstrap:
        counts = bootstrap_into(st_, landing, d.end_gw)
    else:
        lo, hi = d.start_gw, d.load_hi
        audit.missing_documents(landing.pick_docs(), landing.league_teams(), lo, hi).write.mode("overwrite").parquet(
            st_.path("missing_documents")
        )
        counts = _collected(_union(_load_facts(st_, landing, lo, hi) + _write_snapshots(st_, landing)))
    st_.log_loads(counts, d.now)
    return counts


def backfill_gameweeks(
    spark: SparkSession, root: str, lo: int | None = None, hi: int | None = None, store: str | None = None
) -> DataFrame:
    """Reload gameweeks ``lo..hi`` of both fact tables from everything landed; without a range, all gameweeks."""
    st_ = _store(spark, store)
    if lo is None and hi is None:
        return _collected(_union(_load_all_facts(st_, Landing(spark, root))))
    lo, hi = closed_range(st_, Landing(spark, root), lo, hi)
    if lo > hi:
        return spark.createDataFrame([], schemas.ROW_COUNTS)
    return _collected(_union(_load_facts(st_, Landing(spark, root), lo, hi)))


def catch_up_store(landing: Landing, store: Store) -> DataFrame:
    """Write the store the hourly schedule would have left after every calendar fetch.

    Each gameweek ends up as loaded by the last run whose window covered it, so
    the whole replay is one load: gameweek ``g`` keeps the rows fetched no later
    than that run's ``now``. Returns ``(table_name, gw, rows, loaded_at)``.

    Each fact table is noted in the store's ``_catch_up`` folder once it is
    whole, so a run after a stop goes on with the next one. The notes are
    cleared at the end, and the run after that starts anew. No other job may
    write to the store between a stop and the next run.
    """
    spark = landing.spark
    steps = refresh_steps(landing.deadline_feed(), landing.game_state())
    covered = steps.where(
        F.col("start_gw").isNotNull() & F.col("load_hi").isNotNull() & (F.col("start_gw") <= F.col("load_hi"))
    ).select(F.explode(F.sequence("start_gw", "load_hi")).alias("gw"), "now")
    # One row per gameweek of the season: broadcast to the fact scans.
    last_runs = covered.groupBy("gw").agg(F.max("now").alias("cutoff")).collect()
    cutoffs = F.broadcast(spark.createDataFrame(last_runs, "gw int, cutoff timestamp"))
    last_now = steps.agg(F.max("now")).first()[0]

    note = cutoffs.select(F.lit(landing.root).alias("landing"), "gw", "cutoff")
    facts = {"player_stats": (landing.live_stats(), loaders.player_stats), "player_picks": (landing.pick_docs(), loaders.player_picks)}
    for table, (feed, load) in facts.items():
        noted = store.path(f"_catch_up/{table}")
        done = set(spark.read.schema(note.schema).parquet(noted).collect()) if path_exists(spark, noted) else set()
        if done and done == set(note.collect()):
            continue
        store.overwrite_facts(table, load(feed.join(cutoffs, "gw").where(F.col("fetched_at") <= F.col("cutoff")).drop("cutoff")))
        note.write.mode("overwrite").parquet(noted)
    _write_snapshots(store, landing.as_of(last_now))
    for table in facts:
        note.where("false").write.mode("overwrite").parquet(store.path(f"_catch_up/{table}"))

    fact_counts = _union([store.row_counts("player_stats"), store.row_counts("player_picks")]).join(
        cutoffs.withColumnRenamed("cutoff", "loaded_at"), "gw"
    )
    snap_counts = _union(
        [
            store.read(t).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(t).alias("table_name"), F.lit(None).cast("int").alias("gw"), "rows"
            )
            for t in schemas.SNAPSHOT_TABLES
        ]
    ).withColumn("loaded_at", F.lit(last_now).cast("timestamp"))
    out = fact_counts.select("table_name", "gw", "rows", "loaded_at").unionByName(snap_counts)
    rows = out.where(F.col("rows") > 0).collect()
    return spark.createDataFrame(
        [tuple(r) for r in rows],
        "table_name string, gw int, rows long, loaded_at timestamp",
    )


def catch_up_refresh(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Rebuild the store as the hourly schedule would have left it after every calendar fetch."""
    st_ = _store(spark, store)
    return catch_up_store(Landing(spark, root), st_)


# checks and comparisons ---------------------------------------------------------


CONSISTENCY = T.StructType(
    [
        T.StructField("problem", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("gw", T.IntegerType()),
        T.StructField("league_id", T.LongType()),
        T.StructField("team_id", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("rows", T.LongType()),
    ]
)


class DuplicateRowsError(RuntimeError):
    """A store table holds the same key twice."""


def store_duplicates(store: Store) -> DataFrame:
    """Keys that a fact table holds more than once. Squads are gathered by team, so that their slots stay together."""
    stats = store.read("player_stats")
    picks = by_team(store.read("player_picks").select("league_id", "team_id", "gw", "element"), DOCUMENTS_PER_TASK * SQUAD_SLOTS)
    null_long = F.lit(None).cast("long")
    dup_stats = stats.groupBy("id", "gw").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1).select(
        F.lit("duplicate_stat").alias("problem"), F.lit("player_stats").alias("table_name"), "gw",
        null_long.alias("league_id"), null_long.alias("team_id"), "id", "rows",
    )
    dup_picks = (
        picks.groupBy("league_id", "team_id", "gw", "element")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(
            F.lit("duplicate_pick").alias("problem"), F.lit("player_picks").alias("table_name"), "gw",
            "league_id", "team_id", F.col("element").alias("id"), "rows",
        )
    )
    return dup_stats.unionByName(dup_picks)


def store_gaps(store: Store, league_teams: DataFrame, pick_docs: DataFrame) -> DataFrame:
    """Stored gameweeks without a calendar row, and teams without a squad in the loaded range."""
    stats = store.read("player_stats")
    picks = store.read("player_picks")
    calendar = store.read("deadlines")
    null_long = F.lit(None).cast("long")
    fact_gws = stats.select(F.lit("player_stats").alias("table_name"), "gw").distinct().unionByName(
        picks.select(F.lit("player_picks").alias("table_name"), "gw").distinct()
    )
    no_calendar = fact_gws.join(calendar.select(F.col("id").alias("gw")), "gw", "left_anti").select(
        F.lit("gw_without_calendar").alias("problem"), "table_name", "gw",
        null_long.alias("league_id"), null_long.alias("team_id"), null_long.alias("id"), F.lit(None).cast("long").alias("rows"),
    )
    # The loaded range starts at gameweek 1 and ends at the last stored gameweek.
    last = picks.agg(F.max("gw")).first()[0]
    parts = [no_calendar]
    if last is not None:
        missing = audit.missing_documents(pick_docs, league_teams, 1, last).select(
            F.lit("missing_team_gw").alias("problem"), F.lit("player_picks").alias("table_name"), "gw",
            "league_id", "team_id", null_long.alias("id"), F.lit(None).cast("long").alias("rows"),
        )
        parts.append(missing)
    return _union(parts)


def store_consistency(spark: SparkSession, root: str, store: str | None = None, fail_on_duplicates: bool = True) -> DataFrame:
    """Check the store a bootstrap load writes for duplicate keys and gaps.

    Duplicates make the run fail, or are listed without ``fail_on_duplicates``;
    gaps are reported only.
    """
    st_ = _store(spark, store)
    landing = Landing(spark, root)
    if store is None:
        bootstrap_load(spark, root, store=st_.root)
    duplicates, gaps = store_duplicates(st_), store_gaps(st_, landing.league_teams(), landing.pick_docs())
    if not fail_on_duplicates:
        return duplicates.unionByName(gaps)
    if not duplicates.isEmpty():
        raise DuplicateRowsError(f"duplicate keys in store {st_.root}")
    # None was found, so the squads are not searched a second time for the result.
    return gaps


def multiset_difference(stored: DataFrame, full: DataFrame, table_name: str) -> DataFrame:
    """Per gameweek, rows of ``full`` missing from ``stored`` and the reverse, multiplicity counted."""
    # Both sides meet in one aggregate, so each row is shuffled once.
    sides = stored.withColumns({"_s": F.lit(1), "_f": F.lit(0)}).unionByName(full.withColumns({"_s": F.lit(0), "_f": F.lit(1)}))
    both = sides.groupBy(*stored.columns).agg(F.sum("_s").alias("_s"), F.sum("_f").alias("_f"))
    per_gw = both.groupBy("gw").agg(
        F.sum("_s").cast("long").alias("stored_rows"),
        F.sum("_f").cast("long").alias("full_rows"),
        F.sum(F.greatest(F.col("_f") - F.col("_s"), F.lit(0))).cast("long").alias("missing_rows"),
        F.sum(F.greatest(F.col("_s") - F.col("_f"), F.lit(0))).cast("long").alias("extra_rows"),
    )
    return per_gw.where((F.col("missing_rows") > 0) | (F.col("extra_rows") > 0)).select(
        F.lit(table_name).alias("table_name"), "gw", "stored_rows", "full_rows", "missing_rows", "extra_rows"
    )


def refresh_drift(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Gameweeks where the schedule-built store differs from a full reload of everything landed."""
    st_ = _store(spark, store)
    landing = Landing(spark, root)
    catch_up_store(landing, st_)
    return multiset_difference(
        st_.read("player_stats"), loaders.player_stats(landing.live_stats()), "player_stats"
    ).unionByName(
        multiset_difference(st_.read("player_picks"), loaders.player_picks(landing.pick_docs()), "player_picks")
    )


# publishing ---------------------------------------------------------------------------


def report_tables(league: League, seasons: DataFrame) -> dict[str, DataFrame]:
    """The dashboard's report tables with default parameters; ``seasons`` as ``reports.squad_seasons`` gives them."""
    months = seasons.select("league_id", "team_id", "element", F.inline("months"))
    season = seasons.withColumn("points", F.col("points").cast("long"))
    return {
        "standings": league.standings,
        "monthly_tables_all_months": league.monthly_tables,
        "top_scorers_by_month": reports.best_scorers(months, league.managers, ["league_id", "month"]),
        "top_scorers": reports.best_scorers(season, league.managers),
        "form_guide_all_stats": reports.best_form(seasons, league.managers),
        "stat_leaders_all_stats": reports.stat_leaders_all_stats(league.gameweeks),
        "month_list": reports.month_list(months.select("month", F.explode(F.array("first_gw", "last_gw")).alias("gw"))),
        "stat_catalog": reports.stat_catalog(league.stats),
    }


def publish_from_store(store: Store, out: str) -> DataFrame:
    """Write every report table from ``store`` under ``out``, each replaced whole.

    The standings and each player's season in a squad are written to a work
    folder by one job, so the squads are gathered by team once. All reports
    read those two tables, and no single squad slot is kept or shuffled again.
    """
    spark = store.spark
    league = League.from_store(store)
    work = scratch_dir(spark, "publish")
    parts = {"standings": league.standings, "seasons": reports.squad_seasons(league.scored)}
    rows_of = [df.select(F.lit(part).alias("part"), F.struct("*").alias(part)) for part, df in parts.items()]
    rows_of[0].unionByName(rows_of[1], allowMissingColumns=True).write.partitionBy("part").parquet(work)
    standings, seasons = (spark.read.parquet(work).where(F.col("part") == part).select(f"{part}.*") for part in parts)
    standings.write.mode("overwrite").parquet(f"{out}/standings")
    league = league.with_tables(standings=spark.read.parquet(f"{out}/standings"))
    rows = [("standings", league.standings.count())]
    for name, df in report_tables(league, seasons).items():
        if name == "standings":
            continue
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        rows.append((name, spark.read.parquet(f"{out}/{name}").count()))
    return spark.createDataFrame(rows, "table_name string, rows long")


def publish_reports(spark: SparkSession, root: str, store: str | None = None, out: str | None = None) -> DataFrame:
    """Build the store from everything landed (when none is given), then publish the reports."""
    st_ = _store(spark, store)
    if store is None:
        landing = Landing(spark, root)
        _collected(_union(_load_all_facts(st_, landing) + _write_snapshots(st_, landing)))
    return publish_from_store(st_, out or f"{st_.root}/_reports")


def hourly_run(
    spark: SparkSession,
    root: str,
    stored: int | None = None,
    now: dt.datetime | None = None,
    store: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """The scheduled job: quarantine bad rows, refresh the store, then publish the reports."""
    st_ = _store(spark, store)
    landing = Landing(spark, root)
    d = decide(landing, stored, now)
    seen = landing.as_of(d.now)
    # Only what this run loads is checked: the window, or on a new store every gameweek up to its end. What earlier
    # runs set aside of other gameweeks stays.
    checked = range(1 if st_.is_empty() or d.bootstrap else d.start_gw, (d.load_hi or 0) + 1)
    loaded = F.col("gw").isin(list(checked))

    def keep(feed: str):
        return lambda faulty: st_.replace_gw_set(f"_quarantine/{feed}", faulty, checked, faulty.schema)

    set_aside_pick_docs(seen.pick_docs().where(loaded), seen.draft_players(), keep("pick_docs"))
    set_aside_live_stats(seen.live_stats().where(loaded), seen.fantasy_players(), keep("live_stats"))
    refreshed = incremental_refresh(spark, root, stored, now, store=st_.root)
    published = publish_from_store(st_, out or f"{st_.root}/_reports")
    return refreshed.select(F.lit("refresh").alias("stage"), "table_name", "gw", "rows").unionByName(
        published.select(F.lit("publish").alias("stage"), "table_name", F.lit(None).cast("int").alias("gw"), "rows")
    )


def scheduled_refresh(store: Store, landing: Landing, now: dt.datetime) -> None:
    """One run of the schedule at ``now``, which decides from the store that it finds.

    Without picks, stats or a calendar with a finished gameweek it loads the season so far. Otherwise it reloads the
    refresh window, with the store's own calendar as the stored one.
    """
    seen = landing.as_of(now)
    finished = F.col("finished")
    progress = store.read("deadlines").agg(
        F.max(F.when(finished, F.col("id"))).alias("last_finished"),
        F.min_by("deadline_time", F.when(~finished, F.col("id"))).alias("next_deadline"),
    ).first()
    latest = newest_finished(landing, now) or 0
    if progress["last_finished"] is None or any(store.read(table).isEmpty() for table in schemas.FACT_TABLES):
        lo, hi = 1, max(current_gameweek(seen, now) or 0, latest)
    else:
        lo = progress["last_finished"]
        hi = max(window_end(lo, progress["next_deadline"], now), latest)
    _load_facts(store, seen, lo, hi)
    _write_snapshots(store, seen)


def new_store_run(spark: SparkSession, root: str, runs: list[dt.datetime] | None = None, store: str | None = None) -> DataFrame:
    """Run the schedule from an empty store on, once for each moment of ``runs``, and publish the final standings.

    The default moments are the fetch times of the two newest calendars. Each run sees only what had landed by then, so
    a correction that arrives after its gameweek was last loaded does not show.
    """
    landing, st_ = Landing(spark, root), _store(spark, store)
    if not st_.is_empty():
        raise ValueError(f"the store {st_.root} is not empty")
    if runs is None:
        newest = audit.snapshot_sequence(landing.deadline_feed()).orderBy(F.col("seq").desc()).limit(2)
        runs = [row["fetched_at"] for row in newest.collect()]
    for now in sorted(map(as_session_clock, runs)):
        scheduled_refresh(st_, landing, now)
    published = st_.path("_reports/standings")
    League.from_store(st_).standings.write.mode("overwrite").parquet(published)
    return spark.read.parquet(published)


# prizes ---------------------------------------------------------------------------------


def settled_months(deadline_feed: DataFrame, session_time_zone: str = "UTC") -> DataFrame:
    """month, settled_at: the first calendar fetch in which all gameweeks of the month are finished."""
    month = month_name(parse_instant(F.col("deadline_time")), session_time_zone).alias("month")
    months = deadline_feed.groupBy("snapshot_id", "fetched_at", month).agg(F.every("finished").alias("done"))
    return months.where("done and month is not null").groupBy("month").agg(F.min("fetched_at").alias("settled_at"))


SETTLED = "league_id long, settled_at timestamp, settled_team_id long, settled_points long, month string"


def settled_prizes(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Each monthly prize as it was settled when the month ended, and the winner that all rows name today.

    The store's ``settled_prizes`` table has one partition a month. A month that it holds is not settled again, so a
    regular run computes the month that ended last, from the rows that had landed by then.
    """
    landing, st_ = Landing(spark, root), _store(spark, store)
    path = st_.path("settled_prizes")

    def settled() -> DataFrame:
        return spark.read.schema(SETTLED).parquet(path) if st_.exists("settled_prizes") else spark.createDataFrame([], SETTLED)

    months = settled_months(landing.deadline_feed(), session_time_zone(spark))
    # At most one row for each month of a season.
    due: dict[dt.datetime, list[str]] = {}
    for row in months.join(settled().select("month").distinct(), "month", "left_anti").collect():
        due.setdefault(row["settled_at"], []).append(row["month"])
    for settled_at, ended in due.items():
        known = League.from_landing(landing.as_of(settled_at)).monthly_tables_of(ended)
        winners = reports.month_winners(known).select(
            "league_id", F.lit(settled_at).alias("settled_at"), F.col("team_id").alias("settled_team_id"),
            F.col("monthly_points").alias("settled_points"), "month",
        )
        winners.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)
    winners = reports.month_winners(League.from_landing(landing).monthly_tables).join(F.broadcast(months), "month")
    today = winners.select("league_id", "month", F.col("settled_at").alias("_settled_at"), "team_id", F.col("monthly_points").alias("points"))
    return settled().join(today, ["league_id", "month"], "full").select(
        "league_id",
        "month",
        F.coalesce("settled_at", "_settled_at").alias("settled_at"),
        "settled_team_id",
        "settled_points",
        "team_id",
        "points",
        (~F.col("settled_team_id").eqNullSafe(F.col("team_id"))).alias("changed"),
    )
