"""Streaming standings and streaming quarantine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftline.functions.selection import DOCUMENTS_PER_TASK, SQUAD_SLOTS, by_team
from draftline.operators import loaders, validation
from draftline.operators import standings as st
from draftline.operators.scoring import scored_picks
from draftline.operators.crosswalk import crosswalk
from draftline.session import checkpoint_root, scratch_dir, session_time_zone
from draftline.sources.landed import Landing
from draftline.sources.store import Store, path_exists
from draftline.streaming.ingest import run_ingest


def months_from(calendar: DataFrame, from_gw: int) -> int:
    """The first gameweek whose month is shared, directly or through others, by a gameweek from ``from_gw`` on."""
    months = {row["id"]: row["month"] for row in calendar.select("id", "month").collect()}
    start = from_gw
    while (first := min([gw for gw in months if months[gw] in {months[g] for g in months if g >= start}], default=start)) < start:
        start = first
    return start


def newest_lists(landing: Landing) -> DataFrame:
    """The snapshots of the player lists and the calendar that count: feed, snapshot_id."""
    feeds = ("draft_players", "fantasy_players", "deadline_feed")
    newest = [landing.table(f).agg(F.max_by("snapshot_id", F.struct("fetched_at", "snapshot_id")).alias("snapshot_id")) for f in feeds]
    return reduce(DataFrame.unionByName, [df.select(F.lit(f).alias("feed"), "snapshot_id") for f, df in zip(feeds, newest, strict=True)])


def refresh_standings(landing: Landing, store: Store, from_gw: int) -> None:
    """Recompute the standings from the month of gameweek ``from_gw`` onwards and replace those partitions.

    A change in a gameweek reaches all later ones, and the month's peak reaches the earlier ones of its month. The
    season totals go on from the last standings before that month, so no squad of an earlier month is read. New player
    lists or a new calendar change every gameweek, and then all are recomputed.
    """
    spark = landing.spark
    calendar = loaders.deadlines(landing.deadline_feed(), session_time_zone(spark))
    lists, used = newest_lists(landing), store.path("_standings_lists")
    now = sorted(map(tuple, lists.collect()))
    known = path_exists(spark, used) and sorted(map(tuple, spark.read.schema(lists.schema).parquet(used).collect())) == now
    start = months_from(calendar, from_gw) if known else None
    pairs = crosswalk(
        loaders.draft_player_info(landing.draft_players()), loaders.fantasy_player_info(landing.fantasy_players())
    )
    stored, stats, earlier = store.read("player_picks"), store.read("player_stats"), None
    if start is not None:
        stored, stats = stored.where(F.col("gw") >= start), stats.where(F.col("gw") >= start)
        if store.exists("standings"):
            written = spark.read.parquet(store.path("standings")).where(F.col("gw") < start)
            earlier = written.groupBy(*st.TEAM).agg(F.max_by("overall_points", "gw").alias("overall_points"))
    picks = by_team(stored, DOCUMENTS_PER_TASK * SQUAD_SLOTS)
    # Every team ranked in a league and gameweek has stored slots there, so their count bounds the rank groups.
    bound, slots = st.league_week_sizes(stored.select("league_id", "gw"))
    table = st.standings(scored_picks(picks, pairs, stats, calendar), bound, earlier, team_weeks=slots // SQUAD_SLOTS)
    if earlier is not None:
        # The table reads partitions of the folder that it is written to, so it must be whole before the write.
        checkpoint_root(spark)
        table = table.checkpoint()
    # A gameweek restated to nothing has no standings any more, so those written before count as well.
    weeks = {gw for gw in store.stored_gws("player_picks") + store.stored_gws("standings") if gw >= (start or gw)}
    store.replace_gw_set("standings", table, weeks, table.schema)
    if not known:
        spark.createDataFrame(now, lists.schema).write.mode("overwrite").parquet(used)


def streaming_standings(spark: SparkSession, root: str, store: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """League standings kept current while squad and score documents stream in."""
    landing = Landing(spark, root)
    st_ = Store(spark, store or scratch_dir(spark, "standings-store"))

    def after(touched: dict[str, list[int]]) -> None:
        refresh_standings(landing, st_, min(min(g) for g in touched.values()))

    run_ingest(spark, root, ("pick_docs", "live_stats"), st_.root, checkpoint, after=after)
    return spark.read.parquet(st_.path("standings")).select(*st.STANDINGS_COLUMNS)


QUARANTINE_COLUMNS = ["source", "doc_key", "player", "gw", "batch", "problem"]


def streaming_quarantine(spark: SparkSession, root: str, out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Check squad and score rows as they stream in; flagged rows go to quarantine, clean rows on.

    Each micro-batch writes its flagged and clean rows under its own batch
    number, replacing what a replay of that batch wrote before; the report is
    the distinct flagged keys over all batches, so repeats change nothing. Below
    ``out``, ``clean`` is a landing folder that every load job reads, ``faulty``
    holds the other rows in the same layout, and ``flagged`` their faults.
    """
    base = out or scratch_dir(spark, "quarantine")
    ck = checkpoint or f"{base}/_checkpoint"
    landing = Landing(spark, root)

    def split(feed: str, epoch_id: int, batch: DataFrame, problems: DataFrame, keys: list[str]) -> None:
        found = f"{base}/flagged/{feed}/epoch={epoch_id}"
        problems.write.mode("overwrite").parquet(found)
        faulty = batch.sparkSession.read.schema(problems.schema).parquet(found)
        faulty = faulty.select(*(F.col(c).alias(k) for c, k in zip(("doc_key", "player"), keys, strict=False))).distinct()
        for part, how in (("clean", "left_anti"), ("faulty", "left_semi")):
            batch.join(faulty, keys, how).write.mode("overwrite").parquet(f"{base}/{part}/{feed}.parquet/epoch={epoch_id}")

    def pick_batch(batch: DataFrame, epoch_id: int) -> None:
        problems = validation.pick_problem_report(batch, landing.draft_players())
        problems = problems.select(
            F.lit("pick_docs").alias("source"),
            F.col("doc_id").alias("doc_key"),
            F.lit(None).cast("long").alias("player"),
            "gw",
            "batch",
            "problem",
        )
        split("pick_docs", epoch_id, batch, problems, ["doc_id"])

    def stats_batch(batch: DataFrame, epoch_id: int) -> None:
        problems = validation.live_stat_problems(batch, landing.fantasy_players())
        problems = problems.select(
            F.lit("live_stats").alias("source"),
            F.col("fetch_id").alias("doc_key"),
            F.col("id").alias("player"),
            "gw",
            "batch",
            "problem",
        )
        split("live_stats", epoch_id, batch, problems, ["fetch_id", "id"])

    for feed, fn in (("pick_docs", pick_batch), ("live_stats", stats_batch)):
        (
            landing.stream(feed)
            .writeStream.foreachBatch(fn)
            .option("checkpointLocation", f"{ck}/{feed}")
            .trigger(availableNow=True)
            .start()
            .awaitTermination()
        )
    flagged = [
        spark.read.parquet(f"{base}/flagged/{feed}").select(*QUARANTINE_COLUMNS) for feed in ("pick_docs", "live_stats")
    ]
    return flagged[0].unionByName(flagged[1]).dropDuplicates(["source", "doc_key", "player", "problem"])
