"""Audits of the landed feeds: versions, gaps, and what changed between fetches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from draftline.functions.columns import parse_instant
from draftline.operators.loaders import TEAM_GW, counted_documents, document_slots


def latest_document_versions(pick_docs: DataFrame) -> DataFrame:
    """The counted document per team and gameweek, with its number of versions and landings."""
    return counted_documents(pick_docs, with_counts=True, payload=()).select(
        *TEAM_GW, "doc_id", "batch", "fetched_at", "versions", "landings"
    )


def calendar_progress(deadline_feed: DataFrame) -> DataFrame:
    """Per calendar fetch: last finished gameweek, first unfinished one and its deadline."""
    unfinished = ~F.col("finished")
    return deadline_feed.groupBy("snapshot_id", "fetched_at").agg(
        F.max(F.when(F.col("finished"), F.col("id"))).alias("last_finished"),
        F.min(F.when(unfinished, F.col("id"))).alias("first_unfinished"),
        F.min_by(F.when(unfinished, parse_instant(F.col("deadline_time"))), F.when(unfinished, F.col("id"))).alias(
            "next_deadline"
        ),
    )


def snapshot_sequence(df: DataFrame) -> DataFrame:
    """Each snapshot with the one fetched before it (by fetch time, then id).

    One row per fetch of a list; fetches happen on a schedule, so the list is
    small and is ordered in a single window.
    """
    snaps = df.select("snapshot_id", "fetched_at").distinct()
    w = Window.orderBy("fetched_at", "snapshot_id")
    return snaps.withColumn("prev_snapshot_id", F.lag("snapshot_id").over(w)).withColumn(
        "seq", F.row_number().over(w)
    )


def deadline_changes(deadline_feed: DataFrame) -> DataFrame:
    """Gameweeks whose deadline instant or finished flag changed since the previous calendar fetch."""
    rows = deadline_feed.select(
        "snapshot_id", F.col("id").alias("gw"), parse_instant(F.col("deadline_time")).alias("deadline"), "finished"
    )
    seq = snapshot_sequence(deadline_feed).where(F.col("prev_snapshot_id").isNotNull())
    cur = rows.join(seq, "snapshot_id")
    prev = rows.select(
        F.col("snapshot_id").alias("prev_snapshot_id"),
        "gw",
        F.col("deadline").alias("old_deadline"),
        F.col("finished").alias("old_finished"),
    )
    both = cur.join(prev, ["prev_snapshot_id", "gw"])
    changed = ~F.col("deadline").eqNullSafe(F.col("old_deadline")) | ~F.col("finished").eqNullSafe(F.col("old_finished"))
    return both.where(changed).select(
        "snapshot_id",
        "fetched_at",
        "gw",
        "old_deadline",
        F.col("deadline").alias("new_deadline"),
        "old_finished",
        F.col("finished").alias("new_finished"),
    )


PLAYER_FIELDS = ["first_name", "second_name", "web_name", "element_type", "team"]


def player_list_changes(players: DataFrame, feed: str) -> DataFrame:
    """Players added, removed or changed in a field between consecutive snapshots of a list."""
    seq = snapshot_sequence(players).where(F.col("prev_snapshot_id").isNotNull())
    fields = [F.col(c).cast("string").alias(c) for c in PLAYER_FIELDS]
    cur = players.select("snapshot_id", "id", *fields).join(seq.select("snapshot_id", "prev_snapshot_id"), "snapshot_id")
    prev = players.select(
        F.col("snapshot_id").alias("prev_snapshot_id"), "id", *[F.col(c).cast("string").alias(f"old_{c}") for c in PLAYER_FIELDS]
    ).withColumn("_in_prev", F.lit(True))
    # Every (snapshot, previous snapshot, id) present on either side.
    pairs = seq.select("snapshot_id", "prev_snapshot_id", "fetched_at")
    prev_side = prev.join(pairs, "prev_snapshot_id")
    both = cur.withColumn("_in_cur", F.lit(True)).join(
        prev_side, ["snapshot_id", "prev_snapshot_id", "id"], "full"
    )
    both = both.join(pairs.select("snapshot_id", F.col("fetched_at").alias("_fetched")), "snapshot_id")
    in_cur = F.coalesce(F.col("_in_cur"), F.lit(False))
    in_prev = F.coalesce(F.col("_in_prev"), F.lit(False))
    entries = [
        F.when(in_cur & ~in_prev, F.struct(F.lit("added").alias("change"), F.lit(None).cast("string").alias("old_value"), F.lit(None).cast("string").alias("new_value"))),
        F.when(~in_cur & in_prev, F.struct(F.lit("removed").alias("change"), F.lit(None).cast("string").alias("old_value"), F.lit(None).cast("string").alias("new_value"))),
    ] + [
        F.when(
            in_cur & in_prev & ~F.col(c).eqNullSafe(F.col(f"old_{c}")),
            F.struct(F.lit(c).alias("change"), F.col(f"old_{c}").alias("old_value"), F.col(c).alias("new_value")),
        )
        for c in PLAYER_FIELDS
    ]
    return both.select(
        F.lit(feed).alias("feed"),
        "snapshot_id",
        F.col("_fetched").alias("fetched_at"),
        "id",
        F.inline(F.array_compact(F.array(*entries))),
    )


def pick_restatement_changes(pick_docs: DataFrame) -> DataFrame:
    """Slots each restated squad document added, removed or moved against the version it replaced.

    Everything happens within one team and gameweek, so the documents are
    hash-partitioned by (league, team, gameweek) once and no later step
    shuffles: versions are ordered by a window, and every slot of a version
    that has a neighbour is emitted twice, as a slot of its own document and as
    a former slot of the next version, then the two sides are matched by an
    aggregate on the document and element.
    """
    docs = pick_docs.repartition(*TEAM_GW).dropDuplicates([*TEAM_GW, "doc_id"])
    w = Window.partitionBy(*TEAM_GW).orderBy("batch", "fetched_at", "doc_id")
    versions = (
        docs.withColumn("prev_doc_id", F.lag("doc_id").over(w))
        .withColumn("next_doc_id", F.lead("doc_id").over(w))
        .withColumn("next_batch", F.lead("batch").over(w))
        .where(F.col("prev_doc_id").isNotNull() | F.col("next_doc_id").isNotNull())
    )
    slots = document_slots(versions, keep=["doc_id", "batch", "prev_doc_id", "next_doc_id", "next_batch"])
    position = F.col("position").cast("int")
    none = F.lit(None).cast("int")
    roles = F.array_compact(
        F.array(
            F.when(
                F.col("prev_doc_id").isNotNull(),
                F.struct(
                    F.col("doc_id").alias("doc"), F.col("batch").alias("b"), F.lit(True).alias("cur"),
                    F.lit(False).alias("prev"), none.alias("old_position"), position.alias("new_position"),
                ),
            ),
            F.when(
                F.col("next_doc_id").isNotNull(),
                F.struct(
                    F.col("next_doc_id").alias("doc"), F.col("next_batch").alias("b"), F.lit(False).alias("cur"),
                    F.lit(True).alias("prev"), position.alias("old_position"), none.alias("new_position"),
                ),
            ),
        )
    )
    sides = slots.select(*TEAM_GW, "element", F.inline(roles))
    both = sides.groupBy(*TEAM_GW, "doc", "b", "element").agg(
        F.max("cur").alias("_cur"),
        F.max("prev").alias("_prev"),
        F.max("old_position").alias("old_position"),
        F.max("new_position").alias("new_position"),
    )
    change = (
        F.when(~F.col("_prev"), F.lit("added"))
        .when(~F.col("_cur"), F.lit("removed"))
        .when(~F.col("old_position").eqNullSafe(F.col("new_position")), F.lit("moved"))
    )
    return both.select(
        *TEAM_GW,
        F.col("doc").alias("doc_id"),
        F.col("b").alias("batch"),
        "element",
        change.alias("change"),
        "old_position",
        "new_position",
    ).where(F.col("change").isNotNull())


def stats_restatement_changes(live_stats: DataFrame) -> DataFrame:
    """Players whose points were corrected, added or dropped when a gameweek's scores were restated."""
    lines = live_stats.groupBy("gw", "batch", "id").agg(
        F.max_by(F.col("stats.total_points"), F.struct("fetched_at", "fetch_id")).alias("points")
    )
    batches = lines.select("gw", "batch").distinct()
    prev_batch = batches.withColumn("prev_batch", F.lag("batch").over(Window.partitionBy("gw").orderBy("batch"))).where(
        F.col("prev_batch").isNotNull()
    )
    cur = lines.join(prev_batch, ["gw", "batch"]).select(
        "gw", "batch", "prev_batch", "id", F.col("points").alias("new_points"), F.lit(True).alias("_cur")
    )
    prev = lines.join(prev_batch.withColumnRenamed("batch", "_b").withColumnRenamed("prev_batch", "batch"), ["gw", "batch"]).select(
        "gw", F.col("_b").alias("batch"), "id", F.col("points").alias("old_points"), F.lit(True).alias("_prev")
    )
    both = cur.drop("prev_batch").join(prev, ["gw", "batch", "id"], "full")
    change = (
        F.when(F.col("_prev").isNull(), F.lit("added"))
        .when(F.col("_cur").isNull(), F.lit("removed"))
        .when(~F.col("old_points").eqNullSafe(F.col("new_points")), F.lit("corrected"))
    )
    return both.select("gw", "batch", "id", change.alias("change"), "old_points", "new_points").where(
        F.col("change").isNotNull()
    )


def missing_documents(pick_docs: DataFrame, league_teams: DataFrame, lo: int, hi: int | None) -> DataFrame:
    """Registered teams without any landed squad document for a gameweek of ``lo..hi``."""
    if hi is None or lo > hi:
        return league_teams.select("league_id", "team_id", F.lit(None).cast("int").alias("gw")).limit(0)
    expected = league_teams.select("league_id", "team_id", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("gw"))
    landed = pick_docs.where(F.col("gw").between(lo, hi)).select("league_id", "team_id", "gw")
    return expected.join(landed, ["league_id", "team_id", "gw"], "left_anti")


def newest_game_state(game_state: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """The game state fetched last at or before ``now`` (ties to the higher fetch id), as one row or none."""
    rows = game_state if now is None else game_state.where(F.col("fetched_at") <= F.lit(now))
    newest = rows.agg(F.max(F.struct("fetched_at", "fetch_id")).alias("m")).where(F.col("m").isNotNull())
    return newest.select(
        F.col("m.fetch_id").alias("fetch_id"), F.col("m.fetched_at").alias("fetched_at")
    ).join(rows.select("fetch_id", "current_event"), "fetch_id")
