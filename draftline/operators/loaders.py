"""Turn landed feed rows into the stored tables.

Squad documents and live-score documents are full restatements: a higher
``batch`` (then a later fetch, then a higher landing id) replaces the earlier
version of the same document, and repeated landings are copies. The counted
version is chosen *before* exploding the squad lists, so only one document per
team and gameweek is expanded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from draftline.functions.columns import month_name, parse_decimal_text, parse_instant
from draftline.functions.selection import GW_PART, by_gameweek, by_player, by_team, newest_snapshot

TEAM_GW = ["league_id", "team_id", "gw"]
STARTING_SLOTS = 11


def _gw_range(df: DataFrame, lo: int | None, hi: int | None) -> DataFrame:
    if lo is not None:
        df = df.where(F.col("gw") >= lo)
    if hi is not None:
        df = df.where(F.col("gw") <= hi)
    return df


def counted_documents(
    pick_docs: DataFrame, with_counts: bool = False, payload: tuple[str, ...] = ("picks", "subs"), by_gw: bool = False
) -> DataFrame:
    """One row per (league_id, team_id, gw): the squad document that counts.

    The input is hash-partitioned by (league_id, team_id) first. Every later
    team-scoped step (the choice here, the per-slot aggregation, running totals
    and top scorers) is clustered by a superset of those keys, so the squad rows
    cross the network once. ``payload`` names the document columns carried along
    with the choice; leave out the squad arrays when they are not needed, so the
    scan does not read them. With ``by_gw`` the documents are gathered by
    gameweek instead, for a table that is written in partitions of it.
    """
    if "picks" in payload:
        # The other fields of a slot are not stored, so they are neither read nor shuffled. A list per field takes less
        # than half the room of a list of slots.
        lists = {"picks": ("element", "position"), "subs": ("element_in", "element_out")}
        pick_docs = pick_docs.withColumns({c: F.struct(*[F.col(f"{c}.{f}").alias(f) for f in fields]) for c, fields in lists.items()})
    docs, keys = (by_gameweek(pick_docs), [*TEAM_GW, GW_PART]) if by_gw else (by_team(pick_docs), TEAM_GW)
    version = F.struct("batch", "fetched_at", "doc_id")
    aggs = [
        F.max_by(F.struct("doc_id", "batch", "fetched_at", *payload), version).alias("_doc"),
    ]
    if with_counts:
        aggs += [
            F.countDistinct("doc_id").alias("versions"),
            F.count(F.lit(1)).alias("landings"),
        ]
    chosen = docs.groupBy(*keys).agg(*aggs)
    cols = [*TEAM_GW, "_doc.doc_id", "_doc.batch", "_doc.fetched_at", *[f"_doc.{c}" for c in payload]]
    if with_counts:
        cols += ["versions", "landings"]
    return chosen.select(*cols)


def document_slots(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Squad slots of documents, as stored: one row per non-null element.

    An element listed twice keeps its lowest position. ``played`` is a starting
    slot (false when the position is unknown); ``sub_in`` and ``sub_out`` say
    whether the element appears in that document's automatic substitutions, and
    are never null. Captaincy and multiplier are dropped. ``keep`` names extra
    document columns to carry along. Repeated elements are merged within each
    document's list, so the slots are neither grouped nor sorted.
    """
    keep = keep or []
    elements = F.col("picks.element")
    slots = F.arrays_zip(elements, F.col("picks.position"))
    merged = F.transform(
        F.array_distinct(elements),
        lambda e: F.struct(
            e.alias("element"),
            F.array_min(F.transform(F.filter(slots, lambda p: p["element"] == e), lambda p: p["position"])).alias("position"),
        ),
    )
    listed = F.when(F.size(F.array_distinct(elements)) == F.size(elements), slots).otherwise(merged)
    return (
        docs.select(*TEAM_GW, *keep, "subs", F.inline(listed).alias("element", "position"))
        .where(F.col("element").isNotNull())
        .select(
            *TEAM_GW,
            *keep,
            "element",
            "position",
            F.coalesce(F.col("position") <= STARTING_SLOTS, F.lit(False)).alias("played"),
            F.coalesce(F.array_contains(F.col("subs.element_in"), F.col("element")), F.lit(False)).alias("sub_in"),
            F.coalesce(F.array_contains(F.col("subs.element_out"), F.col("element")), F.lit(False)).alias("sub_out"),
        )
    )


def player_picks(pick_docs: DataFrame, lo: int | None = None, hi: int | None = None, by_gw: bool = False) -> DataFrame:
    """The stored picks table: slots of the counted document of every team and gameweek.

    With ``by_gw`` the slots come gathered by gameweek, ready to be written to the store.
    """
    return document_slots(counted_documents(_gw_range(pick_docs, lo, hi), by_gw=by_gw))


def stats_lines(live_stats: DataFrame, lo: int | None = None, hi: int | None = None, payload: str = "stats") -> DataFrame:
    """Live-score lines of the highest batch of each gameweek, one per (id, gw), with the column ``payload``.

    The highest batch per gameweek is a one-row-per-gameweek aggregate, so it is
    broadcast. Repeated landings of a line collapse; should one batch hold a
    player twice, the latest fetch wins. The lines are partitioned by player, as
    the steps that gather a player's season need them.
    """
    lines = _gw_range(live_stats, lo, hi)
    top_batch = lines.groupBy("gw").agg(F.max("batch").alias("batch"))
    counted = lines.join(F.broadcast(top_batch), ["gw", "batch"], "left_semi")
    return by_player(counted, "id", lines.count()).groupBy("id", "gw").agg(
        F.max_by(F.col(payload), F.struct("fetched_at", "fetch_id")).alias(payload)
    )


def flatten_stats(lines: DataFrame) -> DataFrame:
    """``stats.<field>`` becomes ``stats_<field>``; the rating text becomes a number."""
    fields = lines.schema["stats"].dataType.fieldNames()
    cols = []
    for name in fields:
        value = F.col(f"stats.{name}")
        if name == "rating":
            value = parse_decimal_text(value)
        cols.append(value.alias(f"stats_{name}"))
    return lines.select("id", "gw", *cols)


def player_stats(live_stats: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """The stored stats table: one row per player and gameweek with flat, typed stat columns."""
    return flatten_stats(stats_lines(live_stats, lo, hi))


def every_stat(lines: DataFrame) -> DataFrame:
    """Counted score lines with each number, flag or text of ``stats`` as a double column, whatever the fields are.

    Flags become 1 or 0. Text that is no number is null, and fields of other kinds are left out.
    """
    columns = []
    for field in lines.schema["stats"].dataType.fields:
        value = F.col("stats").getField(field.name)
        if isinstance(field.dataType, T.StringType):
            value = parse_decimal_text(value)
        elif isinstance(field.dataType, T.BooleanType):
            value = value.cast("int")
        elif not isinstance(field.dataType, T.NumericType):
            continue
        columns.append(value.cast("double").alias(f"stats_{field.name}"))
    return lines.select("id", "gw", *columns)


def draft_player_info(draft_players: DataFrame) -> DataFrame:
    """The newest draft player list, names exactly as landed."""
    return newest_snapshot(draft_players).select(
        "id", "first_name", "second_name", "web_name", "draft_rank", "element_type", "team"
    )


def fantasy_player_info(fantasy_players: DataFrame) -> DataFrame:
    """The newest fantasy player list, names exactly as landed."""
    return newest_snapshot(fantasy_players).select(
        "id", "first_name", "second_name", "web_name", "element_type", "team"
    )


def deadlines(deadline_feed: DataFrame, session_time_zone: str = "UTC") -> DataFrame:
    """The newest calendar with the deadline instant and its month name in UTC."""
    instant = parse_instant(F.col("deadline_time"))
    return newest_snapshot(deadline_feed).select(
        "id",
        instant.alias("deadline_time"),
        "finished",
        month_name(instant, session_time_zone).alias("month"),
    )


def managers(league_teams: DataFrame) -> DataFrame:
    """Team-to-manager lookup, values exactly as registered."""
    return league_teams.select("league_id", "team_id", "manager")


def fact_row_counts(df: DataFrame, table_name: str) -> DataFrame:
    return df.groupBy("gw").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table_name).alias("table_name"), "gw", "rows"
    )


def snapshot_row_count(df: DataFrame, table_name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table_name).alias("table_name"), F.lit(None).cast("int").alias("gw"), "rows"
    )
