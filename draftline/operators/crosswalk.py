"""Linking the draft game's player ids to the fantasy game's ids.

The two games share no id; a player is matched by exact, null-safe equality of
first name, second name, web name, position code and club. The match is kept
exact on purpose: a name written differently in the two feeds is reported by
``near_misses`` rather than silently joined, and a key shared by several
players yields every pair, which ``gaps`` reports.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from draftline.functions.columns import normalise_name

MATCH_FIELDS = ["first_name", "second_name", "web_name", "element_type", "team"]
NAME_FIELDS = ["first_name", "second_name", "web_name"]


def crosswalk(draft_info: DataFrame, fantasy_info: DataFrame) -> DataFrame:
    """Every (draft id, fantasy id) pair whose five match fields are equal, nulls equal."""
    draft = draft_info.select(F.col("id").alias("draft_id"), "draft_rank", *MATCH_FIELDS).alias("d")
    # Both sides are player lists of similar size; the planner picks the join.
    fantasy = fantasy_info.select(F.col("id").alias("fantasy_id"), *[F.col(c).alias(f"f_{c}") for c in MATCH_FIELDS])
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"f_{c}")) for c in MATCH_FIELDS])
    return draft.join(fantasy, cond, "inner").select(
        "draft_id", "fantasy_id", "draft_rank", *MATCH_FIELDS
    )


def gaps(draft_info: DataFrame, pairs: DataFrame) -> DataFrame:
    """Draft players matched to no fantasy player, or to several."""
    matches = pairs.groupBy("draft_id").agg(F.count(F.lit(1)).alias("matches"))
    null_key = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in MATCH_FIELDS])
    return (
        draft_info.select(F.col("id").alias("draft_id"), "web_name", null_key.alias("null_key"))
        .join(matches, "draft_id", "left")
        .select("draft_id", "web_name", F.coalesce("matches", F.lit(0)).cast("long").alias("matches"), "null_key")
        .where(F.col("matches") != 1)
    )


def near_misses(draft_info: DataFrame, fantasy_info: DataFrame, pairs: DataFrame) -> DataFrame:
    """Pairs that fail the exact match only through case, surrounding space or Unicode form."""

    def normalised(df: DataFrame, prefix: str, id_name: str) -> DataFrame:
        return df.select(
            F.col("id").alias(id_name),
            F.col("element_type").alias(f"{prefix}element_type"),
            F.col("team").alias(f"{prefix}team"),
            *[F.col(c).alias(f"{prefix}{c}") for c in NAME_FIELDS],
            *[normalise_name(F.col(c)).alias(f"{prefix}n_{c}") for c in NAME_FIELDS],
        )

    d = normalised(draft_info, "d_", "draft_id")
    f = normalised(fantasy_info, "f_", "fantasy_id")
    cond = reduce(
        lambda a, b: a & b,
        [F.col("d_element_type") == F.col("f_element_type"), F.col("d_team") == F.col("f_team")]
        + [F.col(f"d_n_{c}").eqNullSafe(F.col(f"f_n_{c}")) for c in NAME_FIELDS],
    )
    candidates = d.join(f, cond, "inner").join(pairs.select("draft_id", "fantasy_id"), ["draft_id", "fantasy_id"], "left_anti")
    differs = F.array_compact(
        F.array(*[F.when(~F.col(f"d_{c}").eqNullSafe(F.col(f"f_{c}")), F.lit(c)) for c in NAME_FIELDS])
    )
    return candidates.select(
        "draft_id",
        "fantasy_id",
        F.col("d_web_name").alias("draft_web_name"),
        F.col("f_web_name").alias("fantasy_web_name"),
        differs.alias("differs"),
    )


def season_links(draft_players: DataFrame, fantasy_players: DataFrame) -> DataFrame:
    """Link the players of the two lists over all their snapshots: draft_id, status, candidates, fantasy_id.

    Two ids are candidates for each other when any row of the one equals any row of the other in its normalised names,
    position and club. A player is linked when it has one candidate that has no other; a club move that reaches one
    list later than the other therefore parts nobody.
    """

    def known_as(players: DataFrame, id_name: str) -> DataFrame:
        seen = players.select(F.col("id").alias(id_name), *MATCH_FIELDS).distinct()
        return seen.select(id_name, *[normalise_name(F.col(c)).alias(c) if c in NAME_FIELDS else F.col(c) for c in MATCH_FIELDS]).distinct()

    draft, fantasy = known_as(draft_players, "draft_id"), known_as(fantasy_players, "fantasy_id")
    same = reduce(lambda a, b: a & b, [draft[c].eqNullSafe(fantasy[c]) for c in MATCH_FIELDS])
    pairs = draft.join(fantasy, same).select("draft_id", "fantasy_id").distinct()
    rivals = pairs.withColumn("_rivals", F.count("*").over(Window.partitionBy("fantasy_id")))
    found = rivals.groupBy("draft_id").agg(
        F.count("*").alias("candidates"), F.max("_rivals").alias("_rivals"), F.min("fantasy_id").alias("_only")
    )
    linked = (F.col("candidates") == 1) & (F.col("_rivals") == 1)
    return draft_players.select(F.col("id").alias("draft_id")).distinct().join(found, "draft_id", "left").select(
        "draft_id",
        F.when(F.col("candidates").isNull(), "none").when(linked, "linked").otherwise("ambiguous").alias("status"),
        F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"),
        F.when(linked, F.col("_only")).alias("fantasy_id"),
    )
