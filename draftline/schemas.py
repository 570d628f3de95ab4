"""Declared schemas of the landed feeds and of the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

PICK_SLOT = T.StructType(
    [
        T.StructField("element", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("is_captain", T.BooleanType()),
        T.StructField("is_vice_captain", T.BooleanType()),
        T.StructField("multiplier", T.IntegerType()),
    ]
)

SUBSTITUTION = T.StructType(
    [
        T.StructField("element_in", T.LongType()),
        T.StructField("element_out", T.LongType()),
    ]
)

PICK_DOCS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("league_id", T.LongType()),
        T.StructField("team_id", T.LongType()),
        T.StructField("gw", T.IntegerType()),
        T.StructField("batch", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("picks", T.ArrayType(PICK_SLOT)),
        T.StructField("subs", T.ArrayType(SUBSTITUTION)),
    ]
)

LIVE_STAT_FIELDS = T.StructType(
    [
        T.StructField("total_points", T.LongType()),
        T.StructField("minutes", T.IntegerType()),
        T.StructField("goals_scored", T.IntegerType()),
        T.StructField("assists", T.IntegerType()),
        T.StructField("clean_sheets", T.IntegerType()),
        T.StructField("bonus", T.IntegerType()),
        T.StructField("rating", T.StringType()),
        T.StructField("featured", T.BooleanType()),
    ]
)

EXPLAIN_ENTRY = T.StructType(
    [
        T.StructField("fixture", T.LongType()),
        T.StructField(
            "stats",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("identifier", T.StringType()),
                        T.StructField("points", T.IntegerType()),
                        T.StructField("value", T.IntegerType()),
                    ]
                )
            ),
        ),
    ]
)

LIVE_STATS = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("gw", T.IntegerType()),
        T.StructField("batch", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("id", T.LongType()),
        T.StructField("stats", LIVE_STAT_FIELDS),
        T.StructField("explain", T.ArrayType(EXPLAIN_ENTRY)),
    ]
)

DRAFT_PLAYERS = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("second_name", T.StringType()),
        T.StructField("web_name", T.StringType()),
        T.StructField("draft_rank", T.LongType()),
        T.StructField("element_type", T.IntegerType()),
        T.StructField("team", T.IntegerType()),
        T.StructField("status", T.StringType()),
    ]
)

FANTASY_PLAYERS = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("second_name", T.StringType()),
        T.StructField("web_name", T.StringType()),
        T.StructField("element_type", T.IntegerType()),
        T.StructField("team", T.IntegerType()),
        T.StructField("now_cost", T.IntegerType()),
        T.StructField("selected_by_percent", T.StringType()),
    ]
)

DEADLINE_FEED = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("deadline_time", T.StringType()),
        T.StructField("finished", T.BooleanType()),
    ]
)

GAME_STATE = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("current_event", T.IntegerType()),
        T.StructField("current_event_finished", T.BooleanType()),
        T.StructField("next_event", T.IntegerType()),
    ]
)

LEAGUE_TEAMS = T.StructType(
    [
        T.StructField("team_id", T.LongType()),
        T.StructField("league_id", T.LongType()),
        T.StructField("manager", T.StringType()),
        T.StructField("team_name", T.StringType()),
        T.StructField("joined_at", T.TimestampType()),
    ]
)

FIXTURES = T.StructType(
    [
        T.StructField("match_id", T.LongType()),
        T.StructField("league_id", T.LongType()),
        T.StructField("gw", T.IntegerType()),
        T.StructField("batch", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("team_id", T.LongType()),
        T.StructField("opponent_id", T.LongType()),
    ]
)

#: Landed feed tables by name.
LANDED = {
    "pick_docs": PICK_DOCS,
    "live_stats": LIVE_STATS,
    "draft_players": DRAFT_PLAYERS,
    "fantasy_players": FANTASY_PLAYERS,
    "deadline_feed": DEADLINE_FEED,
    "game_state": GAME_STATE,
    "league_teams": LEAGUE_TEAMS,
    "fixtures": FIXTURES,
}

# Stored tables -------------------------------------------------------------

PLAYER_PICKS = T.StructType(
    [
        T.StructField("league_id", T.LongType()),
        T.StructField("team_id", T.LongType()),
        T.StructField("gw", T.IntegerType()),
        T.StructField("element", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("played", T.BooleanType()),
        T.StructField("sub_in", T.BooleanType()),
        T.StructField("sub_out", T.BooleanType()),
    ]
)

PLAYER_STATS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("gw", T.IntegerType()),
        T.StructField("stats_total_points", T.LongType()),
        T.StructField("stats_minutes", T.IntegerType()),
        T.StructField("stats_goals_scored", T.IntegerType()),
        T.StructField("stats_assists", T.IntegerType()),
        T.StructField("stats_clean_sheets", T.IntegerType()),
        T.StructField("stats_bonus", T.IntegerType()),
        T.StructField("stats_rating", T.DoubleType()),
        T.StructField("stats_featured", T.BooleanType()),
    ]
)

DRAFT_PLAYER_INFO = T.StructType([f for f in DRAFT_PLAYERS.fields if f.name not in ("snapshot_id", "fetched_at", "status")])

FANTASY_PLAYER_INFO = T.StructType(
    [f for f in FANTASY_PLAYERS.fields if f.name not in ("snapshot_id", "fetched_at", "now_cost", "selected_by_percent")]
)

DEADLINES = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("deadline_time", T.TimestampType()),
        T.StructField("finished", T.BooleanType()),
        T.StructField("month", T.StringType()),
    ]
)

MANAGERS = T.StructType(
    [
        T.StructField("league_id", T.LongType()),
        T.StructField("team_id", T.LongType()),
        T.StructField("manager", T.StringType()),
    ]
)

ROW_COUNTS = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("gw", T.IntegerType()),
        T.StructField("rows", T.LongType()),
    ]
)

#: Stored tables by name; the fact tables are partitioned by ``gw``.
STORED = {
    "draft_player_info": DRAFT_PLAYER_INFO,
    "fantasy_player_info": FANTASY_PLAYER_INFO,
    "deadlines": DEADLINES,
    "managers": MANAGERS,
    "player_stats": PLAYER_STATS,
    "player_picks": PLAYER_PICKS,
}

SNAPSHOT_TABLES = ("draft_player_info", "fantasy_player_info", "deadlines", "managers")
FACT_TABLES = ("player_stats", "player_picks")

#: Stat columns of the stored stats table, in column order.
STAT_COLUMNS = [f.name for f in PLAYER_STATS.fields if "stats" in f.name]
