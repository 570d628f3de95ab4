"""A hand-computed league small enough to check every report by hand.

Two teams: 10 (manager Ann) and 20 (manager Bo). Gameweeks 1-2 fall in August
and 3-4 in September. Six players; for every one ``second_name`` equals
``web_name``, the position code is 3 and the club is 1, except that Fir's club
is 2 in the fantasy feed, so Fir has no crosswalk match. Cedar has no first
name, so the match relies on null matching null. All names are made up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from draftline import schemas

LEAGUE = 1
ANN, BO = 10, 20

#: draft id, fantasy id, first name, web name, draft rank, points in gameweeks 1-4
PLAYERS = [
    (1, 101, "A", "Ash", 3, [10, 1, 2, 4]),
    (2, 102, "B", "Birch", 5, [2, 3, 6, 0]),
    (3, 103, None, "Cedar", 1, [10, 3, 1, 5]),
    (4, 104, "D", "Dale", 4, [7, 7, 1, 1]),
    (5, 105, "E", "Elm", 2, [0, 2, 9, -3]),
    (6, 106, "F", "Fir", 6, [9, 9, 9, 9]),
]

#: team, gameweek -> list of (draft id, slot)
SQUADS = {
    (ANN, 1): [(1, 1), (2, 12)],
    (ANN, 2): [(5, 1), (2, 12)],
    (ANN, 3): [(5, 1), (2, 12)],
    (ANN, 4): [(5, 1), (6, 2), (2, 12)],
    (BO, 1): [(3, 11), (4, 12)],
    (BO, 2): [(3, 11), (4, 12)],
    (BO, 3): [(3, 11), (4, 12)],
    (BO, 4): [(3, 11), (4, 12)],
}

DEADLINES = {1: "2031-08-08T17:30:00Z", 2: "2031-08-15T18:30:00+01:00", 3: "2031-09-12T17:30:00Z", 4: "2031-09-19T17:30:00Z"}

T0 = dt.datetime(2031, 7, 1, 12, 0, 0)


def _at(days: float) -> dt.datetime:
    return T0 + dt.timedelta(days=days)


def tables(spark: SparkSession) -> dict:
    picks_rows = []
    doc_id = 1000
    for (team, gw), slots in sorted(SQUADS.items()):
        doc_id += 1
        picks = [(element, slot, False, False, 1) for element, slot in slots]
        picks_rows.append((doc_id, LEAGUE, team, gw, 1, _at(40 + 7 * gw), picks, []))
    stats_rows = []
    for draft_id, fantasy_id, first, web, rank, points in PLAYERS:
        for gw, p in enumerate(points, start=1):
            stats = (p, 90, 0, 0, 0, 0, "6.0", False)
            stats_rows.append((5000 + gw, gw, 1, _at(42 + 7 * gw), fantasy_id, stats, []))
    draft_rows = [
        (900, _at(0), d, first, web, web, rank, 3, 1, "a") for d, f, first, web, rank, _ in PLAYERS
    ]
    fantasy_rows = [
        (800, _at(0), f, first, web, web, 3, 2 if web == "Fir" else 1, 50, "1.0") for d, f, first, web, rank, _ in PLAYERS
    ]
    calendar_rows = [(700, _at(90), gw, f"Gameweek {gw}", text, True) for gw, text in DEADLINES.items()]
    state_rows = [(600, _at(90), 4, True, None)]
    team_rows = [(ANN, LEAGUE, "Ann", "Ash Wood", _at(-1)), (BO, LEAGUE, "Bo", "Bo Town", _at(-1))]
    make = spark.createDataFrame
    return {
        "pick_docs": make(picks_rows, schemas.PICK_DOCS),
        "live_stats": make(stats_rows, schemas.LIVE_STATS),
        "draft_players": make(draft_rows, schemas.DRAFT_PLAYERS),
        "fantasy_players": make(fantasy_rows, schemas.FANTASY_PLAYERS),
        "deadline_feed": make(calendar_rows, schemas.DEADLINE_FEED),
        "game_state": make(state_rows, schemas.GAME_STATE),
        "league_teams": make(team_rows, schemas.LEAGUE_TEAMS),
    }


def write(spark: SparkSession, root: str) -> str:
    for name, df in tables(spark).items():
        df.write.mode("errorifexists").parquet(f"{root}/{name}.parquet")
    return root
