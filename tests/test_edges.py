"""Edge cases of the loaders, checks and name matching, on small rows built here."""

from __future__ import annotations

import datetime as dt
import unicodedata

from pyspark.sql import functions as F

from draftline import schemas
from draftline.functions.columns import parse_decimal_text, stat_label, stat_label_text
from draftline.operators import audit, crosswalk, loaders
from draftline.sources.landed import Landing, write_landing

T = dt.datetime(2031, 8, 1, 12, 0)


def _docs(spark, rows):
    return spark.createDataFrame(rows, schemas.PICK_DOCS)


def test_subs_flags_never_null_and_missing_keys_match_nothing(spark):
    def slot(e, p):
        return (e, p, False, False, 1)

    docs = _docs(
        spark,
        [
            (1, 1, 10, 1, 1, T, [slot(5, 1), slot(6, 12), slot(None, 13)], [(6, None), (None, 5)]),
            (2, 1, 11, 1, 1, T, [slot(7, 1)], []),
            (3, 1, 12, 1, 1, T, None, []),
            (4, 1, 13, 1, 1, T, [], []),
        ],
    )
    got = sorted(tuple(r) for r in loaders.player_picks(docs).collect())
    assert got == [
        (1, 10, 1, 5, 1, True, False, True),
        (1, 10, 1, 6, 12, False, True, False),
        (1, 11, 1, 7, 1, True, False, False),
    ]


def test_restatement_and_repeated_landing(spark):
    def slot(e, p):
        return (e, p, True, False, 2)

    docs = _docs(
        spark,
        [
            (1, 1, 10, 3, 1, T, [slot(5, 1)], []),
            (1, 1, 10, 3, 1, T, [slot(5, 1)], []),
            (2, 1, 10, 3, 2, T - dt.timedelta(days=1), [slot(8, 1), slot(8, 4), slot(9, None)], []),
        ],
    )
    got = sorted(tuple(r) for r in loaders.player_picks(docs).collect())
    # The higher batch counts even though it was fetched earlier; element 8 keeps slot 1;
    # an unknown slot is not a starting slot; the multiplier changes nothing.
    assert got == [(1, 10, 3, 8, 1, True, False, False), (1, 10, 3, 9, None, False, False, False)]
    versions = audit.latest_document_versions(docs).first()
    assert (versions.doc_id, versions.versions, versions.landings) == (2, 2, 3)


def test_restatement_changes_chain_empty_and_unknown_positions(spark):
    def slot(e, p):
        return (e, p, False, False, 1)

    earlier = T - dt.timedelta(hours=1)
    docs = _docs(
        spark,
        [
            (1, 1, 10, 4, 1, T, [slot(5, 1), slot(6, 2), slot(7, None)], []),
            (1, 1, 10, 4, 1, T, [slot(5, 1), slot(6, 2), slot(7, None)], []),
            (2, 1, 10, 4, 2, T, [slot(5, 2), slot(6, 2), slot(8, 3)], []),
            (3, 1, 10, 4, 3, T, [], []),
            (4, 1, 11, 4, 1, T, [slot(5, 1)], []),
            (5, 1, 12, 4, 1, T, [slot(9, 1), slot(9, 4)], []),
            (6, 1, 12, 4, 2, earlier, [slot(9, None)], []),
        ],
    )
    got = sorted(tuple(r) for r in audit.pick_restatement_changes(docs).collect())
    assert got == [
        (1, 10, 4, 2, 2, 5, "moved", 1, 2),
        (1, 10, 4, 2, 2, 7, "removed", None, None),
        (1, 10, 4, 2, 2, 8, "added", None, 3),
        (1, 10, 4, 3, 3, 5, "removed", 2, None),
        (1, 10, 4, 3, 3, 6, "removed", 2, None),
        (1, 10, 4, 3, 3, 8, "removed", 3, None),
        (1, 12, 4, 6, 2, 9, "moved", 1, None),
    ]


def test_player_list_changes_between_consecutive_snapshots(spark):
    later = T + dt.timedelta(hours=1)
    first = [
        (10, T, 1, "A", "B", "B", 1, 2, 1, "a"),
        (10, T, 2, "C", "D", "D", 2, 3, 1, "a"),
        (10, T, 4, "E", "F", None, 3, 4, 2, "a"),
    ]
    # Snapshot 15 repeats snapshot 10 and shares its fetch time with 20, so 15 comes before 20.
    same = [(15, later, *r[2:]) for r in first]
    moved = [
        (20, later, 1, "A", "B", "B", 5, 2, 3, "a"),
        (20, later, 3, "G", "H", "H", 4, 1, 1, "a"),
        (20, later, 4, "E", "F", "X", 3, 4, 2, "a"),
    ]
    players = spark.createDataFrame(first + same + moved, schemas.DRAFT_PLAYERS)
    got = sorted(tuple(r) for r in audit.player_list_changes(players, "draft").collect())
    assert got == [
        ("draft", 20, later, 1, "team", "1", "3"),
        ("draft", 20, later, 2, "removed", None, None),
        ("draft", 20, later, 3, "added", None, None),
        ("draft", 20, later, 4, "web_name", None, "X"),
    ]


def test_team_selection_by_exact_name_or_id_text(spark):
    from draftline.plans.reports import resolve_team_selection

    managers = spark.createDataFrame(
        [(1, 10, "Ann"), (1, 11, "Ann"), (2, 20, "ann "), (2, 21, "7"), (3, 30, None)], schemas.MANAGERS
    )
    got = sorted(
        tuple(r)
        for r in resolve_team_selection(managers, ["Ann", "Ann", "ann", "7", "30", "99", "x"]).collect()
    )
    # Names match exactly, so "ann" matches nothing and is no number; "7" is a name before it is an id.
    assert got == [
        ("30", 30, 3, False),
        ("7", 21, 2, True),
        ("99", 99, None, False),
        ("Ann", 10, 1, True),
        ("Ann", 11, 1, True),
    ]


def test_rating_text(spark):
    df = spark.createDataFrame([("4.25",), (" 6.1 ",), ("",), ("n/a",), (None,), ("\t7\n",), ("1e3",), ("NaN",)], "r string")
    got = [r[0] for r in df.select(parse_decimal_text(F.col("r"))).collect()]
    assert got == [4.25, 6.1, None, None, None, 7.0, None, None]


def test_stat_labels(spark):
    names = ["stats_total_points", "stats_minutes", "stats_goals_scored", "stats_clean_sheets", "points"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(stat_label(F.col("n"))).collect()]
    assert got == ["Total_Points", "Minutes", "Goals_Scored", "Clean_Sheets", "Points"]
    assert [stat_label_text(n) for n in names] == got


def test_crosswalk_exact_and_near_misses(spark):
    composed = "José"
    decomposed = unicodedata.normalize("NFD", composed)
    draft = spark.createDataFrame(
        [(1, None, "Ek", "Ek", 1, 3, 1), (2, composed, "Ruiz", "Ruiz", 2, 3, 1), (3, "Al", "Bo", "Bo", 3, 2, 1)],
        schemas.DRAFT_PLAYER_INFO,
    )
    fantasy = spark.createDataFrame(
        [(11, None, "Ek", "Ek", 3, 1), (12, decomposed, "ruiz ", "Ruiz", 3, 1), (13, "Al", "Bo", "Bo", 2, 1), (14, "Al", "Bo", "Bo", 2, 1)],
        schemas.FANTASY_PLAYER_INFO,
    )
    pairs = crosswalk.crosswalk(draft, fantasy)
    assert sorted((r.draft_id, r.fantasy_id) for r in pairs.collect()) == [(1, 11), (3, 13), (3, 14)]
    gaps = sorted((r.draft_id, r.matches) for r in crosswalk.gaps(draft, pairs).collect())
    assert gaps == [(2, 0), (3, 2)]
    near = [(r.draft_id, r.fantasy_id, list(r.differs)) for r in crosswalk.near_misses(draft, fantasy, pairs).collect()]
    assert near == [(2, 12, ["first_name", "second_name"])]


def test_json_landing_round_trip(spark, data_dir, scratch):
    source = Landing(spark, f"{data_dir}/sf0.001")
    write_landing({name: source.table(name) for name in schemas.LANDED}, f"{scratch}/json", fmt="json")
    copy = Landing(spark, f"{scratch}/json", fmt="json")
    for name in schemas.LANDED:
        assert sorted(map(tuple, copy.table(name).collect())) == sorted(map(tuple, source.table(name).collect())), name
