"""The store is written and compared with one shuffle of the rows."""

from __future__ import annotations

import re

from draftline.operators import loaders
from draftline.plans import refresh
from draftline.sources.landed import Landing
from draftline.sources.store import Store


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_the_store_gets_squads_without_shuffling_their_slots(spark, data_dir, scratch):
    docs = Landing(spark, f"{data_dir}/sf0.001").pick_docs()
    gathered = loaders.player_picks(docs, by_gw=True)
    shuffles = re.findall(r"Exchange (\w+)\(([^)]*)\)", _plan(gathered))
    assert len(shuffles) == 1 and shuffles[0][1].startswith("gw"), shuffles
    store = Store(spark, f"{scratch}/store")
    store.overwrite_facts("player_picks", gathered, gathered=True)
    assert sorted(map(tuple, store.read("player_picks").collect())) == sorted(map(tuple, loaders.player_picks(docs).collect()))


def test_tables_are_compared_in_one_aggregate(spark):
    stored = spark.createDataFrame([(1, "a"), (1, "a"), (1, None), (2, "b")], "gw int, value string")
    full = spark.createDataFrame([(1, "a"), (1, None), (1, None), (2, "b")], "gw int, value string")
    difference = refresh.multiset_difference(stored, full, "t")
    assert "Join" not in _plan(difference)
    assert [tuple(row) for row in difference.collect()] == [("t", 1, 3, 3, 1, 1)]
