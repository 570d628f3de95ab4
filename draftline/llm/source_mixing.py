"""Mix sources of documents to target shares of words.

Every source is dealt into a fixed number of permuted blocks by a hash of the document id. A mix draws whole blocks of
each source until its target is reached, all of them once or twice where the target asks for repeats. A splitting tree
then shares the drawn blocks among the output shards: each node passes a multivariate hypergeometric draw of its
blocks to one half of its shards and the rest to the other, so every shard holds a fair sample of the whole mix and no
block is drawn twice in one pass. Rows are shuffled within their shard. Only block totals, at most ``BLOCKS`` for each
source, reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftline.llm.labelled import read_table

BLOCKS = 4096
WEIGHTS = (3.0, 1.0, 2.0)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def block_of(doc_id: Column) -> Column:
    return F.pmod(F.xxhash64(doc_id, F.lit("block")), F.lit(BLOCKS)).cast("int")


def targets(sizes: list[int], weights: list[float], total: float, most: float = MOST_REPEATS) -> list[float]:
    """Share ``total`` by weight; what a source gets beyond ``most`` times its size is shared again among the others."""
    result = [0.0] * len(sizes)
    free, left = [i for i, size in enumerate(sizes) if size], total
    while free:
        share = left / sum(weights[i] for i in free)
        full = [i for i in free if weights[i] * share > most * sizes[i]]
        for i in full or free:
            result[i] = float(most * sizes[i]) if full else weights[i] * share
            left -= result[i]
        free = [i for i in free if i not in full] if full else []
    return result


def draw_blocks(sizes: np.ndarray, target: float) -> np.ndarray:
    """How often each block is taken: every full pass takes all, the last one those that still fit, in their order.

    No block is taken more than ``MOST_REPEATS`` times, also not one without words, which always fits.
    """
    total = sizes.sum()
    if not total:
        return np.zeros(len(sizes), int)
    passes = int(target // total)
    left, extra = target - passes * total, np.zeros(len(sizes), int)
    for i, size in enumerate(sizes if passes < MOST_REPEATS else ()):
        if size <= left:
            extra[i], left = 1, left - size
    skipped = np.where(extra, np.inf, sizes)
    if passes < MOST_REPEATS and skipped.min() - left < left:
        extra[skipped.argmin()] = 1
    return passes + extra


def split_quotas(blocks: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source for each shard (one row a shard), by recursive hypergeometric halving."""
    if shards == 1:
        return blocks[None]
    low = shards // 2
    drawn = rng.multivariate_hypergeometric(blocks, int(blocks.sum()) * low // shards, method="marginals")
    return np.concatenate([split_quotas(drawn, low, rng), split_quotas(blocks - drawn, shards - low, rng)])


@dataclass
class Mix:
    """``sources``: source, source_size, target. ``draws``: source, block, shards (the shard of every time it is taken)."""

    sources: DataFrame
    draws: DataFrame


def plan_mix(
    documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE, shards: int = 16, seed: int = 11
) -> Mix:
    """Targets and drawn blocks for documents with the columns doc_id, text and source.

    Weights go to the sources by code point, a null source last, and repeat. ``total_share`` is the size of the mix
    as a share of all words. An empty table gives an empty plan.
    """
    spark = documents.sparkSession
    found = (
        documents.groupBy("source", block_of(F.col("doc_id")).alias("block")).agg(F.sum(word_count(F.col("text"))).alias("size")).toPandas()
    )
    known = sorted(found["source"].dropna().unique())
    names = known + [None] * bool(found["source"].isna().any())
    place = {name: i for i, name in enumerate(known)}
    found["place"] = [place.get(name, len(known)) for name in found["source"]]
    found = found.sort_values(["place", "block"])
    groups = [group for _, group in found.groupby("place")]
    sizes = [int(group["size"].sum()) for group in groups]
    shares = targets(sizes, [w for w, _ in zip(cycle(weights), names, strict=False)], total_share * sum(sizes))
    times = [draw_blocks(group["size"].to_numpy(), target) for group, target in zip(groups, shares, strict=True)]
    rng = np.random.default_rng(seed)
    quotas = split_quotas(np.array([int(t.sum()) for t in times], np.int64), shards, rng) if names else np.zeros((shards, 0), int)
    draws = []
    for k, (name, group, taken) in enumerate(zip(names, groups, times, strict=True)):
        drawn = rng.permutation(np.repeat(group["block"].to_numpy(), taken))
        given: dict[int, list[int]] = {}
        for block, shard in zip(drawn.tolist(), np.repeat(np.arange(shards), quotas[:, k]).tolist(), strict=True):
            given.setdefault(block, []).append(shard)
        draws += [(name, block, given[block]) for block in sorted(given)]
    return Mix(
        spark.createDataFrame(list(zip(names, sizes, shares, strict=True)), "source string, source_size long, target double"),
        spark.createDataFrame(pd.DataFrame(draws, columns=["source", "block", "shards"]), "source string, block int, shards array<int>")
        if draws
        else spark.createDataFrame([], "source string, block int, shards array<int>"),
    )


def with_draws(documents: DataFrame, draws: DataFrame) -> DataFrame:
    """Documents with ``drawn_shards``, the shard of every time the mix takes them; null for those it leaves out."""
    drawn = F.broadcast(draws.select(F.col("source").alias("drawn_source"), F.col("block").alias("drawn_block"), F.col("shards").alias("drawn_shards")))
    same = documents["source"].eqNullSafe(drawn["drawn_source"]) & (block_of(documents["doc_id"]) == drawn["drawn_block"])
    return documents.join(drawn, same, "left").drop("drawn_source", "drawn_block")


def mix(documents: DataFrame, shards: int = 16, **settings) -> DataFrame:
    """The mixed documents with the columns they came with; one taken twice is there twice.

    Rows are ordered by shard and shuffled within it, over as many tasks as their size needs. Columns whose names start
    with ``drawn_`` are not allowed.
    """
    plan = plan_mix(documents, shards=shards, **settings)
    taken = with_draws(documents, plan.draws).where("drawn_shards is not null")
    rows = taken.withColumn("drawn_shards", F.explode("drawn_shards")).withColumn("drawn_order", F.xxhash64("doc_id", "drawn_shards", F.lit("order")))
    mixed = rows.repartitionByRange("drawn_shards", "drawn_order").sortWithinPartitions("drawn_shards", "drawn_order")
    return mixed.select(*documents.columns)


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of every document, beside its source's size and target, and the shards it goes to."""
    documents = read_table(spark, root, "documents").select("doc_id", "source", "text")
    plan = plan_mix(documents)
    sources = F.broadcast(plan.sources.withColumnRenamed("source", "named"))
    sized = with_draws(documents, plan.draws).withColumn("size", word_count(F.col("text")))
    taken = F.col("size") * F.coalesce(F.size("drawn_shards"), F.lit(0))
    return sized.join(sources, F.col("source").eqNullSafe(F.col("named")), "left").select(
        "doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"), F.col("drawn_shards").alias("shards")
    )
