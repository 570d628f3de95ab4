"""Exact search for the vectors with the highest inner product.

Vectors are compared block by block. The means and deviations of a vector's segments bound its distance to a query
from below, and with the norms its inner product from above. A coarse split into few segments rules out most vectors,
finer ones most of the rest, and only the survivors get their exact score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from draftline.llm.labelled import read_table

QUERY_BLOCK = 2048
VECTOR_BLOCK = 8192
SEGMENTS = (2, 8)


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null or empty, and without null or non-finite components."""
    wide = vector.cast("array<double>")
    finite = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & (F.size(wide) > 0), F.lit(False))


def segment_traits(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Segment means and deviations, scaled so that the dot product of two rows bounds that of the vectors from above.

    Within a segment of ``n`` components the product is ``n`` times the product of the means plus the covariance, which
    is at most the product of the deviations.
    """
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    return np.concatenate([np.stack([p.mean(1), p.std(1)], 1) * math.sqrt(p.shape[1]) for p in parts], 1)


def best_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
    """(query id, vector id, score) of each query's ``k`` best vectors of a block, ties to the smaller id."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    exact = vectors.astype(float)
    levels = [(segment_traits(queries.astype(float), s), segment_traits(exact, s)) for s in SEGMENTS]
    slack = 1e-9 * (1 + np.linalg.norm(queries.astype(float), axis=1) * np.linalg.norm(exact, axis=1).max(initial=0))
    for row, query in enumerate(queries):
        coarse = levels[0][1] @ levels[0][0][row]
        first = np.argpartition(-coarse, min(4 * k, len(ids) - 1))[: 4 * k + 1]
        first = first[ids[first] != query_ids[row]]
        scores = np.sort(vectors[first] @ query)
        floor = scores[-k] - slack[row] if len(scores) >= k else -np.inf
        left = np.flatnonzero(coarse >= floor)
        for asked, stored in levels[1:]:
            left = left[stored[left] @ asked[row] >= floor]
        left = left[ids[left] != query_ids[row]]
        scores = vectors[left] @ query
        for i in np.argsort(-scores, kind="stable")[:k]:
            yield int(query_ids[row]), int(ids[left[i]]), int(scores[i])


def top_products(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """For each query its ``k`` vectors with the highest inner product, itself left out: query_id, rank, vec_id, score.

    Both tables have the columns vec_id and vector, integers of one length; rows of equal id are taken for one vector.
    Query blocks meet vector blocks of bounded size, and every pair of blocks is a task that can run anywhere.
    """
    counts = queries.agg(F.count("*")).first()[0], vectors.agg(F.count("*")).first()[0]
    high, wide = max(1, math.ceil(counts[0] / QUERY_BLOCK)), max(1, math.ceil(counts[1] / VECTOR_BLOCK))
    across = F.sequence(F.lit(0), F.lit(wide - 1)).cast("array<long>")
    down = F.sequence(F.lit(0), F.lit(high - 1)).cast("array<long>")
    asked = queries.withColumn("high", F.pmod(F.xxhash64("vec_id"), F.lit(high))).withColumn("wide", F.explode(across))
    stored = vectors.withColumn("wide", F.pmod(F.xxhash64("vec_id"), F.lit(wide))).withColumn("high", F.explode(down))

    def meet(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        right = right.drop_duplicates("vec_id")
        left = left.drop_duplicates("vec_id")
        rows = (
            best_in_block(left["vec_id"].to_numpy(), np.stack(left["vector"]), right["vec_id"].to_numpy(), np.stack(right["vector"]), k)
            if len(left) and len(right)
            else ()
        )
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

    found = asked.groupBy("high", "wide").cogroup(stored.groupBy("high", "wide")).applyInPandas(meet, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten best matches of every hundredth embedding, by the inner product of components in 1024ths."""
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * 1024))
    vectors = read_table(spark, root, "embeddings").where(usable(F.col("embedding"))).select("vec_id", whole.alias("vector"))
    return top_products(vectors.where("vec_id % 100 = 0"), vectors, k)
