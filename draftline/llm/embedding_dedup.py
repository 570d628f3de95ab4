"""Near-duplicate embeddings by cosine similarity.

For unit vectors a cosine bound is a bound on the squared distance. A fixed rotation spreads the variance evenly, and
the rotated vectors are split into low-dimensional parts. Two vectors within the bound are within a proportional share
of it in at least one part, so each part is joined by range, in strips as wide as its share, and the union of the
candidates is verified exactly. Each pair is counted in the first part that finds it. Tasks return how many links each
vector has and a spanning forest of them, never the pairs, and strips that hold many vectors are cut into pieces that
meet pairwise, so neither a dense cluster nor a common vector fills one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftline.llm.components import component_ids
from draftline.llm.labelled import read_table
from draftline.llm.topk_search import usable
from draftline.session import checkpoint_root

PARTS = 4
PIECE_ROWS = 8192
TILE = 256
#: Rotated components are rounded to this many steps a unit. Their squared distances are then whole numbers that single
#: precision holds exactly, so every task sees the same distance for a pair.
STEPS = 1024


@cache
def rotation(size: int) -> np.ndarray:
    """A fixed random rotation."""
    return np.linalg.qr(np.random.default_rng(3).normal(size=(size, size)))[0]


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, first by their greatest component so that no square overflows."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotated_steps(units: np.ndarray) -> np.ndarray:
    return np.rint(units @ rotation(units.shape[1]) * STEPS).astype(np.float32)


@cache
def part_limits(size: int, cosine: float) -> list[tuple[slice, float]]:
    """The components of each part and its share of the squared distance, in steps, with room for the rounding."""
    edges = np.linspace(0, size, min(PARTS, size) + 1).astype(int)
    widths = np.diff(edges)
    shares = [math.sqrt((2 - 2 * cosine) * w / size) * STEPS + math.sqrt(w) + 1 for w in widths]
    return [(slice(a, b), share**2) for a, b, share in zip(edges[:-1], edges[1:], shares, strict=True)]


def strips(steps: np.ndarray, cosine: float) -> np.ndarray:
    """The strip of every row of rotated steps in each part: strips of the part's first component, as wide as its range."""
    limits = part_limits(steps.shape[1], cosine)
    return np.stack([steps[:, part.start] // math.sqrt(limit) for part, limit in limits], 1).astype(np.int32)


def linked_pairs(left: np.ndarray, right: np.ndarray, part: int, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``left`` and ``right`` (unit vectors) that link and that ``part`` is the first part to find."""
    a, b = rotated_steps(left), rotated_steps(right)
    limits = part_limits(left.shape[1], cosine)

    def close(rows: np.ndarray, others: np.ndarray, k: int) -> np.ndarray:
        inside, limit = limits[k]
        x, y = rows[:, inside], others[:, inside]
        return (x**2).sum(-1) + (y**2).sum(-1) - 2 * (x * y).sum(-1) <= limit

    inside, limit = limits[part]
    x, y = a[:, inside], b[:, inside]
    # With half the squared lengths as two more components, one product gives minus half the squared distance.
    x = np.column_stack([x, (x**2).sum(1) / -2, np.ones(len(x), np.float32)])
    y = np.column_stack([y, np.ones(len(y), np.float32), (y**2).sum(1) / -2]).T
    for at in range(0, len(a), TILE):
        i, j = np.divmod(np.flatnonzero(x[at : at + TILE] @ y >= np.float32(limit) / -2), len(b))
        for k in range(part):
            new = ~close(a[at + i], b[j], k)
            i, j = i[new], j[new]
        for cut in range(0, len(i), 1 << 16):
            m, n = at + i[cut : cut + (1 << 16)], j[cut : cut + (1 << 16)]
            alike = np.einsum("ij,ij->i", left[m], right[n]) >= cosine
            yield m[alike], n[alike]


def forest(size: int, pairs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each row the smallest row it is connected to."""
    root = np.arange(size)
    changed = True
    while changed:
        before = root.copy()
        for i, j in pairs:
            low = np.minimum(root[i], root[j])
            np.minimum.at(root, root[i], low)
            np.minimum.at(root, root[j], low)
        while (root[root] != root).any():
            root = root[root]
        changed = (root != before).any()
    return root


def cosine_groups(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """vec_id, n_links (other rows linked directly) and component_id (smallest id reachable) of every row.

    ``vectors`` has the columns vec_id and embedding. Equal embeddings meet the others once. A row without a usable
    embedding (null, empty, all zero, or with null or non-finite components) links with nothing. Embeddings of
    different lengths never link.
    """
    checkpoint_root(vectors.sparkSession)
    nonzero = usable(F.col("embedding")) & F.coalesce(F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", F.when(nonzero, F.col("embedding")).alias("embedding"))
    same = rows.where("embedding is not null").groupBy("embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")).checkpoint()
    pieces = max(1, math.ceil(same.count() / 4 / PIECE_ROWS))

    number = np.float32 if dict(same.dtypes)["embedding"] == "array<float>" else np.float64

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby(batch["embedding"].map(len)):
                vectors = np.stack(rows["embedding"]).astype(number)
                yield pd.DataFrame(
                    {
                        "size": size,
                        "first": rows["first"].to_numpy(),
                        "copies": rows["copies"].to_numpy(),
                        "piece": (rows["first"].to_numpy().astype(np.uint64) * np.uint64(0x9E3779B1) % (1 << 32) * np.uint64(pieces) >> np.uint64(32)).astype(np.int32),
                        "vector": [v.tobytes() for v in vectors],
                        "strips": list(strips(rotated_steps(unit(vectors.astype(float))), cosine)),
                    }
                )

    def meetings(k: Column) -> Column:
        """Where a row meets piece ``k``: of its own strip, of the next one as a visitor, and of the one before as a host."""
        strip, piece = F.col("strip"), F.col("piece")
        places = [(strip, F.least(piece, k), F.greatest(piece, k), True), (strip + 1, k, -1 - piece, False), (strip, piece, -1 - k, True)]
        return F.array(*(F.struct(s.alias("strip"), x.alias("x"), y.alias("y"), F.lit(home).alias("home")) for s, x, y, home in places))

    def meet(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        _, part, _, x, y = key
        group = group.sort_values("first")
        units = unit(np.frombuffer(b"".join(group["vector"]), number).reshape(len(group), -1).astype(float))
        ids, copies = group["first"].to_numpy(), group["copies"].to_numpy()
        side = group["home"].to_numpy() if y < 0 else group["piece"].to_numpy() == x
        left = np.flatnonzero(side)
        right = left if x == y else np.flatnonzero(~side)
        links, pairs = np.zeros(len(ids), np.int64), []
        for i, j in linked_pairs(units[left], units[right], int(part), cosine) if len(left) and len(right) else ():
            i, j = left[i], right[j]
            if x == y:
                i, j = i[i < j], j[i < j]
            links += np.bincount(i, copies[j], len(ids)).astype(np.int64) + np.bincount(j, copies[i], len(ids)).astype(np.int64)
            pairs.append((i, j))
        root = forest(len(ids), pairs)
        return pd.DataFrame({"first": ids, "root": ids[root], "links": links})[links > 0]

    schema = "size int, first long, copies long, piece int, vector binary, strips array<int>"
    placed = same.select("first", "copies", "embedding").mapInPandas(place, schema)
    placed = placed.select("size", "first", "copies", "piece", "vector", F.posexplode("strips").alias("part", "strip"))
    meeting = F.explode(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(pieces - 1)), meetings)))
    placed = placed.withColumn("at", meeting).select("size", "part", "at.*", "piece", "first", "copies", "vector")
    found = placed.groupBy("size", "part", "strip", "x", "y").applyInPandas(meet, "first long, root long, links long").checkpoint()
    groups = component_ids(found.select("first", "root"))
    counts = found.groupBy("first").agg(F.sum("links").alias("links"))
    known = (
        same.join(counts, "first", "left")
        .join(groups.withColumnRenamed("id", "first"), "first", "left")
        .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "first").alias("component_id"))
    )
    return rows.join(known, "embedding", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the embeddings, of which the smallest id is kept."""
    groups = cosine_groups(read_table(spark, root, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))
