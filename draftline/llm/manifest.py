"""A Merkle manifest of a dataset: one digest that stands for all rows, and for each row the proof that it is among them.

The rows of a source are leaves in the order of their ids. Every node carries the interval of leaf ranks that it covers,
and each sixteen neighbours get a parent that covers their intervals. The roots of the sources are the leaves of one
more tree. Proofs go down from its root: at each level a node finds its parent by the bucket that their intervals share,
and its siblings are what remains of the parent's interval without its own. Only nodes carry proofs from task to task;
those of the leaves are made where they are used. So no source is gathered in one task, however many rows it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from draftline.session import checkpoint_root

#: A parent has up to two to this power children.
FANOUT_BITS = 4
#: What a leaf is made of, in this order.
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
#: A node's siblings at each level up to the root, and the roots that it leads to.
PROOF = ["path", "subroot", "root"]


def digest(content: Column) -> Column:
    return F.sha2(content.cast("binary"), 256)


def leaf_digest(*fields: Column) -> Column:
    """Digest of a row: each field as its length in bytes, a colon and its text, or a dash if it is null."""
    texts = [field.cast("string") for field in fields]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def ranked(leaves: DataFrame, key: str) -> DataFrame:
    """Turn ``key`` into lo and hi, both the rank from 0 of a leaf in its part; equal keys go by their digests.

    Rows are dealt by ranges, so a large part spreads over tasks. A leaf's rank is its place among the rows of its part
    in its own task, plus the rows of that part in earlier tasks.
    """
    checkpoint_root(leaves.sparkSession)
    order = ["part", key, "digest"]
    placed = leaves.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    # The id grows by one from row to row of a task; its upper bits are the task's number.
    placed = placed.withColumn("at", F.monotonically_increasing_id()).withColumn("task", F.shiftright("at", 33))
    runs = placed.groupBy("task", "part").agg(F.min("at").alias("start"), F.count("*").alias("rows"))
    earlier = F.sum("rows").over(Window.partitionBy("part").orderBy("task")) - F.col("rows")
    runs = runs.select("task", "part", (earlier - F.col("start")).alias("shift"))
    rank = F.col("at") + F.col("shift")
    return placed.join(runs, ["task", "part"]).withColumns({"lo": rank, "hi": rank}).drop("task", "at", "shift", key).checkpoint()


def bucket(level: int) -> Column:
    """What the intervals of a node of this level and of all below it share."""
    return F.shiftright("lo", FANOUT_BITS * level)


def parents(nodes: DataFrame, level: int) -> DataFrame:
    """Nodes of ``level`` with their children; a part's only node gets none."""
    children = F.sort_array(F.collect_list(F.struct("lo", "hi", "digest")))
    runs = nodes.groupBy("part", bucket(level).alias("bucket")).agg(children.alias("children"))
    return runs.where("bucket > 0 or size(children) > 1").select(
        "part",
        F.col("children")[0]["lo"].alias("lo"),
        F.element_at("children", -1)["hi"].alias("hi"),
        digest(F.concat_ws("", "children.digest")).alias("digest"),
        "children",
    )


def tree(leaves: DataFrame) -> list[DataFrame]:
    """The nodes by level: part, lo, hi, digest, and above the leaves their children."""
    levels = [leaves]
    while not (above := parents(levels[-1], len(levels)).checkpoint()).isEmpty():
        levels.append(above)
    return levels


def tops(levels: list[DataFrame]) -> DataFrame:
    """part, level, digest: the root of each part."""
    firsts = [nodes.where("lo = 0").select("part", F.lit(level).alias("level"), "digest") for level, nodes in enumerate(levels)]
    every = firsts[0]
    for nodes in firsts[1:]:
        every = every.unionByName(nodes)
    return every.groupBy("part").agg(F.max("level").alias("level"), F.max_by("digest", "level").alias("digest"))


def siblings(node: Column, children: Column) -> Column:
    """Digests of the parent's other children: those before the node's interval, and those after it."""

    def joined(kept) -> Column:
        return F.concat_ws("", F.transform(F.filter(children, kept), lambda child: child["digest"]))

    return F.struct(joined(lambda child: child["hi"] < node["lo"]).alias("left"), joined(lambda child: child["lo"] > node["hi"]).alias("right"))


def proofs(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The leaves with the proof of each; ``roots`` has the proof of every part's root, and its level."""
    known = None
    for level in range(len(levels) - 1, -1, -1):
        nodes = levels[level]
        found = nodes.where("lo = 0").join(roots.where(F.col("level") == level).drop("level"), "part")
        if known is not None:
            above = known.select("part", bucket(level + 1).alias("bucket"), F.struct("lo", "hi").alias("outer"), F.col("children").alias("among"), *PROOF)
            inside = (F.col("outer.lo") <= F.col("lo")) & (F.col("hi") <= F.col("outer.hi"))
            below = nodes.withColumn("bucket", bucket(level + 1)).join(above, ["part", "bucket"]).where(inside)
            step = F.array(siblings(F.struct("lo", "hi"), F.col("among")))
            found = found.unionByName(below.withColumn("path", F.concat(step, "path")).select(found.columns))
        known = found
    return known


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with the siblings of ``path``."""
    return F.aggregate(path, leaf, lambda node, level: digest(F.concat(level["left"], node, level["right"])))


def manifest(leaves: DataFrame) -> DataFrame:
    """Prove every leaf: adds path (siblings to the left and right, from the leaf up), subroot and root.

    ``leaves`` has source, doc_id and digest; other columns are kept unless they are called part, lo or hi. Null sources
    come first, the others in the order of their UTF-8 bytes. Rows that repeat an id are leaves of their own, ordered by
    digest. An empty table gives no rows.
    """
    by_source = tree(ranked(leaves.withColumn("part", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).withColumn("key", F.col("doc_id")), "key"))
    subroots = tops(by_source).checkpoint()
    whole = tree(ranked(subroots.select(F.lit("").alias("part"), F.col("part").alias("key"), "digest", F.col("part").alias("of")), "key"))
    root = tops(whole).select("part", "level", F.array().cast("array<struct<left:string,right:string>>").alias("path"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    sources = proofs(whole, root).select(F.col("of").alias("part"), "path", F.col("digest").alias("subroot"), "root")
    return proofs(by_source, sources.join(subroots.select("part", "level"), "part")).drop("part", "lo", "hi")


def verified_copies(documents: DataFrame, received: str = "received") -> DataFrame:
    """Check texts that were copied elsewhere, in the column ``received``, against the manifest of ``documents``.

    Returns each document's leaf, subroot, root and a digest of its proof, the root that the received text leads to with
    that proof, and whether it is the same. A null text differs from an empty one.
    """
    original = leaf_digest(*[F.col(name) for name in FIELDS])
    copy = leaf_digest(*[F.col(received if name == "text" else name) for name in FIELDS])
    proven = manifest(documents.select("doc_id", "source", original.alias("digest"), copy.alias("copy")))
    others = F.transform("path", lambda level: F.concat(level["left"], level["right"]))
    checked = proven.withColumn("folded_root", folded(F.col("copy"), F.col("path")))
    return checked.select(
        "doc_id",
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        digest(F.concat_ws("", others)).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
