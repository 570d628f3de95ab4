"""Groups of texts whose word n-grams overlap, by Jaccard similarity.

Every text is a set of hashed shingles in one global order, rare ones first. Two texts that are similar enough share a
shingle within a short prefix of both. Shingles of a frequent class would bring together many texts that have little
else in common, so for these the prefix is extended by one and pairs of shingles are indexed instead. Texts under one
key are compared with the key's first text, and then with those under the key that are still in another group, so a
large group of near copies costs about one comparison a text, and no link is lost. A sketch of each set bounds how much
two sets differ, which rules out most texts that only come close; long texts have a second sketch that grows with them.
The other candidates are verified exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_hexdigest

from draftline.llm.components import component_ids
from draftline.llm.labelled import read_table
from draftline.llm.words import Memo, ascii_words, in_chunks, mixed, shingle_hashes
from draftline.session import checkpoint_root

#: Hashes are counted in 2**20 classes. A class holds the same share of any corpus, so a shingle that many texts share
#: stands out alike at every size.
CLASS_BITS = 20
CLASS_BLOCK = 1 << 12
#: Texts of up to this many shingles index pairs of frequent ones. Longer texts hold enough rare ones, and a bound on
#: the prefix bounds the pairs.
PAIRED_SIZE = 200
#: 64-bit words of a set's sketch. A difference of up to about as many shingles as the sketch has bits shows in it.
SKETCH_WORDS = 8


def shingle_set(text: str | None, size: int, memo: Memo) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles; of fewer words the whole sequence is the one shingle."""
    return np.unique(shingle_hashes(memo.of(ascii_words(text), np.uint64), size))


def shingle_classes(documents: DataFrame, size: int) -> np.ndarray:
    """How many texts hold a shingle of each class, a class being the upper bits of the hash."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memo, total = Memo(xxh3_64_intdigest), np.zeros(1 << CLASS_BITS, np.int64)
        for batch in in_chunks(batches):
            sets = [shingle_set(text, size, memo) for text in batch["text"]]
            total += np.bincount(class_of(np.concatenate(sets)), minlength=len(total))
        yield pd.DataFrame({"block": np.arange(len(total) // CLASS_BLOCK), "texts": list(total.reshape(-1, CLASS_BLOCK))})

    def add(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"block": group["block"][:1], "texts": [np.sum(np.stack(group["texts"]), axis=0)]})

    schema = "block int, texts array<long>"
    found = documents.select("text").mapInPandas(count, schema).groupBy("block").applyInPandas(add, schema).toPandas()
    return np.concatenate([*found.sort_values("block")["texts"], np.zeros(0, np.int64)]) if len(found) else np.zeros(1 << CLASS_BITS, np.int64)


def class_of(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - CLASS_BITS)).astype(np.int64)


def index_keys(shingles: np.ndarray, classes: np.ndarray, usual: float, percent: int) -> np.ndarray:
    """Keys of which two texts with a similarity of at least ``percent`` share one.

    ``classes`` counts the texts of every class and ``usual`` is the mean.
    """
    n = len(shingles)
    if not n:
        return shingles
    count = classes[class_of(shingles)]
    least = -(-percent * n // 100)
    prefix = n - least + 1
    last = np.partition(count, min(prefix, n - 1))[min(prefix, n - 1)]
    near = np.flatnonzero(count <= last)
    order = near[np.lexsort((shingles[near], count[near]))]
    frequent = count[order] > 20 + 4 * usual
    singles = shingles[order[:prefix]]
    if least < 2 or n * percent > PAIRED_SIZE * 100:
        return singles
    hot = shingles[order[: prefix + 1]][frequent[: prefix + 1]]
    first, second = np.triu_indices(len(hot), 1)
    pairs = mixed(hot[first] * np.uint64(3) + hot[second])
    # A text just above the bound meets both kinds of neighbours, so it has both kinds of keys. So does one that may be
    # similar to a set with single keys only, for which one shingle in common is enough.
    both = n > PAIRED_SIZE or n * percent * percent <= 100 * 100
    return np.concatenate([singles if both else singles[~frequent[:prefix]], pairs])


def parity_sketch(shingles: np.ndarray, words: int = SKETCH_WORDS) -> np.ndarray:
    """For each bit, whether an odd number of shingles falls on it.

    Every bit in which two sketches differ stands for at least one shingle that only one of the sets has.
    """
    bits = np.bincount((shingles & np.uint64(64 * words - 1)).astype(np.int64), minlength=64 * words) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def wide_sketch(shingles: np.ndarray) -> np.ndarray | None:
    """A sketch of at least one bit a shingle, its words a power of two; none if the usual sketch has as many."""
    words = 1 << (max(0, len(shingles) - 1) // 64).bit_length()
    return parity_sketch(shingles, words) if words > SKETCH_WORDS else None


def may_link(n: Column, sketch: Column, other_n: Column, other_sketch: Column, percent: int) -> Column:
    """False only where sizes and sketches prove that two sets are less than ``percent`` similar."""
    differ = sum((F.bit_count(sketch[i].bitwiseXOR(other_sketch[i])) for i in range(SKETCH_WORDS)), F.lit(0))
    return (100 * n >= percent * other_n) & (100 * other_n >= percent * n) & ((100 + percent) * differ <= (100 - percent) * (n + other_n))


def may_link_wide(n: Column, wide: Column, other_n: Column, other_wide: Column, percent: int) -> Column:
    """The same for wide sketches, of which one may be twice as wide. True where a set has none."""

    def folded(sketch: Column, other: Column) -> Column:
        half = (F.size(sketch) / 2).cast("int")
        halves = F.zip_with(F.slice(sketch, 1, half), F.slice(sketch, half + 1, half), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(sketch) > F.size(other), halves).otherwise(sketch)

    bits = F.zip_with(folded(wide, other_wide), folded(other_wide, wide), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differ = F.aggregate(bits, F.lit(0), lambda total, some: total + some)
    return F.coalesce((100 + percent) * differ <= (100 - percent) * (n + other_n), F.lit(True))


def signatures(documents: DataFrame, size: int, percent: int, classes: np.ndarray) -> DataFrame:
    """id, n_shingles, a hash of the whole set (null if empty), its sketches, and the index keys of every text."""

    usual = float(classes.mean())
    shared = documents.sparkSession.sparkContext.broadcast(classes.astype(np.int32) if classes.max(initial=0) < 1 << 31 else classes)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memo = Memo(xxh3_64_intdigest)
        for batch in in_chunks(batches):
            sets = [shingle_set(text, size, memo) for text in batch["text"]]
            yield pd.DataFrame(
                {
                    "id": batch["id"],
                    "n_shingles": [len(s) for s in sets],
                    "same": [xxh3_128_hexdigest(s.tobytes()) if len(s) else None for s in sets],
                    "sketch": [parity_sketch(s) for s in sets],
                    "wide": [wide_sketch(s) for s in sets],
                    "keys": [index_keys(s, shared.value, usual, percent).view(np.int64) for s in sets],
                }
            )

    return documents.mapInPandas(sign, "id long, n_shingles long, same string, sketch array<long>, wide array<long>, keys array<long>")


def id_slots(ids: DataFrame) -> DataFrame:
    """The slots that a column of ids falls on, of 2**20, for a broadcast: rows on no such slot need no join by id."""
    return F.broadcast(ids.select(hash_slot(ids.columns[0]).alias("slot")).distinct())


def hash_slot(name: str) -> Column:
    return F.pmod(F.xxhash64(name), F.lit(1 << 20))


def plausible(pairs: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) without those that the wide sketches of two long texts rule out."""
    long_texts = signed.where("wide is not null").select("id", "n_shingles", "wide")
    long_texts = long_texts.join(id_slots(pairs.select(F.explode(F.array("a", "b")))), hash_slot("id") == F.col("slot"), "left_semi").dropDuplicates(["id"])
    left = long_texts.toDF("a", "n_a", "wide_a")
    right = long_texts.toDF("b", "n_b", "wide_b")
    possible = may_link_wide(F.col("n_a"), F.col("wide_a"), F.col("n_b"), F.col("wide_b"), percent)
    return pairs.join(left, "a", "left").join(right, "b", "left").where(possible).select("a", "b")


def similar(pairs: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose texts are at least ``percent`` similar."""

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memo, last, left = Memo(xxh3_64_intdigest), None, None
        for batch in batches:
            keep = []
            for a, text_a, text_b in zip(batch["a"], batch["text_a"], batch["text_b"], strict=True):
                if a != last:
                    last, left = a, shingle_set(text_a, size, memo)
                right = shingle_set(text_b, size, memo)
                common = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * common >= percent * (len(left) + len(right) - common))
            yield batch.loc[keep, ["a", "b"]]

    # Only texts that may be in a pair cross the network.
    pairs = pairs.checkpoint()
    documents = documents.join(id_slots(pairs.select(F.explode(F.array("a", "b")))), hash_slot("id") == F.col("slot"), "left_semi")
    texts = pairs.join(documents.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    return texts.join(documents.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a").mapInPandas(verify, "a long, b long")


def jaccard_groups(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """id, n_shingles and component_id of every row of ``documents`` (id long, text).

    Two texts link if their sets of ``size``-word shingles are at least ``percent`` similar; component_id is the
    smallest id reachable by links. A text without words, or null, has no shingles and stays alone. Rows of one id are
    taken for one document, and a null id stays alone. An empty table gives an empty one.
    """
    checkpoint_root(documents.sparkSession)
    documents = documents.select("id", "text")
    signed = signatures(documents, size, percent, shingle_classes(documents, size)).checkpoint()
    classes = signed.where("same is not null and id is not null").groupBy("same").agg(F.min("id").alias("id"))
    shown = signed.join(classes.select("id"), "id", "left_semi").select("id", F.explode("keys").alias("key"))
    # Dealt by key once: the aggregate and the join below both read this exchange.
    shown = shown.where("key is not null").repartition("key")
    first = shown.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first != last")
    shared = shown.join(first.select("key", "first"), "key").checkpoint()

    sketches = signed.join(classes.select("id"), "id", "left_semi").select("id", "n_shingles", "sketch").dropDuplicates(["id"])
    other_sketches = sketches.select(*(F.col(c).alias(f"other_{c}") for c in sketches.columns))
    possible = may_link(F.col("n_shingles"), F.col("sketch"), F.col("other_n_shingles"), F.col("other_sketch"), percent)

    to_first = shared.where("id != first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    to_first = to_first.join(sketches, F.col("b") == F.col("id")).join(other_sketches, (F.col("a") == F.col("other_id")) & possible).select("a", "b").checkpoint()
    links = similar(plausible(to_first, signed, percent), documents, size, percent).checkpoint()
    groups = component_ids(links)
    placed = shared.join(groups, "id", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    apart = placed.groupBy("key").agg(F.min("component_id").alias("low"), F.max("component_id").alias("high")).where("low != high").select("key")
    open_rows = placed.join(apart, "key").select("key", "id", "component_id").join(sketches, "id")
    other = open_rows.select("key", *(F.col(c).alias(f"other_{c}") for c in open_rows.columns if c != "key"))
    apart_pair = (F.col("id") < F.col("other_id")) & (F.col("component_id") != F.col("other_component_id"))
    rest = open_rows.join(other.withColumnRenamed("key", "other_key"), (F.col("key") == F.col("other_key")) & apart_pair & possible)
    rest = rest.select(F.col("id").alias("a"), F.col("other_id").alias("b")).distinct().join(to_first, ["a", "b"], "left_anti").checkpoint()
    more = similar(plausible(rest, signed, percent), documents, size, percent)
    joined = component_ids(groups.select(F.col("id").alias("a"), F.col("component_id").alias("b")).union(more))
    of_class = classes.withColumnRenamed("id", "shown").join(joined.withColumnRenamed("id", "shown"), "shown", "left")
    found = signed.select("id", "n_shingles", "same").join(of_class.select("same", F.coalesce("component_id", "shown").alias("component_id")), "same", "left")
    return found.select("id", "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose three-word shingles are at least 90 % similar."""
    documents = read_table(spark, root, "documents").select(F.col("doc_id").alias("id"), "text")
    return jaccard_groups(documents, size=3, percent=90).withColumnRenamed("id", "doc_id")
