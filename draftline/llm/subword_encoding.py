"""Encode texts into the ids of a SentencePiece byte-pair model, and back.

No piece reaches over a space that follows another character, nor from a letter to a sign, so a text splits into short
units and each distinct unit needs encoding once. The lattice of the units is relational: their substrings are joined to the piece
table, the matches are grouped by unit, and a Spark ``aggregate`` folds them into the unit's pieces. For a byte-pair
model the fold applies the best merge in each step, as the model itself does; the highest sum of scores would be
another segmentation. The most frequent units, up to a fixed number, go to all tasks as a dictionary. Units that are
rarer than that or very long are merged by the same rule where they occur, so no text ever crosses the network.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from draftline.llm.labelled import read_table
from draftline.llm.words import Memo
from draftline.session import checkpoint_root

SPACE = "▁"
LETTERS = "0-9A-Za-zÀ-ÖØ-öø-ɏ"
# Spaces and signs with the letters and digits after them; an underscore after letters holds on to all that follows.
UNIT = f"\n|{SPACE}*[^{SPACE}\n{LETTERS}]*(?:[{LETTERS}]+_[^{SPACE}\n]*|[{LETTERS}]+)|{SPACE}*[^{SPACE}\n{LETTERS}]+|{SPACE}+"
DICTIONARY_UNITS = 1 << 17
COUNTED_UNITS = 200_000
#: Units whose ids a task remembers.
RARE_UNITS = 200_000
#: Texts whose ids a worker holds at once.
CHUNK_ROWS = 500
LONGEST_UNIT = 32


@dataclass
class PieceTable:
    """Pieces by id, the rank of each for merging (lower first), its id, and the id of byte 0.

    Characters without a piece are written as their bytes.
    """

    pieces: list[str]
    ranks: dict[str, int]
    numbers: dict[str, int]
    first_byte: int

    def ids(self, parts: list[str]) -> tuple[int, ...]:
        """Ids of a unit's parts."""
        if all(map(self.numbers.__contains__, parts)):
            return tuple(map(self.numbers.__getitem__, parts))
        known = [(self.numbers[p],) if p in self.numbers else tuple(self.first_byte + b for b in p.encode("utf-8", "replace")) for p in parts]
        return tuple(chain.from_iterable(known))

    def written(self) -> list[bytes]:
        """What each piece stands for; nothing for control pieces."""
        texts = [p.replace(SPACE, " ").encode() if p in self.ranks else b"" for p in self.pieces]
        texts[self.first_byte : self.first_byte + 256] = [bytes([b]) for b in range(256)]
        return texts


def load_pieces(model_file: str | None = None) -> PieceTable:
    """The table of a model file; by default piece_bpe_32k.model in the folder that TOKENIZER_DIR names."""
    model = SentencePieceProcessor(model_file=model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    every = range(model.get_piece_size())
    pieces = [model.id_to_piece(i) for i in every]
    plain = [i for i in every if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    if any(re.search(f"[^{SPACE}]{SPACE}|[{LETTERS}][^{LETTERS}_]", pieces[i]) for i in plain):
        raise ValueError("the model has pieces that span two units")
    merges = sorted(plain, key=lambda i: (-model.get_score(i), i))
    ranks = {pieces[i]: rank for rank, i in enumerate(merges)}
    return PieceTable(pieces, ranks, {pieces[i]: i for i in plain}, next(i for i in every if model.is_byte(i)))


def merged(unit: str, ranks: dict[str, int]) -> list[str]:
    """Parts of a unit after all merges: always the pair of neighbours with the lowest rank, the leftmost of equals."""
    if len(unit) > 4 * LONGEST_UNIT:
        return merged_long(unit, ranks)
    parts, never = list(unit), len(ranks)
    pairs = [ranks.get(a + b, never) for a, b in zip(unit, unit[1:], strict=False)]
    while pairs and (best := min(pairs)) < never:
        i = pairs.index(best)
        parts[i] += parts.pop(i + 1)
        del pairs[i]
        if i:
            pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], never)
        if i < len(pairs):
            pairs[i] = ranks.get(parts[i] + parts[i + 1], never)
    return parts


def merged_long(unit: str, ranks: dict[str, int]) -> list[str]:
    """The same with a heap, whose time hardly grows faster than the unit."""
    parts: list[str | None] = list(unit)
    after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
    heap = [(ranks[a + b], i, a, b) for i, (a, b) in enumerate(zip(unit, unit[1:], strict=False)) if a + b in ranks]
    heapq.heapify(heap)
    while heap:
        _, i, a, b = heapq.heappop(heap)
        j = after[i]
        if parts[i] != a or j >= len(parts) or parts[j] != b:
            continue
        parts[i], parts[j], after[i] = a + b, None, after[j]
        if after[j] < len(parts):
            before[after[j]] = i
        for left, right in ((before[i], i), (i, after[i])):
            if left >= 0 and right < len(parts) and (rank := ranks.get(parts[left] + parts[right])) is not None:
                heapq.heappush(heap, (rank, left, parts[left], parts[right]))
    return [p for p in parts if p is not None]


def unit_counts(texts: DataFrame) -> DataFrame:
    """unit, uses: the units of all texts that come up more than once and are short enough for the lattice.

    Tasks count what they read and hand on their counts whenever they hold ``COUNTED_UNITS`` different units.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        split, found = re.compile(UNIT).findall, Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(split(SPACE + text.replace(" ", SPACE)))
                if len(found) > COUNTED_UNITS:
                    yield counted(found)
                    found.clear()
        yield counted(found)

    def counted(found: Counter) -> pd.DataFrame:
        short = {unit: uses for unit, uses in found.items() if len(unit) <= LONGEST_UNIT}
        return pd.DataFrame({"unit": list(short), "uses": list(short.values())}).astype({"unit": object, "uses": "int64"})

    units = texts.where("text != ''").select("text").mapInPandas(count, "unit string, uses long")
    return units.groupBy("unit").agg(F.sum("uses").alias("uses")).where("uses > 1")


def merge_step(cuts: Column, edges: Column) -> Column:
    """Drop the cut inside the best edge that spans two neighbouring parts; without such an edge the cuts stay."""

    def spans_two(edge: Column) -> Column:
        at = F.array_position(cuts, edge["start"])
        return (at > 0) & (F.get(cuts, (at + 1).cast("int")) == edge["end"])

    def without_inner(edge: Column) -> Column:
        return F.array_remove(cuts, F.get(cuts, F.array_position(cuts, edge["start"]).cast("int")))

    best = F.slice(F.filter(edges, spans_two), 1, 1)
    return F.coalesce(F.get(F.transform(best, without_inner), F.lit(0)), cuts)


def unit_pieces(units: DataFrame, table: PieceTable) -> DataFrame:
    """unit, ends: where each of its pieces ends, from the lattice of its substrings that are pieces."""
    spark = units.sparkSession
    longest = max(map(len, table.ranks))
    known = pd.DataFrame([(p, r) for p, r in table.ranks.items() if len(p) > 1], columns=["piece", "rank"])
    pieces = F.broadcast(spark.createDataFrame(known, "piece string, rank int"))
    length = F.char_length("unit")
    starts = units.select("unit", F.explode(F.sequence(F.lit(0), length - 1)).alias("start"))
    more = F.least(F.lit(longest), length - F.col("start"))
    spans = starts.where(length - F.col("start") > 1).select("unit", "start", F.explode(F.sequence(F.lit(2), more)).alias("size"))
    edges = spans.withColumn("piece", F.substring("unit", F.col("start") + 1, F.col("size"))).join(pieces, "piece")
    edge = F.struct("rank", "start", (F.col("start") + F.col("size")).alias("end"))
    lattice = edges.groupBy("unit").agg(F.sort_array(F.collect_list(edge)).alias("edges"))
    steps = F.sequence(F.lit(2), length)
    cuts = F.aggregate(steps, F.sequence(F.lit(0), length), lambda cuts, _: merge_step(cuts, F.col("edges")))
    return lattice.select("unit", F.slice(cuts, 2, LONGEST_UNIT).alias("ends"))


def dictionary(texts: DataFrame, table: PieceTable, size: int = DICTIONARY_UNITS) -> dict[str, tuple[int, ...]]:
    """Ids of the most frequent units, at most ``size`` of them."""
    checkpoint_root(texts.sparkSession)
    counts = unit_counts(texts).checkpoint()
    by_use = counts.groupBy(F.floor(8 * F.log2("uses")).alias("level")).agg(F.count("*").alias("units")).orderBy(F.desc("level")).collect()
    least, total = math.inf, 0
    for row in by_use:
        total += row["units"]
        if total > size:
            break
        least = row["level"]
    frequent = counts.where(F.floor(8 * F.log2("uses")) >= least).select("unit")
    found = unit_pieces(frequent, table).toPandas()
    return {
        unit: table.ids([unit[a:b] for a, b in zip([0, *ends], ends, strict=False)])
        for unit, ends in zip(found["unit"], found["ends"].map(list), strict=True)
    }


def encoder(texts: DataFrame, table: PieceTable):
    """A function from a text column to its piece ids and whether they decode to exactly that text.

    Its dictionary is made for ``texts``. Any text can be encoded, not only those. A null or empty text has no ids.
    """
    shared = texts.sparkSession.sparkContext.broadcast((dictionary(texts, table), table))

    @F.pandas_udf("ids array<int>, restored boolean")
    def encode(columns: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known, table = shared.value
        rare = Memo(lambda unit: known.get(unit) or table.ids(merged(unit, table.ranks)), limit=RARE_UNITS)
        split, written = re.compile(UNIT).findall, table.written()

        def ids(text: str | None) -> list[int]:
            units = split(SPACE + text.replace(" ", SPACE)) if text else ()
            return list(chain.from_iterable(map(rare.__getitem__, units)))

        for column in columns:
            for at in range(0, len(column), CHUNK_ROWS):
                texts = column[at : at + CHUNK_ROWS]
                found, restored = [], []
                for text in texts:
                    some = ids(text)
                    found.append(np.array(some, np.int32))
                    restored.append(decoded(some, written) == (text or ""))
                yield pd.DataFrame({"ids": found, "restored": restored})

    return encode


def decoder(table: PieceTable):
    """A function from a column of piece ids to the text they stand for; null or empty ids give an empty text."""
    written = table.written()

    @F.pandas_udf("string")
    def decode(column: pd.Series) -> pd.Series:
        return pd.Series([decoded(ids, written) if ids is not None else "" for ids in column], dtype=object)

    return decode


def decoded(ids: Iterable[int], written: list[bytes]) -> str:
    """The text of piece ids, without the space that every encoding starts with."""
    return b"".join([written[i] for i in ids]).decode("utf-8", "replace")[1:]


def document_pieces(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Every document's piece ids, their number, and whether they decode to exactly its text."""
    return encoded_documents(read_table(spark, root, "documents"), model_file)


def encoded_documents(documents: DataFrame, model_file: str | None = None) -> DataFrame:
    table = load_pieces(model_file)
    encoded = documents.select("doc_id", encoder(documents.select("text"), table)("text").alias("found")).select("doc_id", "found.*")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", "restored")
