"""How the filters of a corpus interact: what each one removes in every order in which they could run.

Whether a document is removed by a filter, or already was by an earlier one, depends only on the set of filters that it
fails. Each such set therefore maps to one wide number whose 64-bit fields hold what every step of every order does with
the document. The numbers of a part of the corpus are added up, and the fields of the sum are the counts of all steps.
A field counts documents, so it cannot overflow into the next one.
"""

from __future__ import annotations

import re
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from draftline.llm.labelled import read_table

#: A: few words, B: words that repeat, C: many capitals, D: signs of code or markup, E: the text of another document.
FILTERS = "ABCDE"
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3
SIGNS = re.compile(r"[#$%&*|]")
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))

ORDERS = ["".join(order) for order in permutations(FILTERS)]
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
FIELD_BYTES = 8
AUDIT = "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in [*COUNTS, "shapley"])


def failed_by_text(text: str | None) -> int:
    """The filters A to D that a text fails, as bits; a null text is empty."""
    text = text or ""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    few = len(words) < LEAST_WORDS
    repeats = 100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words)
    capitals = 100 * (len(raw) - len(raw.translate(None, CAPITALS))) > MOST_CAPITALS_PERCENT * len(text)
    return few | repeats << 1 | capitals << 2 | bool(SIGNS.search(text)) << 3


@F.pandas_udf(IntegerType())
def failed_filters(texts: pd.Series) -> pd.Series:
    return texts.map(failed_by_text, na_action=None).astype("int32")


def failure_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """part, failed, good, toxic, rows: documents by language, failed filters (as bits) and labels.

    A document without a language is in the part "". One without a label is neither good nor toxic; of repeated labels
    any positive one counts. A text is a copy if a smaller ``doc_id`` has the same one, and a null id is the smallest;
    of rows that repeat both, all but one are copies. No text is joined or gathered: rows with equal texts are counted
    in each task first, and only the counts meet.
    """
    known = labels.groupBy("doc_id").agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    checked = documents.select(
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("part"),
        failed_filters("text").alias("failed"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("same"),
    )
    kind = ["part", "failed", "good", "toxic"]
    labelled = checked.join(known, "doc_id", "left").fillna(False, ["good", "toxic"])
    texts = labelled.groupBy("same", *kind).agg(F.count("*").alias("rows"), F.min(F.struct("doc_id")).alias("first"))
    # One row a text remains for each language and label, so a text with many copies is small here.
    firsts = texts.groupBy("same").agg(F.min(F.struct("first", *kind)).alias("original")).select("original.*")
    originals = firsts.groupBy(*kind).agg(F.count("*").alias("rows"))
    copy = F.lit(1 << FILTERS.index("E"))
    every = texts.groupBy(*kind).agg(F.sum("rows").alias("rows"))
    copies = every.withColumn("failed", F.col("failed").bitwiseOR(copy)).unionByName(
        originals.select("part", F.col("failed").bitwiseOR(copy).alias("failed"), "good", "toxic", (-F.col("rows")).alias("rows"))
    )
    return originals.unionByName(copies).groupBy(*kind).agg(F.sum("rows").alias("rows")).where("rows > 0")


def packed(failed: int, good: bool, toxic: bool) -> int:
    """What every step of every order does with a document, as one number with a field for each count of each step."""
    fields = []
    for order in ORDERS:
        gone = False
        for letter in order:
            bit = 1 << FILTERS.index(letter)
            fails = bool(failed & bit)
            removed = fails and not gone
            gone = gone or fails
            fields += [not gone, removed, fails and not removed, failed == bit, removed and good, removed and toxic]
    return int.from_bytes(np.array(fields, f"<u{FIELD_BYTES}").tobytes(), "little")


def unpacked(total: int) -> np.ndarray:
    """The counts by order, step and kind of count."""
    size = len(ORDERS) * len(FILTERS) * len(COUNTS)
    return np.frombuffer(total.to_bytes(FIELD_BYTES * size, "little"), "<i8").reshape(len(ORDERS), len(FILTERS), -1)


def audit_part(counts: pd.DataFrame) -> pd.DataFrame:
    """All steps of all orders for one part, from at most 128 rows: one for each set of failed filters and labels."""
    total = sum(int(row.rows) * packed(row.failed, row.good, row.toxic) for row in counts.itertuples())
    steps = pd.DataFrame(unpacked(total).reshape(-1, len(COUNTS)), columns=COUNTS)
    steps.insert(0, "part", counts["part"].iloc[0])
    steps.insert(1, "filter_order", np.repeat(ORDERS, len(FILTERS)))
    steps.insert(2, "step", np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(ORDERS)))
    letters = pd.Series(list("".join(ORDERS)))
    return steps.assign(shapley=steps["removed"].groupby(letters).transform("sum"))


def filter_interactions(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """For each part, order of the filters and step: documents kept, removed, and lost by label.

    ``redundant`` fail the step's filter but were removed before, ``unique_fails`` fail no other filter, and ``shapley``
    adds up what the filter removes over all orders. An empty table has no parts.
    """
    return failure_counts(documents, labels).groupBy("part").applyInPandas(audit_part, AUDIT)


def document_filters(spark: SparkSession, root: str) -> DataFrame:
    """The audit of five filters over all documents, by language."""
    return filter_interactions(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
