"""Labelled documents for training and the fifth of them that is held out for testing."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def held_out(doc_id: str) -> Column:
    """Whether a document is kept from training: the CRC-32 of its id as text is divisible by five."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def labelled_rows(documents: DataFrame, labels: DataFrame, label: str, max_texts: int) -> DataFrame:
    """At most ``max_texts`` labelled documents of each class, outside the held-out fifth, as columns text and label.

    The documents are those with the smallest hashed ids, so reruns agree. Rows with a null id or label are no
    examples. The bound keeps what one classifier learns from independent of the size of the corpus.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & ~held_out("doc_id")).select(
        "doc_id", F.col(label).cast("int").alias("label")
    )
    picked = [
        known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts) for value in (0, 1)
    ]
    chosen = F.broadcast(picked[0].unionByName(picked[1]))
    return documents.select("doc_id", "text").join(chosen, "doc_id").where("text is not null")


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, max_texts: int) -> pd.DataFrame:
    """The ``labelled_rows`` in order on the driver."""
    rows = labelled_rows(documents, labels, label, max_texts).toPandas()
    return rows.sort_values(["doc_id", "text"]).reset_index(drop=True)
