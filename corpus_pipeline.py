"""Prepare a corpus for training: from raw documents to the piece ids of a balanced, clean mix.

``run(spark, root)`` reads ``documents`` and ``labels`` below ``root`` and passes the documents through ``STAGES``.
Each stage is written as Parquet before the next one reads it, so a lost executor costs no more than its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftline.llm.jaccard_join import hash_slot, id_slots, jaccard_groups
from draftline.llm.labelled import read_table
from draftline.llm.personal_data import redacted, train_field
from draftline.llm.source_mixing import mix
from draftline.llm.subword_encoding import encoded_documents
from draftline.llm.toxicity import fit, toxicity
from draftline.session import scratch_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones among them, holds for toxic are left out."""
    model = fit(docs, read_table(spark, root, "labels"))
    return docs.where(toxicity(F.col("text"), model) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of documents with at least 80 % of their five-word shingles in common the smallest id stays.

    Documents without words or without an id stay. Rows that repeat an id are one document and stay or go together.
    """
    groups = jaccard_groups(docs.select(F.col("doc_id").alias("id"), "text"), size=5, percent=80)
    copies = groups.where("id != component_id").select(F.col("id").alias("doc_id")).checkpoint()
    # Most documents share no slot with a copy and stay where they are; only the others are joined by id.
    slots = id_slots(copies)
    on_slot = hash_slot("doc_id") == slots["slot"]
    unsure = docs.join(slots, on_slot, "left_semi").join(copies, "doc_id", "left_anti")
    return docs.join(slots, on_slot, "left_anti").union(unsure.select(docs.columns))


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers give way to their kind in brackets."""
    clean = docs.withColumn("text", redacted(F.col("text"), train_field()))
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sources take their target shares; documents of a source that is to grow are there twice."""
    return mix(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Piece ids of every document of the mix."""
    return encoded_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("pieces", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = scratch_dir(spark, name)
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
