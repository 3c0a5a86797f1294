"""Prepare a corpus for training: filter, remove near duplicates, mix sources and pack sequences.

Every stage takes (spark, docs, folder of tables) and returns the documents it
keeps, in the columns of ``docs``; the last returns where each piece of a
document lies in the training sequences. :func:`run` writes the result of each
stage as Parquet and reads it again for the next one, so a lost executor never
sets the run back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import jaccard_join, mixing, packing, quality_rules, toxicity
from tidewater.llm.queries import TOXIC_FROM, tokenizer_path, toxicity_model
from tidewater.llm.tables import free_name, written
from tidewater.sources.tables import landed


def without_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    return docs.where(toxicity.toxicity(toxicity_model(spark, docs, root)) < TOXIC_FROM)


def of_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the base rules or the rules learned from quality labels."""
    name = free_name(docs, "_statistics")
    rows = written(quality_rules.with_statistics(docs, name), "quality")
    labels = landed(spark, root, "labels").select("doc_id", F.col("quality").alias("good"))
    rules = quality_rules.learn(rows.select("doc_id", F.col(name).alias("statistics")).join(labels, "doc_id"))
    return rows.where(quality_rules.kept(F.col(name), rules)).drop(name)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of each group that shares 80 % of its 5-word shingles, also among rows with one id or none."""
    key = free_name(docs, "_row")
    rows = written(docs.withColumn(key, F.monotonically_increasing_id()), "rows")
    groups = written(jaccard_join.near_duplicates(rows.select(F.col(key).alias("doc_id"), "text")), "groups")
    gone = groups.where("doc_id <> component_id").select(F.col("doc_id").alias(key))
    if gone.count() <= jaccard_join.BROADCAST_ROWS:
        gone = F.broadcast(gone)
    return rows.join(gone, key, "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat documents so that small sources gain weight, and shuffle them."""
    return mixing.mixed(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place every document in sequences of 4096 tokens."""
    pieces = packing.pieces(docs, tokenizer_path()).drop("ids")
    return packing.packed(written(pieces, "pieces"))


STAGES = [
    ("toxicity", without_toxic),
    ("quality rules", of_quality),
    ("near duplicates", without_near_duplicates),
    ("source mixture", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = landed(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "_"))
    return docs
