"""Corpus jobs over a folder of tables: each reads its tables, applies one operator and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (
    fill_in_middle,
    hard_negatives,
    jaccard_join,
    mixing,
    packing,
    quality_rules,
    shards,
    substring_dedup,
    toxicity,
    url_filter,
    vector_search,
)
from tidewater.llm.tables import written
from tidewater.sources.tables import landed

TOKENIZER = "word_bpe_49k.json"
TOXIC_FROM = 0.7
URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")]


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten best inner products of every hundredth vector with all others."""
    vectors = written(vector_search.quantised(landed(spark, root, "embeddings")), "vectors")
    return vector_search.top_k(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and whether base and learned rules keep it."""
    docs = landed(spark, root, "documents").select("doc_id", "text")
    rows = written(quality_rules.with_statistics(docs, "statistics").select("doc_id", "statistics"), "statistics")
    labels = landed(spark, root, "labels").select("doc_id", F.col("quality").alias("good"))
    s = F.col("statistics")
    rules = quality_rules.learn(rows.join(labels, "doc_id"))
    return rows.select("doc_id", "statistics.*", quality_rules.base_failed(s).alias("base_failed"), quality_rules.kept(s, rules).alias("kept"))


def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """The place of every piece of every document in sequences of 4096 tokens."""
    pieces = packing.pieces(landed(spark, root, "documents"), tokenizer_path(tokenizers))
    rows = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.packed(written(rows, "pieces"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents, repeated so that small sources gain weight, in random order."""
    return mixing.mixed(landed(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their 4-word shingles."""
    return jaccard_join.near_duplicates(landed(spark, root, "documents"), words=4, percent=85)


def training_shards(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """All documents as token records in a random order of their own, by shard."""
    return shards.training_order(landed(spark, root, "documents"), tokenizer_path(tokenizers))


def held_out(doc_id: Column) -> Column:
    """Every third document, by a checksum of its id; models learn from the others."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def toxicity_model(spark: SparkSession, docs: DataFrame, root: str) -> toxicity.Model:
    """A model fitted to the labelled documents that are not held out."""
    labels = landed(spark, root, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", F.col("toxic").alias("label"))
    return toxicity.train(docs.select("doc_id", "text").join(labels, "doc_id"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is labelled toxic."""
    docs = landed(spark, root, "documents")
    model = toxicity_model(spark, docs, root)
    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity.toxicity(model).alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its URL."""
    pages = landed(spark, root, "pages").select("page_id", "url")
    return url_filter.judged(pages, URL_RULES, url_filter.train(pages))


def gapped_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, by digests of the new text and of the one restored from it."""
    frames = fill_in_middle.framed(landed(spark, root, "documents"))
    return fill_in_middle.with_digests(fill_in_middle.rearranged(frames)).drop("output")


def mined_negatives(embeddings: DataFrame) -> DataFrame:
    """Ten hard negatives for each of the five nearest rows of one label, for every hundredth vector."""
    vectors = written(vector_search.quantised(embeddings, scale=256, keep=["label"]), "vectors")
    return hard_negatives.hard_negatives(vectors, vectors.where("vec_id % 100 = 0"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats passages of earlier ones, and a digest of the rest."""
    rows = substring_dedup.without_repeats(landed(spark, root, "documents"))
    return rows.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
