"""The corpus operators applied to whole tables, each as a function of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.archive import archive_pages
from dugout.llm.common import read_table
from dugout.llm.divergence import source_divergence
from dugout.llm.exact import exact_copies, fold_ascii
from dugout.llm.filter_audit import audit_filters
from dugout.llm.lines import drop_repeated_passages
from dugout.llm.mixing import mix_sources, words_taken
from dugout.llm.neardup import near_duplicates
from dugout.llm.neighbours import nearest_neighbours
from dugout.llm.packing import pack_documents
from dugout.llm.quality import score_quality
from dugout.llm.sharding import assign_shards
from dugout.llm.toxicity import score_toxicity
from dugout.llm.vectors import near_vectors


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without passages that an earlier document has, and how many went."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_passages(docs, removed_col="removed")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document, and which document of each class stays."""
    return near_duplicates(read_table(spark, folder, "documents"))


def classify_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score of every document, learned from the labelled ones outside the held-out fold."""
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens in as few sequences of 1,024 as possible: one row per piece."""
    return pack_documents(spark, read_table(spark, folder, "documents"))


def detect_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score of every document, learned from the labelled ones outside the held-out fold."""
    return score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are copies of each other up to the case of A-Z, and which one stays."""
    docs = read_table(spark, folder, "documents")
    return exact_copies(docs, carry={"text_sha256": F.sha2(fold_ascii(docs["text"]), 256)})


def link_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """How many vectors have a cosine of 0.9 or more with each vector, and its component."""
    return near_vectors(read_table(spark, folder, "embeddings"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place among 24 shards, and its shard if there were 25."""
    return (assign_shards(read_table(spark, folder, "documents"), 24)
            .withColumn("law", F.lit("key")))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, by the sources' weights."""
    mix = mix_sources(read_table(spark, folder, "documents"))
    return words_taken(mix).select("doc_id", "size", "source_size", "target", "taken")


def archive_web_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as WARC records in ZIP packages and read back from them."""
    return archive_pages(read_table(spark, folder, "pages")).drop("payload")


def audit_filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each language, step by step in every order."""
    return audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def compare_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far apart the sources of each language are, and the terms that set each apart."""
    return source_divergence(read_table(spark, folder, "documents"))


def search_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors["vec_id"] % 50 == 0)
