"""From crawled documents to packed training sequences.

Each stage takes the documents that the one before it kept, as a table with
the columns of ``documents``; the last one returns the packed pieces.

    python corpus_pipeline.py <tables folder>
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.common import read_table, stored, without_ids
from dugout.llm.lines import drop_repeated_passages
from dugout.llm.mixing import mixed_texts
from dugout.llm.neardup import near_duplicates
from dugout.llm.packing import pack_documents
from dugout.llm.quality import keep_good
from dugout.session import build_session, scratch_path


def _count_characters(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from the table ``labels``."""
    return keep_good(docs, read_table(spark, folder, "labels"))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take passages out of documents that an earlier document has, too."""
    return _count_characters(drop_repeated_passages(docs))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()))
    classes = near_duplicates(rows, row_col="_row")
    return without_ids(rows, "_row", classes.where("not kept").select("_row")).drop("_row")


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample and repeat documents so that each source has its share of the words."""
    return _count_characters(mixed_texts(docs))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and place them in sequences of 1,024 tokens."""
    return pack_documents(spark, docs)


STAGES = [
    ("quality", keep_good_documents),
    ("repeated passages", remove_repeated_passages),
    ("near duplicates", keep_one_of_each_group),
    ("source mix", mix_by_source),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``; each result is stored before the next stage reads it."""
    docs, root = read_table(spark, folder, "documents"), scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(build_session("corpus"), sys.argv[1]).groupBy().count().show()
