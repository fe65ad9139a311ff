"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.llm.common import FILTER_BITS, key_filter, stored, with_membership

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def fold_ascii(text: Column) -> Column:
    """The text with A-Z lower-cased and all else as it is; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    # lower() is the quicker of the two, and equal where every character is one byte.
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, UPPER, LOWER)))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 carry: dict[str, Column] | None = None, prefix: int = 256,
                 filter_bits: int = FILTER_BITS) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept`` and the ``carry`` columns.

    Texts are equal when identical after ASCII lower-casing.  Documents whose
    length occurs once are settled by their length, those whose first
    ``prefix`` characters are unique at that length by these; only the rest
    are hashed in full.  Which keys repeat is passed on as a bitmap of fixed
    size, so texts are hashed where they are read and never shuffled.

    Of equal texts the row with the largest id stays; null ids come last, and
    of rows that repeat that id only one stays.  Null and empty texts are
    equal.  Other columns are ignored; an empty table gives an empty result.
    """
    base = docs.select(docs[id_col].alias("doc_id"), fold_ascii(docs[text_col]).alias("_text"),
                       *[c.alias(name) for name, c in (carry or {}).items()])
    base = base.withColumn("_length", F.xxhash64(F.octet_length("_text")))

    def repeated(rows: DataFrame, key: str) -> DataFrame:
        return key_filter(rows.groupBy(key).count().where("count > 1"), key, filter_bits)

    by_length = with_membership(base, "_length", repeated(base, "_length"), "_open", filter_bits)
    by_prefix = by_length.withColumn(
        "_prefix", F.when(F.col("_open"), F.xxhash64("_length", F.substring("_text", 1, prefix))))
    starts = repeated(by_prefix.where("_open"), "_prefix")
    hashed = stored(
        with_membership(by_prefix, "_prefix", starts, "_shared", filter_bits)
        .select("doc_id", *(carry or {}), F.monotonically_increasing_id().alias("_row"),
                F.when(F.col("_shared"), F.sha2("_text", 256)).alias("_digest")))

    row = F.struct("doc_id", "_row")
    groups = (hashed.where("_digest is not null").groupBy("_digest")
              .agg(F.count(F.lit(1)).alias("group_size"), F.max(row).alias("_keep")))
    grouped = (hashed.join(groups, "_digest")
               .withColumn("keep_id", F.col("_keep.doc_id"))
               .withColumn("kept", F.col("_keep._row") == F.col("_row")))
    single = (hashed.where("_digest is null").withColumn("keep_id", F.col("doc_id"))
              .withColumn("group_size", F.lit(1).cast("long")).withColumn("kept", F.lit(True)))
    columns = ["doc_id", "keep_id", "group_size", "kept", *(carry or {})]
    return grouped.select(columns).unionByName(single.select(columns))
