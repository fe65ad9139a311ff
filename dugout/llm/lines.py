"""Removing repeated passages: runs of so many words and chunks of lines, compared over the whole corpus."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.llm.common import FILTER_BITS, key_filter, stored, with_membership

# More lines than any text has: its bytes are numbered by 31 bits.
SPAN = 1 << 31


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once for all of its uses."""
    return F.transform(F.array(value), body)[0]


def line_chunks(text: Column, window: int = 2, spacing: int = 2, passage_words: int = 50) -> Column:
    """The text's lines as an array of ``(text, many, start, stop)`` chunks; joined by line breaks they give it back.

    A chunk ends after a line where the hash of the last ``window`` line
    hashes is a multiple of ``spacing``: boundaries depend on nearby lines
    alone, so a passage is cut alike wherever it stands.  A line of
    ``passage_words`` words or more is a chunk of its own.  ``many`` tells
    chunks that have several lines or so many words; ``start`` and ``stop``
    are the numbers of the first and the last line.
    """
    def words(line: Column) -> Column:
        return F.length(line) - F.length(F.replace(line, F.lit(" "))) + 1

    def ends(lines: Column, hashes: Column) -> Column:
        def ends_at(i: Column) -> Column:
            following = F.get(lines, i + 1)
            first = F.greatest(i - (window - 2), F.lit(1))
            rolling = F.xxhash64(F.slice(hashes, first, i + 2 - first))
            return (following.isNull() | (words(following) >= passage_words)
                    | (words(F.get(lines, i)) >= passage_words)
                    | ((i >= window - 1) & (F.pmod(rolling, F.lit(spacing)) == 0)))

        return F.filter(F.sequence(F.lit(0), F.size(lines) - 1), ends_at)

    def chunks(lines: Column, stops: Column) -> Column:
        def chunk(stop: Column, number: Column) -> Column:
            start = F.when(number == 0, 0).otherwise(F.get(stops, number - 1) + 1)
            many = (stop > start) | (words(F.get(lines, stop)) >= passage_words)
            return F.struct(F.array_join(F.slice(lines, start + 1, stop - start + 1), "\n").alias("text"),
                            many.alias("many"), start.cast("int").alias("start"), stop.alias("stop"))

        return F.transform(stops, chunk)

    return _let(F.split(text, "\n", -1), lambda lines: _let(
        _let(F.transform(lines, lambda line: F.xxhash64(line)), lambda hashes: ends(lines, hashes)),
        lambda stops: chunks(lines, stops)))


def _span(start: Column, stop: Column) -> Column:
    """Both line numbers in one long, since Spark finds equal numbers by a hash but equal structs pair by pair."""
    return start.cast("long") * SPAN + stop


def word_runs(lines: Column, passage_words: int = 50) -> Column:
    """The spans of lines of every run of ``passage_words`` words that begins or ends with a line.

    Such runs cover each line with words of any passage of whole lines that
    has so many words, and none of them reaches beyond it: a passage is
    repeated wherever its runs are, whatever stands around it.
    """
    def runs(line_of: Column) -> Column:
        def at_edge(i: Column) -> Column:
            last = i + (passage_words - 1)
            return ((i == 0) | (F.get(line_of, i) != F.get(line_of, i - 1))
                    | ~F.get(line_of, last).eqNullSafe(F.get(line_of, last + 1)))

        def run(i: Column) -> Column:
            return _span(F.get(line_of, i), F.get(line_of, i + (passage_words - 1)))

        starts = F.sequence(F.lit(0), F.greatest(F.size(line_of) - passage_words, F.lit(0)))
        return F.when(F.size(line_of) >= passage_words, F.array_distinct(F.transform(F.filter(starts, at_edge), run)))

    return F.coalesce(_let(F.flatten(F.transform(
        lines, lambda line, number: F.array_repeat(number, F.regexp_count(line, F.lit(r"\S+"))))), runs),
        F.array().cast("array<long>"))


def _passages(text: Column, passage_words: int, **chunking: int) -> Column:
    """``(start, stop, digest)`` of all word runs, and of the chunks that have ``many`` and aren't blank."""
    chunks = F.filter(line_chunks(text, passage_words=passage_words, **chunking),
                      lambda chunk: chunk["many"] & (F.trim(chunk["text"]) != ""))
    chunks = F.transform(chunks, lambda chunk: _span(chunk["start"], chunk["stop"]))

    def passage(lines: Column, span: Column) -> Column:
        start, stop = (span / SPAN).cast("int"), (span % SPAN).cast("int")
        inside = F.slice(lines, start + 1, stop - start + 1)
        return F.struct(start.alias("start"), stop.alias("stop"),
                        F.unhex(F.sha2(F.array_join(inside, "\n"), 256)).alias("digest"))

    return _let(F.split(text, "\n", -1), lambda lines: F.transform(
        F.array_union(chunks, word_runs(lines, passage_words)), lambda span: passage(lines, span)))


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           removed_col: str | None = None, filter_bits: int = FILTER_BITS,
                           passage_words: int = 50, **chunking: int) -> DataFrame:
    """The same documents without passages that stand in an earlier place of the corpus.

    A passage is any number of whole lines with ``passage_words`` words or
    more, or a chunk of several lines.  Its first occurrence stays: that in
    the document with the smallest id, and there the first; one that overlaps
    it is no repetition.  Where passages overlap, each line that goes still
    stands in an earlier place.  Texts are compared by their SHA-256.  Shorter
    single lines outside of passages are left alone, and so are blank chunks.

    Every row comes back with all its columns; a document that repeats others
    in full is left with an empty text.  A null text stays null.  Rows that
    repeat both id and text are one document and are treated alike; null ids
    come after all others.  ``removed_col`` adds the number of removed
    passages, adjoining ones counted as one.
    Only repeated passages and the documents that lose some are shuffled.
    """
    text = docs[text_col]
    document = F.xxhash64(docs[id_col], text)
    # The document is hashed before its passages become rows, else each of them would hash it again.
    passages = stored(docs.where(text.isNotNull())
                      .select(docs[id_col].alias("_id"), document.alias("_document"), text.alias("_text"))
                      .select("_id", "_document", F.explode(_passages(F.col("_text"), passage_words, **chunking)).alias("_at"))
                      .select("_id", "_document", F.col("_at.start").alias("_start"), F.col("_at.stop").alias("_stop"),
                              F.col("_at.digest").alias("_digest"), F.xxhash64("_at.digest").alias("_hash")))
    repeated = key_filter(passages.groupBy("_hash").count().where("count > 1"), "_hash", filter_bits)
    found = with_membership(passages, "_hash", repeated, "_again", filter_bits).where("_again")

    place = F.struct(F.col("_id").isNull(), "_id", F.col("_document").alias("document"), "_start",
                     F.col("_stop").alias("stop"))
    first = found.groupBy("_digest").agg(F.min(place).alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    later = (F.col("_document") != F.col("_first.document")) | (F.col("_start") > F.col("_first.stop"))
    drops = stored(found.join(first, "_digest").where(later).groupBy("_document")
                   .agg(F.array_distinct(F.flatten(F.collect_set(F.sequence("_start", "_stop")))).alias("_drop")))

    marked = with_membership(docs.withColumn("_document", document), "_document",
                             key_filter(drops, "_document", filter_bits), "_loses", filter_bits)
    shorter = _let(F.split(F.col(text_col), "\n", -1), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_drop"), lambda number: F.get(lines, number)), "\n"))
    changed = (marked.where("_loses").join(drops, "_document", "left")
               .withColumn(text_col, F.when(F.col("_drop").isNull(), F.col(text_col)).otherwise(shorter)))
    same = marked.where("not _loses").withColumn("_drop", F.lit(None).cast("array<int>"))
    both = changed.unionByName(same)
    if removed_col:
        begins = F.array_except("_drop", F.transform("_drop", lambda number: number + 1))
        both = both.withColumn(removed_col, F.coalesce(F.array_size(begins), F.lit(0)))
    return both.drop("_document", "_loses", "_drop")
