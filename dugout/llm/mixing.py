"""Mixing sources to target weights: blocks of words drawn per output shard."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import cycle
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.llm.common import running_total, stored

WORD = r"[^\x20\x09-\x0D]+"
CHUNK = 65_536
# A source is cut into so many blocks at least, or into single words.
LEAST_BLOCKS = 256


class Mix(NamedTuple):
    """``docs``: one row per document, numbered by ``row``.  ``sources``: the plan of each source.
    ``drawn``: ``(shard, slot, pass, row, first_word, words)``, the parts of documents in the mix."""

    docs: DataFrame
    sources: DataFrame
    drawn: DataFrame


def share_targets(sizes: list[int], weights: list[float], most: float) -> list[float]:
    """Split the total size by weight, no target above ``most`` times its source's size.

    What a full source can't take is shared by weight among the others until none is above.
    """
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit >= most * sizes[i]}
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else weights[i] * unit
        left -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def draw_counts(slots: list[int], shards: int, seed: int) -> np.ndarray:
    """How many slots each output shard gives each source: shards x sources.

    Each shard draws a multinomial whose probabilities are what the sources
    still have to place, so that all shards together place exactly ``slots``.
    """
    rng, left = np.random.default_rng(seed), np.array(slots, np.int64)
    counts = np.zeros((shards, len(slots)), np.int64)
    for shard in range(shards):
        need = int(left.sum()) // (shards - shard)
        while need:
            drawn = np.minimum(rng.multinomial(need, left / left.sum()), left)
            counts[shard] += drawn
            left -= drawn
            need -= int(drawn.sum())
    return counts


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Pseudorandom permutation of 0 .. size-1 applied to ``index``, without a table.

    A four-round Feistel network over the next even power of two; values that
    fall outside go through it again until they are inside.
    """
    half = np.uint64(max(1, (max(1, size - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while todo.size:
        left, right = out[todo] >> half, out[todo] & mask
        for turn in range(4):
            mixed = right + np.uint64((key * 4 + turn + 1) * 0x9E3779B97F4A7C15 % 2**64)
            mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(31))) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= np.uint64(size)]
    return out.astype(np.int64)


def _draw_blocks(batches: Iterator[pd.DataFrame], seed: int) -> Iterator[pd.DataFrame]:
    """Name the block behind each slot: slots count on through a source, pass after pass."""
    for batch in batches:
        for cell in batch.itertuples():
            number = cell.first + np.arange(cell.slots, dtype=np.int64)
            turn, place = number // cell.blocks, number % cell.blocks
            block = np.empty_like(place)
            for t in np.unique(turn):
                same = turn == t
                block[same] = permuted(place[same], cell.blocks, seed + 31 * int(t) + 7919 * cell.source_no)
            yield pd.DataFrame({"source_no": cell.source_no, "block": block, "pass": turn,
                                "shard": cell.shard, "slot": cell.slot + np.arange(cell.slots)})


def mix_sources(docs: DataFrame, weights: list[float] | None = None, most: float = 3,
                block_words: int = 64, shards: int = 16, seed: int = 17,
                source_col: str = "source", id_col: str = "doc_id", text_col: str = "text",
                carry: dict[str, Column] | None = None) -> Mix:
    """Draw a mix as large as the input, in which each source has its share of the words.

    Sources, by code point with null last, weigh ``weights`` in turn (1, 2, 3
    by default); a target stops at ``most`` times its source's size.  The
    documents of a source form one stream of words, cut into blocks of
    ``block_words``, or shorter ones where the source has few words, so that
    whole blocks come near every target.  Every output shard draws how many
    blocks it takes from each source, and a source's blocks are taken in
    pseudorandom order, each once before any is taken again.  Equal inputs give
    equal mixes.

    Null and empty texts have no words and are never drawn.  Rows that repeat
    an id count as documents of their own.  The driver holds three numbers per
    source and ``shards`` counts; nothing else is gathered.
    """
    size = F.regexp_count(F.coalesce(docs[text_col], F.lit("")), F.lit(WORD)).cast("long")
    sized = stored(docs.select(docs[id_col].alias("doc_id"), docs[source_col].alias("source"),
                               size.alias("size"), F.xxhash64(docs[text_col]).alias("_text"),
                               *[c.alias(name) for name, c in (carry or {}).items()],
                               F.monotonically_increasing_id().alias("row")))
    spark = docs.sparkSession
    totals = sorted((tuple(r) for r in sized.groupBy("source").agg(F.sum("size")).collect()),
                    key=lambda r: (r[0] is None, r[0]))
    sizes = [n for _, n in totals]
    turn = cycle(weights or [1, 2, 3])
    targets = share_targets(sizes, [next(turn) for _ in totals], most)
    widths = [min(block_words, max(1, n // LEAST_BLOCKS)) for n in sizes]
    blocks = [-(-n // width) for n, width in zip(sizes, widths, strict=True)]
    slots = [round(t * b / n) if n else 0 for t, b, n in zip(targets, blocks, sizes, strict=True)]
    sources = spark.createDataFrame(
        [(i, name, n, target, width)
         for i, ((name, n), target, width) in enumerate(zip(totals, targets, widths, strict=True))],
        f"source_no int, source {dict(sized.dtypes)['source']}, source_size long, target double, width long")

    numbered = sized.join(sources.select("source_no", "width", F.col("source").alias("_source")),
                          F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    placed = running_total(stored(numbered), ["source_no"], F.col("size"),
                           ["doc_id", "size", "_text"], "start")
    parts = (placed.where("size > 0")
             .select("source_no", "row", "start", "size",
                     "width",
                     F.explode(F.expr("sequence(start div width, (start + size - 1) div width)")).alias("block"))
             .withColumn("first_word", F.greatest(F.col("block") * F.col("width") - F.col("start"), F.lit(0)))
             .withColumn("words", F.least((F.col("block") + 1) * F.col("width") - F.col("start"), F.col("size"))
                         - F.col("first_word"))
             .drop("start", "size", "width"))

    counts = draw_counts(slots, shards, seed)
    first, slot = counts.cumsum(0) - counts, counts.cumsum(1) - counts
    cells = spark.createDataFrame(
        [(s, i, blocks[i], int(first[s, i]), int(slot[s, i]), int(counts[s, i]))
         for s in range(shards) for i in range(len(slots)) if counts[s, i]],
        "shard int, source_no int, blocks long, _first long, _slot long, _count long")
    chunks = (cells.select("*", F.explode(F.expr(f"sequence(0L, _count - 1, {CHUNK}L)")).alias("_from"))
              .select("shard", "source_no", "blocks", (F.col("_first") + F.col("_from")).alias("first"),
                      (F.col("_slot") + F.col("_from")).alias("slot"),
                      F.least(F.col("_count") - F.col("_from"), F.lit(CHUNK)).alias("slots"))
              .repartition(4 * spark.sparkContext.defaultParallelism, "shard", "source_no", "first"))
    drawn = chunks.mapInPandas(lambda it: _draw_blocks(it, seed),
                               "source_no int, block long, pass long, shard int, slot long")
    return Mix(numbered.drop("_text", "width"), sources,
               # Spark can't tell how many rows are drawn and would broadcast them.
               drawn.hint("merge").join(parts, ["source_no", "block"])
               .select("shard", "slot", "pass", "row", "first_word", "words"))


def words_taken(mix: Mix) -> DataFrame:
    """Per document, ``taken``: how many of its words the mix holds, repeats counted."""
    taken = mix.drawn.groupBy("row").agg(F.sum("words").alias("taken"))
    return (mix.docs.join(taken, "row", "left").na.fill(0, ["taken"])
            .join(mix.sources.drop("source", "width"), "source_no").drop("row", "source_no"))


def mixed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """The mix as documents: each pass over a document is a row with the words taken then.

    Rows keep the document's other columns.  A document taken in full keeps
    its text as it is; of others, each run of words keeps the white space
    within it.  Documents of which the mix takes nothing are not in the result.
    """
    document = F.xxhash64(docs[id_col], docs[text_col])
    mix = mix_sources(docs, id_col=id_col, text_col=text_col, carry={"_document": document}, **settings)
    runs = (mix.drawn.groupBy("row", "pass")
            .agg(F.sort_array(F.collect_list(F.struct("first_word", "words"))).alias("_runs"),
                 F.sum("words").alias("_taken"))
            .join(mix.docs.select("row", "_document", F.col("size").alias("_size")), "row").drop("row", "pass"))
    words = F.regexp_extract_all(F.col(text_col), F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    taken = F.transform(F.array(words), lambda all_words: F.array_join(F.flatten(F.transform(
        "_runs", lambda run: F.slice(all_words, (run["first_word"] + 1).cast("int"), run["words"].cast("int")))), ""))[0]
    return (docs.withColumn("_document", document).dropDuplicates(["_document"]).join(runs, "_document")
            .withColumn(text_col, F.when(F.col("_taken") == F.col("_size"), F.col(text_col)).otherwise(taken))
            .drop("_document", "_runs", "_taken", "_size"))
