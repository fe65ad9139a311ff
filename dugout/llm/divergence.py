"""How the words of each source differ from those of the other sources of its language."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dugout.llm.common import written

SCALE = 1_000_000_000
# Cells of a terms x sources matrix that one task compares.
CELLS = 1 << 17
GROUP = ["lang", "source"]
TERM = ["digest", "part"]
# Bytes of a text with A-Z lower-cased and all ASCII characters but letters turned into spaces.
FOLD = np.array([b if b > 127 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)], np.uint8)


def split_terms(texts: pa.Array) -> pa.ListArray:
    """Each text's terms: its runs of letters and non-ASCII characters, lower-cased from A to Z; some may be empty."""
    valid, offsets, data = texts.buffers()
    folded = pa.py_buffer(FOLD[np.frombuffer(data or b"", np.uint8)])
    return pc.ascii_split_whitespace(
        pa.Array.from_buffers(texts.type, len(texts), [valid, offsets, folded], offset=texts.offset))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The terms of each batch by language: ``n`` occurrences in ``docs`` documents, and those of each source."""
    for batch in filter(len, batches):
        listed = split_terms(batch["text"])
        term = pc.dictionary_encode(listed.flatten())
        lang, source = (pc.dictionary_encode(batch[c]) for c in ("lang", "source"))
        docs, langs, sources = len(batch), len(lang.dictionary), len(source.dictionary)
        group = lang.indices.to_numpy().astype(np.int64) * sources + source.indices.to_numpy()
        # Distinct terms of documents, then of sources, then of languages; ``at`` leads from each to the next.
        pairs, times = np.unique(term.indices.to_numpy().astype(np.int64) * docs
                                 + pc.list_parent_indices(listed).to_numpy(), return_counts=True)
        cells, at = np.unique(pairs // docs * langs * sources + group[pairs % docs], return_inverse=True)
        n = np.bincount(at, times, len(cells)).astype(np.int64)
        rows, first, at_row = np.unique(cells // sources, return_index=True, return_inverse=True)
        uses = pa.StructArray.from_arrays(
            [source.dictionary.take(pa.array(cells % sources)), pa.array(n)], ["source", "n"])
        found = pa.record_batch(
            [lang.dictionary.take(pa.array(rows % langs)), term.dictionary.take(pa.array(rows // langs)),
             np.bincount(at_row, n, len(rows)).astype(np.int64), np.bincount(at_row[at], minlength=len(rows)),
             pa.ListArray.from_arrays(np.append(first, len(cells)).astype(np.int32), uses)],
            ["lang", "term", "n", "docs", "uses"])
        yield found.filter(pc.not_equal(found["term"], ""))


def term_counts(docs: DataFrame, least_docs: int, bits: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(kept, counts, texts)``: the terms that enough documents of a language hold.

    ``kept`` has ``lang, digest, part, total``, ``counts`` ``lang, source,
    digest, part, n`` and ``texts`` the ``term`` of each ``(digest, part)``.

    Only digests are shuffled and counted; texts stay where they were found
    until it is known which terms are kept.  Where a digest's least and
    greatest text differ, it stands for several terms, which then are counted
    anew, as parts 1, 2, ... of it.
    """
    found = docs.mapInArrow(
        _count_terms, "lang string, term string, n long, docs long, uses array<struct<source: string, n: long>>")
    found = written(found.withColumn("digest", F.shiftrightunsigned(F.xxhash64("term"), 64 - bits)))

    def keep(rows: DataFrame) -> DataFrame:
        return written(rows.groupBy("lang", *TERM).agg(F.sum("n").alias("total"), F.sum("docs").alias("docs"))
                       .where(F.col("docs") >= least_docs).drop("docs"))

    parted = found.withColumn("part", F.lit(0))
    kept = keep(parted)
    spelled = written(found.join(kept, ["lang", "digest"], "left_semi").select("digest", "term").distinct())
    texts = spelled.groupBy("digest").agg(F.min("term").alias("term"), F.max("term").alias("_last"))
    clash = written(texts.where("term <> _last").select("digest"))
    texts = texts.where("term = _last").select("digest", F.lit(0).alias("part"), "term")
    if not clash.isEmpty():
        parts = written(found.select("digest", "term").join(clash, "digest", "left_semi").distinct().withColumn(
            "part", F.row_number().over(Window.partitionBy("digest").orderBy("term"))))
        parted = found.join(parts, ["digest", "term"], "left").na.fill(0, ["part"])
        kept = keep(parted)
        texts = texts.unionByName(parts.select(texts.columns))
    counts = (parted.join(kept, ["lang", *TERM], "left_semi").select("lang", *TERM, F.inline("uses"))
              .groupBy(*GROUP, *TERM).agg(F.sum("n").alias("n")))
    return kept, written(counts), texts


def share(n: str, total: str) -> Column:
    """``1 + floor(10^9 * (n + 2) / (total + 2 * kept))``, exact for any numbers."""
    return F.expr(f"1 + (cast({n} AS decimal(20,0)) + 2) * {SCALE} div (cast({total} AS decimal(20,0)) + 2 * kept)")


def _compare(block: pa.Table) -> pa.Table:
    """The summed differences of each pair of sources over the terms of one block."""
    base = block.filter(pc.is_null(block["digest"]))
    rows = block.filter(pc.is_valid(block["digest"]))
    names = base["source"].combine_chunks()
    at = pc.index_in(rows["source"], value_set=names).to_numpy()
    digest, part = (rows[c].to_numpy() for c in TERM)
    order = np.lexsort((part, digest))
    new = (np.diff(digest[order], prepend=0) != 0) | (np.diff(part[order], prepend=0) != 0)
    new[:1] = True
    term = np.cumsum(new) - 1
    shares = np.repeat(base["p"].to_numpy()[:, None], new.sum(), axis=1)
    shares[at[order], term] = rows["p"].to_numpy()[order]
    count = len(names)
    sums = np.array([((own - shares) ** 2 // (own + shares)).sum(1) for own in shares]).reshape(count, count)
    one, other = np.nonzero(~np.eye(count, dtype=bool))
    return pa.table([block["lang"].take(pa.array(np.zeros(len(one), np.int64))), names.take(pa.array(one)),
                     names.take(pa.array(other)), sums[one, other]], ["lang", "source", "item", "value"])


def source_divergence(docs: DataFrame, least_docs: int = 10, top: int = 10, digest_bits: int = 64,
                      lang_col: str = "lang", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``lang, source, part, item, value, rank``: how far apart the sources of a language are, and by which terms.

    Each language keeps the terms that ``least_docs`` of its documents hold.  A
    source's share of a term is smoothed and counted in billionths; shares p
    and q differ by ``(p - q)^2 / (p + q)``, rounded down.  Part ``pair`` gives,
    for each other source of the language (``item``), the sum over all kept
    terms; part ``term`` the ``top`` terms that the source uses more than the
    language as a whole.  Greater values rank first, then smaller items.

    Null languages, sources and texts count as empty.  Sources without terms
    are compared, too; a language without kept terms has pairs of value 0.
    Rows are counted as they come, repeats included; other columns are ignored
    and an empty table gives an empty result.

    Terms are counted, compared and shuffled as digests of ``digest_bits`` bits;
    texts are joined to the terms that are returned.  Terms of a language are
    compared in blocks, each a matrix of terms and sources of bounded size.
    """
    docs = docs.select(*[F.coalesce(docs[c], F.lit("")).alias(name) for c, name in
                         ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    kept, counts, texts = term_counts(docs, least_docs, digest_bits)
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"), F.sum("total").alias("lang_total"))
    groups = (docs.select(*GROUP).distinct().join(counts.groupBy(*GROUP).agg(F.sum("n").alias("total")), GROUP, "left")
              .join(langs, "lang", "left").na.fill(0, ["total", "kept", "lang_total"]))
    sources = groups.groupBy("lang").agg(F.count(F.lit(1)).alias("sources"))
    groups = written(groups.join(sources, "lang").withColumn(
        "blocks", F.expr(f"greatest(1, (kept * sources + {CELLS - 1}) div {CELLS})")))

    shares = counts.join(groups, GROUP).select(
        *GROUP, *TERM, share("n", "total").alias("p"), F.expr("pmod(digest, blocks)").alias("block"))
    # A source's share of the terms that it doesn't hold stands in every block.
    without = groups.select(
        *GROUP, F.lit(None).cast("long").alias("digest"), F.lit(None).cast("int").alias("part"),
        F.when(F.col("kept") > 0, share("0", "total")).otherwise(1).alias("p"),
        F.explode(F.expr("sequence(0L, blocks - 1)")).alias("block"))
    pairs = (shares.unionByName(without).groupBy("lang", "block")
             .applyInArrow(_compare, "lang string, source string, item string, value long")
             .groupBy(*GROUP, "item").agg(F.sum("value").alias("value")))

    overall = written(kept.join(langs, "lang").select("lang", *TERM, share("total", "lang_total").alias("q")))
    ahead = (shares.drop("block").join(overall, ["lang", *TERM]).where("p > q")
             .withColumn("value", F.expr("(p - q) * (p - q) div (p + q)")))
    by_value = Window.partitionBy(*GROUP).orderBy(F.desc("value"))
    first = (ahead.withColumn("_rank", F.rank().over(by_value)).where(F.col("_rank") <= top)
             .join(texts, TERM).select(*GROUP, F.col("term").alias("item"), "value"))

    rank = F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item"))
    columns = [*GROUP, "part", "item", "value", "rank"]
    return (pairs.withColumn("rank", rank).withColumn("part", F.lit("pair")).select(columns)
            .unionByName(first.withColumn("rank", rank).where(F.col("rank") <= top)
                         .withColumn("part", F.lit("term")).select(columns)))
