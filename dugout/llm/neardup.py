"""Near-duplicate documents by ProbMinHash signatures of weighted word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.llm.common import (
    FILTER_BITS, connected_components, key_filter, running_total, stored, with_membership,
)

M1, M2, GOLD = (np.uint64(x) for x in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0x9E3779B97F4A7C15))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * M1
    x = (x ^ (x >> np.uint64(27))) * M2
    return x ^ (x >> np.uint64(31))


def shingles(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of ``width`` word hashes, and how often each occurs.

    A text of fewer words is one shingle.
    """
    count = max(len(words) - width + 1, min(len(words), 1))
    hashed = np.zeros(count, np.uint64)
    for i in range(min(width, len(words))):
        hashed = mix(hashed + words[i:i + count] + GOLD)
    return np.unique(hashed, return_counts=True)


def prob_minhash(elements: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """The signature of a weighted set: ``size`` elements, equal for two sets in each place
    with the probability that is their probability Jaccard similarity.

    Each element is a Poisson process whose rate is its weight.  Every arrival
    falls on a random place of the signature, which keeps its earliest one.
    An element stops once its next arrival is later than all places' first.
    """
    first, owner = np.full(size, np.inf), np.zeros(size, np.uint64)
    time, turn = np.zeros(len(elements)), 0
    while len(elements):
        # A few elements need many arrivals to fill all places: take those at once.
        turns = np.arange(turn + 1, turn + 2 + 5 * size // len(elements), dtype=np.uint64)
        turn += len(turns)
        draw = mix(elements[:, None] + turns * GOLD)
        gaps = -np.log(((draw >> np.uint64(11)) + 0.5) / 2.0**53) / weights[:, None]
        times = time[:, None] + gaps.cumsum(1)
        places = mix(draw + GOLD) % np.uint64(size)
        early = np.nonzero(times < first[places.astype(np.int64)])
        early = tuple(i[np.argsort(-times[early])] for i in early)
        at = places[early].astype(np.int64)
        first[at], owner[at] = times[early], elements[early[0]]  # the earliest is written last
        alive = times[:, -1] < first.max()
        elements, weights, time = elements[alive], weights[alive], times[alive, -1]
    return owner


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Probability Jaccard similarity of two weighted sets: what ``prob_minhash`` estimates.

    The sum, over common elements d, of 1 / sum over e of max(a_e / a_d, b_e / b_d).
    """
    if a[1].max() == b[1].max() == 1:  # then it is plain Jaccard similarity
        common = len(np.intersect1d(a[0], b[0], assume_unique=True))
        return common / (len(a[0]) + len(b[0]) - common)
    elements = np.union1d(a[0], b[0])
    x, y = np.zeros(len(elements)), np.zeros(len(elements))
    x[np.searchsorted(elements, a[0])] = a[1]
    y[np.searchsorted(elements, b[0])] = b[1]
    with np.errstate(divide="ignore"):
        ratio = x / y
    order = np.argsort(ratio)
    ratio, x, y = ratio[order], x[order], y[order]
    common = (x > 0) & (y > 0)
    # Elements with a ratio of at least d's count by x, the others by y.
    split = np.searchsorted(ratio, ratio[common], "left")
    above = np.append(np.cumsum(x[::-1])[::-1], 0)[split]
    below = np.insert(np.cumsum(y), 0, 0)[split]
    return float((1 / (above / x[common] + below / y[common])).sum())


def word_hashes(text: Column) -> Column:
    """Hashes of the lower-cased words between white space."""
    words = F.filter(F.split(F.lower(text), r"\s+"), lambda word: word != "")
    return F.transform(words, lambda word: F.xxhash64(word))


def _lists(column: pa.ListArray) -> Iterator[np.ndarray]:
    values, offsets = column.flatten().to_numpy(), column.offsets.to_numpy()
    offsets = offsets - offsets[0]
    for start, stop in zip(offsets[:-1], offsets[1:], strict=True):
        yield values[start:stop].view(np.uint64)


def _sign(batches: Iterator[pa.RecordBatch], width: int, size: int) -> Iterator[pa.RecordBatch]:
    """The signature of each document, and a hash of its weighted shingles."""
    for batch in batches:
        content, signatures = [], []
        for words in _lists(batch["words"]):
            elements, counts = shingles(words, width)
            content.append(mix(elements + counts.astype(np.uint64) * GOLD).sum(dtype=np.uint64))
            signatures.append(prob_minhash(elements, counts.astype(float), size).astype(np.uint32).view(np.int32))
        yield pa.record_batch(
            [batch["id"], pa.array(np.array(content, np.uint64).view(np.int64)),
             pa.array(signatures, pa.list_(pa.int32()))], ["id", "content", "signature"])


def _link(group: pa.Table, width: int, least: float) -> pa.Table:
    """Links that connect all similar documents of two chunks (or within one).

    Signatures tell which pairs may be similar enough.  Beginning with the
    likeliest, each is compared by its whole texts, unless its documents are
    connected already.
    """
    group = group.combine_chunks()
    signatures = np.stack(group["signature"].to_numpy())
    sets = [shingles(words, width) for words in _lists(group["words"].chunk(0))]
    chunk = group["chunk"].to_numpy()
    rows, others = (np.nonzero(chunk == c)[0] for c in (chunk.min(), chunk.max()))
    equal = np.zeros((len(rows), len(others)), np.int16)
    for place in range(signatures.shape[1]):
        equal += signatures[rows, place][:, None] == signatures[others, place]
    size = signatures.shape[1]
    i, j = np.nonzero(equal >= size * least - 4 * np.sqrt(size * least * (1 - least)))
    order = np.argsort(-equal[i, j], kind="stable")
    root, found = list(range(len(chunk))), []

    def top(row: int) -> int:
        while root[row] != row:
            root[row] = row = root[root[row]]
        return row

    for a, b in zip(rows[i[order]].tolist(), others[j[order]].tolist(), strict=True):
        if top(a) != top(b) and similarity(sets[a], sets[b]) >= least:
            found.append((a, b))
            root[top(a)] = top(b)
    a, b = np.array(found, np.int64).reshape(-1, 2).T
    return pa.table([group["id"].take(pa.array(a)), group["id"].take(pa.array(b))], ["a", "b"])


def near_duplicates(docs: DataFrame, least: float = 0.8, width: int = 5, bands: int = 20, rows: int = 5,
                    id_col: str = "doc_id", text_col: str = "text", chunk: int = 1_000_000,
                    filter_bits: int = FILTER_BITS, row_col: str | None = None) -> DataFrame:
    """One row per document: ``doc_id, class_id, class_size, kept``.

    Two documents are linked if the probability Jaccard similarity of their
    ``width``-word shingles, weighted by frequency, is ``least`` or more;
    classes are what links connect, named by their smallest id, which is kept.

    Documents with equal shingles are one class from the start.  One of each
    goes on: those that share a band of their signatures, directly or through
    others, are a cluster, and within clusters whole texts are compared.  A
    large cluster is cut into chunks of about ``chunk`` words, and each pair of
    chunks is a task of its own that returns no more links than it has rows.

    Texts without words, null ones included, have no duplicates.  Rows with a
    null id are left out.  Rows that repeat an id are documents of their own:
    each is compared by its text, and one row of a class is kept.  Classes
    have the same name if their smallest id is that of unlike texts.

    ``row_col`` names a column of stored ``docs`` that numbers its rows; it is
    returned, too, and tells which rows are kept.  Without it they are
    numbered and stored here.
    """
    if row_col is None:
        docs = stored(docs.select(id_col, text_col, F.monotonically_increasing_id().alias("_row")))
    texts = docs.where(docs[id_col].isNotNull()).select(
        docs[row_col or "_row"].cast("long").alias("id"), docs[id_col].alias("doc_id"),
        F.coalesce(docs[text_col], F.lit("")).alias("text"))
    hashed = texts.select("id", word_hashes(F.col("text")).alias("words"))
    signed = stored(hashed.where("size(words) > 0").mapInArrow(
        lambda it: _sign(it, width, bands * rows), "id long, content long, signature array<int>"))

    equal = stored(signed.groupBy("content").agg(F.min(F.struct("id", "signature")).alias("_one"),
                                                 F.count(F.lit(1)).alias("_n")))
    copies = (signed.select("content", F.col("id").alias("a"))
              .join(equal.where("_n > 1").select("content", F.col("_one.id").alias("b")), "content")
              .select("a", "b"))
    single = equal.select("_one.*")
    band = F.transform(F.sequence(F.lit(0), F.lit(bands - 1)),
                       lambda n: F.xxhash64(n, F.slice("signature", n * rows + 1, F.lit(rows))))
    buckets = single.select("id", F.explode(band).alias("key"))
    shared = key_filter(buckets.groupBy("key").count().where("count > 1"), "key", filter_bits)
    buckets = stored(with_membership(buckets, "key", shared, "_shared", filter_bits)
                     .where("_shared").select("key", "id"))
    clusters = connected_components(
        buckets.join(buckets.groupBy("key").agg(F.min("id").alias("b")), "key").select(F.col("id").alias("a"), "b"))

    wanted = key_filter(clusters.select(F.xxhash64("id").alias("_key")), "_key", filter_bits)
    members = (with_membership(hashed.withColumn("_key", F.xxhash64("id")), "_key", wanted, "_wanted", filter_bits)
               .where("_wanted").select("id", "words").join(clusters, "id").join(single, "id"))
    members = stored(members)
    # Signatures count like 500 words, so that chunks of short texts stay small, too.
    sizes = running_total(members.select("id", "component", F.size("words").alias("n")), ["component"],
                          F.col("n") + 500, ["id"], "before")
    placed = sizes.select("id", F.floor(F.col("before") / chunk).cast("int").alias("chunk"))
    last = (members.select("id", "component").join(placed, "id").groupBy("component")
            .agg(F.max("chunk").alias("_last")))
    pairs = (members.join(placed, "id").join(last, "component")
             .withColumn("other", F.explode(F.sequence(F.lit(0), "_last")))
             .groupBy("component", F.least("chunk", "other").alias("_x"), F.greatest("chunk", "other").alias("_y")))
    links = pairs.applyInArrow(lambda group: _link(group, width, least), "a long, b long")

    classes = connected_components(copies.unionByName(links))
    result = (texts.select("id", "doc_id").join(classes, "id", "left")
              .withColumn("component", F.coalesce("component", "id")))
    counts = result.groupBy("component").agg(F.count(F.lit(1)).alias("class_size"),
                                             F.min(F.struct("doc_id", "id")).alias("_first"))
    return (result.join(counts, "component")
            .select(*([F.col("id").alias(row_col)] if row_col else []), "doc_id",
                    F.col("_first.doc_id").alias("class_id"), "class_size",
                    (F.col("id") == F.col("_first.id")).alias("kept")))
