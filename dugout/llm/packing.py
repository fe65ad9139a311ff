"""Packing documents into fixed-length token sequences by minimum bin slack."""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.common import running_total, stored

# The split pattern that belongs to the vocabulary.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PIECES = "doc_id {id}, piece int, start long, length long, ids_crc32 long"


class WordIds(dict):
    """Token ids of words that follow a space, as little-endian 32-bit bytes.

    No token reaches over a space that another word follows, so a text's ids
    are those of its words in a row.  At most ``most`` words are remembered.
    ``added`` are texts that are one token wherever they stand, such as marks of
    a text's end.
    """

    def __init__(self, ranks: bytes, added: dict[str, int], most: int = 400_000) -> None:
        super().__init__()
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=table, special_tokens=added)
        self.added, self.most = list(added), most

    def encode(self, text: str) -> bytes:
        return np.array(self.encoding.encode(text, allowed_special="all"), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(f" {word}")
        if len(self) < self.most:
            self[word] = ids
        return ids

    def text(self, text: str) -> bytes:
        if "  " in text or any(token in text for token in self.added):
            return self.encode(text)
        first, *rest = text.split(" ")
        return self.encode(first) + b"".join(map(self.__getitem__, rest))


# One per Python worker, so that later tasks of the worker find its words.
_words: dict[tuple, WordIds] = {}


def _cut(batches: Iterator[pa.RecordBatch], ranks, added: dict[str, int], length: int, end: int) -> Iterator[pa.RecordBatch]:
    """Pieces of each text's ids; of a long text the first piece takes what is left over."""
    key = zlib.crc32(ranks.value), *added.items()
    words = _words.get(key) or _words.setdefault(key, WordIds(ranks.value, added))
    tail = np.array([end], "<u4").tobytes()
    for batch in batches:
        rows = []
        for row, text in enumerate(batch["text"]):
            ids = memoryview(words.text(text.as_py()) + tail)
            total = len(ids) // 4
            for piece, stop in enumerate(range(total % length or length, total + 1, length)):
                start = max(0, stop - length) if piece else 0
                rows.append((row, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
        row, piece, *rest = np.array(rows, np.int64).reshape(-1, 5).T
        yield pa.record_batch([batch["doc_id"].take(pa.array(row)), piece.astype(np.int32), *rest],
                              ["doc_id", "piece", "start", "length", "ids_crc32"])


def token_pieces(docs: DataFrame, vocabulary: str, length: int = 1024, end: int = 2,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's token ids and the id ``end``, cut where they are longer than ``length``.

    ``vocabulary`` names a byte-level vocabulary: ``<vocabulary>.tiktoken`` holds
    its ranks and ``<vocabulary>.json`` its added tokens.  The driver reads both
    and Spark sends them along.  A null text counts as empty.
    """
    with open(f"{vocabulary}.tiktoken", "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    with open(f"{vocabulary}.json", encoding="utf-8") as file:
        added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    texts = docs.select(docs[id_col].alias("doc_id"),
                        F.coalesce(docs[text_col], F.lit("")).alias("text"))
    return texts.mapInArrow(lambda it: _cut(it, ranks, added, length, end),
                            PIECES.format(id=dict(texts.dtypes)["doc_id"]))


def fullest(available: dict[int, int], room: int) -> Counter:
    """The combination of available lengths whose sum is the largest within ``room``.

    Subset sums are kept as the bits of an integer, one for each length so far;
    on the way back, long pieces are preferred.
    """
    lengths = sorted(n for n, count in available.items() if count and n <= room)
    mask, reach = (1 << (room + 1)) - 1, [1]
    for n in lengths:
        bits, left, step = reach[-1], min(available[n], room // n), 1
        while left:
            step = min(step, left)
            bits |= (bits << (n * step)) & mask
            left -= step
            step *= 2
        reach.append(bits)
    total, chosen = reach[-1].bit_length() - 1, Counter()
    for i in range(len(lengths) - 1, -1, -1):
        n = lengths[i]
        for count in range(min(available[n], total // n), -1, -1):
            if reach[i] >> (total - n * count) & 1:
                break
        if count:
            chosen[n] = count
            total -= n * count
    return chosen


def plan_bins(lengths: dict[int, int], room: int) -> list[tuple[int, Counter]]:
    """``(bins, lengths in each)``: how to place so many pieces of each length.

    The longest piece left opens a bin and the fullest combination of the
    others completes it; that filling is repeated while its pieces last.  So
    each step uses up some length, and there are at most ``room`` steps for
    any number of pieces.
    """
    left, plan = dict(lengths), []
    while longest := max((n for n, count in left.items() if count), default=0):
        left[longest] -= 1
        filling = fullest(left, room - longest)
        left[longest] += 1
        filling[longest] += 1
        bins = min(left[n] // count for n, count in filling.items())
        for n, count in filling.items():
            left[n] -= bins * count
        plan.append((bins, filling))
    return plan


def pack(pieces: DataFrame, room: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: each piece's sequence and its place there.

    The plan needs only how many pieces there are of each length, at most
    ``room`` numbers; pieces then find their place by their number among those
    of equal length.  Pieces fill a sequence from 0 without gaps.  An empty
    table gives an empty result.
    """
    pieces = stored(pieces)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    spans: dict[int, list[tuple[int, int, int, int]]] = {n: [] for n in counts}
    used, first = dict.fromkeys(counts, 0), 0
    for bins, filling in plan_bins(counts, room):
        offset = 0
        for n, each in sorted(filling.items(), reverse=True):
            spans[n].append((used[n], each, first, offset))
            used[n] += bins * each
            offset += n * each
        first += bins
    places = {n: np.array(rows, np.int64).T for n, rows in spans.items()}

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        out = np.zeros((2, len(length)), np.int64)
        lengths, numbers = length.to_numpy(), number.to_numpy()
        for n in np.unique(lengths):
            own = lengths == n
            start, each, bin_, offset = places[n][:, np.searchsorted(places[n][0], numbers[own], "right") - 1]
            out[0, own] = bin_ + (numbers[own] - start) // each
            out[1, own] = offset + (numbers[own] - start) % each * n
        return pd.DataFrame({"sequence_id": out[0], "offset": out[1]})

    numbered = running_total(pieces, ["length"], F.lit(1),
                             ["doc_id", "piece", "start", "ids_crc32"], "_number")
    return (numbered.withColumn("_place", place("length", "_number"))
            .select("*", "_place.*").drop("_place", "_number"))


def vocabulary_path(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, which TOKENIZER_DIR names by default."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k")


def pack_documents(spark: SparkSession, docs: DataFrame, length: int = 1024,
                   tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize ``docs`` and pack them into sequences of at most ``length`` tokens."""
    return pack(token_pieces(docs, vocabulary_path(tokenizer_dir), length), length)
