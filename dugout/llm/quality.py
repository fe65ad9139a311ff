"""Text quality by regularised quadratic discriminant analysis of document statistics."""

from __future__ import annotations

import operator
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.llm.common import key_filter, stored, with_membership

LETTERS, UPPER, DIGITS, SPACES, STOPS, WIDE, OTHER = range(7)
#: The class of each UTF-8 byte.
CLASSES = np.full(256, OTHER)
CLASSES[128:] = WIDE
for kind, members in ((LETTERS, b"abcdefghijklmnopqrstuvwxyz"), (UPPER, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
                      (DIGITS, b"0123456789"), (SPACES, b" \t\r\n"), (STOPS, b".,;:?'\"()-")):
    CLASSES[list(members)] = kind
STATISTICS = 11


#: Usual shares of these bytes in prose, in the order of the statistics.
USUAL = {UPPER: 0.03, DIGITS: 0.003, STOPS: 0.03, WIDE: 0.02, OTHER: 0.001}


def text_statistics(text: str) -> list[float]:
    """Numbers that describe a text of any length, on scales where they spread about evenly.

    Each share is mixed with its usual value as if some words of prose came
    first, so that a short text is unusual only where it shows it.
    """
    data = text.encode()
    counts = np.bincount(CLASSES[np.frombuffer(data, np.uint8)], minlength=7)
    words, lines = text.split(), text.split("\n")
    size, n = len(data), len(words)

    def share(part: float, whole: float, usual: float, weight: float) -> float:
        return np.log((part + usual * weight) / (whole + weight))

    return [np.log(n + 20), *(share(counts[k], size, usual, 100) for k, usual in USUAL.items()),
            share(size, n, 6, 20), share(n - len(set(words)), n, 0.2, 20),
            share(sum(map(operator.eq, words, words[1:])), n, 0.005, 20),
            share(len(lines) - len(set(lines)), len(lines), 0.02, 5),
            share(len(zlib.compress(data, 1)), size, 0.5, 200)]


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [text_statistics(text.as_py()) for text in batch["text"]]
        yield pa.record_batch([batch["doc_id"], pa.array(rows, pa.list_(pa.float64()))],
                              ["doc_id", "statistics"])


def describe(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, statistics)`` of every whole text; null counts as empty."""
    texts = docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    return texts.mapInArrow(_describe, f"doc_id {dict(texts.dtypes)['doc_id']}, statistics array<double>")


class Discriminant(NamedTuple):
    """Per class (0, 1): mean, inverse Cholesky factor of the covariance, and log prior less half its log determinant."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """Of class 1 against 0: the difference of the log densities."""
        density = [c - 0.5 * np.square((x - m) @ f.T).sum(1)
                   for m, f, c in zip(self.means, self.factors, self.constants, strict=True)]
        return density[1] - density[0]


def _moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums of (1, x)(1, x)' by class, which add up over tasks."""
    sums = np.zeros((2, STATISTICS + 1, STATISTICS + 1))
    for batch in batches:
        x = np.column_stack([np.ones(len(batch)), np.reshape(batch["statistics"].tolist(), (-1, STATISTICS))])
        for label in (0, 1):
            own = x[batch["label"].to_numpy() == label]
            sums[label] += own.T @ own
    yield pd.DataFrame({"cell": np.arange(sums.size), "value": sums.ravel()})


def fit(labelled: DataFrame, pooled: float = 0.3, ridge: float = 0.05) -> Discriminant:
    """Fit both classes to all rows of ``labelled(statistics, label)``.

    Each covariance is shrunk by the share ``pooled`` towards that of both
    classes, and by ``ridge`` towards independent statistics of that variance.
    Spark adds up the moments, so any number of rows may be given.  A class
    without rows takes the mean and covariance of the other.
    """
    sums = np.zeros((2, STATISTICS + 1, STATISTICS + 1))
    cells = labelled.mapInPandas(_moments, "cell int, value double").groupBy("cell").agg(F.sum("value"))
    for cell, value in cells.collect():
        sums.flat[cell] = value
    total = sums.sum(0)
    means, covariances = [], []
    for own in (total, *sums):
        own = own if own[0, 0] else total
        n = max(own[0, 0], 1)
        mean = own[0, 1:] / n
        means.append(mean)
        covariances.append(own[1:, 1:] / n - np.outer(mean, mean))
    weights = sums[:, 0, 0] / max(total[0, 0], 1)
    within = sum(w * c for w, c in zip(weights, covariances[1:], strict=True)) + 1e-6 * np.eye(STATISTICS)
    factors, constants = [], []
    for own, n in zip(covariances[1:], sums[:, 0, 0], strict=True):
        shrunk = (1 - pooled) * own + pooled * within
        shrunk = (1 - ridge) * shrunk + ridge * np.diag(np.diag(within))
        lower = np.linalg.cholesky(shrunk)
        factors.append(np.linalg.inv(lower))
        constants.append(np.log((n + 1) / (total[0, 0] + 2)) - np.log(np.diag(lower)).sum())
    return Discriminant(np.array(means[1:]), np.array(factors), np.array(constants))


def fold(id_column: Column, folds: int) -> Column:
    """The fold of a row: CRC-32 of its id as text, modulo ``folds``; a null id counts as empty text."""
    return F.crc32(F.coalesce(id_column.cast("string"), F.lit(""))) % folds


def learn_quality(described: DataFrame, labels: DataFrame, label_col: str, id_col: str) -> Discriminant:
    """Fit to the labels outside the held-out fold; ``described`` holds their documents' statistics."""
    known = (labels.where(labels[label_col].isin(0, 1) & (fold(labels[id_col], 5) != 0))
             .select(labels[id_col].alias("doc_id"), labels[label_col].cast("int").alias("label")))
    return fit(described.join(known, "doc_id").select("statistics", "label"))


def quality_score(odds: np.ndarray) -> np.ndarray:
    """Log odds as a number from 0 to 1.

    Odds of correlated statistics are overstated; this keeps their sign and order.
    """
    return 0.5 + np.arctan(odds / 4) / np.pi


def score_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", threshold: float = 0.3,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document.

    Labels are learned from folds 1 to 4 of 5; fold 0 is held out.  Null texts
    are scored as empty; labels of unknown documents and null labels teach
    nothing.  Rows that repeat an id are scored each.
    """
    described = stored(describe(docs, id_col, text_col))
    model = learn_quality(described, labels, label_col, id_col)

    @F.pandas_udf("double")
    def score(statistics: pd.Series) -> pd.Series:
        return pd.Series(quality_score(model.log_odds(np.reshape(statistics.tolist(), (-1, STATISTICS)))))

    return (described.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"),
                             score("statistics").alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def keep_good(docs: DataFrame, labels: DataFrame, label_col: str = "quality", threshold: float = 0.3,
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, that ``score_quality`` predicts to be good.

    Labelled documents are read once more than the others, to learn from them.
    """
    ids = key_filter(labels.select(F.xxhash64(labels[id_col]).alias("_key")), "_key")
    labelled = with_membership(docs.withColumn("_key", F.xxhash64(docs[id_col])), "_key", ids, "_known")
    described = stored(describe(labelled.where("_known"), id_col, text_col))
    model = learn_quality(described, labels, label_col, id_col)

    @F.pandas_udf("boolean")
    def good(texts: pd.Series) -> pd.Series:
        rows = np.reshape([text_statistics(text) for text in texts], (-1, STATISTICS))
        return pd.Series(quality_score(model.log_odds(rows)) >= threshold)

    return docs.where(good(F.coalesce(docs[text_col], F.lit(""))))
