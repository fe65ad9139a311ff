"""Toxicity from a lexicon whose terms are also found when misspelled, judged by their context."""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm.common import stored
from dugout.llm.quality import fold

#: Insults that are always in the lexicon; more are learned from labelled documents.
INSULTS = ("bastard", "bitch", "clown", "disgusting", "dumbass", "idiot", "imbecile", "loser", "moron",
           "pathetic", "retard", "scum", "scumbag", "stupid", "trash", "worthless")
#: Words that announce what somebody else has said.
REPORTS = {"said", "says", "called", "wrote", "quote", "quoted", "word", "term", "sagte", "schrieb", "wort",
           "dijo", "palabra", "dit", "mot"}
#: Words that address the reader.
ADDRESS = {"you", "your", "you're", "ur", "du", "dich", "dein", "tu", "tú", "te", "toi", "vous", "ihr"}
QUOTES = "\"'“”„«»‘’"
EDGES = string.punctuation + QUOTES + "…–—¿¡"
EXACT, NEAR = 1, 2
FEATURES = 6


class LexiconAutomaton(dict):
    """Maps a word to EXACT, NEAR or 0: whether it is a term of the lexicon, or one edit away.

    The Levenshtein automata of all terms run over the lexicon's trie at once.
    A state is the set of trie nodes reached, each with its edits so far; the
    transitions are worked out when first needed and kept.  Terms of fewer than
    ``fuzzy_from`` letters must match exactly, and so must stems (``abc*``),
    which match whatever follows.  At most ``most`` words are remembered.
    """

    def __init__(self, terms: Iterable[str], fuzzy_from: int = 5, most: int = 300_000) -> None:
        super().__init__()
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, int] = {}  # node of a whole term: edits allowed
        self.stems: set[int] = set()
        for term in terms:
            node = 0
            for letter in term.removesuffix("*"):
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            if term.endswith("*"):
                self.stems.add(node)
            else:
                self.ends[node] = int(len(term) >= fuzzy_from)
        self.most = most
        self.steps: dict[tuple[int, str], int] = {}
        self.states: list[frozenset] = []
        self.numbers: dict[frozenset, int] = {}
        self.start = self._number({(0, 0)})

    def _number(self, nodes: set[tuple[int, int]]) -> int:
        """The state for these nodes and those reached by leaving out a letter of the term."""
        nodes = nodes | {(child, 1) for node, edits in nodes if not edits for child in self.children[node].values()}
        state = frozenset((n, e) for n, e in nodes if not e or (n, 0) not in nodes)
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
        return self.numbers[state]

    def _step(self, state: int, letter: str) -> int:
        after = set()
        for node, edits in self.states[state]:
            if letter in self.children[node]:
                after.add((self.children[node][letter], edits))
            if not edits:  # one letter more than the term has, or another one
                after |= {(node, 1), *((child, 1) for child in self.children[node].values())}
        self.steps[state, letter] = number = self._number(after)
        return number

    def match(self, word: str) -> int:
        state = self.start
        for letter in word:
            following = self.steps.get((state, letter))
            state = self._step(state, letter) if following is None else following
            nodes = self.states[state]
            if not nodes:
                return 0
            if self.stems and any(not edits and node in self.stems for node, edits in nodes):
                return EXACT
        found = [edits for node, edits in self.states[state] if edits <= self.ends.get(node, -1)]
        return 0 if not found else NEAR if min(found) else EXACT

    def __missing__(self, token: str) -> int:
        word = token.strip(EDGES)
        kind = self.match(word) if word == token else self[word]
        if len(self) < self.most:
            self[token] = kind
        return kind


def context_features(text: str, lexicon: LexiconAutomaton, window: int = 6) -> list[float]:
    """What a text's terms and the words around them say about it, in FEATURES numbers.

    Each term counts as quoted if quotation marks enclose it or a word of
    reporting stands within ``window`` words before it, else as used.
    """
    tokens = text.lower().split()
    used = quoted = near = addressed = 0
    for i, kind in enumerate(map(lexicon.__getitem__, tokens)):
        if kind:
            before, after = tokens[max(0, i - window):i + 1], tokens[i:i + window + 1]
            opens = any(t[0] in QUOTES for t in before) and any(t.rstrip(".,;:!?")[-1:] in tuple(QUOTES) for t in after)
            if opens or not REPORTS.isdisjoint(t.strip(EDGES) for t in before):
                quoted += 1
            elif kind == EXACT:
                used += 1
            else:
                near += 1
            addressed += not ADDRESS.isdisjoint(t.strip(EDGES) for t in before + after)
    terms = used + near + quoted
    return [float(used > 0), math.log1p(used), math.log1p(near), math.log1p(quoted), math.log1p(addressed),
            math.log1p(100 * terms / (len(tokens) + 20))]


def learn_lexicon(texts: DataFrame, purity: float = 0.9) -> list[str]:
    """Terms and stems that mark toxic documents, from a bounded sample ``texts(text, label)``.

    A term counts once a document.  It is taken if at least ``purity`` of its
    documents are toxic and their log-likelihood ratio is one that chance hardly
    gives any of the words and stems that so many documents have.  Stems of
    three to seven letters stand for all words that begin with them.  Words stay
    beside their stems, as only whole words are also found when misspelled.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{3,}"), F.lit(0)))
    stems = [F.transform(F.filter("words", lambda w, n=n: F.length(w) > n),
                         lambda w, n=n: F.concat(F.substring(w, 1, n), F.lit("*"))) for n in range(3, 8)]
    terms = F.explode(F.array_distinct(F.concat("words", *stems)))
    totals = texts.agg(F.sum("label"), F.count("label")).first()
    if not totals[0]:
        return []
    rate = min(0.99, totals[0] / totals[1])
    evidence = 2 * math.log(50 * totals[1])
    toxic, clean = F.sum("label"), F.count(F.lit(1)) - F.sum("label")
    ratio = 2 * (F.col("toxic") * F.log(F.col("toxic") / (F.col("toxic") + F.col("clean")) / rate)
                 + F.col("clean") * F.log(F.greatest(F.col("clean"), F.lit(0.5))
                                          / (F.col("toxic") + F.col("clean")) / (1 - rate)))
    found = (texts.select("label", words.alias("words")).select("label", terms.alias("term"))
             .groupBy("term").agg(toxic.alias("toxic"), clean.alias("clean"))
             .where(F.col("toxic") >= purity * (F.col("toxic") + F.col("clean")))
             .withColumn("ratio", ratio).where(F.col("ratio") >= evidence)
             .select("term").collect())
    chosen = [r["term"] for r in found]
    covered = {t for t in chosen if t.endswith("*")}
    return sorted(t for t in chosen if not t.endswith("*")
                  or not any(f"{t[:n]}*" in covered for n in range(3, len(t) - 1)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression with an intercept, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    penalty = np.diag([1e-3, *[ridge] * (x.shape[1] - 1)])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + penalty
        w = w - np.linalg.solve(hessian, x.T @ (p - y) + penalty @ w)
    return w


def score_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", threshold: float = 0.3,
                   sample: int = 50_000, seeds: Iterable[str] = INSULTS,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document.

    Labels are learned from folds 0, 1 and 3 of 4; fold 2 is held out.  The
    lexicon and the weights come from at most ``sample`` labelled documents,
    chosen by a hash of their id; every document is scored by its whole text.
    Null texts are scored as empty; labels of unknown documents and null
    labels teach nothing.  Rows that repeat an id are scored each.
    """
    known = (labels.where(labels[label_col].isin(0, 1) & (fold(labels[id_col], 4) != 2))
             .select(labels[id_col].alias("doc_id"), labels[label_col].cast("int").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample))
    known = F.broadcast(stored(known))  # at most ``sample`` rows of two numbers
    texts = docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    terms = sorted({*seeds, *learn_lexicon(texts.join(known, "doc_id"))})

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = LexiconAutomaton(terms)
        for batch in batches:
            rows = [context_features(text.as_py(), lexicon) for text in batch["text"]]
            yield pa.record_batch([batch["doc_id"], pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "features"])

    described = stored(texts.mapInArrow(
        describe, f"doc_id {dict(texts.dtypes)['doc_id']}, features array<double>"))
    rows = described.join(known, "doc_id").select("features", "label").limit(sample).collect()
    weights = fit_logistic(np.reshape([r["features"] for r in rows], (-1, FEATURES)),
                           np.array([r["label"] for r in rows], float))

    @F.pandas_udf("double")
    def score(features: pd.Series) -> pd.Series:
        x = np.reshape(features.tolist(), (-1, FEATURES))
        return pd.Series(1 / (1 + np.exp(-(weights[0] + x @ weights[1:]))))

    return (described.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"),
                             score("features").alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
