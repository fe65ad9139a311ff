import random
import zlib

import numpy as np
import pytest

from dugout.llm.quality import keep_good, score_quality
from dugout.llm.toxicity import (
    EXACT, NEAR, LexiconAutomaton, context_features, learn_lexicon, score_toxicity,
)


def documents(kinds, n=600):
    """Made-up documents: plain prose, with an oddity added to those of label ``kinds[1]``."""
    rng = random.Random(9)
    vocabulary = ["".join(rng.choices("abcdefghijklmnoprstu", k=rng.randrange(2, 9))) for _ in range(800)]
    rows = []
    for i in range(n):
        words = rng.choices(vocabulary, k=rng.randrange(30, 200))
        label = rng.random() < 0.3
        rows.append((i, kinds(rng, words) if label else " ".join(words), int(label)))
    return rows


def junk(rng, words):
    return " ".join(w.upper() + "!!" for w in words) if rng.random() < 0.5 else " ".join([words[0]] * 20 + words[:9] * 4)


def abuse(rng, words):
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(["idiot", "you moron", "Stupid,", "zorfling", "zorfed"]))
    return " ".join(words)


def check(rows, out, folds, held):
    assert len(out) == len(rows)
    labels = {i: label for i, _, label in rows}
    right = []
    for r in out:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == held)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3)
        if r.held_out:
            right.append(r.predicted == labels[r.doc_id])
    assert np.mean(right) > 0.95


def test_quality_of_held_out_documents(spark, odd_docs, no_docs):
    rows = documents(junk)
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (3, None), (99999, 0)],
                                   "doc_id long, quality int")
    out = score_quality(docs, labels).collect()
    check(rows, out, 5, 0)
    kept = keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in out if r.predicted}
    assert score_quality(odd_docs, labels).count() == odd_docs.count()
    assert score_quality(no_docs, labels).count() == 0
    assert score_quality(docs, labels.where("false")).count() == len(rows)


def test_toxicity_of_held_out_documents(spark, odd_docs, no_docs):
    rows = documents(abuse)
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (3, None), (99999, 0)],
                                   "doc_id long, toxic int")
    check(rows, score_toxicity(docs, labels).collect(), 4, 2)
    assert score_toxicity(odd_docs, labels).count() == odd_docs.count()
    assert score_toxicity(no_docs, labels).count() == 0
    assert score_toxicity(docs, labels.where("false")).count() == len(rows)


def test_learned_words_are_found_when_misspelled_in_their_stem(spark):
    # Made-up insult "zorfling", in as many texts as a harmless word.
    texts = spark.createDataFrame([("the old man zorfling", 1), ("the old man sleeps", 0)] * 100, "text string, label int")
    terms = learn_lexicon(texts)
    lexicon = LexiconAutomaton(terms)
    assert "zor*" in terms
    assert [lexicon[w] for w in ("zorfling", "zorflings", "zarfling", "zrfling", "sleeps")] == [EXACT, EXACT, NEAR, NEAR, 0]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("terms", [["moron", "trash", "scum", "trance"], ["aabab", "abbab", "baaba"]])
def test_automaton_finds_what_edit_distance_finds(terms):
    rng = random.Random(10)
    lexicon = LexiconAutomaton(terms)
    letters = sorted(set("".join(terms)))
    for _ in range(3000):
        word = list(rng.choice(terms))
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(word) + 1)
            word[at:at + rng.randrange(2)] = rng.choices(letters, k=rng.randrange(2))
        word = "".join(word)
        near = any(distance(word, t) <= (len(t) >= 5) for t in terms)
        assert lexicon[word] == (EXACT if word in terms else NEAR if near else 0), word


def test_stems_and_context():
    lexicon = LexiconAutomaton(["idiot", "zorf*"])
    assert [lexicon[w] for w in ("zorfling!", "(zorf", "zor", "idi0t", "“idiot”", "")] == [1, 1, 0, 2, 1, 0]
    used = context_features("what an idiot you are", lexicon)
    quoted = context_features('she said the word "idiot" is rude', lexicon)
    assert used[1] > 0 and used[4] > 0 and used[3] == 0
    assert quoted[1] == 0 and quoted[3] > 0
    assert context_features("", lexicon)[:5] == [0, 0, 0, 0, 0]
