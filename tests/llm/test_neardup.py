import random

import numpy as np
import pytest

from dugout.llm.neardup import mix, near_duplicates, prob_minhash, similarity


def test_signatures_estimate_probability_jaccard():
    rng = np.random.default_rng(7)
    pool = rng.integers(0, 2**63, 400).astype(np.uint64)
    a, b = np.sort(pool[:300]), np.sort(pool[60:])
    x, y = rng.integers(1, 4, len(a)).astype(float), rng.integers(1, 4, len(b)).astype(float)
    left, right = dict(zip(a, x, strict=True)), dict(zip(b, y, strict=True))
    exact = sum(1 / sum(max(left.get(e, 0) / left[d], right.get(e, 0) / right[d]) for e in left | right)
                for d in left.keys() & right.keys())
    assert similarity((a, x), (b, y)) == pytest.approx(exact)
    equal = [prob_minhash(mix(a + np.uint64(s)), x, 128) == prob_minhash(mix(b + np.uint64(s)), y, 128)
             for s in range(40)]
    assert np.mean(equal) == pytest.approx(exact, abs=0.03)


def test_unweighted_similarity_is_jaccard():
    a, b = np.arange(10, dtype=np.uint64), np.arange(4, 16, dtype=np.uint64)
    assert similarity((a, np.ones(10)), (b, np.ones(12))) == pytest.approx(6 / 16)


def test_classes_hold_copies_and_leave_others_alone(spark, odd_docs, no_docs):
    rng = random.Random(8)

    def text(n):
        return [f"w{rng.randrange(5000)}" for _ in range(n)]

    rows, truth = [], {}
    for group in range(12):
        base = text(300)
        for copy in range(1 + group * 3):
            words = list(base)
            if copy % 2:  # one changed word: five of 296 shingles
                words[rng.randrange(300)] = f"changed{copy}"
            rows.append((len(rows), " ".join(words)))
            truth[rows[-1][0]] = rows[-1][0] - copy
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == truth
    assert sum(r.kept for r in got) == 12

    odd = {r.doc_id: r.class_id for r in near_duplicates(odd_docs).collect()}
    assert odd == {1: 1, 2: 1, 7: 1, 3: 3, 4: 3, 5: 5, 6: 6, 8: 8, 9: 9, 10: 10, 11: 11}
    assert near_duplicates(no_docs).count() == 0


def test_rows_that_repeat_an_id_are_compared_each(spark):
    rng = random.Random(9)
    one, other = ([f"w{rng.randrange(5000)}" for _ in range(300)] for _ in range(2))
    rows = [(1, " ".join(one)), (1, " ".join(other)), (2, " ".join([*one, "end"])), (3, " ".join([*other, "end"])),
            (4, "a whole row twice"), (4, "a whole row twice"), (None, "no id"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id, r.class_id, r.class_size, r.kept) for r in near_duplicates(docs).collect())
    assert got == [(1, 1, 2, True), (1, 1, 2, True), (2, 1, 2, False), (3, 1, 2, False), (4, 4, 2, False), (4, 4, 2, True)]
