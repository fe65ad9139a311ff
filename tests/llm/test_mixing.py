import re

import numpy as np
import pytest

from dugout.llm.mixing import draw_counts, mix_sources, permuted, share_targets, words_taken


def test_targets_share_by_weight_below_the_cap():
    assert share_targets([100, 100, 100], [1, 2, 3], 3) == [50, 100, 150]
    # The second source stops at 30; the rest is shared 1 : 3.
    assert share_targets([300, 10, 300], [1, 2, 3], 3) == [145, 30, 435]
    assert share_targets([0, 0], [1, 2], 3) == [0, 0]
    assert share_targets([], [], 3) == []


@pytest.mark.parametrize("size", [1, 2, 3, 63, 64, 65, 1000])
def test_permutation_is_one(size):
    assert sorted(permuted(np.arange(size), size, 5)) == list(range(size))


def test_counts_place_every_slot():
    counts = draw_counts([5, 0, 1000, 17], 7, 1)
    assert counts.sum(0).tolist() == [5, 0, 1000, 17]
    assert counts.sum(1).max() - counts.sum(1).min() <= 1


def test_mix_takes_each_source_near_its_target(spark, odd_docs, no_docs):
    rows = [(i, "w " * (20 + i % 90), ["a", "b", None][i % 3]) for i in range(900)] + [(i, "v " * 9, "c") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = words_taken(mix_sources(docs, block_words=8)).collect()
    assert len(taken) == len(rows)
    by_source = {}
    for r in taken:
        assert 0 <= r.taken <= 3 * r.size
        by_source.setdefault(r.source, [r.target, r.source_size, 0])[2] += r.taken
    total = sum(s for _, s, _ in by_source.values())
    assert sum(t for t, _, _ in by_source.values()) == pytest.approx(total)
    for target, size, got in by_source.values():
        assert target <= 3 * size
        assert got == pytest.approx(target, rel=0.02, abs=16)
    again = words_taken(mix_sources(docs.repartition(5), block_words=8))
    assert sorted(map(repr, again.collect())) == sorted(map(repr, taken))

    odd = words_taken(mix_sources(odd_docs)).collect()
    assert len(odd) == odd_docs.count()
    sizes = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in odd_docs.collect()}
    assert all(r.size == sizes[r.doc_id] for r in odd)
    assert words_taken(mix_sources(no_docs)).count() == 0


def test_small_sources_meet_their_targets(spark):
    # Made-up sources of 40 words in one or more documents; whole blocks of 64 words would leave some out.
    rows = [(10 * i + j, "w " * (40 // (i + 1)), f"s{i}") for i in range(2) for j in range(i + 1)]
    rows += [(100 + i, "w " * 40, f"s{i}") for i in range(2, 6)]
    got = {}
    for r in words_taken(mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))).collect():
        got[r.source] = (r.target, got.get(r.source, (0, 0))[1] + r.taken)
        assert r.taken <= 3 * r.size
    assert [got[f"s{i}"] for i in range(6)] == [(n, n) for n in (20, 40, 60, 20, 40, 60)]
