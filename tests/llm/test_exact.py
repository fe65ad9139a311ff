import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from dugout.llm.common import connected_components, running_total, stored
from dugout.llm.exact import LOWER, UPPER, exact_copies, fold_ascii


def fold(text):
    return (text or "").translate(str.maketrans(UPPER, LOWER))


@pytest.mark.parametrize("bits", [32768, 1 << 20])
def test_copies_match_grouping_by_text(odd_docs, no_docs, bits):
    digest = {"sha": F.sha2(fold_ascii(odd_docs["text"]), 256)}
    rows = exact_copies(odd_docs, carry=digest, prefix=8, filter_bits=bits).collect()
    groups = defaultdict(list)
    for r in odd_docs.collect():
        groups[hashlib.sha256(fold(r.text).encode()).hexdigest()].append(r.doc_id)
    assert len(rows) == odd_docs.count()
    kept = defaultdict(int)
    for r in rows:
        ids = groups[r.sha]
        assert r.group_size == len(ids)
        assert r.keep_id == max((i for i in ids if i is not None), default=None)
        assert not r.kept or r.doc_id == r.keep_id
        kept[r.sha] += r.kept
    assert set(kept.values()) == {1}
    assert exact_copies(no_docs).count() == 0


def test_running_total_does_not_depend_on_blocks(spark):
    rows = stored(spark.createDataFrame([(i % 3, i, i * 7 % 11) for i in range(500)], "k int, i int, v int"))
    for per_block in (1000, 7):
        out = running_total(rows, ["k"], F.col("v"), ["i"], "before", per_block).collect()
        groups = defaultdict(list)
        for r in out:
            groups[r.k].append((r.before, r.v))
        for spans in groups.values():  # spans follow each other without gaps
            at = 0
            for before, v in sorted(spans):
                assert before == at
                at += v


def test_components_match_union_find(spark):
    rng = random.Random(3)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(5, 5), (None, 3), (4, None)]
    links += [(i, i + 1) for i in range(1000, 1040)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        if None not in (a, b) and a != b:
            parent[max(find(a), find(b))] = min(find(a), find(b))
    for at_once in (0, 50, 10_000):
        found = connected_components(spark.createDataFrame(links, "a long, b long"), at_once)
        assert {r.id: r.component for r in found.collect()} == {x: find(x) for x in list(parent)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
