import re
from collections import Counter, defaultdict

import pytest

from dugout.llm.divergence import source_divergence


def brute_force(rows, least_docs, top):
    """The same report from (lang, source, text) rows, term by term."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", folded)
        counts[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    result = []
    for lang in docs:
        kept = [term for term, n in docs[lang].items() if n >= least_docs]
        groups = {source: count for (other, source), count in counts.items() if other == lang}

        def shares(count):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in kept}

        whole = shares(sum(groups.values(), Counter()))
        own = {source: shares(count) for source, count in groups.items()}

        def gap(p, q):
            return (p - q) ** 2 // (p + q)

        for source, p in own.items():
            pairs = [(sum(gap(p[t], q[t]) for t in kept), other) for other, q in own.items() if other != source]
            ahead = [(gap(p[t], whole[t]), t) for t in kept if groups[source][t] and p[t] > whole[t]]
            for part, items, most in (("pair", pairs, None), ("term", ahead, top)):
                items.sort(key=lambda x: (-x[0], x[1].encode()))
                result += [(lang, source, part, item, value, n + 1) for n, (value, item) in enumerate(items[:most])]
    return sorted(result)


# Made-up texts: repeats, capitals, accents, characters beyond 16 bits, nulls and texts without terms.
ROWS = [
    *[("en", "a", f"The ball, the BAT and {word} ball")
      for word in ("glove", "Glove", "plate", "mound", "glove2plate")],
    *[("en", "b", f"a bat {word} ÉTÉ été \U0001F600x") for word in ("glove", "plate", "the", "the the")],
    ("en", None, "the ball ball ball bat"), ("en", "c", "1 2 3"), ("en", "", None), ("en", "c", ""),
    ("fr", "a", "été à la plage"), ("fr", "b", "Été"), (None, None, None), (None, "z", "bat bat"), ("de", "a", "eins"),
]


@pytest.mark.parametrize("digest_bits", [64, 2, 1])
def test_equals_brute_force_however_digests_collide(spark, digest_bits):
    docs = spark.createDataFrame(ROWS, "lang string, source string, text string")
    got = source_divergence(docs, least_docs=2, top=3, digest_bits=digest_bits)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == brute_force(ROWS, 2, 3)


def test_odd_documents(odd_docs, no_docs):
    rows = [(r.lang, r.source, r.text) for r in odd_docs.collect()]
    assert sorted(map(tuple, source_divergence(odd_docs, least_docs=1).collect())) == brute_force(rows, 1, 10)
    assert source_divergence(no_docs).count() == 0
