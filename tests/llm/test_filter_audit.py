import re
from fractions import Fraction
from itertools import permutations

from dugout.llm.filter_audit import audit_filters, shapley_weights


def fails(row, rows):
    text = row[1] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    smaller = any((other[1] or "") == text and other[0] is not None and (row[0] is None or other[0] < row[0])
                  for other in rows)
    found = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
             "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
             "E": smaller}
    return {name for name, failed in found.items() if failed}


def brute_force(rows, good, toxic):
    """Apply the filters document by document in every order; rows are (id, text, lang)."""
    result, failing = {}, [fails(row, rows) for row in rows]
    for part in {row[2] or "" for row in rows}:
        own = [(row[0], failed) for row, failed in zip(rows, failing, strict=True) if (row[2] or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                total[name] += len(gone)
                result[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in d[1] for d in own) - len(gone), sum(d[1] == {name} for d in own),
                    sum(d[0] in good for d in gone), sum(d[0] in toxic for d in gone)]
        for (other, order, step), counts in result.items():
            if other == part:
                counts.append(total[order[step - 1]])
    return result


def check(spark, docs, labels):
    rows = [(r.doc_id, r.text, r.lang) for r in docs.collect()]
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    result = audit_filters(docs, table)
    assert result.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                              "good_lost", "toxic_lost", "shapley"]
    got = {tuple(r[:3]): list(r[3:]) for r in result.collect()}
    assert got == brute_force(rows, {d for d, q, _ in labels if q == 1}, {d for d, _, t in labels if t == 1})


def test_equals_applying_the_filters_one_by_one(spark):
    # Made-up texts: long and short, varied and monotonous, in capitals, with symbols, and copies across languages.
    varied = " ".join(f"word{i}" for i in range(120))
    texts = [varied, varied, varied + " #", "LOUD " * 130, "dull " * 150, "short", "short", "SHORT $", varied.upper(), varied]
    rows = [(i, text, lang) for i, (text, lang) in enumerate(zip(texts, ["en", "fr"] * 5, strict=True))]
    docs = spark.createDataFrame([*rows, (10, varied, None), (11, None, None), (12, "", "en")],
                                 "doc_id long, text string, lang string")
    check(spark, docs, [(0, 1, 0), (1, 1, 0), (3, 0, 1), (9, 1, 1), (6, None, None), (99, 1, 1)])


def test_odd_documents(spark, odd_docs, no_docs):
    check(spark, odd_docs, [(1, 1, 0), (2, 0, 1), (7, 1, 1)])
    assert audit_filters(no_docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def test_shapley_weights_share_the_worth_of_all():
    weights = shapley_weights(3)
    # A game in which players 0 and 1 must work together, worth 6, and player 2 adds 1 of its own.
    worth = [6 * (c & 3 == 3) + (c >> 2) for c in range(8)]
    assert [sum(w * v for w, v in zip(row, worth, strict=True)) for row in weights] == [3, 3, 1]
    assert weights[0][1] == Fraction(1, 3)
