import random
import time

import pytest
from pyspark.sql import functions as F

from dugout.llm.lines import drop_repeated_passages, line_chunks

LONG = " ".join(f"word{i}" for i in range(60))
PASSAGE = "\n".join(f"shared line number {i} of one passage" for i in range(12))


def cut(spark, texts):
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(line_chunks(F.col("text")).alias("c"))
    return [[(c.text, c.many) for c in r.c] for r in rows.collect()]


def test_chunks_give_the_text_back_and_follow_its_content(spark):
    rng = random.Random(2)
    lines = [f"line {rng.random()}" for _ in range(200)]
    texts = ["\n".join(lines), "\n".join(["new first line", *lines[3:]]), "", "\n\n", "one", f"a\n{LONG}\nb\n"]
    found = cut(spark, texts)
    assert ["\n".join(t for t, _ in chunks) for chunks in found] == texts
    first, shifted = (set(chunks) for chunks in found[:2])
    assert len(first) > 40
    assert len(first - shifted) <= 4  # only chunks around the change differ
    assert (LONG, True) in found[-1]
    assert all(many == ("\n" in text or text == LONG) for chunks in found for text, many in chunks)


@pytest.mark.parametrize("bits", [32768, 1 << 20])
def test_repeated_passages_stay_once(spark, bits):
    docs = spark.createDataFrame([
        (1, f"intro one\n{PASSAGE}\nend of one", "x"), (2, f"other start\nmore\n{PASSAGE}", "y"),
        (3, LONG, "z"), (4, f"short line\n{LONG}\nshort line", "z"), (5, "short line", None), (6, None, None),
        (7, "", None), (8, f"{LONG}\nunique tail", None), (None, LONG, None)],
        "doc_id long, text string, removed string")
    rows = drop_repeated_passages(docs, removed_col="_gone", filter_bits=bits).collect()
    text = {r.doc_id: r.text for r in rows}
    assert len(rows) == 9
    assert [r.removed for r in sorted(rows, key=lambda r: r.doc_id or 99)] == ["x", "y", "z", "z"] + [None] * 5
    assert text[1] == f"intro one\n{PASSAGE}\nend of one"
    assert text[2].startswith("other start\nmore") and text[2].count("shared line") <= 5
    assert (text[3], text[4], text[5], text[6], text[7]) == (LONG, "short line\nshort line", "short line", None, "")
    assert (text[8], text[None]) == ("unique tail", "")


@pytest.mark.parametrize("count", [2, 3, 4, 5, 20])
def test_passages_of_short_lines_go_as_a_whole(spark, count):
    rows, want = [], {}
    for case in range(12):
        passage = "\n".join(" ".join(f"p{case}l{line}w{i}" for i in range(-(-54 // count))) for line in range(count))
        rows += [(case, f"before {case}\n{passage}\nafter {case}"),
                 (100 + case, f"other start {case}\n{passage}\nother end {case}")]
        want |= {case: (rows[-2][1], 0), 100 + case: (f"other start {case}\nother end {case}", 1)}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: (r.text, r.gone) for r in drop_repeated_passages(docs, removed_col="gone").collect()} == want


def test_first_of_overlapping_occurrences_stays_whole(spark):
    line = "ten words that are the same in each such line"
    docs = spark.createDataFrame([(1, "\n".join([line] * 9)), (2, f"{line}\n{line}\nend")], "doc_id long, text string")
    text = {r.doc_id: r.text for r in drop_repeated_passages(docs, window=9).collect()}
    assert text == {1: "\n".join([line] * 9), 2: f"{line}\n{line}\nend"}


def test_odd_tables_keep_their_rows_and_columns(odd_docs, no_docs):
    out = drop_repeated_passages(odd_docs)
    assert out.columns == odd_docs.columns
    assert out.count() == odd_docs.count()
    assert drop_repeated_passages(no_docs).count() == 0


def test_very_long_text_is_soon_done(spark):
    # A made-up text of 60,000 lines and a copy of it with a line before; quadratic work would take many minutes.
    text = "\n".join(f"line {i} of a made up text {i * 7919 % 10007}" for i in range(60_000))
    docs = spark.createDataFrame([(1, text), (2, "first\n" + text)], "doc_id long, text string")
    start = time.monotonic()
    assert {r.doc_id: r.text for r in drop_repeated_passages(docs).collect()} == {1: text, 2: "first"}
    assert time.monotonic() - start < 120


def test_every_removed_line_stands_in_an_earlier_place(spark):
    """Against brute force on small corpora: whole repeated passages go, and nothing else does."""
    rng = random.Random(4)
    lines = [" ".join(f"w{rng.randrange(1000)}" for _ in range(rng.choice([3, 8, 15]))) for _ in range(40)]
    texts = []
    for _ in range(30):  # made-up documents of lines of their own and passages that they share
        own = [f"own {rng.random()} line" for _ in range(rng.randrange(1, 5))]
        at = rng.randrange(len(lines) - 12)
        texts.append(own + lines[at:at + rng.randrange(3, 12)] + [f"end {rng.random()}"])
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    kept = {r.doc_id: r.text.split("\n") for r in drop_repeated_passages(docs).collect()}

    def spans(text):
        """Runs of whole lines with 50 words or more, as short as possible."""
        for i in range(len(text)):
            for j in range(i + 1, len(text) + 1):
                if sum(len(line.split()) for line in text[i:j]) >= 50:
                    yield i, j, tuple(text[i:j])
                    break

    seen = set()
    for i, text in enumerate(texts):
        repeated = {text[n] for a, b, run in spans(text) if run in seen for n in range(a, b)}
        gone = [line for line in text if line not in kept[i]]
        assert repeated <= set(gone)
        assert all(any(line in earlier for earlier in texts[:i]) for line in gone)
        seen |= {run for _, _, run in spans(text)}
