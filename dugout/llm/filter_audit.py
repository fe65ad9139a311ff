"""How filters of documents interact: what each removes first, again or alone, in every order."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
COUNTS = ("n", "good", "toxic")


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACES), "")


# When a text fails each filter.  The filter that DUPLICATES names looks at the other texts instead.
TEXT_FILTERS: dict[str, Callable[[Column], Column]] = {
    "A": lambda text: F.size(_words(text)) < 100,
    "B": lambda text: 100 * F.size(F.array_distinct(_words(text))) < 80 * F.size(_words(text)),
    "C": lambda text: 100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.char_length(text),
    "D": lambda text: text.rlike("[#$%&*|]"),
}
DUPLICATES = "E"


def shapley_weights(players: int) -> list[list[Fraction]]:
    """For each player, the factor of each coalition's worth in the player's Shapley value.

    Shapley values are the additive worths that fit those of all coalitions
    best, weighed by the Shapley kernel, among those that add up to the worth
    of all players.  The normal equations of that problem, with a multiplier
    for the sum, are solved in rationals for every coalition at once.
    Coalitions are numbered by their players' bits.
    """
    everyone = (1 << players) - 1
    rows = [[Fraction(0)] * (players + 1 + everyone + 1) for _ in range(players + 1)]
    for coalition in range(1, everyone):
        inside = [i for i in range(players) if coalition >> i & 1]
        size = len(inside)
        kernel = Fraction(players - 1, comb(players, size) * size * (players - size))
        for i in inside:
            for j in inside:
                rows[i][j] += kernel
            rows[i][players + 1 + coalition] += kernel
    for i in range(players):
        rows[i][players] = rows[players][i] = Fraction(1)
    rows[players][players + 1 + everyone] = Fraction(1)
    for i in range(players + 1):
        pivot = next(r for r in range(i, players + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(players + 1):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i], strict=True)]
    return [row[players + 1:] for row in rows[:players]]


def count_failures(docs: DataFrame, labels: DataFrame, filters: Mapping[str, Callable[[Column], Column]],
                   id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """``(part, failed, n, good, toxic)``: how many documents fail just the filters whose bits ``failed`` has.

    The last bit is that of texts which a document with a smaller id has, too.
    Documents are counted by their text's digest before equal ones meet, so a
    text that most documents share is a few rows.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    bits = [condition(text).cast("int") * (1 << i) for i, condition in enumerate(filters.values())]
    failed = docs.select(docs[id_col].alias("id"), F.coalesce(docs[part_col], F.lit("")).alias("part"),
                         sum(bits[1:], bits[0]).alias("failed"), F.unhex(F.sha2(text, 256)).alias("digest"))
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    marked = failed.join(marks, "id", "left").na.fill(0, ["good", "toxic"])

    kind = ["digest", "part", "failed", "good", "toxic"]
    same = (marked.groupBy("id", *kind).agg(F.count(F.lit(1)).alias("n"))
            .groupBy(*kind).agg(F.sum("n").alias("n"), F.min("id").alias("first"), F.min_by("n", "id").alias("firsts")))
    least = F.min("first").over(Window.partitionBy("digest"))
    # Without any id among them, no text comes before another.
    unique = F.when(least.isNull(), F.col("n")).when(F.col("first") == least, F.col("firsts")).otherwise(0)
    both = same.withColumn("_unique", unique).select("part", "good", "toxic", F.inline(F.array(
        F.struct("failed", F.col("_unique").alias("n")),
        F.struct((F.col("failed") + (1 << len(filters))).alias("failed"), (F.col("n") - F.col("_unique")).alias("n")))))
    return both.groupBy("part", "failed").agg(
        F.sum("n").alias("n"), F.sum(F.col("good") * F.col("n")).alias("good"),
        F.sum(F.col("toxic") * F.col("n")).alias("toxic"))


def audit_orders(failures: DataFrame, names: str) -> DataFrame:
    """One row per part, order of the filters ``names`` and step, from the counts of ``count_failures``.

    What each coalition of filters removes is tabulated once; all else are
    differences of these counts.
    """
    players, everyone = len(names), (1 << len(names)) - 1
    removed = failures.groupBy("part").agg(F.sum("n").alias("total"), *[F.array(*[
        F.coalesce(F.sum(F.when(F.col("failed").bitwiseAND(coalition) != 0, F.col(count))), F.lit(0))
        for coalition in range(everyone + 1)]).alias(count) for count in COUNTS])
    orders = factorial(players)
    shapley = F.create_map(*[cell for i, weights in enumerate(shapley_weights(players)) for cell in (F.lit(1 << i), sum(
        (int(orders * weight) * F.col("n")[coalition] for coalition, weight in enumerate(weights) if weight), F.lit(0)))])

    def coalitions(order: tuple[int, ...]) -> Column:
        return F.array(*[F.lit(sum(1 << i for i in order[:length])) for length in range(players + 1)])

    plans = F.array(*[F.struct(F.lit("".join(names[i] for i in order)).alias("filter_order"), coalitions(order).alias("_path"))
                      for order in permutations(range(players))])
    steps = (removed.withColumn("_shapley", shapley).select("*", F.inline(plans))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(players))))
             .withColumn("_now", F.get("_path", F.col("step"))).withColumn("_before", F.get("_path", F.col("step") - 1)))
    own = F.col("_now") - F.col("_before")

    def here(count: str) -> Column:
        return F.get(count, F.col("_now")) - F.get(count, F.col("_before"))

    return steps.select(
        "part", "filter_order", "step", (F.col("total") - F.get("n", F.col("_now"))).alias("kept"), here("n").alias("removed"),
        (F.get("n", own) - here("n")).alias("redundant"), (F.get("n", F.lit(everyone)) - F.get("n", everyone - own)).alias("unique_fails"),
        here("good").alias("good_lost"), here("toxic").alias("toxic_lost"), F.col("_shapley")[own].alias("shapley"))


def audit_filters(docs: DataFrame, labels: DataFrame,
                  filters: Mapping[str, Callable[[Column], Column]] = TEXT_FILTERS, duplicates: str = DUPLICATES,
                  **columns: str) -> DataFrame:
    """What five filters remove from each language's documents, step by step in each of their 120 orders.

    Per ``part`` (language), ``filter_order`` and ``step``: documents ``kept``
    after the step and ``removed`` by it, its ``redundant`` failures (removed
    earlier), its ``unique_fails`` (they fail no other filter), the documents
    with a good quality or a toxic label lost here, and ``shapley``, what its
    filter removes in all orders together.

    ``filters`` maps a letter to the condition under which a text fails, and
    ``duplicates`` is the letter of the filter that removes a text if a
    document with a smaller id has the same.  Null texts and languages count
    as empty; null ids come after all others.  Rows that repeat an id are
    documents of their own, and none of them comes before another.  Documents
    without labels are neither good nor toxic.
    """
    return audit_orders(count_failures(docs, labels, filters, **columns), "".join(filters) + duplicates)
