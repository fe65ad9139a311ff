import random

from pyspark.sql import functions as F

from dugout.operators.sequences import rows_since_flag, run_position, with_positions


def brute_rows_since(flags):
    out, last = [], None
    for i, f in enumerate(flags, start=1):
        if f:
            last = i
            out.append(0)
        else:
            out.append(i - (last or 0))
    return out


def brute_runs(values):
    out, prev, pos = [], None, 0
    for v in values:
        if prev is not None and None not in v and None not in prev and v == prev:
            pos += 1
        else:
            pos = 1
        out.append(pos)
        prev = v
    return out


def test_rows_since_flag_example(spark):
    flags = [False, False, True, True, False, False, True, False]
    df = spark.createDataFrame([(1, i, f) for i, f in enumerate(flags)], "e int, t int, f boolean")
    got = rows_since_flag(df, ["e"], [F.col("t")], F.floor(F.col("t") / 3), F.col("f"), "d")
    assert [r.d for r in got.orderBy("t").collect()] == [1, 2, 0, 0, 1, 2, 0, 1]


def test_rows_since_flag_matches_brute_force_across_chunks(spark):
    rnd = random.Random(7)
    rows = []
    for e in range(5):
        n = rnd.randint(1, 60)
        for t in range(n):
            rows.append((e, t, rnd.random() < 0.15))
    # one entity with no flag at all, and a NULL entity
    rows += [(9, t, False) for t in range(7)] + [(None, t, t == 3) for t in range(6)]
    df = spark.createDataFrame(rows, "e int, t int, f boolean")
    for chunk_size in (1, 4, 1000):
        got = rows_since_flag(df, ["e"], [F.col("t")], F.floor(F.col("t") / chunk_size),
                              F.col("f"), "d").collect()
        by_entity = {}
        for r in got:
            by_entity.setdefault(r.e, []).append((r.t, r.d))
        for e, pairs in by_entity.items():
            pairs.sort()
            flags = [f for (ee, t, f) in sorted(x for x in rows if x[0] == e)]
            assert [d for _, d in pairs] == brute_rows_since(flags), (chunk_size, e)
        assert len(got) == len(rows)


def test_run_position_matches_brute_force_with_nulls(spark):
    rnd = random.Random(3)
    rows = []
    for e in range(4):
        for t in range(rnd.randint(1, 40)):
            team = rnd.choice([1, 2, None]) if rnd.random() < 0.3 else 1
            status = rnd.choice(["A", "B"]) if rnd.random() < 0.2 else "A"
            rows.append((e, t, team, status))
    df = spark.createDataFrame(rows, "e int, t int, team int, status string")
    for chunk_size in (1, 3, 1000):
        got = run_position(df, ["e"], [F.col("t")], F.floor(F.col("t") / chunk_size),
                           ["team", "status"], "pos").collect()
        for e in range(4):
            mine = sorted((r.t, r.pos) for r in got if r.e == e)
            values = [(tm, st) for (ee, t, tm, st) in sorted(x for x in rows if x[0] == e)]
            assert [p for _, p in mine] == brute_runs(values), (chunk_size, e)


def test_positions_are_dense(spark):
    df = spark.createDataFrame([(1, t) for t in range(25)] + [(2, 5)], "e int, t int")
    got = with_positions(df, ["e"], [F.col("t")], F.floor(F.col("t") / 4), "p").collect()
    assert sorted(r.p for r in got if r.e == 1) == list(range(1, 26))
    assert [r.p for r in got if r.e == 2] == [1]


def test_rows_since_flag_property(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    series = st.lists(st.lists(st.booleans(), min_size=1, max_size=30), min_size=1, max_size=4)

    @settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
    @given(series=series, chunk_size=st.integers(min_value=1, max_value=12))
    def check(series, chunk_size):
        rows = [(e, t, f) for e, flags in enumerate(series) for t, f in enumerate(flags)]
        df = spark.createDataFrame(rows, "e int, t int, f boolean")
        got = rows_since_flag(df, ["e"], [F.col("t")], F.floor(F.col("t") / chunk_size),
                              F.col("f"), "d").collect()
        for e, flags in enumerate(series):
            mine = [r.d for r in sorted((r for r in got if r.e == e), key=lambda r: r.t)]
            assert mine == brute_rows_since(flags)

    check()


def test_run_position_property(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    value = st.one_of(st.none(), st.integers(min_value=1, max_value=2))
    series = st.lists(st.lists(st.tuples(value, st.sampled_from(["A", "B"])), min_size=1,
                               max_size=25), min_size=1, max_size=3)

    @settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
    @given(series=series, chunk_size=st.integers(min_value=1, max_value=9))
    def check(series, chunk_size):
        rows = [(e, t, team, status) for e, vals in enumerate(series)
                for t, (team, status) in enumerate(vals)]
        df = spark.createDataFrame(rows, "e int, t int, team int, status string")
        got = run_position(df, ["e"], [F.col("t")], F.floor(F.col("t") / chunk_size),
                           ["team", "status"], "pos").collect()
        for e, vals in enumerate(series):
            mine = [r.pos for r in sorted((r for r in got if r.e == e), key=lambda r: r.t)]
            assert mine == brute_runs(vals)

    check()
