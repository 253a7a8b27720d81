"""Relational operators and array programs against brute-force Python versions."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillroll.operators import relational as rel
from tillroll.operators import sequences as seq
from tillroll.operators.ordered import totals_before


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_rows_at_extreme_keeps_ties_and_repeats(spark):
    df = spark.createDataFrame(
        [("a", 1, "x"), ("a", 1, "x"), ("a", 1, "y"), ("a", 2, "z"), ("b", None, "n"), ("b", 5, "m")],
        "k string, t int, item string",
    )
    got = _rows(rel.rows_at_extreme(df, "k", "t", "min").select("k", "t", "item"))
    assert got == [("a", 1, "x"), ("a", 1, "x"), ("a", 1, "y"), ("b", 5, "m")]


def test_asof_forward_and_backward(spark):
    facts = spark.createDataFrame(
        [("m", 1, "before"), ("m", 3, "on"), ("m", 3, "on"), ("m", 4, "after"), ("x", 9, "nomember")],
        "k string, t int, item string",
    )
    anchors = spark.createDataFrame([("m", 3), ("n", 1), ("z", None)], "k string, a int")
    forward = _rows(rel.asof_rows(facts, anchors, "k", "t", "a", "forward").select("k", "item"))
    backward = _rows(rel.asof_rows(facts, anchors, "k", "t", "a", "backward").select("k", "item"))
    assert forward == [("m", "on"), ("m", "on")]
    assert backward == [("m", "before")]


def test_most_frequent_breaks_ties_by_name(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), ("c",)], "label string")
    assert _rows(rel.most_frequent(df, "label", "n")) == [("a", 2)]
    assert rel.most_frequent(df.limit(0), "label", "n").count() == 0


def test_signed_bag_difference_matches_counter(spark):
    rng = random.Random(7)
    plus = [rng.choice("abcdef") for _ in range(300)]
    minus = [rng.choice("abcdefg") for _ in range(200)]
    want = Counter(plus)
    want.subtract(Counter(minus))
    got = rel.signed_bag_difference(
        spark.createDataFrame([(v,) for v in plus], "v string"),
        spark.createDataFrame([(v,) for v in minus], "v string"),
        "v",
    )
    assert dict(_rows(got)) == {k: c for k, c in want.items() if c > 0}


def test_not_in_is_null_aware(spark):
    left = spark.createDataFrame([(1,), (2,), (3,)], "w int")
    assert _rows(rel.not_in(left, "w", spark.createDataFrame([(2,)], "w int"), "w")) == [(1,), (3,)]
    assert rel.not_in(left, "w", spark.createDataFrame([(2,), (None,)], "w int"), "w").count() == 0
    assert rel.not_in(left, "w", spark.createDataFrame([], "w int"), "w").count() == 3


# Array programs -----------------------------------------------------------------


def _random_arrays(rng, count=40):
    arrays = {}
    for i in range(count):
        n = rng.choice([1, 1, 2, 3, 5, 8, 13, 40])
        arrays[i] = [rng.randint(-3, 9) for _ in range(n)]
    arrays[count] = [5, 2, 2, 5]
    return arrays


@pytest.fixture(scope="module")
def arrays():
    return _random_arrays(random.Random(11))


@pytest.fixture(scope="module")
def seq_table(spark, arrays):
    rows = [(sid, pos, v) for sid, arr in arrays.items() for pos, v in enumerate(arr)]
    return spark.createDataFrame(rows, "seq_id long, pos int, value int")


def _as_arrays(df):
    out = {}
    for sid, pos, v in sorted((r.seq_id, r.pos, r.value) for r in df.collect()):
        out.setdefault(sid, []).append((pos, v))
    for sid, items in out.items():
        assert [p for p, _ in items] == list(range(len(items))), "positions must stay dense"
        out[sid] = [v for _, v in items]
    return out


def _first_seen_mode(arr):
    counts = Counter(arr)
    best = max(counts.values())
    return next(v for v in arr if counts[v] == best), best


def test_totals_match_python(seq_table, arrays):
    got = {r.seq_id: r for r in seq.seq_totals(seq_table).collect()}
    for sid, arr in arrays.items():
        r = got[sid]
        assert r.length == len(arr)
        assert r.total == sum(arr)
        assert r.odd_total == sum(v for v in arr if v % 2 == 1 and v > 0)
        assert r.prime_total == sum(v for v in arr if v in (2, 3, 5, 7))
        assert (r.min_value, r.max_value) == (min(arr), max(arr))
        assert (r.mode_value, r.mode_count) == _first_seen_mode(arr)


def test_mode_tie_goes_to_first_seen(seq_table):
    row = seq.seq_mode(seq_table.filter(F.col("seq_id") == 40)).first()
    assert (row.mode_value, row.mode_count) == (5, 2)


def test_single_sums_match_totals(seq_table):
    totals = {r.seq_id: r for r in seq.seq_totals(seq_table).collect()}
    for r in seq.seq_sum(seq_table).collect():
        assert r.total == totals[r.seq_id].total
    for r in seq.seq_sum_odd(seq_table).collect():
        assert r.odd_total == totals[r.seq_id].odd_total
    for r in seq.seq_sum_members(seq_table, [2, 3, 5, 7]).collect():
        assert r.prime_total == totals[r.seq_id].prime_total


@pytest.mark.parametrize("run", [1, 3, 4096])
def test_sort_matches_python(seq_table, arrays, run):
    got = _as_arrays(seq.seq_sort(seq_table, run=run))
    assert got == {sid: sorted(arr) for sid, arr in arrays.items()}


@pytest.mark.parametrize("index", [-1, 0, 1, 4, 39, 40])
def test_delete_at_matches_python(seq_table, arrays, index):
    want = {
        sid: (arr[:index] + arr[index + 1:] if 0 <= index <= len(arr) - 1 else arr)
        for sid, arr in arrays.items()
    }
    want = {sid: arr for sid, arr in want.items() if arr}
    assert _as_arrays(seq.seq_delete_at(seq_table, index)) == want


@pytest.mark.parametrize("allow_append", [False, True])
@pytest.mark.parametrize("index", [-1, 0, 1, 4, 39, 40])
def test_insert_at_matches_python(seq_table, arrays, index, allow_append):
    def insert(arr):
        limit = len(arr) if allow_append else len(arr) - 1
        return arr[:index] + [99] + arr[index:] if 0 <= index <= limit else arr

    want = {sid: insert(arr) for sid, arr in arrays.items()}
    assert _as_arrays(seq.seq_insert_at(seq_table, index, 99, allow_append)) == want


def test_sort_spreads_arrays_of_many_different_values(spark):
    """Two million different values, negative ones included, are sorted in slices."""
    size = 2_000_000
    wide = spark.range(size).selectExpr("7L AS seq_id", "CAST(id AS int) AS pos", "CAST((id * 7919) % 2000000 - 1000 AS int) AS value")
    found = seq.seq_sort(wide)
    assert found.where("value <> pos - 1000").count() == 0 and found.count() == size
    small = spark.createDataFrame([(1, p, v) for p, v in enumerate([5, -9000, 5, 9000, 0])], "seq_id long, pos int, value int")
    assert sorted(tuple(r)[1:] for r in seq.seq_sort(small, run=2).collect()) == [*enumerate([-9000, 0, 5, 5, 9000])]


def test_totals_before_agree_with_loops(spark):
    draw = random.Random(2)
    rows = [(draw.choice("ab"), draw.randint(-30, 30), draw.randint(-5, 5)) for _ in range(300)]
    df = spark.createDataFrame(rows, "k string, place long, v long")
    for width in (7, 4096):
        for keys in ([], ["k"]):
            for total, plain, empty in ((F.sum, sum, 0), (F.max, max, None)):
                got = totals_before(df, keys, "place", F.col("v"), "t", total, width).collect()
                for r in got:
                    earlier = [v for k, p, v in rows if p < r.place and (not keys or k == r.k)]
                    assert r.t == (plain(earlier) if earlier else empty)
                assert len(got) == len(rows)


def test_generate_sequences_is_deterministic(spark):
    a = _rows(seq.generate_sequences(spark, 3, 5, seed=1))
    b = _rows(seq.generate_sequences(spark, 3, 5, seed=1).repartition(4))
    assert a == b
    assert len(a) == 15 and all(0 <= v < 10 for _, _, v in a)
