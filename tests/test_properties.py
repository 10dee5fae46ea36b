"""Properties: exact rounding, ordered scans under any partitioning, plan shapes."""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forecourt.functions.money import rdiv
from forecourt.operators.ordered import ordered_scan


def _half_away(fr: Fraction) -> int:
    n, d = abs(fr.numerator), fr.denominator
    q = (2 * n + d) // (2 * d)
    return q if fr >= 0 else -q


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(-10**15, 10**15), st.integers(-10**6, 10**6).filter(bool)),
                min_size=1, max_size=30))
def test_rdiv_matches_fractions(spark, pairs):
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r[0] for r in df.select(rdiv(F.col("a"), F.col("b"))).collect()]
    assert got == [_half_away(Fraction(a, b)) for a, b in pairs]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["A", "A", "A", "B", None]), st.integers(0, 6), st.integers(0, 9)),
                min_size=1, max_size=80), st.integers(1, 9))
def test_ordered_scan_matches_brute_force(spark, rows, slices):
    df = spark.createDataFrame(rows, "g string, v long, id long")
    got = sorted((r.g or "", r.v, r.id, r._pos, r._cum, r._prev, r._lower, r._ties, r._n, r._total)
                 for r in ordered_scan(df, "g", "v", ["id"], partitions=slices).collect())
    groups = defaultdict(list)
    for g, v, i in rows:
        groups[g or ""].append((v, i))
    want = []
    for g, items in groups.items():
        items.sort()
        total, cum, prev = sum(v for v, _ in items), 0, None
        for pos, (v, i) in enumerate(items, 1):
            cum += v
            want.append((g, v, i, pos, cum, prev, sum(1 for w, _ in items if w < v),
                         sum(1 for w, _ in items if w == v), len(items), total))
            prev = v
    assert got == sorted(want)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["A", "A", "B", None]), st.integers(0, 40),
                          st.one_of(st.none(), st.sampled_from(["x", "y"]))),
                min_size=1, max_size=60, unique_by=lambda r: (r[0], r[1])), st.integers(1, 7))
def test_last_before_matches_brute_force(spark, rows, slices):
    from forecourt.operators.ordered import last_before
    df = spark.createDataFrame(rows, "g string, t long, v string")
    got = sorted((r.g or "", r.t, r.v, r.prev) for r in last_before(df, "g", ["t"], "v", "prev",
                                                                      partitions=slices).collect())
    want = []
    for g, t, v in rows:
        earlier = sorted((t2, v2) for g2, t2, v2 in rows if g2 == g and t2 < t and v2 is not None)
        want.append((g or "", t, v, earlier[-1][1] if earlier else None))
    assert got == sorted(want)


def test_broadcast_only_behind_a_size_check(spark):
    from forecourt.operators.joins import broadcast_if_small
    small = spark.range(10)
    big = spark.range(50)
    fact = spark.range(1000).withColumnRenamed("id", "k")
    hinted = fact.join(broadcast_if_small(small, max_rows=20), fact.k == small.id)
    plain = fact.join(broadcast_if_small(big, max_rows=20), fact.k == big.id)
    assert "broadcast" in hinted._jdf.queryExecution().logical().toString().lower()
    assert "broadcast" not in plain._jdf.queryExecution().logical().toString().lower()


def test_rdiv_handles_huge_divisors_and_quotients(spark):
    from decimal import Decimal
    df = spark.createDataFrame([(Decimal(10) ** 37, Decimal(10) ** 30), (Decimal(10) ** 37, Decimal(3)),
                                (Decimal(7), Decimal(10) ** 36)], "a decimal(38,0), b decimal(38,0)")
    got = [r[0] for r in df.select(rdiv(F.col("a"), F.col("b"))).collect()]
    assert got == [10 ** 7, None, 0]
