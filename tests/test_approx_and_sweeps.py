"""Approximate queries against exact answers; interval sweep against brute force."""

from __future__ import annotations

import math
import random

import duckdb
import pytest

from basketlens.operators.intervals import single_label_ranges
from basketlens.plans import geo, quality


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_heavy_hitters_guarantees(spark, data_root, which):
    folder = f"{data_root}/{which}"
    got = {r.product: r.estimated_count
           for r in quality.approx_top_products_at(spark, folder).collect()}
    exact = dict(duckdb.sql(f"SELECT product, count(*) FROM '{folder}/purchases.parquet' "
                            "GROUP BY product").fetchall())
    n = sum(exact.values())
    assert {p for p, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert not {p for p, c in exact.items() if c < 0.005 * n} & set(got)
    assert all(abs(got[p] - exact[p]) <= 0.005 * n for p in got)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_quantiles_within_one_percent_of_rank(spark, data_root, which):
    folder = f"{data_root}/{which}"
    prices = {}
    for cat, price in duckdb.sql(f"SELECT category, price FROM '{folder}/purchases.parquet' "
                                 "WHERE price IS NOT NULL").fetchall():
        prices.setdefault(cat, []).append(float(price))
    rows = quality.approx_price_quantiles_per_category_at(spark, folder).collect()
    assert {r.category for r in rows} == set(prices)
    for r in rows:
        values = sorted(prices[r.category])
        n = len(values)
        assert r.priced_count == n
        slack = max(1, math.ceil(0.01 * n))
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            window = values[max(0, target - 1 - slack):min(n, target + slack)]
            assert got in window


def test_distinct_buyers_estimate_within_five_percent(spark, sf001):
    approx = {r.country: r.approx_buyers
              for r in geo.approx_distinct_buyers_per_country_at(spark, sf001).collect()}
    exact = {r.country: r.buyer_count
             for r in geo.distinct_buyers_per_country_at(spark, sf001).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def _brute_force_runs(intervals):
    owners = {}
    for lo, hi, label in intervals:
        for x in range(lo, hi + 1):
            owners.setdefault(x, set()).add(label)
    runs, current = [], None
    for x in sorted(owners):
        names = owners[x]
        single = next(iter(names)) if len(names) == 1 else None
        if single and current and current[1] == x - 1 and current[2] == single:
            current[1] = x
        else:
            if current:
                runs.append(tuple(current))
            current = [x, x, single] if single else None
    if current:
        runs.append(tuple(current))
    return sorted(runs)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_single_label_ranges_match_brute_force(spark, seed):
    rng = random.Random(seed)
    # Addresses near range edges of a 4-bit split (bits=28 leaves ranges of 16 addresses).
    intervals = []
    for _ in range(25):
        lo = rng.randrange(0, 120)
        hi = min(lo + rng.randrange(0, 30), 127)
        intervals.append((lo, hi, rng.choice(["a", "b", "c"])))
    df = spark.createDataFrame(intervals, "lo long, hi long, label string")
    got = sorted(tuple(r) for r in single_label_ranges(df, range_bits=28).collect())
    assert got == _brute_force_runs(intervals)


def test_heavy_hitters_count_null_as_a_product(spark):
    # Made-up products: null is frequent, "b" is below the reporting floor.
    rows = [(None,)] * 300 + [("a",)] * 500 + [(f"x{i}",) for i in range(2000)] + [("b",)] * 12
    df = spark.createDataFrame(rows, "product string")
    got = {r.product: r.estimated_count for r in quality.approx_top_products(df).collect()}
    assert got == {None: 300, "a": 500}
