"""Companion products and disjoint block ranges against brute-force versions."""

from __future__ import annotations

import ipaddress
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import permutations

import pytest

from basketlens import schemas
from basketlens.operators.range_join import parse_blocks
from basketlens.operators.specific_ranges import most_specific_ranges
from basketlens.plans import geo
from basketlens.plans.products import products_bought_together


def _companions(baskets: dict[int, set[str]], k: int = 10) -> set[tuple]:
    pairs = Counter(pair for basket in baskets.values() for pair in permutations(sorted(basket), 2))
    buyers = Counter(product for basket in baskets.values() for product in basket)
    best = defaultdict(list)
    for (product, companion), count in pairs.items():
        if count >= 2:
            best[product].append((-count, companion))
    return {(p, c, -n, round(-n / buyers[p], 9)) for p, found in best.items() for n, c in sorted(found)[:k]}


@pytest.mark.parametrize("busy_basket", [1, 4, 12, 200])
def test_companions_match_all_pairs_for_any_basket_limit(spark, busy_basket):
    draw = random.Random(5)
    names = [f"p{i:02d}" for i in range(40)]
    baskets = {b: set(draw.sample(names, draw.choice([1, 2, 3, 6, 15, 30]))) for b in range(30)}
    baskets[30] = baskets[31] = set(names)
    rows = [(p, Decimal(1), None, None, f"10.0.0.{b}", None) for b, basket in baskets.items() for p in basket]
    rows += rows[:50] + [(None, None, None, None, "10.0.0.1", None), ("p00", None, None, None, "x", None),
                         ("p01", None, None, None, "010.0.0.3", None)]
    baskets[3].add("p01")
    found = products_bought_together(spark.createDataFrame(rows, schemas.PURCHASES), busy_basket=busy_basket)
    got = [(r.product, r.companion, r.buyer_count, round(r.share, 9)) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == _companions(baskets)


def test_companions_of_no_purchases(spark):
    assert products_bought_together(spark.createDataFrame([], schemas.PURCHASES)).count() == 0


NETWORKS = ["10.0.0.0/8", "10.1.0.0/16", "10.1.2.0/24", "10.1.2.0/25", "10.1.2.77/24", "10.1.2.4/30", "10.1.2.9/32",
            "10.1.2.10/31", "10.255.255.0/24", "0.0.0.0/4", "255.255.255.0/24", "11.0.0.0/8", "bad", "10.0.0.0/33"]


@pytest.mark.parametrize("inclusive", [False, True])
def test_ranges_name_the_most_specific_block_of_every_address(spark, inclusive):
    blocks = spark.createDataFrame([(n, i) for i, n in enumerate(NETWORKS)], "network string, geoname_id long")
    ranges = [(r.first_address, r.last_address, r.network)
              for r in most_specific_ranges(parse_blocks(blocks), inclusive).collect()]
    ranges.sort()
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    valid = {n: ipaddress.ip_network(n, strict=False) for n in NETWORKS[:-2]}
    edge = 0 if inclusive else 1
    probes = {int(net[i]) + d for net in valid.values() for i in (0, -1) for d in (-2, -1, 0, 1, 2)}
    for x in sorted(p for p in probes if 0 <= p < 1 << 32):
        around = [(-net.prefixlen, text) for text, net in valid.items()
                  if int(net[0]) + edge <= x <= int(net[-1]) - edge]
        found = [text for first, last, text in ranges if first <= x <= last]
        assert found == ([min(around)[1]] if around else []), ipaddress.ip_address(x)


def test_longest_prefix_totals_do_not_shuffle_addresses(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = geo.country_revenue_longest_prefix_at(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "hashpartitioning(ip" not in plan and "hashpartitioning(address" not in plan
