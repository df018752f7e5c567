"""IPv4/CIDR expressions: fixed edge cases, properties against ``ipaddress``, plan shape."""

from __future__ import annotations

import ipaddress

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketlens.functions.network import (cidr_bounds, ipv4_to_long, is_in_range,
                                          register_is_in_range)
from basketlens.plans import geo
from basketlens.sources import tables

# Made-up addresses and networks: (ip, network, strict result, inclusive result).
CASE_SCHEMA = "ip string, network string, strict boolean, incl boolean"
CIDR_CASES = [
    ("198.51.100.7", "198.51.100.0/24", True, True),
    ("203.0.113.90", "203.0.113.64/26", True, True),
    ("192.0.2.0", "192.0.2.0/24", False, True),
    ("192.0.2.255", "192.0.2.0/24", False, True),
    ("192.0.3.1", "192.0.2.0/24", False, False),
    ("192.0.2.9", "192.0.2.77/24", True, True),
    ("192.0.2.1", "192.0.2.0/30", True, True),
    ("192.0.2.1", "192.0.2.0/31", False, True),
    ("192.0.2.1", "192.0.2.1/32", False, True),
    ("200.1.2.3", "0.0.0.0/0", True, True),
    ("256.1.1.1", "192.0.2.0/24", False, False),
    ("192.0.2", "192.0.2.0/24", False, False),
    ("192.0.2.1", "192.0.2.0/33", False, False),
    ("::1", "192.0.2.0/24", False, False),
    ("", "", False, False),
    ("", "192.0.2.0/24", False, False),
    (None, "192.0.2.0/24", False, False),
    ("192.0.2.1 ", "192.0.2.0/24", False, False),
    ("192.0.2.1\n", "192.0.2.0/24", False, False),
    ("010.0.0.1", "10.0.0.0/8", True, True),
    ("1.2.3.4.5", "1.0.0.0/8", False, False),
    ("1.2.3.4", " 1.0.0.0/8", False, False),
    ("1.2.3.4", "1.0.0.0/-1", False, False),
    ("1.2.3.4", "1.0.0.0", False, False),
]


def test_cidr_cases(spark):
    df = spark.createDataFrame(CIDR_CASES, CASE_SCHEMA)
    got = df.select("strict", "incl", is_in_range("ip", "network").alias("s"),
                    is_in_range("ip", "network", inclusive=True).alias("i")).collect()
    for row, case in zip(got, CIDR_CASES):
        assert row.s == row.strict, case
        assert row.i == row.incl, case


def test_sql_function_agrees(spark):
    register_is_in_range(spark)
    df = spark.createDataFrame(CIDR_CASES, CASE_SCHEMA)
    df.createOrReplaceTempView("cidr_cases")
    got = spark.sql("SELECT strict, is_in_range(ip, network) AS s FROM cidr_cases").collect()
    assert all(r.s == r.strict for r in got)


octet = st.integers(0, 255)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(octet, octet, octet, octet, st.integers(0, 32), octet, octet,
                          octet, octet), min_size=1, max_size=40))
def test_membership_matches_ipaddress(spark, cases):
    rows = []
    for a, b, c, d, p, e, f, g, h in cases:
        rows.append((f"{a}.{b}.{c}.{d}", f"{e}.{f}.{g}.{h}/{p}"))
    df = spark.createDataFrame(rows, "ip string, network string")
    got = df.select(ipv4_to_long("ip").alias("n"), cidr_bounds("network").alias("b"),
                    is_in_range("ip", "network").alias("inside")).collect()
    for (ip, net), r in zip(rows, got):
        addr = int(ipaddress.IPv4Address(ip))
        block = ipaddress.IPv4Network(net, strict=False)
        first, last = int(block.network_address), int(block.broadcast_address)
        assert r.n == addr
        assert (r.b.first_address, r.b.last_address) == (first, last)
        assert r.inside == (first < addr < last)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_join_plan_is_equi_join_without_python(spark, sf001):
    plan = _plan(geo.top_countries_at(spark, sf001))
    assert "NestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEval" not in plan


def test_address_parse_runs_once_per_row(spark, sf001):
    purchases = tables.purchases(spark, sf001)
    index = geo.block_index(tables.geo_blocks(spark, sf001))
    plan = _plan(geo.purchase_matches(purchases, index))
    # The fact side holds one address parse (one RLIKE of the address pattern),
    # not one per pushed-down filter.
    fact_side = plan.split("BroadcastExchange")[0]
    assert fact_side.count("RLIKE") <= 2


def test_purchases_scan_is_pruned(spark, sf001):
    plan = _plan(geo.top_countries_at(spark, sf001))
    scan = [line for line in plan.splitlines() if "purchases.parquet" in line or
            "FileScan parquet" in line and "ip" in line]
    assert scan
    purchases_scan = [s for s in scan if "category" not in s or "price" in s]
    assert any("ReadSchema: struct<price:decimal(18,2),ip:string>" in s for s in purchases_scan)


def test_day_range_filter_reaches_scan(spark, sf001):
    from basketlens.plans import rankings
    plan = _plan(rankings.top_categories_for_days_at(spark, sf001))
    assert "PushedFilters: [IsNotNull(pd), GreaterThanOrEqual(pd,2018-01-02)" in plan


@pytest.mark.parametrize("bits", [8, 12, 20])
def test_bucket_width_does_not_change_matches(spark, sf001, bits):
    purchases = tables.purchases(spark, sf001)
    blocks = tables.geo_blocks(spark, sf001)
    base = geo.purchase_matches(purchases, geo.block_index(blocks)).count()
    other = geo.purchase_matches(purchases, geo.block_index(blocks, bucket_bits=bits)).count()
    assert base == other


def test_shuffle_path_matches_broadcast_path(spark, sf001):
    purchases = tables.purchases(spark, sf001)
    blocks, locations = tables.geo_blocks(spark, sf001), tables.geo_locations(spark, sf001)
    small = geo.block_index(blocks, locations, geo.LOCATED)
    large = geo.block_index(blocks, locations, geo.LOCATED, max_broadcast_rows=0)
    assert small.broadcast and not large.broadcast

    def totals(index):
        m = geo.purchase_matches(purchases, index, ["category"])
        rows = m.groupBy("country", "category").agg(F.sum("n").alias("n"),
                                                     F.sum("money").alias("m")).collect()
        return sorted((tuple(r) for r in rows), key=repr)

    assert totals(small) == totals(large)


def test_per_group_top_k_is_limited_before_the_shuffle(spark, sf001):
    from basketlens.plans import rankings
    plan = _plan(rankings.top_products_per_category_at(spark, sf001))
    assert "WindowGroupLimit" in plan
    assert "TakeOrderedAndProject" in _plan(rankings.top_categories_by_count_at(spark, sf001))


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_is_exact(spark, sf001, how):
    from basketlens.operators.range_join import join_addresses, once
    purchases = tables.purchases(spark, sf001)
    blocks = tables.geo_blocks(spark, sf001)
    facts = purchases.select("product", "price", once(ipv4_to_long("ip"), "address"))
    small = geo.block_index(blocks)
    large = geo.block_index(blocks, max_broadcast_rows=0)

    def rows(df):
        return sorted((tuple(r) for r in df.select("product", "price", "address").collect()),
                      key=repr)

    want = rows(join_addresses(facts, "address", small, how))
    assert not large.broadcast
    assert rows(join_addresses(facts, "address", large, how)) == want
    assert rows(join_addresses(facts, "address", large, how, salts=1)) == want


def test_broadcast_limit_follows_session_setting(spark, sf001):
    from basketlens.operators.broadcast import MAX_ROWS_CONF
    blocks = tables.geo_blocks(spark, sf001)
    spark.conf.set(MAX_ROWS_CONF, "10")
    try:
        assert not geo.block_index(blocks).broadcast
    finally:
        spark.conf.unset(MAX_ROWS_CONF)
    assert geo.block_index(blocks).broadcast


def test_purchases_are_scanned_once_when_blocks_are_shuffled(spark, sf001):
    large = geo.block_index(tables.geo_blocks(spark, sf001), max_broadcast_rows=0)
    plan = _static_plan(spark, geo.purchase_matches(tables.purchases(spark, sf001), large))
    assert plan.count("purchases.parquet") == 1


def _static_plan(spark, df) -> str:
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return _plan(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_row_level_geo_queries_never_shuffle(spark, sf001):
    for query in (geo.cidr_join_at, geo.unmatched_purchases_at, geo.enrich_purchases_at):
        plan = _static_plan(spark, query(spark, sf001))
        assert "Exchange hashpartitioning" not in plan and "Exchange rangepartitioning" not in plan
        assert "BroadcastHashJoin" in plan


def test_country_totals_shuffle_once(spark, sf001):
    plan = _static_plan(spark, geo.country_revenue_at(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1


def test_building_top_countries_starts_one_job(spark, sf001):
    inputs = [read(spark, sf001) for read in (tables.purchases, tables.geo_blocks, tables.geo_locations)]
    spark.sparkContext.setJobGroup("top-countries", "building the query")
    try:
        geo.top_countries(*inputs)
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("top-countries")) <= 1
    finally:
        spark.sparkContext.setJobGroup("", "")
