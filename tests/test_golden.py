"""Small hand-made data sets with known answers: CIDR edges, overlaps and ties.

All rows below are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from basketlens import schemas
from basketlens.functions.lines import parse_lines, well_formed
from basketlens.functions.timeutil import utc_date
from basketlens.plans import geo, network_reports, rankings
from basketlens.streaming import ingest

PURCHASE_LINES = [
    '"hat","100","01-01-2018 02:10:15","wear","192.0.2.1"',
    '"hat","200","01-01-2018 23:59:59","wear","192.0.2.254"',
    '"socks","400","02-01-2018 00:00:00","wear","192.0.2.0"',
    '"ring","800","02-01-2018 12:00:00","jewellery","192.0.2.255"',
    '"7"" pan, steel","1600","03-01-2018 08:30:00","kitchen","198.51.100.70"',
    '"sneakers","3200","04-01-2018 09:00:00","men\'s footwear","203.0.113.5"',
    '"sneakers","50","05-01-2018 10:00:00","men\'s footwear","203.0.113.20"',
    '"spoon","25","06-01-2018 11:00:00","kitchen","203.0.113.200"',
    '"jersey","12","07-01-2018 02:10:19","wear","10.200.3.4"',
    '"book","0","01-01-2018 05:00:00","science","172.16.0.1"',
]

BLOCKS = [
    ("10.0.0.0/8", 2), ("192.0.2.0/24", 1), ("198.51.100.0/24", 2), ("198.51.100.64/26", 1),
    ("203.0.113.0/28", None), ("203.0.113.16/28", 3), ("203.0.113.200/32", 1),
]

LOCATIONS = [
    (1, "en", "EU", "Europe", "XA", "Arvale", 1),
    (2, "en", "AS", "Asia", "XB", "Borea, Republic of", 0),
    (3, "en", "EU", "Europe", None, None, 0),
]


@pytest.fixture(scope="module")
def golden(spark):
    lines = spark.createDataFrame([(i, v) for i, v in enumerate(PURCHASE_LINES)],
                                  "seq long, value string")
    purchases = (well_formed(parse_lines(lines))
                 .withColumn("pd", utc_date("purchase_ts"))
                 .select("product", "price", "purchase_ts", "category", "ip", "pd"))
    blocks = spark.createDataFrame(
        [(n, g, g, None, 0, 0) for n, g in BLOCKS], schemas.GEO_BLOCKS)
    locations = spark.createDataFrame(LOCATIONS, schemas.GEO_LOCATIONS)
    return purchases, blocks, locations


def pairs(df):
    return [tuple(r) for r in df.collect()]


def test_parse_keeps_quoted_comma_and_quote(golden):
    purchases, _, _ = golden
    assert purchases.count() == 10
    assert purchases.where(F.col("category") == "kitchen").where(
        F.col("price") == 1600).first().product == '7" pan, steel'


def test_top_categories_by_count(golden):
    purchases, _, _ = golden
    assert pairs(rankings.top_categories_by_count(purchases)) == [
        ("wear", 4), ("kitchen", 2), ("men's footwear", 2), ("jewellery", 1), ("science", 1)]


def test_top_categories_by_revenue(golden):
    purchases, _, _ = golden
    assert pairs(rankings.top_categories_by_revenue(purchases)) == [
        ("men's footwear", 3250.0), ("kitchen", 1625.0), ("jewellery", 800.0),
        ("wear", 712.0), ("science", 0.0)]


def test_top_countries_located(golden):
    assert pairs(geo.top_countries(*golden)) == [
        ("Arvale", 1900.0), ("Borea, Republic of", 1612.0), (None, 50.0)]


def test_top_countries_all_blocks(golden):
    assert pairs(geo.top_countries(*golden, rule=geo.ALL)) == [
        (None, 3250.0), ("Arvale", 1900.0), ("Borea, Republic of", 1612.0)]


def test_top_countries_named(golden):
    assert pairs(geo.top_countries_named(*golden)) == [
        ("Arvale", 1900.0), ("Borea, Republic of", 1612.0)]


def test_lookup_row_counts(golden):
    _, blocks, locations = golden
    assert network_reports.geo_lookup(blocks, locations, "left").count() == 7
    assert network_reports.geo_lookup(blocks, locations, "inner").count() == 6
    assert network_reports.geo_lookup_named(blocks, locations).count() == 5


def test_enrichment_repeats_overlapping_matches(golden):
    enriched = geo.enrich_purchases(*golden)
    assert enriched.count() == 7
    assert enriched.where(F.col("price") == 1600).count() == 2


def test_longest_prefix_takes_most_specific_block(golden):
    rows = {r.country: (r.purchase_count, r.total_money_sum)
            for r in geo.country_revenue_longest_prefix(*golden).collect()}
    # 198.51.100.70 lies in a /24 (Borea) and a /26 (Arvale): the /26 wins.
    assert rows["Arvale"] == (3, 1900.0)
    assert rows["Borea, Republic of"] == (1, 12.0)
    assert rows[None] == (2, 3250.0)


def test_unmatched_purchases(golden):
    purchases, blocks, _ = golden
    ips = sorted(r.ip for r in geo.unmatched_purchases(purchases, blocks).collect())
    assert ips == ["172.16.0.1", "192.0.2.0", "192.0.2.255", "203.0.113.200"]


def _tie_purchases(spark, counts):
    rows = []
    for i, c in enumerate(counts, start=1):
        rows += [(f"p{i:02d}", "cat")] * c
    return spark.createDataFrame(rows, "product string, category string")


def test_row_number_cut_keeps_ten(spark):
    df = _tie_purchases(spark, [12, 11, 10, 9, 8, 7, 6, 5, 4, 3, 2, 1])
    assert rankings.top_products_per_category(df).count() == 10
    assert rankings.top_products_ranked(df).count() == 9


def test_ties_at_the_cut(spark):
    df = _tie_purchases(spark, [12, 11, 10, 9, 8, 7, 6, 5, 4, 4, 4, 1])
    top = rankings.top_products_per_category(df).orderBy(
        F.desc("purchase_count"), "product").collect()
    assert len(top) == 10 and [r.product for r in top[-2:]] == ["p09", "p10"]
    ranked = rankings.top_products_ranked(df).collect()
    assert len(ranked) == 11
    assert sum(1 for r in ranked if r["rank"] == 9) == 3


def test_null_category_and_product_are_groups(spark):
    df = spark.createDataFrame([(None, None), (None, None), ("a", None), ("a", "x")],
                               "product string, category string")
    got = {(r.category, r.product): r.purchase_count
           for r in rankings.product_counts(df).collect()}
    assert got == {(None, None): 2, (None, "a"): 1, ("x", "a"): 1}


def test_landing_by_event_day_keeps_the_late_line(spark):
    work = tempfile.mkdtemp(prefix="golden-stream-")
    arrived = dt.datetime(2018, 1, 7, 3, 0, tzinfo=dt.timezone.utc)
    # The 1 January "book" line is the last line in the file, so it arrives late.
    rows = [(i, arrived, v) for i, v in enumerate(PURCHASE_LINES)]
    spark.createDataFrame(rows, schemas.EVENT_LINES).coalesce(1).write.parquet(f"{work}/src")
    ingest.await_all(ingest.land_lines_by_day(ingest.read_event_files(spark, f"{work}/src"),
                                              f"{work}/out", f"{work}/ckpt"))
    per_day = {r.pd: r["count"] for r in
               ingest.read_landed_output(spark, f"{work}/out").groupBy("pd").count().collect()}
    assert per_day == {dt.date(2018, 1, 1): 3, dt.date(2018, 1, 2): 2,
                       **{dt.date(2018, 1, d): 1 for d in range(3, 8)}}
    assert os.path.isdir(f"{work}/out/pd=2018-01-01")
