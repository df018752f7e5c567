"""The purchase generator: exact size, ranges, and independence from partitioning."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from basketlens import schemas
from basketlens.functions.network import ipv4_to_long
from basketlens.sources.generate import generate_like, generate_purchases

# Made-up product and category lists.
PRODUCTS = ["hat", "socks", "ring", "sneakers", "spoon", "jersey", "book", "lamp", "mug"]
CATEGORIES = ["wear", "jewellery", "kitchen", "men's footwear", "science", "home", "toys"]


def test_size_ranges_and_lists(spark):
    df = generate_purchases(spark, 5000, PRODUCTS, CATEGORIES, seed=7)
    assert df.count() == 5000
    stats = df.agg(F.min("price"), F.max("price"), F.min("purchase_ts"), F.max("purchase_ts"),
                   F.count_if(ipv4_to_long("ip").isNull()).alias("bad_ip")).first()
    assert 0 <= stats[0] <= stats[1] <= 5000
    start = dt.datetime(2018, 1, 1, 2, 10, 15, tzinfo=dt.timezone.utc)
    end = dt.datetime(2018, 1, 7, 2, 10, 20, tzinfo=dt.timezone.utc)
    first, last = (stats[i].astimezone(dt.timezone.utc) for i in (2, 3))
    assert start <= first <= last <= end
    assert stats.bad_ip == 0
    assert {r.product for r in df.select("product").distinct().collect()} <= set(PRODUCTS)
    assert {r.category for r in df.select("category").distinct().collect()} == set(CATEGORIES)


def test_same_rows_for_any_partitioning(spark):
    a = generate_purchases(spark, 3000, PRODUCTS, CATEGORIES, seed=3, partitions=1)
    b = generate_purchases(spark, 3000, PRODUCTS, CATEGORIES, seed=3, partitions=7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    c = generate_purchases(spark, 3000, PRODUCTS, CATEGORIES, seed=4)
    assert sorted(map(tuple, a.collect())) != sorted(map(tuple, c.collect()))


def test_rows_like_a_table_use_its_texts_evenly(spark):
    n = 6000
    rows = [(PRODUCTS[i % 9] if i % 50 else None, None, None, CATEGORIES[0 if i % 100 else i // 100 % 7], None, None)
            for i in range(n)]
    like = generate_like(spark.createDataFrame(rows, schemas.PURCHASES))
    got = like.collect()
    assert like.columns == ["id", *schemas.PURCHASES.fieldNames()]
    assert sorted(r.id for r in got) == list(range(1, n + 1))
    error = 3 * n ** 0.5
    pairs = Counter((r["product"], r.category) for r in got)
    assert set(pairs) == {(p, c) for p in PRODUCTS for c in CATEGORIES}
    assert all(abs(count - n / 63) <= error for count in pairs.values())
    assert abs(sum(r.price < 2500 for r in got) - n * 2500 / 5001) <= error
    assert abs(sum(r.ip.startswith("1") for r in got) - n * 111 / 256) <= error

    shuffled = spark.createDataFrame(rows[::-1], schemas.PURCHASES).repartition(5)
    assert sorted(map(tuple, generate_like(shuffled).collect())) == sorted(map(tuple, got))
    assert sorted(map(tuple, generate_like(shuffled, seed=1).collect())) != sorted(map(tuple, got))


def test_rows_like_a_table_without_texts(spark):
    empty = spark.createDataFrame([], schemas.PURCHASES)
    assert generate_like(empty).count() == 0
    bare = generate_like(spark.createDataFrame([(None,) * 6] * 3, schemas.PURCHASES)).collect()
    assert [(r["product"], r.category) for r in bare] == [(None, None)] * 3
