"""Hand-worked results: sessions, scores, catalog, price ranges and day folders.

All purchases here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from basketlens.plans import buyers, geo, products, warehouse
from basketlens.schemas import TABLES
from basketlens.session import unique_name


def _at(hour: int, minute: int) -> dt.datetime:
    return dt.datetime(2018, 1, 2, hour, minute)


def _purchases(spark, rows):
    """Rows of (product, price, time, category, ip)."""
    return spark.createDataFrame(
        [(p, None if price is None else Decimal(price), ts, c, ip, dt.date(2018, 1, 2))
         for p, price, ts, c, ip in rows], TABLES["purchases"])


def test_sessions_cross_hours_and_end_after_half_an_hour(spark):
    rows = _purchases(spark, [
        ("tea", "2", _at(9, 50), "food", "10.0.0.1"), ("tea", "3", _at(10, 20), "food", "010.0.0.1"),
        (None, None, _at(10, 20), None, "10.0.0.1"), ("cup", "5", _at(10, 51), "home", "10.0.0.1"),
        ("cup", None, _at(10, 0), "home", "10.0.0.2"), ("cup", "1", None, "home", "10.0.0.2"),
        ("cup", "1", _at(10, 0), "home", "nowhere")])
    first = 10 * 2 ** 24 + 1
    found = buyers.buyer_sessions(rows).collect()
    assert sorted(tuple(r) for r in found) == [
        (first, _at(9, 50), _at(10, 20), 3, 1, 5.0), (first, _at(10, 51), _at(10, 51), 1, 1, 5.0),
        (first + 1, _at(10, 0), _at(10, 0), 1, 1, None)]


def test_more_purchases_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(buyers, "PURCHASES_PER_TASK", 20)
    rows = _purchases(spark, [("tea", "1", _at(hour, minute), "food", f"10.0.0.{ip}")
                              for ip in range(20) for hour in (9, 10, 12) for minute in (0, 25, 50)])
    found = buyers.buyer_sessions(rows)
    assert found.rdd.getNumPartitions() == 10
    first = 10 * 2 ** 24
    assert sorted(tuple(r) for r in found.collect()) == sorted(
        (first + ip, _at(start, 0), _at(end, 50), n, 1, float(n))
        for ip in range(20) for start, end, n in ((9, 10, 6), (12, 12, 3)))


def test_buyers_with_equal_values_share_a_score(spark):
    rows = _purchases(spark, [("tea", str(money), _at(9, 0), "food", f"10.0.0.{i}")
                              for i, money in enumerate([1, 2, 2, 4, 5])])
    found = sorted(buyers.segment_buyers(rows).collect())
    assert [r["money_score"] for r in found] == [1, 2, 2, 4, 5]
    assert {(r["recency_score"], r["frequency_score"]) for r in found} == {(1, 1)}


def test_catalog_joins_spellings(spark):
    rows = _purchases(spark, [("Green  Tea", "1", None, "Food", None), ("Green Tea ", "1", None, None, None),
                              ("green tea", "1", None, "drinks", None), ("cup", "1", None, None, None)])
    assert sorted(map(tuple, products.build_product_catalog(rows).fillna("-").collect())) == [
        ("Green  Tea", "Green Tea", "drinks", 1), ("Green Tea ", "Green Tea", "drinks", 1),
        ("cup", "cup", "-", 1), ("green tea", "Green Tea", "drinks", 1)]


def test_prices_at_the_bound_are_usual(spark):
    # Quartiles 10 and 20, so 5 below 10 to 35 are usual.
    rows = _purchases(spark, [(None, price, None, None, None)
                              for price in ("-5", "10", "10", "15", "16", "20", "35", "35.01", None)])
    found = products.price_outliers(rows).collect()
    assert [(str(r["price"]), r["usual_low"], r["usual_high"]) for r in found] == [("35.01", -5.0, 35.0)]


def test_blocks_are_counted_without_moving_addresses(spark):
    rows = _purchases(spark, [("tea", "2", None, None, ip) for ip in
                              ("10.0.0.0", "10.0.0.1", "10.0.0.1", "10.0.0.9", "10.0.0.255")])
    blocks = spark.createDataFrame([("10.0.0.0/24", 1), ("10.0.0.8/30", 2)], "network string, geoname_id long")
    counts = geo.block_purchase_counts(spark, rows, blocks)
    assert sorted(map(tuple, counts.collect())) == [("10.0.0.0/24", 3, 6.0), ("10.0.0.8/30", 1, 2.0)]
    assert "hashpartitioning(ip" not in counts._jdf.queryExecution().executedPlan().toString()


def _landed(tmp_path) -> str:
    for day in (2, 3):
        folder = tmp_path / "events" / "2018" / "01" / f"0{day}"
        folder.mkdir(parents=True)
        for number in range(12):
            (folder / f"{number}.csv").write_text(
                f'"tea","{day}","0{day}-01-2018 10:00:00","food","10.0.0.{number}"\nbroken\n')
    return str(tmp_path)


def test_attached_days_answer_sql_and_are_read_alone(spark, tmp_path):
    database = unique_name("days")
    warehouse.attach_day_partitions(spark, _landed(tmp_path), database, "raw", str(tmp_path / "raw"))
    found = warehouse.query_attached_purchases(spark, f"{database}.raw", "shop_days")
    assert sorted(map(tuple, found.collect())) == [
        (dt.date(2018, 1, 2), "food", 12, 24.0), (dt.date(2018, 1, 3), "food", 12, 36.0)]
    one = spark.sql("SELECT category, count(*) FROM shop_days WHERE pd = DATE'2018-01-03' GROUP BY category")
    assert [tuple(r) for r in one.collect()] == [("food", 12)]
    files = spark.sql("SELECT * FROM shop_days WHERE pd = DATE'2018-01-03'").inputFiles()
    assert len(files) == 12 and all("/01/03/" in name for name in files)


def test_a_small_day_is_loaded_into_one_file(spark, tmp_path):
    table = warehouse.create_warehouse_table(spark, unique_name("days"), "purchases", str(tmp_path / "table"))
    warehouse.load_day_partitions(spark, _landed(tmp_path), table, str(tmp_path / "quarantine"))
    assert spark.table(table).count() == 24
    for day in ("2018-01-02", "2018-01-03"):
        assert len(list((tmp_path / "table" / f"pd={day}").glob("part-*"))) == 1
