"""Order inside partitions, files that roll by lines, and managed result tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from basketlens import schemas
from basketlens.plans import rankings
from basketlens.session import unique_name
from basketlens.sources import csv_files, tables
from basketlens.streaming import ingest


def test_counts_are_sorted_inside_each_partition(spark, sf001):
    several = tables.purchases(spark, sf001).withColumn("category", F.concat_ws("-", "category", F.hash("product") % 9))
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keeps several partitions of a small result
    try:
        rows = rankings.sort_within_partitions(several).withColumn("part", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    parts: dict[int, list[int]] = {}
    for row in rows:
        parts.setdefault(row.part, []).append(row.purchase_count)
    assert len(parts) > 1 and max(map(len, parts.values())) > 1
    assert all(counts == sorted(counts, reverse=True) for counts in parts.values())
    every = [row.purchase_count for row in rows]
    assert every != sorted(every, reverse=True)


def test_landed_files_roll_after_so_many_lines_and_at_every_batch(spark, tmp_path):
    source = tmp_path / "source"
    now = dt.datetime(2018, 1, 3, 12)
    for start in (0, 25):
        lines = [(i, now, f'"p{i}","1","03-01-2018 10:00:00","c","1.2.3.4"') for i in range(start, start + 25)]
        spark.createDataFrame(lines, schemas.EVENT_LINES).coalesce(1).write.mode("append").parquet(str(source))
    stream = ingest.read_event_files(spark, str(source), max_files_per_trigger=1)
    ingest.await_all(ingest.land_lines_by_day(stream, str(tmp_path / "landed"), str(tmp_path / "checkpoint"),
                                              max_records_per_file=10))
    files = list((tmp_path / "landed" / "pd=2018-01-03").glob("part-*"))
    assert sorted(len(f.read_text().splitlines()) for f in files) == [5, 5, 10, 10, 10, 10]


def test_a_result_table_without_a_path_is_managed(spark):
    name = unique_name("result")
    rows = [("a, b", 1), ('say "x"', 2), ("", 3), (None, 4)]
    saved = csv_files.save_csv_table(spark.createDataFrame(rows, "category string, purchase_count long"), name)
    assert sorted(map(tuple, saved.collect()), key=repr) == sorted(rows, key=repr)
    assert spark.catalog.getTable(name).tableType == "MANAGED"
    spark.sql(f"DROP TABLE {name}")
    assert not spark.catalog.tableExists(name)
