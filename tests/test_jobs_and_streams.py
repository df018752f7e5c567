"""Command-line jobs, JDBC sinks and streaming restarts on small made-up inputs.

All event lines here are made up for these tests. The database is an
embedded in-memory Derby database inside the test's Spark driver.
"""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile
import uuid

import pytest

from basketlens import schemas
from basketlens.plans import warehouse
from basketlens.sources import jdbc
from basketlens.streaming import aggregates, ingest

T0 = dt.datetime(2018, 1, 5, 12, 0, tzinfo=dt.timezone.utc)

EVENTS = [
    (1, T0, '"hat","100","01-01-2018 02:10:15","wear","192.0.2.1"'),
    (2, T0, '"sock","5","05-01-2018 11:00:00","wear","192.0.2.2"'),
    (3, T0, 'oops'),
    (4, T0, '"poster 28-12-2017 23:59:59","7","05-01-2018 11:30:00","office","1.2.3.4"'),
    (5, T0, '"hat","100","01-01-2018 02:10:15","wear","192.0.2.1"'),
    (6, T0, '"ring","800","02-01-2018 12:00:00","jewellery","192.0.2.3"\r'),
    (7, T0, ''),
]


def _derby():
    return (f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true",
            {"driver": jdbc.DERBY_DRIVER})


def test_append_and_insert_by_position(spark):
    url, props = _derby()
    df = spark.createDataFrame([("a", 2), ("b", 1)], "category string, purchase_count long")
    jdbc.append_by_name(df, url, "cats", props, "purchase_count BIGINT")
    jdbc.append_by_name(df.select("purchase_count", "category"), url, "cats", props)
    assert sorted(tuple(r) for r in jdbc.read_table(spark, url, "cats", props).collect()) == [
        ("a", 2), ("a", 2), ("b", 1), ("b", 1)]
    jdbc.create_table(spark, url, "pos", "c1 string, c2 bigint", props)
    jdbc.insert_by_position(df, url, "pos", props, batch_size=1, max_connections=2)
    assert [c.lower() for c in jdbc.read_table(spark, url, "pos", props).columns] == ["c1", "c2"]
    assert jdbc.read_table(spark, url, "pos", props).count() == 2


def _landed_root(lines_by_path):
    root = tempfile.mkdtemp(prefix="landed-")
    for path, lines in lines_by_path.items():
        os.makedirs(os.path.join(root, os.path.dirname(path)), exist_ok=True)
        with open(os.path.join(root, path), "w", encoding="utf-8", newline="") as f:
            f.write("".join(v + "\n" for v in lines))
    return root


def test_day_partitions_load_attach_reload(spark):
    root = _landed_root({
        "events/2018/01/01/a.csv": [EVENTS[0][2], EVENTS[2][2]],
        "events/2018/01/03/b.csv": [EVENTS[1][2], EVENTS[5][2]],
    })
    db = f"d{uuid.uuid4().hex[:8]}"
    base = tempfile.mkdtemp(prefix="wh-")
    table = warehouse.create_warehouse_table(spark, db, "purchases", f"{base}/t")
    loaded = warehouse.load_day_partitions(spark, root, table, f"{base}/q")
    assert loaded.count() == 3
    assert spark.read.parquet(f"{base}/q").first().reason == "fields"
    again = warehouse.reload_day_partition(spark, root, table, "2018-01-03")
    assert again.count() == 3
    days = {r.pd: r.c for r in again.groupBy("pd").count().withColumnRenamed("count", "c")
            .collect()}
    assert days == {dt.date(2018, 1, 1): 1, dt.date(2018, 1, 3): 2}
    attached = warehouse.attach_day_partitions(spark, root, db, "raw", f"{base}/raw")
    assert sorted(r.product for r in attached.collect()) == ["hat", "ring", "sock"]
    assert os.path.exists(os.path.join(root, "events/2018/01/03/b.csv"))


def test_compaction_keeps_lines(spark):
    files = {f"events/2018/01/01/f{i}.csv": [EVENTS[i % 7][2]] for i in range(12)}
    root = _landed_root(files)
    before = sorted(tuple(r) for r in warehouse.compacted_lines(spark, root).collect())
    after = sorted(tuple(r) for r in warehouse.compact_day_partitions(spark, root).collect())
    assert before == after
    day = os.path.join(root, "events/2018/01/01")
    assert len([f for f in os.listdir(day) if not f.startswith((".", "_"))]) == 1


def _write_events(spark, rows, folder):
    spark.createDataFrame(rows, schemas.EVENT_LINES).coalesce(1).write.parquet(folder)
    return [os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet")]


def test_stream_landing_survives_restart(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    source, out, ckpt = f"{work}/src", f"{work}/out", f"{work}/ckpt"
    os.makedirs(source)
    first = _write_events(spark, EVENTS[:4], f"{work}/w1")
    second = _write_events(spark, EVENTS[4:], f"{work}/w2")
    for i, part in enumerate(first + second):
        if i == len(first):
            ingest.await_all(ingest.land_lines_by_day(
                ingest.read_event_files(spark, source), out, ckpt))
        shutil.copyfile(part, f"{source}/e{i}.parquet")
    ingest.await_all(ingest.land_lines_by_day(ingest.read_event_files(spark, source), out, ckpt))
    landed = ingest.read_landed_output(spark, out).collect()
    assert len(landed) == len(EVENTS)
    by_day = {}
    for r in landed:
        by_day.setdefault(r.pd, []).append(r.value)
    assert len(by_day[dt.date(2018, 1, 1)]) == 2
    assert by_day[dt.date(2017, 12, 28)][0].startswith('"poster')
    assert sorted(by_day[None]) == ["", "oops"]


def test_running_counts_survive_restart(spark):
    work = tempfile.mkdtemp(prefix="agg-")
    source, result, ckpt = f"{work}/src", f"{work}/res", f"{work}/ckpt"
    os.makedirs(source)
    parts = _write_events(spark, EVENTS[:3], f"{work}/w1") + \
        _write_events(spark, EVENTS[3:], f"{work}/w2")
    for i, part in enumerate(parts):
        shutil.copyfile(part, f"{source}/e{i}.parquet")
        ingest.await_all(aggregates.run_complete(
            aggregates.category_counts(ingest.read_event_files(spark, source)), result, ckpt))
    got = {r.category: r.purchase_count for r in aggregates.latest_result(spark, result).collect()}
    assert got == {"wear": 3, "office": 1, "jewellery": 1}


def test_interrupted_compaction_is_finished_on_the_next_run(spark):
    files = {f"events/2018/01/02/f{i}.csv": [EVENTS[i % 7][2]] for i in range(5)}
    root = _landed_root(files)
    before = sorted(tuple(r) for r in warehouse.compacted_lines(spark, root).collect())
    # Simulate a run that stopped after moving the old day aside.
    day = os.path.join(root, "events/2018/01/02")
    staged = os.path.join(root, "_compacting/r1/events/2018/01/02")
    spark.read.option("lineSep", "\n").text(day).coalesce(1).write.text(staged)
    os.makedirs(os.path.join(root, "_replaced/r1/events/2018/01"))
    os.rename(day, os.path.join(root, "_replaced/r1/events/2018/01/02"))
    assert warehouse.finish_interrupted_compactions(spark, root) == [f"{root}/events/2018/01/02"]
    after = sorted(tuple(r) for r in warehouse.compact_day_partitions(spark, root).collect())
    assert before == after


def test_command_line_jobs(spark, capsys):
    from basketlens.__main__ import main
    root = _landed_root({
        "events/2018/01/01/a.csv": [EVENTS[0][2], EVENTS[2][2]],
        "events/2018/01/03/b.csv": [EVENTS[1][2], EVENTS[5][2]],
    })
    base = tempfile.mkdtemp(prefix="cli-")
    db = f"c{uuid.uuid4().hex[:8]}"
    main(["load-days", root, db, "purchases", f"{base}/t", f"{base}/q"])
    main(["reload-day", root, f"{db}.purchases", "2018-01-03"])
    main(["compact-days", root])
    printed = capsys.readouterr().out.split()
    assert printed == ["3", "3", "4"]


def test_event_time_is_the_same_for_stream_and_batch(spark):
    from basketlens.plans import events
    work = tempfile.mkdtemp(prefix="evt-")
    _write_events(spark, EVENTS, f"{work}/src")
    stream = events.extract_event_time(ingest.read_event_files(spark, f"{work}/src"))
    q = (stream.writeStream.format("parquet").option("path", f"{work}/out")
         .option("checkpointLocation", f"{work}/ckpt").trigger(availableNow=True).start())
    ingest.await_all(q)
    streamed = sorted(tuple(r) for r in spark.read.parquet(f"{work}/out").collect())
    batch = sorted(tuple(r) for r in events.extract_event_time(
        spark.createDataFrame(EVENTS, schemas.EVENT_LINES)).collect())
    assert streamed == batch


def test_incremental_load_of_chosen_days(spark):
    root = _landed_root({
        "events/2018/01/01/a.csv": [EVENTS[0][2], EVENTS[2][2]],
        "events/2018/01/03/b.csv": [EVENTS[1][2], EVENTS[5][2]],
    })
    base = tempfile.mkdtemp(prefix="inc-")
    table = warehouse.create_warehouse_table(spark, f"i{uuid.uuid4().hex[:8]}", "purchases",
                                             f"{base}/t")
    first = warehouse.load_day_partitions(spark, root, table, f"{base}/q", days=["2018-01-03"])
    assert {r.pd for r in first.collect()} == {dt.date(2018, 1, 3)}
    both = warehouse.load_day_partitions(spark, root, table, f"{base}/q", days=["2018-01-01"])
    assert both.count() == 3


def test_running_results_keep_only_recent_batches(spark):
    work = tempfile.mkdtemp(prefix="keep-")
    source, result, ckpt = f"{work}/src", f"{work}/res", f"{work}/ckpt"
    os.makedirs(source)
    for i, row in enumerate(EVENTS):
        _write_events(spark, [row], f"{work}/w{i}")
        part = [f for f in os.listdir(f"{work}/w{i}") if f.endswith(".parquet")][0]
        shutil.copyfile(f"{work}/w{i}/{part}", f"{source}/e{i}.parquet")
    ingest.await_all(aggregates.run_complete(
        aggregates.category_counts(ingest.read_event_files(spark, source, 1)), result, ckpt))
    assert len([d for d in os.listdir(result) if d.startswith("batch_id=")]) == 2
    got = {r.category: r.purchase_count for r in aggregates.latest_result(spark, result).collect()}
    assert got == {"wear": 3, "office": 1, "jewellery": 1}
