"""Recovery of lost lines, and burst alerts from a stream that stops and repeats itself."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from basketlens import schemas
from basketlens.plans import recovery
from basketlens.streaming import bursts, ingest

# All lines here are made up for the tests.
LINE = '"car","5","03-01-2018 10:00:00","toys","10.0.0.9"'


def _landed(spark, *folders: str) -> Counter:
    lines = spark.read.option("lineSep", "\n").text(list(folders)).collect()
    return Counter((row.value.removesuffix("\r"), str(row.pd)) for row in lines)


def test_exactly_the_missing_copies_land(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(recovery, "COPIES_AT_ONCE", 3)
    target, day, none = str(tmp_path / "landed"), "2018-01-03", "None"
    received = spark.createDataFrame([(v,) for v in [LINE] * 11 + [LINE + "\r", "", "", None, "x\r\r", "once", "more"]],
                                     "value string")
    spark.createDataFrame([(LINE, dt.date(2018, 1, 3)), ("more", None), ("more\r", None), ("other", None)],
                          "value string, pd date").write.partitionBy("pd").text(target)
    before = _landed(spark, target)
    report = recovery.recover_lost_lines(received, [target], target)
    assert {(r.value, str(r.pd), r.received_count, r.recovered_count) for r in report.collect()} == {
        (LINE, day, 12, 11), ("", none, 3, 3), ("x\r", none, 1, 1), ("once", none, 1, 1)}
    assert _landed(spark, target) - before == Counter({(LINE, day): 11, ("", none): 3, ("x\r", none): 1, ("once", none): 1})
    assert recovery.recover_lost_lines(received, [target], target).count() == 0
    assert sum(_landed(spark, target).values()) == 20


def test_a_streams_own_folder_is_read_but_not_written(spark, tmp_path):
    source, landed, beside = (str(tmp_path / name) for name in ("source", "landed", "beside"))
    now = dt.datetime(2018, 1, 3, 12)
    lines = spark.createDataFrame([(1, now, LINE), (2, now, "blank")], schemas.EVENT_LINES)
    lines.write.parquet(source)
    ingest.await_all(ingest.land_lines_by_day(ingest.read_event_files(spark, source), landed, str(tmp_path / "ckpt")))
    received = lines.union(lines.limit(1))
    with pytest.raises(ValueError, match="beside"):
        recovery.recover_lost_lines(received, [], landed)
    assert recovery.recover_lost_lines(received, [landed], beside).count() == 1
    assert sum(_landed(spark, beside).values()) == 1
    assert recovery.recover_lost_lines(received, [landed], beside).count() == 0


def _alerts_by_hand(purchases: set[tuple], least: int = 3) -> set[tuple]:
    times = {}
    for product, second, address in purchases:
        times.setdefault(address, []).append(second)
    found = {(a, t, sum(t - 3600 < s <= t for s in seconds)) for a, seconds in times.items() for t in seconds}
    return {alert for alert in found if alert[2] >= least}


def test_alerts_survive_stops_late_lines_and_copies(spark, tmp_path, monkeypatch):
    draw, start = random.Random(3), dt.datetime(2018, 1, 2, 22)
    purchases = [(f"p{draw.randrange(3)}", draw.choice([0, 3599, 3600, 7199, 7200, draw.randrange(14_400)]), a)
                 for a in (1, 1, 1, 1, 2, 2, 3) for _ in range(12)]
    texts = {1: ["10.0.0.1", "010.0.0.1"], 2: ["10.0.0.2"], 3: ["10.0.0.3"]}
    written = [(p, s, draw.choice(texts[a])) for p, s, a in purchases]
    written += draw.sample(written, 20)  # sent again
    lines = [f'"{p}","5","{start + dt.timedelta(seconds=s):%d-%m-%Y %H:%M:%S}","toys","{ip}"' for p, s, ip in written]
    lines += ["broken", '"car","5","03-01-2018 10:00:00","toys","?"']
    source, store = tmp_path / "source", str(tmp_path / "store")
    source.mkdir()

    def run(number: int) -> None:
        if not (source / str(number)).exists():
            now = dt.datetime(2018, 1, 3, 12)
            spark.createDataFrame([(i, now, v) for i, v in enumerate(lines) if i % 3 == number],
                                  schemas.EVENT_LINES).write.parquet(str(source / str(number)))
        stream = spark.readStream.schema(schemas.EVENT_LINES).parquet(str(source / "*"))
        ingest.await_all(bursts.report_bursts(stream, store))

    assert bursts.read_alerts(spark, store).count() == 0
    run(0)
    find = bursts.find_bursts

    def stop(*_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patched:  # after the counts were written
        patched.setattr(bursts, "find_bursts", stop)
        with pytest.raises((StreamingQueryException, RuntimeError)):
            run(1)
    assert bursts.find_bursts is find
    run(1)
    run(2)
    want = _alerts_by_hand({((p, ip), s, ip.removeprefix("0")) for p, s, ip in written})
    epoch = int(start.replace(tzinfo=dt.timezone.utc).timestamp())
    got = bursts.read_alerts(spark, store).selectExpr("address", "unix_seconds(alert_ts) AS at", "purchase_count").collect()
    assert {(f"10.0.0.{r.address % 256}", r.at - epoch, r.purchase_count) for r in got} == want
    assert len(got) == len(want) > 20
