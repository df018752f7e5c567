"""Late files during compaction, null times in CSV files, and hosts of small networks."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from basketlens.functions.timeutil import format_event_time
from basketlens.plans import network_reports, warehouse

DAY = "events/2018/01/02"


@pytest.fixture
def landed(tmp_path):
    folder = tmp_path / DAY
    folder.mkdir(parents=True)
    for i in range(4):
        (folder / f"f{i}.csv").write_text(f"line {i}\n")
    return tmp_path


def lines(spark, root):
    return sorted((str(r["pd"]), r["value"]) for r in warehouse.compacted_lines(spark, str(root)).collect())


def expected(*late):
    return sorted(("2018-01-02", text) for text in ["line 0", "line 1", "line 2", "line 3", *late])


def stop_before_swap(spark, root, monkeypatch):
    """Compact, but stop once the old day was moved aside."""
    with monkeypatch.context() as patch:
        patch.setattr(warehouse, "_finish_swap", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            patch.setattr(warehouse, "finish_interrupted_compactions", lambda *_: [])
            warehouse.compact_day_partitions(spark, str(root))
    return next(root.glob("_replaced/*")) / DAY


def test_file_that_lands_after_the_day_was_read_stays(spark, landed, monkeypatch):
    aside = stop_before_swap(spark, landed, monkeypatch)
    (aside / "late.csv").write_text("late\n")  # written to the old directory after it was read
    assert len(warehouse.finish_interrupted_compactions(spark, str(landed))) == 1
    assert lines(spark, landed) == expected("late")


def test_many_small_files_are_shared_by_several_tasks(spark, landed, monkeypatch):
    monkeypatch.setattr(warehouse, "FILES_PER_TASK", 3)
    for name in ("with space.csv", "50%25.csv", "a+b=é.csv"):
        (landed / DAY / name).write_text(f"{name}\n")
    aside = stop_before_swap(spark, landed, monkeypatch)
    (aside / "50%.csv").write_text("late\n")
    assert len(warehouse.finish_interrupted_compactions(spark, str(landed))) == 1
    assert lines(spark, landed) == expected("with space.csv", "50%25.csv", "a+b=é.csv", "late")
    compacted = [f for f in os.listdir(landed / DAY) if f.startswith("part-")]
    assert 1 < len(compacted) <= 3


def test_day_that_appears_again_during_the_swap_keeps_all_lines(spark, landed, monkeypatch):
    stop_before_swap(spark, landed, monkeypatch)
    (landed / DAY).mkdir()
    (landed / DAY / "f1.csv").write_text("late\n")
    warehouse.compact_day_partitions(spark, str(landed))
    assert lines(spark, landed) == expected("late")
    assert warehouse.finish_interrupted_compactions(spark, str(landed)) == []
    visible = [f for f in os.listdir(landed / DAY) if f[0] not in "._"]
    assert len(visible) == 1


def test_null_time_is_an_empty_field(spark, tmp_path):
    times = spark.sql("SELECT * FROM VALUES (timestamp'2018-01-02 03:04:05Z'), (NULL) AS t(ts)")
    assert [r[0] for r in times.select(format_event_time("ts")).collect()] == ["02-01-2018 03:04:05", None]
    row = spark.sql("""SELECT 'hat' AS product, CAST(2 AS DECIMAL(18,2)) AS price, CAST(NULL AS TIMESTAMP)
                       AS purchase_ts, 'c' AS category, '192.0.2.1' AS ip, date'2018-01-02' AS pd""")
    from basketlens.sources import csv_files
    csv_files.write_purchases_csv(row, str(tmp_path / "out"))
    text = "".join(p.read_text() for p in Path(tmp_path / "out").rglob("part-*"))
    assert "null" not in text and ",,\"c\"" in text


def test_usable_hosts(spark):
    networks = {"192.0.2.0/24": 254, "192.0.2.4/31": 0, "192.0.2.4/32": 0, "192.0.2.0/33": None, "": None}
    blocks = spark.createDataFrame([(n,) for n in networks], "network string")
    rows = {r["network"]: r["usable_hosts"] for r in network_reports.cidr_block_bounds(blocks).collect()}
    assert rows == networks
