"""Event-line parsing, event time, and fully quoted CSV round trips.

Every line and value here is made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

from basketlens import schemas
from basketlens.functions.lines import parse_lines
from basketlens.plans import events
from basketlens.plans import warehouse

UTC = dt.timezone.utc

LINES = [
    ('"hat","100","01-01-2018 02:10:15","wear","192.0.2.1"', None),
    ('"hat","100","01-01-2018 02:10:15","wear","192.0.2.1"\r', None),
    ('hat,100,01-01-2018 02:10:15,wear,192.0.2.1', None),
    ('"hat","-5","01-01-2018 02:10:15","wear",""', None),
    ('"hat","12.5","01-01-2018 02:10:15","","x"', None),
    ('', "blank"),
    ('   ', "blank"),
    ('"hat","100","01-01-2018 02:10:15","wear"', "fields"),
    ('"hat","100","01-01-2018 02:10:15","wear","1.2.3.4","x"', "fields"),
    ('"hat", "100","01-01-2018 02:10:15","wear","1.2.3.4"', "fields"),
    ('"a"b","1","01-01-2018 02:10:15","wear","1.2.3.4"', "fields"),
    ('"hat","oops","01-01-2018 02:10:15","wear","1.2.3.4"', "price"),
    ('"hat","12.345","01-01-2018 02:10:15","wear","1.2.3.4"', "price"),
    ('"hat","","01-01-2018 02:10:15","wear","1.2.3.4"', "price"),
    ('"hat","100","31-02-2018 00:00:00","wear","1.2.3.4"', "time"),
    ('"hat","100","","wear","1.2.3.4"', "time"),
    ('"hat","100","1-01-2018 00:00:00","wear","1.2.3.4"', "time"),
    ('"hat","100","01-01-2018 23:59:60","wear","1.2.3.4"', "time"),
    ('"hat","100","01-01-2018 24:00:00","wear","1.2.3.4"', "time"),
    ('"hat","100","29-02-2016 12:00:00","wear","1.2.3.4"', None),
    ('"hat","100","01-01-2018 00:00:00\r","wear","1.2.3.4"', "time"),
]


def test_reasons(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(LINES)], "seq long, value string")
    got = {r.seq: r.reason for r in parse_lines(df).collect()}
    for i, (value, reason) in enumerate(LINES):
        assert got[i] == reason, value


def test_fields_are_unquoted_and_typed(spark):
    line = '"7"" pan, steel","1600.50","03-01-2018 08:30:00","kitchen","198.51.100.70"'
    df = spark.createDataFrame([(1, line)], "seq long, value string")
    r = parse_lines(df).first()
    assert r.product == '7" pan, steel'
    assert r.price == decimal.Decimal("1600.50")
    assert r.purchase_ts.astimezone(UTC) == dt.datetime(2018, 1, 3, 8, 30, tzinfo=UTC)
    assert r.category == "kitchen" and r.reason is None


def test_long_product_name_parses(spark):
    name = "x" * 20000 + '""y'
    line = f'"{name}","1","01-01-2018 00:00:01","c","1.2.3.4"'
    r = parse_lines(spark.createDataFrame([(1, line)], "seq long, value string")).first()
    assert r.reason is None and r.product == "x" * 20000 + '"y'


def test_event_time_takes_first_timestamp_text(spark):
    rows = [
        (1, '"poster 28-12-2017 23:59:59 rep","10","01-01-2018 00:00:00","office","1.2.3.4"'),
        (2, '"hat","10","05-01-2018 10:00:00","wear","1.2.3.4"'),
        (3, 'no time here'),
        (4, '"x 31-02-2018 00:00:00","10","05-01-2018 10:00:00","wear","1.2.3.4"'),
    ]
    lines = spark.createDataFrame(rows, "seq long, value string")
    got = {r.seq: (r.event_ts, r.pd) for r in events.extract_event_time(lines).collect()}
    assert got[1][1] == dt.date(2017, 12, 28)
    assert got[2][1] == dt.date(2018, 1, 5)
    assert got[3] == (None, None)
    assert got[4] == (None, None)


def test_purchases_csv_round_trip_keeps_null_and_empty(spark):
    ts = dt.datetime(2018, 1, 2, 3, 4, 5, 678000, tzinfo=UTC)
    rows = [
        ("plain", decimal.Decimal("1.00"), ts, "wear", "1.2.3.4", dt.date(2018, 1, 2)),
        ("", decimal.Decimal("-2.50"), ts, "", " 1.2.3.4", dt.date(2018, 1, 2)),
        (None, None, None, None, None, None),
        ('q"uo,te\tta\\b ü', decimal.Decimal("99999.99"), ts, "WEAR ", "::1",
         dt.date(2017, 12, 28)),
        ("line\nbreak", decimal.Decimal("0"), ts, "x", "1.1.1.1", dt.date(2018, 1, 3)),
        ("x" * 5000, decimal.Decimal("3"), ts, "y", "", dt.date(2018, 1, 3)),
    ]
    df = spark.createDataFrame(rows, schemas.PURCHASES)
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "purchases")
    back = warehouse.write_purchases_csv(spark, df, out).collect()
    want = [(p, pr, t.replace(microsecond=0) if t else None, c, i, d)
            for p, pr, t, c, i, d in rows]
    got = [(r.product, r.price, r.purchase_ts.astimezone(UTC) if r.purchase_ts else None,
            r.category, r.ip, r.pd) for r in back]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    text = "".join(open(os.path.join(dp, f), encoding="utf-8").read()
                   for dp, _, fs in os.walk(out) for f in fs
                   if f.endswith(".txt") and "2018-01-02" in dp)
    assert '"plain","1.00","02-01-2018 03:04:05","wear","1.2.3.4"' in text
    assert '"","-2.50","02-01-2018 03:04:05",""," 1.2.3.4"' in text


def test_saved_table_round_trip_keeps_odd_text(spark):
    from basketlens.session import unique_name
    from basketlens.sources.csv_files import save_csv_table
    # Made-up values with every awkward character class the text codec must carry.
    values = ["a\rb", "", None, 'q"u,o', "x\n", "\t", "é ü €", "\r\n", " lead", "trail "]
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "text string, n long")
    path = os.path.join(tempfile.mkdtemp(prefix="tbl-"), "t")
    back = save_csv_table(df, unique_name("odd_text"), path).collect()
    assert sorted((r.n, r.text) for r in back) == sorted((i, v) for i, v in enumerate(values))
