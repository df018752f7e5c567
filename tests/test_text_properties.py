"""Property tests of the line parser and the fully quoted CSV writer.

Field text is generated at random (made up for these tests) and includes
quotes, commas, tabs, carriage returns, spaces and non-ASCII letters.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st

from basketlens import schemas
from basketlens.functions.lines import parse_lines
from basketlens.plans import warehouse

UTC = dt.timezone.utc
ALPHABET = st.sampled_from(list('ab Z9,"\t\r;\\éü€-.:'))
TEXT = st.text(ALPHABET, max_size=12)
PRICES = st.decimals(min_value=-99999, max_value=99999, places=2, allow_nan=False)
TIMES = st.datetimes(min_value=dt.datetime(2017, 1, 1), max_value=dt.datetime(2019, 12, 31))


def quoted(text: str) -> str:
    return '"' + text.replace('"', '""') + '"'


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(TEXT, PRICES, TIMES, TEXT, TEXT), min_size=1, max_size=30))
def test_quoted_lines_parse_back_to_their_fields(spark, rows):
    lines = []
    for i, (product, price, ts, category, ip) in enumerate(rows):
        stamp = ts.strftime("%d-%m-%Y %H:%M:%S")
        fields = [quoted(product), quoted(str(price)), quoted(stamp), quoted(category), quoted(ip)]
        lines.append((i, ",".join(fields)))
    parsed = {r.seq: r for r in parse_lines(
        spark.createDataFrame(lines, "seq long, value string")).collect()}
    for i, (product, price, ts, category, ip) in enumerate(rows):
        r = parsed[i]
        assert r.reason is None, lines[i]
        assert (r.product, r.category, r.ip) == (product, category, ip)
        assert r.price == price
        assert r.purchase_ts.astimezone(UTC) == ts.replace(tzinfo=UTC, microsecond=0)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(TEXT, TEXT, TEXT, TEXT, TEXT), min_size=1, max_size=30))
def test_unbalanced_quotes_are_malformed(spark, rows):
    lines = []
    for i, fields in enumerate(rows):
        # One field opens a quote it never closes.
        broken = ['"' + fields[0].replace('"', "")] + [quoted(f) for f in fields[1:]]
        lines.append((i, ",".join(broken)))
    reasons = {r.reason for r in parse_lines(
        spark.createDataFrame(lines, "seq long, value string")).collect()}
    assert reasons == {"fields"}


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.none() | TEXT, st.none() | PRICES, TIMES, st.none() | TEXT,
                          st.none() | TEXT), min_size=1, max_size=20))
def test_quoted_csv_round_trip(spark, rows):
    data = [(p, pr, ts.replace(tzinfo=UTC, microsecond=0), c, ip, ts.date())
            for p, pr, ts, c, ip in rows]
    df = spark.createDataFrame(data, schemas.PURCHASES)
    out = os.path.join(tempfile.mkdtemp(prefix="csvprop-"), "p")
    back = warehouse.write_purchases_csv(spark, df, out).collect()
    got = sorted(((r.product, r.price, r.purchase_ts.astimezone(UTC), r.category, r.ip, r.pd)
                  for r in back), key=repr)
    want = sorted(((p, None if pr is None else decimal.Decimal(pr), ts, c, ip, d)
                   for p, pr, ts, c, ip, d in data), key=repr)
    assert got == want
