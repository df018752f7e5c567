"""Parse raw purchase event lines.

A line is headerless CSV with five fields: product, price, time, category,
ip. It is *well-formed* when, after dropping one trailing CR, it splits at
commas outside quotes into exactly five fields, each either wrapped in double
quotes with inner quotes doubled or holding no quote at all; the price (after
unquoting) is a signed decimal with at most two decimals; and the time is a
real ``dd-MM-yyyy HH:mm:ss`` in UTC.

The grammar is one anchored regular expression with possessive quantifiers:
inside quotes a doubled quote is always an escaped quote and a lone quote
always closes the field, so the match never backtracks, however long a
product name is.

Malformed lines are classified by the first rule they break, in this order:
``blank`` (empty or only spaces), ``fields``, ``price``, ``time``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .timeutil import EVENT_TIME_SHAPE, parse_event_time

# One CSV field: a quoted field with doubled inner quotes, or text with no
# quote and no comma.
FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+)'
LINE_PATTERN = r"\A" + ",".join([FIELD_PATTERN] * 5) + r"\z"
# A signed decimal with at most two decimals.
PRICE_PATTERN = r"\A[+-]?[0-9]+(?:\.[0-9]{1,2})?\z"
BLANK_PATTERN = r"\A *\z"

REASONS = ["blank", "fields", "price", "time"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_trailing_cr(value: Column | str) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(_col(value), r"\r\z", "")


def unquote(field: Column) -> Column:
    """A quoted field loses its outer quotes and doubled quotes become one."""
    quoted = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(field.startswith('"'), F.regexp_replace(quoted, '""', '"')).otherwise(field)


def event_time(value: Column | str) -> Column:
    """Event time of a raw line: its first ``dd-dd-dddd dd:dd:dd`` text, read in UTC.

    Null when there is no such text or when the first one is no real time; a
    later match is not tried.
    """
    first = F.regexp_extract(_col(value), "(" + EVENT_TIME_SHAPE + ")", 1)
    return parse_event_time(first)


def parse_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add product, price, purchase_ts, category, ip and reason to raw lines.

    ``reason`` is null for a well-formed line and names the first broken rule
    otherwise; the parsed fields are null for malformed lines.
    """
    line = drop_trailing_cr(value_col)
    staged = lines.withColumn("_line", line)
    fields = [F.regexp_extract("_line", LINE_PATTERN, i) for i in range(1, 6)]
    shaped = F.col("_line").rlike(LINE_PATTERN)
    staged = staged.withColumn("_shaped", shaped)
    raw = ["_raw_product", "_raw_price", "_raw_time", "_raw_category", "_raw_ip"]
    staged = staged.select("*", *[F.when(F.col("_shaped"), f).alias(n)
                                  for n, f in zip(raw, fields)])
    staged = staged.select("*", *[unquote(F.col(r)).alias(r.replace("_raw", ""))
                                  for r in raw])
    price = F.when(F.col("_price").rlike(PRICE_PATTERN), F.col("_price").try_cast("decimal(18,2)"))
    ts = parse_event_time("_time")
    staged = staged.withColumn("_price_v", price).withColumn("_ts", ts)
    reason = (F.when(F.col("_line").rlike(BLANK_PATTERN), F.lit("blank"))
              .when(~F.col("_shaped"), F.lit("fields"))
              .when(F.col("_price_v").isNull(), F.lit("price"))
              .when(F.col("_ts").isNull(), F.lit("time")))
    # Pinned by a generator: filters on the reason (well-formed or malformed
    # rows) then stay above it instead of being pushed down and re-running
    # the whole parse.
    staged = staged.select("*", F.explode(F.array(reason)).alias("reason"))
    ok = F.col("reason").isNull()
    out = staged.select(
        *lines.columns,
        F.when(ok, F.col("_product")).alias("product"),
        F.when(ok, F.col("_price_v")).alias("price"),
        F.when(ok, F.col("_ts")).alias("purchase_ts"),
        F.when(ok, F.col("_category")).alias("category"),
        F.when(ok, F.col("_ip")).alias("ip"),
        "reason")
    return out


def well_formed(parsed: DataFrame) -> DataFrame:
    """Rows of ``parse_lines`` output that parsed cleanly."""
    return parsed.where(F.col("reason").isNull()).drop("reason")


def malformed(parsed: DataFrame) -> DataFrame:
    """Rows of ``parse_lines`` output that broke a rule."""
    return parsed.where(F.col("reason").isNotNull())
