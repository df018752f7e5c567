"""UTC time helpers that do not depend on the session time zone.

Event text carries wall-clock time in UTC. These helpers parse and render it
through explicit components, so a session set to any time zone reads and
writes the same instants.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of an event time: dd-MM-yyyy HH:mm:ss, ASCII digits only.
EVENT_TIME_SHAPE = r"[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}"
EVENT_TIME_FORMAT = "dd-MM-yyyy HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: Column | str) -> Column:
    """Read exact ``dd-MM-yyyy HH:mm:ss`` text as a UTC instant; null if it is no real time."""
    t = _col(text)

    def part(start: int, length: int) -> Column:
        return F.substring(t, start, length).try_cast("int")

    seconds = F.substring(t, 18, 2).try_cast("decimal(8,6)")
    stamp = F.try_make_timestamp(part(7, 4), part(4, 2), part(1, 2), part(12, 2),
                                 part(15, 2), seconds, F.lit("UTC"))
    # make_timestamp reads second 60 as the next minute; a clock text never says 60.
    return F.when(t.rlike(r"\A" + EVENT_TIME_SHAPE + r"\z") & (part(18, 2) < 60), stamp)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def format_event_time(ts: Column | str) -> Column:
    """Render an instant as ``dd-MM-yyyy HH:mm:ss`` in UTC (fractions dropped); null stays null."""
    ts = _col(ts)
    secs = F.unix_seconds(ts)
    day = utc_date(ts)
    sod = F.pmod(secs, F.lit(86400))
    text = F.format_string("%02d-%02d-%04d %02d:%02d:%02d", F.dayofmonth(day), F.month(day),
                           F.year(day), (sod / 3600).cast("int"),
                           ((sod % 3600) / 60).cast("int"), (sod % 60).cast("int"))
    return F.when(ts.isNotNull(), text)
