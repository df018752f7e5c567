"""Queries over the raw event stream table (seq, received_at, value).

The same transforms serve batch reads of the table and streaming reads of
the stream (see ``basketlens.streaming``).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.lines import event_time, malformed, parse_lines, well_formed
from ..functions.timeutil import utc_date
from ..operators.range_join import once
from ..session import work_path
from ..sources import tables


def with_event_time(lines: DataFrame) -> DataFrame:
    """Add event_ts (first timestamp-shaped text, UTC) and pd (its UTC date)."""
    return (lines.withColumn("event_ts", event_time("value"))
            .withColumn("pd", utc_date("event_ts")))


def extract_event_time(lines: DataFrame) -> DataFrame:
    """seq, event_ts and pd of every line; the line itself is left unchanged."""
    return with_event_time(lines).select("seq", "event_ts", "pd")


def parsed_purchases(lines: DataFrame) -> DataFrame:
    """Well-formed lines as typed purchases, keyed by seq."""
    return well_formed(parse_lines(lines)).select(
        "seq", "product", "price", "purchase_ts", "category", "ip")


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Malformed lines with seq, value and the first rule they break."""
    return malformed(parse_lines(lines)).select("seq", "value", "reason")


def parse_csv_lines(lines: DataFrame, quarantine_path: str,
                    output_path: str | None = None) -> DataFrame:
    """Write malformed lines to the quarantine (Parquet) and return the parsed purchases.

    With ``output_path`` each line is parsed once: the parse is persisted to
    executor disk, both outputs are written, and the purchases are returned as
    read back from ``output_path``. Without it the purchases are returned lazily
    (the caller's read parses the lines again).
    """
    parsed = parse_lines(lines)
    if output_path is None:
        malformed(parsed).select("seq", "value", "reason") \
            .write.mode("errorifexists").parquet(quarantine_path)
        return parsed_purchases(lines)
    parsed = parsed.persist(StorageLevel.DISK_ONLY)
    try:
        malformed(parsed).select("seq", "value", "reason") \
            .write.mode("errorifexists").parquet(quarantine_path)
        well_formed(parsed).select("seq", "product", "price", "purchase_ts", "category", "ip") \
            .write.mode("errorifexists").parquet(output_path)
    finally:
        parsed.unpersist()
    return lines.sparkSession.read.parquet(output_path)


def malformed_line_report(lines: DataFrame) -> DataFrame:
    """Malformed lines counted by the first rule they break."""
    return (malformed(parse_lines(lines)).groupBy("reason")
            .agg(F.count(F.lit(1)).alias("line_count")))


def late_lines_by_day(lines: DataFrame) -> DataFrame:
    """Lines arriving on a later UTC day than their event day, per (event day, arrival day)."""
    days = lines.select(utc_date("received_at").alias("arrival_day"),
                        once(utc_date(event_time("value")), "event_day"))
    return (days.where(F.col("arrival_day") > F.col("event_day"))
            .groupBy("event_day", "arrival_day").agg(F.count(F.lit(1)).alias("line_count")))


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Line texts that arrived more than once, with copies and first/last offsets."""
    return (lines.groupBy("value")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("seq").alias("first_seq"),
                 F.max("seq").alias("last_seq"))
            .where(F.col("copies") >= 2))


# ---------------------------------------------------------------- entry points

def extract_event_time_at(spark: SparkSession, folder: str) -> DataFrame:
    return extract_event_time(tables.event_lines(spark, folder))


def parse_csv_lines_at(spark: SparkSession, folder: str) -> DataFrame:
    return parse_csv_lines(tables.event_lines(spark, folder),
                           work_path(spark, "quarantine"), work_path(spark, "parsed_lines"))


def malformed_line_report_at(spark: SparkSession, folder: str) -> DataFrame:
    return malformed_line_report(tables.event_lines(spark, folder))


def late_lines_by_day_at(spark: SparkSession, folder: str) -> DataFrame:
    return late_lines_by_day(tables.event_lines(spark, folder))


def repeated_lines_at(spark: SparkSession, folder: str) -> DataFrame:
    return repeated_lines(tables.event_lines(spark, folder))
