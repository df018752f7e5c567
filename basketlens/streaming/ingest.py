"""Land and parse the raw event stream with Structured Streaming.

Input is any streaming DataFrame with the event-line columns (seq,
received_at, value) -- a file source over arriving files, or a message bus.
Each line's event time is the first ``dd-MM-yyyy HH:mm:ss`` text in it (UTC),
so the day is known from the line alone: a late line goes to its own day
however late it arrives, and no watermark or state is needed. Output goes to
file sinks whose commit log, together with the checkpoint, makes a restart
neither lose nor repeat a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..functions.lines import drop_trailing_cr, event_time, malformed, parse_lines, well_formed
from ..functions.timeutil import utc_date
from ..plans.events import with_event_time


def read_event_files(spark: SparkSession, source_dir: str, max_files_per_trigger: int = 1,
                     file_format: str = "parquet") -> DataFrame:
    """A stream of event lines from files arriving in ``source_dir``.

    ``max_files_per_trigger`` bounds the lines per micro-batch.
    """
    return (spark.readStream.schema(schemas.EVENT_LINES)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .format(file_format).load(source_dir))


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def land_lines_by_day(lines: DataFrame, output_path: str, checkpoint_path: str,
                      max_records_per_file: int = 100_000,
                      trigger: dict | None = None) -> StreamingQuery:
    """Write each raw line, unchanged, as text under ``pd=<event day>``.

    Lines without an event time go to the null partition. Files roll at
    ``max_records_per_file`` lines and at every trigger; pass e.g.
    ``{"processingTime": "10 seconds"}`` to roll by time.
    """
    out = with_event_time(lines).select("value", "pd")
    writer = (out.writeStream.format("text").partitionBy("pd")
              .option("path", output_path).option("checkpointLocation", checkpoint_path)
              .option("maxRecordsPerFile", max_records_per_file).outputMode("append"))
    return _trigger(writer, trigger).start()


def read_landed_output(spark: SparkSession, output_path: str) -> DataFrame:
    """The landed data set read back: value (no trailing CR), event_ts and pd."""
    df = spark.read.option("lineSep", "\n").text(output_path)
    return df.select(drop_trailing_cr("value").alias("value"),
                     event_time("value").alias("event_ts"), F.col("pd").cast("date").alias("pd"))


def append_purchases_by_day(lines: DataFrame, table_path: str, quarantine_path: str,
                            checkpoint_path: str,
                            trigger: dict | None = None) -> list[StreamingQuery]:
    """Parse the stream; append purchases to a day-partitioned Parquet table.

    Well-formed lines become rows partitioned by ``pd``, the UTC date of the
    line's event time; malformed lines go to the quarantine with seq, value
    and reason. Each output has its own sink and checkpoint, so each is
    exactly-once on restart.
    """
    parsed = parse_lines(lines).withColumn("pd", utc_date(event_time("value")))
    good = well_formed(parsed).select("seq", "product", "price", "purchase_ts", "category",
                                      "ip", "pd")
    bad = malformed(parsed).select("seq", "value", "reason")
    q1 = _trigger(good.writeStream.format("parquet").partitionBy("pd")
                  .option("path", table_path)
                  .option("checkpointLocation", f"{checkpoint_path}/purchases"), trigger).start()
    q2 = _trigger(bad.writeStream.format("parquet").option("path", quarantine_path)
                  .option("checkpointLocation", f"{checkpoint_path}/quarantine"), trigger).start()
    return [q1, q2]


def read_appended_purchases(spark: SparkSession, table_path: str) -> DataFrame:
    """The streamed purchases table read back (committed files only)."""
    return spark.read.parquet(table_path).select(
        "seq", "product", "price", "purchase_ts", "category", "ip", F.col("pd").cast("date"))


def await_all(queries: list[StreamingQuery] | StreamingQuery) -> None:
    """Wait for triggered queries to finish; raise the first failure."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))
