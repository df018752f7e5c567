"""CSV readers and writers with declared schemas and exact round trips.

* Fully quoted CSV is produced by a column expression (every non-null field
  quoted, inner quotes doubled, null as an unquoted empty field) and written
  with the text writer, so empty text and null stay apart.
* Delimited tables in the catalog use ``TABLE_CSV_OPTIONS``: quotes escaped
  by doubling, no trimming, and a NUL character as the null marker, so text
  with commas, quotes, tabs, backslashes, newlines and non-ASCII letters and
  the empty string all read back unchanged, and null stays null.
* Vendor files with a header are read by header as text, then the declared
  columns are selected by name and cast, which tolerates extra columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions.timeutil import EVENT_TIME_FORMAT, format_event_time

TABLE_CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0000",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    # Lines end in \n only, so a carriage return inside a value is kept as is.
    "lineSep": "\n",
}

#: Rows per output file; bounds file size so a non-splittable multi-line read
#: still yields many tasks.
MAX_RECORDS_PER_FILE = 2_000_000


def quote_field(c: Column) -> Column:
    """A field in double quotes with inner quotes doubled; null becomes empty text."""
    return F.when(c.isNull(), F.lit("")).otherwise(
        F.concat(F.lit('"'), F.regexp_replace(c, '"', '""'), F.lit('"')))


def purchase_line(df: DataFrame) -> Column:
    """The fully quoted event line of a purchase row (time as dd-MM-yyyy HH:mm:ss, UTC)."""
    fields = [F.col("product"), F.col("price").cast("string"),
              format_event_time("purchase_ts"), F.col("category"), F.col("ip")]
    return F.concat_ws(",", *[quote_field(f) for f in fields])


def write_purchases_csv(purchases: DataFrame, path: str) -> None:
    """Write purchases as headerless, fully quoted CSV in one directory per ``pd``."""
    (purchases.select(purchase_line(purchases).alias("value"), "pd")
     .write.mode("errorifexists").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .partitionBy("pd").text(path))


def read_purchases_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read day-partitioned purchase CSV back with the purchases schema.

    An unquoted empty field is null; a quoted empty field is empty text. Lines
    end in ``\n`` only, so carriage returns inside values read back unchanged.
    """
    return (spark.read.schema(schemas.PURCHASES)
            .option("escape", '"').option("nullValue", "\u0000").option("multiLine", "true")
            .option("lineSep", "\n")
            .option("timestampFormat", EVENT_TIME_FORMAT).option("timeZone", "UTC")
            .option("mode", "PERMISSIVE")
            .csv(path))


def read_csv_by_header(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV file with a header by column name into ``schema``.

    Columns not in the schema are ignored; empty fields are null; values are
    cast with ``try_cast`` so a bad value becomes null instead of failing.
    """
    raw = (spark.read.option("header", "true").option("escape", '"')
           .option("multiLine", "true").option("inferSchema", "false").csv(path))
    return raw.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name)
                        for f in schema.fields])


def read_geo_locations_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_by_header(spark, path, schemas.GEO_LOCATIONS)


def read_geo_blocks_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_by_header(spark, path, schemas.GEO_BLOCKS)


def save_csv_table(df: DataFrame, table: str, path: str | None = None) -> DataFrame:
    """Save ``df`` as a delimited text table in the catalog (at ``path`` if given).

    Returns the table as read back from the catalog.
    """
    writer = df.write.format("csv").options(**TABLE_CSV_OPTIONS).mode("errorifexists")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)
    return df.sparkSession.table(table)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file with a header, letting Spark infer the column types.

    Inference reads the data an extra time; prefer ``read_csv_by_header`` with a
    declared schema for large inputs.
    """
    return (spark.read.option("header", "true").option("inferSchema", "true")
            .option("escape", '"').option("multiLine", "true").csv(path))


def create_external_csv_table(spark: SparkSession, table: str, path: str,
                              schema: T.StructType) -> DataFrame:
    """Register an external table over CSV files with a header line, skipping the header.

    Columns bind by position to ``schema``; trailing extra columns in the files
    are ignored. The files stay where they are.
    """
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"""CREATE TABLE {table} ({cols}) USING csv
                  OPTIONS ('header' 'true', 'escape' '"', 'multiLine' 'true')
                  LOCATION '{path}'""")
    return spark.table(table)
