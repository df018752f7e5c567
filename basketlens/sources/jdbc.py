"""Write results to a relational database over JDBC.

Spark's JDBC writer opens one connection per partition and sends inserts in
batches of ``batchsize``; ``numPartitions`` caps concurrent connections.

* ``append_by_name`` appends rows, matching DataFrame columns to table columns
  by name; a missing table is created with ``createTableColumnTypes``.
* ``insert_by_position`` inserts into an existing table by column position:
  the target's column names are read from the database (a metadata query,
  no rows) and the DataFrame columns are renamed to them in order.

When no database is configured, the entry points use an embedded in-memory
Derby database, which lives inside the Spark driver's JVM and is seen only by
that process.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"
URL_CONF = "spark.basketlens.jdbc.url"
DRIVER_CONF = "spark.basketlens.jdbc.driver"


def database_from_session(spark: SparkSession) -> tuple[str, dict[str, str]]:
    """The JDBC URL and properties configured on the session, else a private Derby database."""
    url = spark.conf.get(URL_CONF, None)
    if url:
        driver = spark.conf.get(DRIVER_CONF, None)
        return url, ({"driver": driver} if driver else {})
    return (f"jdbc:derby:memory:basketlens_{uuid.uuid4().hex[:12]};create=true",
            {"driver": DERBY_DRIVER})


def append_by_name(df: DataFrame, url: str, table: str, properties: dict[str, str],
                   column_types: str | None = None, batch_size: int = 1000) -> None:
    """Append ``df`` to ``table``, columns matched by name; create the table if missing."""
    writer = df.write.mode("append").option("batchsize", batch_size)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=properties)


def create_table(spark: SparkSession, url: str, table: str, schema: str,
                 properties: dict[str, str], column_types: str | None = None) -> None:
    """Create an empty table of ``schema`` (DDL string) unless it exists."""
    empty = spark.createDataFrame([], schema)
    append_by_name(empty, url, table, properties, column_types)


def target_columns(spark: SparkSession, url: str, table: str,
                   properties: dict[str, str]) -> list[str]:
    """Column names of an existing table, in table order."""
    return spark.read.jdbc(url, table, properties=properties).columns


def insert_by_position(df: DataFrame, url: str, table: str, properties: dict[str, str],
                       batch_size: int = 1000, max_connections: int | None = None) -> None:
    """Insert ``df`` into the existing ``table`` by column position, batching per partition."""
    names = target_columns(df.sparkSession, url, table, properties)
    if len(names) != len(df.columns):
        raise ValueError(f"{table} has {len(names)} columns, the rows have {len(df.columns)}")
    writer = df.toDF(*names).write.mode("append").option("batchsize", batch_size)
    if max_connections:
        writer = writer.option("numPartitions", max_connections)
    writer.jdbc(url, table, properties=properties)


def read_table(spark: SparkSession, url: str, table: str,
               properties: dict[str, str]) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties)
