"""Read the project tables from a folder of Parquet files.

Every reader selects the declared columns by name, so Parquet column pruning
and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared columns."""
    schema = schemas.TABLES[name]
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def purchases(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "purchases")


def event_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "event_lines")


def landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_lines")


def geo_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "geo_blocks")


def geo_locations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "geo_locations")
