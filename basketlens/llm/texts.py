"""Text expressions, table readers and staged tables shared by the operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.broadcast import sized_side
from ..session import work_path

#: Rows of ids and small numbers that a join may broadcast, some 50 MB.
BROADCAST_IDS = 1_000_000

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def whole_text(column: str = "text") -> Column:
    """The text of a document; a missing text counts as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only.

    ``lower`` would also change letters outside ASCII, so it is used only
    where every character is one byte long, which is the fast case.
    """
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    The table is computed once however often it is used, survives the loss of
    executors, and has a known size, so Spark broadcasts it in a join only
    when it is below the session's broadcast threshold. The folder is new, and
    is removed when the Spark application ends.
    """
    spark = df.sparkSession
    path = work_path(spark, label)
    df.write.parquet(path)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(target)
    return spark.read.schema(df.schema).parquet(path)


def staged_ids(df: DataFrame, label: str) -> DataFrame:
    """Stage a list of ids to join with texts, so that few move the texts.

    A list of at most BROADCAST_IDS rows is sent to the executors and the
    texts stay where they are; a longer one is joined by shuffling both.
    """
    return sized_side(staged(df, label), BROADCAST_IDS).frame


def drop_rows(docs: DataFrame, dropped: DataFrame, repeated: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """``docs`` without the rows in ``dropped`` and with one of each in ``repeated``.

    Both lists hold the columns that ``keys`` names, and ``keys`` says how a
    row of ``docs`` gets them. Texts are shuffled only if a list is very long.
    """
    def listed(rows: DataFrame, found: DataFrame, how: str) -> DataFrame:
        same = [value.eqNullSafe(found[name]) for name, value in keys.items()]
        return rows.join(found, same, how)

    dropped, repeated = staged_ids(dropped, "dropped-rows"), staged_ids(repeated, "repeated-rows")
    left = listed(docs, dropped, "left_anti")
    if repeated.isEmpty():
        return left
    row = F.struct(*docs.columns)
    once = listed(left, repeated, "left_semi").groupBy(*keys.values()).agg(F.any_value(row).alias("row"))
    return listed(left, repeated, "left_anti").unionByName(once.select("row.*"))
