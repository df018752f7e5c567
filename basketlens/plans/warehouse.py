"""Warehouse jobs: day-partitioned tables over landed files, saved result tables.

The landed area holds text files of raw event lines under
``<root>/events/yyyy/MM/dd/``. The warehouse table is an external,
day-partitioned CSV table (``pd`` is the partition column). Jobs here

* load landed days into the table (parsing lines, quarantining bad ones),
* attach landed day directories as partitions of a raw-line table in place,
* reload one day with replace semantics,
* compact each day's many small files into few large ones,
* save query results as delimited tables in the catalog.

Result tables are read back from the catalog, so what a caller sees is what
was stored.
"""

from __future__ import annotations

import math
import uuid
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.lines import drop_trailing_cr, malformed, parse_lines, well_formed
from ..session import unique_name, work_path
from ..sources import csv_files, landed, tables
from . import geo, network_reports, rankings

WAREHOUSE_COLUMNS = ["product", "price", "purchase_ts", "category", "ip", "pd"]
#: Small files that one task of a compaction opens, some seconds of work.
FILES_PER_TASK = 5000


def _sql_options(options: dict[str, str]) -> str:
    def lit(v: str) -> str:
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'").replace("\u0000", "\\u0000") + "'"
    return ", ".join(f"{lit(k)} {lit(v)}" for k, v in options.items())


# ---------------------------------------------------------------- CSV round trip

def write_purchases_csv(spark: SparkSession, purchases: DataFrame, path: str) -> DataFrame:
    """Write purchases as fully quoted, day-partitioned CSV; return the files read back."""
    csv_files.write_purchases_csv(purchases, path)
    return csv_files.read_purchases_csv(spark, path).select(*WAREHOUSE_COLUMNS)


# ---------------------------------------------------------------- saved result tables

def save_top_products_table(purchases: DataFrame, table: str, path: str) -> DataFrame:
    """Top products per category saved as a delimited table at ``path``."""
    return csv_files.save_csv_table(rankings.top_products_per_category(purchases), table, path)


def save_top_categories_table(purchases: DataFrame, table: str,
                              path: str | None = None) -> DataFrame:
    """The ten categories with the most purchases, saved as a delimited table."""
    return csv_files.save_csv_table(rankings.top_categories_by_count(purchases), table, path)


def save_ranked_products_table(purchases: DataFrame, table: str,
                               path: str | None = None) -> DataFrame:
    """Products per category with rank 1..9 (ties kept), saved as a delimited table."""
    return csv_files.save_csv_table(rankings.top_products_ranked(purchases), table, path)


def save_top_countries_table(purchases: DataFrame, blocks: DataFrame, locations: DataFrame,
                             table: str, path: str | None = None) -> DataFrame:
    """The ten countries with the most money over all blocks, saved as a delimited table."""
    top = geo.top_countries(purchases, blocks, locations, rule=geo.ALL)
    return csv_files.save_csv_table(top, table, path)


def build_geo_lookup_table(blocks: DataFrame, locations: DataFrame, table: str,
                           path: str) -> DataFrame:
    """Every block with its location's country name and code, saved at ``path``."""
    lookup = network_reports.geo_lookup(blocks, locations, how="left")
    return csv_files.save_csv_table(lookup, table, path)


def save_enriched_purchases(purchases: DataFrame, blocks: DataFrame, locations: DataFrame,
                            table: str, path: str) -> DataFrame:
    """Purchases tagged with the country of every containing block, saved as a Parquet table.

    The enriched table is fact-sized, so it is stored as Parquet, not text.
    """
    enriched = geo.enrich_purchases(purchases, blocks, locations)
    enriched.write.format("parquet").option("path", path).mode("errorifexists").saveAsTable(table)
    return enriched.sparkSession.table(table)


# ---------------------------------------------------------------- day-partitioned table

def create_warehouse_table(spark: SparkSession, database: str, table: str, location: str) -> str:
    """Create the database and the external day-partitioned CSV purchases table."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    name = f"{database}.{table}"
    spark.sql(f"""
        CREATE TABLE IF NOT EXISTS {name} (
          product STRING, price DECIMAL(18,2), purchase_ts TIMESTAMP,
          category STRING, ip STRING, pd DATE)
        USING csv PARTITIONED BY (pd) LOCATION '{location}'
        OPTIONS ({_sql_options(csv_files.TABLE_CSV_OPTIONS)})""")
    return name


def parsed_landed_lines(spark: SparkSession, root: str,
                        days: list[str] | None = None) -> DataFrame:
    """Landed lines under ``root`` parsed into purchase fields, with pd from the path.

    ``days`` (``yyyy-MM-dd``) limits the read to those day directories.
    """
    if days is None:
        return parse_lines(landed.read_landed_days(spark, root))
    base = root.rstrip("/")
    paths = [f"{base}/events/{d.replace('-', '/')}" for d in days]
    return parse_lines(landed.read_landed_days(spark, paths))


def load_day_partitions(spark: SparkSession, root: str, table: str,
                        quarantine_path: str, days: list[str] | None = None) -> DataFrame:
    """Append every landed day under ``root`` into its ``pd`` partition of ``table``.

    All day directories are read and each line parsed once: the parsed rows
    are persisted to executor disk (recomputed from the files if an executor
    is lost), malformed lines go to the quarantine with their file path and
    reason, and well-formed rows are appended with dynamic partitioning. Rows
    are brought together by day first: a small day becomes one file, and a
    large one is split into files of the session's advisory partition size.
    Source files stay in place. ``days`` loads only those days (a daily
    incremental load); by default every day under ``root`` is loaded.
    """
    parsed = parsed_landed_lines(spark, root, days).persist(StorageLevel.DISK_ONLY)
    try:
        (malformed(parsed).select("file_path", "value", "reason")
         .write.mode("append").parquet(quarantine_path))
        (well_formed(parsed).select(*WAREHOUSE_COLUMNS).hint("rebalance", "pd")
         .write.insertInto(table))
    finally:
        parsed.unpersist()
    return spark.table(table)


def reload_day_partition(spark: SparkSession, root: str, table: str, day: str) -> DataFrame:
    """Replace one ``pd`` partition with the lines of its landed directory.

    A static-partition ``INSERT OVERWRITE`` replaces only that day, so a rerun
    leaves no duplicates and the other days are untouched.
    """
    yyyy, mm, dd = day.split("-")
    parsed = parsed_landed_lines(spark, f"{root.rstrip('/')}/events/{yyyy}/{mm}/{dd}")
    view = unique_name("reload_day")
    well_formed(parsed).select(*WAREHOUSE_COLUMNS[:-1]).createOrReplaceTempView(view)
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (pd = DATE'{day}') "
              f"SELECT product, price, purchase_ts, category, ip FROM {view}")
    spark.catalog.dropTempView(view)
    return spark.table(table)


def attach_day_partitions(spark: SparkSession, root: str, database: str, table: str,
                          location: str) -> DataFrame:
    """Register each landed day directory as a partition of a raw-line table, in place.

    The raw table is a day-partitioned text table; each ``events/yyyy/MM/dd``
    directory becomes its partition by location, so no file is copied or
    moved. The purchases are the well-formed lines of that table, parsed on
    read; a filter on ``pd`` reads only the matching directories.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    name = f"{database}.{table}"
    spark.sql(f"""CREATE TABLE IF NOT EXISTS {name} (value STRING, pd DATE)
                  USING text PARTITIONED BY (pd) LOCATION '{location}'
                  OPTIONS ('lineSep' '\\n')""")
    days = landed.day_directories(spark, root)
    if days:
        specs = " ".join(f"PARTITION (pd = DATE'{d}') LOCATION '{p}'" for d, p in days)
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {specs}")
    return attached_purchases(spark, name)


def attached_purchases(spark: SparkSession, raw_table: str) -> DataFrame:
    """Well-formed purchases of a raw-line table, with its partition day."""
    return well_formed(parse_lines(spark.table(raw_table))).select(*WAREHOUSE_COLUMNS)


def query_attached_purchases(spark: SparkSession, raw_table: str, view: str) -> DataFrame:
    """Offer attached purchases to SQL as ``view``; return money per day and category.

    The view has the typed purchase columns and ``pd``. A query that filters
    on ``pd`` reads only the directories of those days.
    """
    attached_purchases(spark, raw_table).createOrReplaceTempView(view)
    return spark.sql(f"""
        SELECT pd, category, count(*) AS purchase_count, CAST(sum(price) AS DOUBLE) AS total_money_sum
        FROM {view} GROUP BY pd, category""")


def _visible_files(fs, folder) -> dict[str, object]:
    """Names and paths of the files in a folder that readers see."""
    return {status.getPath().getName(): status.getPath() for status in fs.listStatus(folder)
            if status.isFile() and status.getPath().getName()[0] not in "._"}


def _text_files(spark: SparkSession, folder: str) -> tuple[DataFrame, dict[str, str]]:
    """The lines of the files that a folder holds now, and the files' names and paths.

    There may be very many files, so their paths are fetched with one call.
    """
    lines = spark.read.schema("value string").option("lineSep", "\n").text(folder)
    paths = spark._jvm.org.apache.hadoop.util.StringUtils.join("\n", lines._jdf.inputFiles())
    files = [unquote(path) for path in paths.split("\n") if path]
    return lines.select("value"), {path.rsplit("/", 1)[1]: path for path in files}


def _move_files(fs, path_of, files: dict[str, object], directory: str) -> None:
    """Move files into a day directory; none replaces another of its name."""
    for name, source in files.items():
        target = path_of(f"{directory}/{name}")
        if fs.exists(target):
            target = path_of(f"{directory}/{uuid.uuid4().hex[:12]}-{name}")
        if not fs.rename(source, target):
            raise RuntimeError(f"could not move {source} into {directory}")


def _read_names(fs, path) -> set[str] | None:
    """File names listed in a small text file; None if there is no such file."""
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        return set(bytes(stream.readAllBytes()).decode().split("\n"))
    finally:
        stream.close()


def _finish_swap(spark: SparkSession, fs, path_of, base: str, run: str, day: str) -> bool:
    """Bring a day whose old directory was moved aside to its final state.

    The compacted files take the place of those they were made from, and of no
    others: files that landed after these were read, in the old directory or
    in a new one of the same name, stay in the day. Every step can be repeated
    after an interruption. Returns whether anything was left to do.
    """
    directory, staged = f"{base}/events/{day}", path_of(f"{base}/_compacting/{run}/events/{day}")
    old = path_of(f"{base}/_replaced/{run}/events/{day}")
    if not fs.exists(old):
        return False
    ready = fs.exists(staged) and bool(_visible_files(fs, staged))
    if ready and not fs.exists(path_of(directory)):
        if not fs.rename(staged, path_of(directory)):
            raise RuntimeError(f"could not swap in the compacted {directory}")
    # Where the day exists again, a rename may have put the folder inside it.
    for folder in (staged, path_of(f"{directory}/{staged.getName()}")):
        if fs.exists(folder):
            _move_files(fs, path_of, _visible_files(fs, folder), directory)
    read = _read_names(fs, path_of(f"{base}/_compacting/{run}/read/{day}"))
    late = {} if read is None else {name: path_of(path) for name, path in _text_files(spark, old.toString())[1].items()
                                    if name not in read}
    _move_files(fs, path_of, late, directory)
    return ready or bool(late)


def finish_interrupted_compactions(spark: SparkSession, root: str) -> list[str]:
    """Complete swaps that a failed compaction run left half done.

    Returns the day directories repaired.
    """
    jvm = spark.sparkContext._jvm
    path_of = jvm.org.apache.hadoop.fs.Path
    base = root.rstrip("/")
    fs = path_of(base).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    swaps = set()
    for kind in ("events", "read"):
        for status in fs.globStatus(path_of(f"{base}/_compacting/*/{kind}/*/*/*")) or []:
            *_, run, _, year, month, day = status.getPath().toString().split("/")
            swaps.add((run, f"{year}/{month}/{day}"))
    return [f"{base}/events/{day}" for run, day in sorted(swaps) if _finish_swap(spark, fs, path_of, base, run, day)]


def compact_day_partitions(spark: SparkSession, root: str,
                           target_file_bytes: int = 128 * 1024 * 1024,
                           parallel_days: int = 4) -> DataFrame:
    """Rewrite each landed day's small files into few large files, same layout.

    For each day directory the lines are rewritten (in a staging folder under
    ``root/_compacting/<run>``) into ceil(size / target) files, or more where one
    task would have to open more than FILES_PER_TASK. Only after every
    day is written are the directories swapped: the old directory is moved to
    ``root/_replaced/<run>`` and the new one renamed into place, so a reader
    never sees a day half rewritten. Files that land meanwhile stay in their
    day. Nothing is deleted. A run first finishes any swap an earlier,
    interrupted run left half done. Folders starting with ``_`` are skipped by
    Spark's file listing.
    """
    finish_interrupted_compactions(spark, root)
    jvm = spark.sparkContext._jvm
    path_of = jvm.org.apache.hadoop.fs.Path
    run = uuid.uuid4().hex[:12]
    base = root.rstrip("/")
    fs = path_of(base).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def stage(day: str, directory: str) -> str | None:
        # The files are listed here, once; later ones are not read.
        lines, read = _text_files(spark, directory)
        if not read:
            return None
        day = day.replace("-", "/")
        size = fs.getContentSummary(path_of(directory)).getLength()
        files = max(1, math.ceil(size / target_file_bytes), math.ceil(len(read) / FILES_PER_TASK))
        (lines.coalesce(files)
         .write.mode("errorifexists").option("lineSep", "\n").text(f"{base}/_compacting/{run}/events/{day}"))
        listing = fs.create(path_of(f"{base}/_compacting/{run}/read/{day}"))
        listing.write(bytearray("\n".join(read).encode()))
        listing.close()
        return day

    # Days are independent Spark jobs; submit several at once.
    with ThreadPoolExecutor(max_workers=parallel_days) as pool:
        staged = [day for day in pool.map(lambda d: stage(*d), landed.day_directories(spark, root)) if day]
    for day in staged:
        aside = path_of(f"{base}/_replaced/{run}/events/{day}")
        fs.mkdirs(aside.getParent())
        if not fs.rename(path_of(f"{base}/events/{day}"), aside):
            raise RuntimeError(f"could not move events/{day} aside")
        _finish_swap(spark, fs, path_of, base, run, day)
    return compacted_lines(spark, root)


def compacted_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every landed line with its day and without a trailing CR."""
    return landed.read_landed_days(spark, root).select(
        "pd", drop_trailing_cr("value").alias("value"))


def scan_day_directories(spark: SparkSession, root: str) -> DataFrame:
    """Per day directory: all lines, well-formed lines and their money."""
    parsed = parsed_landed_lines(spark, root)
    ok = F.col("reason").isNull()
    return (parsed.groupBy("pd")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.count_if(ok).alias("purchase_count"),
                 F.sum(F.when(ok, F.col("price"))).alias("total_money_sum"))
            .select("pd", "line_count", "purchase_count",
                    F.col("total_money_sum").cast("double").alias("total_money_sum")))


# ---------------------------------------------------------------- entry points

def write_purchases_csv_at(spark: SparkSession, folder: str) -> DataFrame:
    return write_purchases_csv(spark, tables.purchases(spark, folder),
                               work_path(spark, "purchases_csv"))


def save_query_as_table_at(spark: SparkSession, folder: str) -> DataFrame:
    return save_top_products_table(tables.purchases(spark, folder),
                                   unique_name("top_products"), work_path(spark, "top_products"))


def warehouse_top_categories_table_at(spark: SparkSession, folder: str) -> DataFrame:
    return save_top_categories_table(tables.purchases(spark, folder),
                                     unique_name("top_categories"),
                                     work_path(spark, "top_categories"))


def warehouse_top_products_table_at(spark: SparkSession, folder: str) -> DataFrame:
    return save_ranked_products_table(tables.purchases(spark, folder),
                                      unique_name("top_products_ranked"),
                                      work_path(spark, "top_products_ranked"))


def warehouse_top_countries_table_at(spark: SparkSession, folder: str) -> DataFrame:
    return save_top_countries_table(tables.purchases(spark, folder),
                                    tables.geo_blocks(spark, folder),
                                    tables.geo_locations(spark, folder),
                                    unique_name("top_countries"), work_path(spark, "top_countries"))


def build_geo_lookup_table_at(spark: SparkSession, folder: str) -> DataFrame:
    return build_geo_lookup_table(tables.geo_blocks(spark, folder),
                                  tables.geo_locations(spark, folder),
                                  unique_name("geo_lookup"), work_path(spark, "geo_lookup"))


def enrich_purchases_with_country_at(spark: SparkSession, folder: str) -> DataFrame:
    return save_enriched_purchases(tables.purchases(spark, folder),
                                   tables.geo_blocks(spark, folder),
                                   tables.geo_locations(spark, folder),
                                   unique_name("enriched_purchases"),
                                   work_path(spark, "enriched_purchases"))
