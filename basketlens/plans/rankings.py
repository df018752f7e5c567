"""Rankings and summaries over the warehouse purchases table.

Every aggregate is a hash aggregate with a partial (map-side) step, so the
shuffle carries one row per group and map task, however skewed the groups.
Money is summed exactly as a decimal and returned as double; null prices are
skipped and a group with no price gets a null total. Text keys compare
exactly; null is a group of its own.

Functions named ``*_at`` read the tables from a data folder; the others take
DataFrames.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.topk import global_top_k, top_k_per_group
from ..sources import tables


def money_sum(col: str = "price") -> F.Column:
    """Exact decimal sum; null when the group has no non-null value."""
    return F.sum(col)


def as_double(col: str) -> F.Column:
    return F.col(col).cast("double").alias(col)


# ---------------------------------------------------------------- per category

def category_counts(purchases: DataFrame) -> DataFrame:
    """Purchases per category, repeated rows counted each time."""
    return (purchases.groupBy("category")
            .agg(F.count(F.lit(1)).alias("purchase_count")))


def category_revenue(purchases: DataFrame) -> DataFrame:
    """Money spent per category."""
    return (purchases.groupBy("category").agg(money_sum().alias("total_money_sum"))
            .select("category", as_double("total_money_sum")))


def product_counts(purchases: DataFrame) -> DataFrame:
    """Purchases per (category, product)."""
    return (purchases.groupBy("category", "product")
            .agg(F.count(F.lit(1)).alias("purchase_count")))


def top_categories_by_count(purchases: DataFrame, k: int = 10) -> DataFrame:
    """The k categories with the most purchases; ties by category."""
    return global_top_k(category_counts(purchases), ["purchase_count"], ["category"], k)


def top_categories_by_revenue(purchases: DataFrame, k: int = 10) -> DataFrame:
    """The k categories with the most money spent; ties by category."""
    totals = purchases.groupBy("category").agg(money_sum().alias("total_money_sum"))
    return (global_top_k(totals, ["total_money_sum"], ["category"], k)
            .select("category", as_double("total_money_sum")))


def top_products_per_category(purchases: DataFrame, k: int = 10) -> DataFrame:
    """At most k products per category by purchase count, ties by product."""
    return top_k_per_group(product_counts(purchases), ["category"], ["purchase_count"],
                           ["product"], k).select("category", "product", "purchase_count")


def top_products_ranked(purchases: DataFrame, max_rank: int = 9) -> DataFrame:
    """Products per category ranked by count with ties sharing a rank (1, 1, 3).

    Keeps ranks 1..max_rank, so a category may keep more rows when counts tie.
    """
    return top_k_per_group(product_counts(purchases), ["category"], ["purchase_count"],
                           ["product"], max_rank, number_col="rank", method="rank") \
        .select("category", "product", "purchase_count", "rank")


def sort_within_partitions(purchases: DataFrame) -> DataFrame:
    """Category counts sorted inside each partition only, with no global order."""
    return category_counts(purchases).sortWithinPartitions(F.col("purchase_count").desc())


# ---------------------------------------------------------------- per day

def daily_category_counts(purchases: DataFrame) -> DataFrame:
    """Purchases and money per stored day partition and category."""
    return (purchases.groupBy("pd", "category")
            .agg(F.count(F.lit(1)).alias("purchase_count"),
                 money_sum().alias("total_money_sum"))
            .select("pd", "category", "purchase_count", as_double("total_money_sum")))


def top_categories_for_days(purchases: DataFrame, first_day: dt.date, last_day: dt.date,
                            k: int = 10) -> DataFrame:
    """Top k categories by count over a range of day partitions (inclusive).

    The range is a filter on the partition column, so a partitioned table
    reads only those partitions and a Parquet scan skips row groups.
    """
    in_range = purchases.where(F.col("pd").between(F.lit(first_day), F.lit(last_day)))
    return top_categories_by_count(in_range, k)


def top_categories_per_day(purchases: DataFrame, k: int = 10) -> DataFrame:
    """For each day partition, its k categories with the most purchases."""
    counts = (purchases.groupBy("pd", "category")
              .agg(F.count(F.lit(1)).alias("purchase_count")))
    return top_k_per_group(counts, ["pd"], ["purchase_count"], ["category"], k,
                           number_col="position") \
        .select("pd", "category", "purchase_count", "position")


# ---------------------------------------------------------------- buyers, prices

def top_buyers_by_spend(purchases: DataFrame, k: int = 10) -> DataFrame:
    """The k address texts with the most money spent (texts compare exactly)."""
    totals = (purchases.where(F.col("ip").isNotNull()).groupBy("ip")
              .agg(money_sum().alias("total_money_sum"),
                   F.count(F.lit(1)).alias("purchase_count")))
    return (global_top_k(totals, ["total_money_sum"], ["ip"], k)
            .select("ip", as_double("total_money_sum"), "purchase_count"))


def price_stats_per_category(purchases: DataFrame) -> DataFrame:
    """Count, priced count, min, max and exact mean of prices per category."""
    return (purchases.groupBy("category")
            .agg(F.count(F.lit(1)).alias("purchase_count"),
                 F.count("price").alias("priced_count"),
                 F.min("price").alias("min_price"),
                 F.max("price").alias("max_price"),
                 F.sum("price").alias("_sum"))
            .select("category", "purchase_count", "priced_count", "min_price", "max_price",
                    (F.col("_sum").cast("double") / F.col("priced_count")).alias("avg_price")))


# ---------------------------------------------------------------- entry points

def category_counts_at(spark: SparkSession, folder: str) -> DataFrame:
    return category_counts(tables.purchases(spark, folder))


def category_revenue_at(spark: SparkSession, folder: str) -> DataFrame:
    return category_revenue(tables.purchases(spark, folder))


def product_counts_at(spark: SparkSession, folder: str) -> DataFrame:
    return product_counts(tables.purchases(spark, folder))


def top_categories_by_count_at(spark: SparkSession, folder: str) -> DataFrame:
    return top_categories_by_count(tables.purchases(spark, folder))


def top_categories_by_revenue_at(spark: SparkSession, folder: str) -> DataFrame:
    return top_categories_by_revenue(tables.purchases(spark, folder))


def top_products_per_category_at(spark: SparkSession, folder: str) -> DataFrame:
    return top_products_per_category(tables.purchases(spark, folder))


def top_products_ranked_at(spark: SparkSession, folder: str) -> DataFrame:
    return top_products_ranked(tables.purchases(spark, folder))


def sort_within_partitions_at(spark: SparkSession, folder: str) -> DataFrame:
    return sort_within_partitions(tables.purchases(spark, folder))


def daily_category_counts_at(spark: SparkSession, folder: str) -> DataFrame:
    return daily_category_counts(tables.purchases(spark, folder))


def top_categories_for_days_at(spark: SparkSession, folder: str) -> DataFrame:
    return top_categories_for_days(tables.purchases(spark, folder),
                                   dt.date(2018, 1, 2), dt.date(2018, 1, 4))


def top_categories_per_day_at(spark: SparkSession, folder: str) -> DataFrame:
    return top_categories_per_day(tables.purchases(spark, folder))


def top_buyers_by_spend_at(spark: SparkSession, folder: str) -> DataFrame:
    return top_buyers_by_spend(tables.purchases(spark, folder))


def price_stats_per_category_at(spark: SparkSession, folder: str) -> DataFrame:
    return price_stats_per_category(tables.purchases(spark, folder))
