"""Data-quality and approximate summaries of the warehouse purchases table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.network import ipv4_to_long
from ..functions.timeutil import utc_date
from ..operators.broadcast import sized_side
from ..sources import tables

#: The event-time span of the shop's data, inclusive (UTC).
EVENT_SPAN = (dt.datetime(2018, 1, 1, 2, 10, 15, tzinfo=dt.timezone.utc),
              dt.datetime(2018, 1, 7, 2, 10, 20, tzinfo=dt.timezone.utc))


def purchase_quality_report(purchases: DataFrame,
                            span: tuple[dt.datetime, dt.datetime] = EVENT_SPAN) -> DataFrame:
    """Per column, in table order: null values and non-null values breaking a rule.

    Rules: product and category not empty or white space; price not below
    zero; purchase_ts inside the event span; ip a valid IPv4 address; pd equal
    to the UTC date of purchase_ts (rows without purchase_ts not counted). One
    scan computes all twelve counts; the result is unpivoted to six rows.
    """
    blank = r"\A\s*\z"
    lo = F.lit(span[0]).cast("timestamp")
    hi = F.lit(span[1]).cast("timestamp")
    invalid = {
        "product": F.col("product").rlike(blank),
        "price": F.col("price") < 0,
        "purchase_ts": (F.col("purchase_ts") < lo) | (F.col("purchase_ts") > hi),
        "category": F.col("category").rlike(blank),
        "ip": F.col("ip").isNotNull() & ipv4_to_long("ip").isNull(),
        "pd": F.col("purchase_ts").isNotNull() & (F.col("pd") != utc_date("purchase_ts")),
    }
    aggs = []
    for name, rule in invalid.items():
        aggs.append(F.count_if(F.col(name).isNull()).alias(f"{name}__nulls"))
        aggs.append(F.count_if(F.coalesce(rule, F.lit(False))).alias(f"{name}__invalid"))
    wide = purchases.agg(*aggs)
    stack = ", ".join(f"'{n}', `{n}__nulls`, `{n}__invalid`" for n in invalid)
    return wide.select(F.expr(f"stack({len(invalid)}, {stack})")
                       .alias("column_name", "null_count", "invalid_count"))


def approx_price_quantiles_per_category(purchases: DataFrame,
                                        accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of prices per category, with the exact priced count.

    ``percentile_approx`` keeps a mergeable quantile sketch per group; with
    ``accuracy`` A the rank error is at most n / A, and every returned value
    is a price of the group.
    """
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    stats = (purchases.groupBy("category")
             .agg(F.count("price").alias("priced_count"), q.alias("q"))
             .where(F.col("priced_count") > 0))
    return stats.select("category", "priced_count",
                        *[F.col("q")[i].cast("double").alias(n)
                          for i, n in enumerate(["p50", "p90", "p99"])])


def approx_top_products(purchases: DataFrame, support: float = 0.005,
                        report_share: float = 0.0075) -> DataFrame:
    """Heavy-hitter products: every product with at least 1% of rows, none below 0.5%.

    Two passes over the purchases. Pass 1 finds candidates with Spark's
    one-pass frequent-items sketch (``freqItems``): every product above
    ``support`` of the rows is a candidate, and there are at most about
    1/support of them. Pass 2 marks candidate rows with a broadcast left join
    and counts, in one small aggregate, each candidate and all rows together;
    products at or above ``report_share`` of the rows are reported with their
    exact counts. Null is a product like any other.
    """
    candidates = (purchases.stat.freqItems(["product"], support)
                  .select(F.explode("product_freqItems").alias("_cand_product"))
                  .withColumn("_cand", F.lit(True)))
    # The sketch keeps at most 1/support counters, so this bound is proven.
    bound = int(1 / support) + 1
    cands = sized_side(candidates, max_rows=bound, rows=bound)
    marked = purchases.select("product").join(
        cands.frame, F.col("product").eqNullSafe(F.col("_cand_product")), "left")
    is_candidate = F.col("_cand").isNotNull()
    counts = (marked.groupBy(is_candidate.alias("is_candidate"),
                             F.when(is_candidate, F.col("product")).alias("product"))
              .agg(F.count(F.lit(1)).alias("estimated_count")))
    total = F.sum("estimated_count").over(Window.partitionBy())
    return (counts.withColumn("_total", total)
            .where(F.col("is_candidate")
                   & (F.col("estimated_count") >= F.lit(report_share) * F.col("_total")))
            .select("product", "estimated_count"))


# ---------------------------------------------------------------- entry points

def purchase_quality_report_at(spark: SparkSession, folder: str) -> DataFrame:
    return purchase_quality_report(tables.purchases(spark, folder))


def approx_price_quantiles_per_category_at(spark: SparkSession, folder: str) -> DataFrame:
    return approx_price_quantiles_per_category(tables.purchases(spark, folder))


def approx_top_products_at(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_products(tables.purchases(spark, folder))
