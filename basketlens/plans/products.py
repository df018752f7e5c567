"""What is known about products: a clean catalog, companions, trends, and prices far off the usual."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.network import ipv4_to_long
from ..functions.timeutil import utc_date
from ..operators.broadcast import sized_side
from ..operators.range_join import once
from ..operators.topk import top_k_per_group
from ..session import stored
from ..sources import tables

#: Products of one buyer up to which each is paired with each.
BUSY_BASKET = 200


def tidied(text: Column) -> Column:
    """Without white space at the ends; each run of it inside becomes one space."""
    return F.btrim(F.regexp_replace(text, r"[ \t\r\n]+", " "))


def _most_frequent(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Per key the value with the most purchases; ties go to the smaller text."""
    return (rows.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.sum("n").alias("n"))
            .groupBy(key).agg(F.min(F.struct(-F.col("n"), F.col(value).alias("text")))["text"].alias(value)))


def build_product_catalog(purchases: DataFrame) -> DataFrame:
    """Map every product text to one clean name and one main category.

    Texts that differ only in case or white space are one product. Its name is
    the most frequent spelling, its category the most frequent one among all
    its purchases; the category is null if none is known.
    """
    counts = (purchases.where("product IS NOT NULL").groupBy("product", "category")
              .agg(F.count(F.lit(1)).alias("n"))
              .select("product", "n", tidied(F.col("product")).alias("catalog_name"),
                      F.lower(tidied(F.col("category"))).alias("main_category"))
              .withColumn("same_product", F.lower("catalog_name")))
    texts = counts.groupBy("product", "same_product").agg(F.sum("n").alias("purchase_count"))
    return (texts.join(_most_frequent(counts, "same_product", "catalog_name"), "same_product")
            .join(_most_frequent(counts, "same_product", "main_category"), "same_product", "left")
            .select("product", "catalog_name", "main_category", "purchase_count"))


def price_outliers(purchases: DataFrame, reach: str = "1.5") -> DataFrame:
    """Purchases whose price lies far outside the quartiles of its product.

    Far is more than ``reach`` times the distance between the quartiles. These
    are exact: they are read off the number of purchases per distinct price,
    so a popular product costs no more than its distinct prices. Purchases are
    compared where they lie unless there are too many products to broadcast.
    """
    counts = purchases.where("price IS NOT NULL").groupBy("product", "price").agg(
        F.count(F.lit(1)).alias("n"))
    of_product = Window.partitionBy("product")
    up_to = of_product.orderBy("price").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.select("product", "price", F.sum("n").over(up_to).alias("up_to"),
                           F.sum("n").over(of_product).alias("n"))
    quartiles = ranked.groupBy(F.col("product").alias("priced")).agg(
        F.min(F.when(F.expr("4 * up_to >= n"), F.col("price"))).alias("q1"),
        F.min(F.when(F.expr("4 * up_to >= 3 * n"), F.col("price"))).alias("q3"))
    margin = F.lit(reach).cast("decimal(4,2)") * (F.col("q3") - F.col("q1"))
    usual = quartiles.select("priced", (F.col("q1") - margin).alias("usual_low"),
                             (F.col("q3") + margin).alias("usual_high"))
    usual = sized_side(stored(usual, "usual-prices")).frame
    return (purchases.join(usual, F.col("product").eqNullSafe(F.col("priced")))
            .where("price < usual_low OR price > usual_high")
            .select(*purchases.columns, F.col("usual_low").cast("double").alias("usual_low"),
                    F.col("usual_high").cast("double").alias("usual_high")))


def _companions_of_busy_buyers(owned: DataFrame, least: int, k: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What the busy buyers' baskets add, without pairing their products one by one.

    ``owned`` holds (buyer, product) rows. Products with the same busy buyers
    form a set, and only different sets are paired. Returns the set of each
    product; the number of busy buyers that two sets share; and for each set
    the first ``k + 1`` companions by that number, as nobody else can come
    before them.
    """
    members = owned.groupBy("product").agg(F.struct(
        F.count(F.lit(1)), F.bit_xor(F.xxhash64("buyer")), F.bit_xor(F.xxhash64("buyer", F.lit(1)))).alias("held_by"))
    holders = owned.join(members, "product").select("buyer", "held_by").distinct()
    shared = (holders.join(holders.withColumnRenamed("held_by", "other"), "buyer")
              .groupBy("held_by", "other").agg(F.count(F.lit(1)).alias("busy_buyers")))
    names = top_k_per_group(members, ["held_by"], [], ["product"], k + 1).select(
        F.col("held_by").alias("other"), F.col("product").alias("companion"))
    leading = top_k_per_group(shared.where(F.col("busy_buyers") >= least).join(names, "other"),
                              ["held_by"], ["busy_buyers"], ["companion"], k + 1)
    return members, shared, leading.select("held_by", "companion", F.col("busy_buyers").alias("buyer_count"))


def products_bought_together(purchases: DataFrame, k: int = 10, least: int = 2,
                             busy_basket: int = BUSY_BASKET) -> DataFrame:
    """For each product, at most ``k`` others that the most buyers bought as well.

    A buyer is an address as a number; invalid addresses and missing products
    are left out. ``buyer_count`` is the number of buyers of both products, at
    least ``least``, and ``share`` its part of the buyers of ``product``.

    The products of a buyer are paired only up to ``busy_basket`` of them, so
    the pairs stay proportional to the purchases. A shared address such as a
    proxy may buy the whole range; what these few buyers add is worked out from
    sets of products that the same ones of them bought.
    """
    bought = purchases.where("product IS NOT NULL").select(once(ipv4_to_long("ip"), "buyer"), "product")
    baskets = stored(bought.where("buyer IS NOT NULL").distinct(), "baskets")
    sizes = baskets.groupBy("buyer").agg(F.count(F.lit(1)).alias("products")).where("products > 1")
    paired = baskets.join(sizes.where(F.col("products") <= busy_basket), "buyer").drop("products")
    owned = stored(baskets.join(sizes.where(F.col("products") > busy_basket), "buyer").drop("products"),
                   "busy-baskets")
    held_by, busy_pairs, leading = _companions_of_busy_buyers(owned, least, k)

    pairs = (paired.join(paired.withColumnRenamed("product", "companion"), "buyer")
             .where("product <> companion")
             .groupBy("product", "companion").agg(F.count(F.lit(1)).alias("quiet_buyers")))
    counted = (pairs.join(held_by, "product", "left")
               .join(held_by.select(F.col("product").alias("companion"), F.col("held_by").alias("other")),
                     "companion", "left")
               .join(busy_pairs, ["held_by", "other"], "left")
               .select("product", "companion",
                       (F.col("quiet_buyers") + F.coalesce("busy_buyers", F.lit(0))).alias("buyer_count")))
    by_busy_buyers = held_by.join(leading, "held_by").where("product <> companion").select(
        "product", "companion", "buyer_count")
    companions = (counted.unionByName(by_busy_buyers).groupBy("product", "companion")
                  .agg(F.max("buyer_count").alias("buyer_count")).where(F.col("buyer_count") >= least))
    buyers = baskets.groupBy("product").agg(F.count(F.lit(1)).alias("buyers"))
    return (top_k_per_group(companions, ["product"], ["buyer_count"], ["companion"], k).join(buyers, "product")
            .select("product", "companion", "buyer_count", (F.col("buyer_count") / F.col("buyers")).alias("share")))


def trending_products(purchases: DataFrame, k: int = 10) -> DataFrame:
    """For each day, at most ``k`` products whose share of all purchases rose most since the day before.

    Days are UTC days of ``purchase_ts``; purchases without a product or a time
    are left out, and so are days without purchases on the day before. Rises
    are compared as whole numbers, so equal ones tie and go by product name.
    """
    counts = (purchases.where("product IS NOT NULL AND purchase_ts IS NOT NULL")
              .groupBy(utc_date("purchase_ts").alias("day"), "product")
              .agg(F.count(F.lit(1)).alias("purchase_count")))
    totals = counts.groupBy("day").agg(F.sum("purchase_count").alias("total"))
    totals = totals.join(totals.select(F.date_add("day", 1).alias("day"), F.col("total").alias("total_before")), "day")
    last = F.lag(F.struct("day", "purchase_count")).over(Window.partitionBy("product").orderBy("day"))
    compared = (counts.withColumn("last", last)
                .withColumn("previous_count", F.when(F.col("last.day") == F.date_sub("day", 1),
                                                     F.col("last.purchase_count")).otherwise(0))
                # One row per calendar day, so never more than a few million.
                .join(F.broadcast(totals), "day"))
    # Both shares of a day over the same denominator, total * total_before.
    wide = {name: F.col(name).cast("decimal(18,0)")
            for name in ("purchase_count", "previous_count", "total", "total_before")}
    rise = wide["purchase_count"] * wide["total_before"] - wide["previous_count"] * wide["total"]
    rising = compared.withColumn("rise", rise).where("rise > 0")
    return top_k_per_group(rising, ["day"], ["rise"], ["product"], k, number_col="position").select(
        "day", "position", "product", "purchase_count", "previous_count",
        (F.col("purchase_count") / F.col("total") - F.col("previous_count") / F.col("total_before")).alias("share_rise"))


def build_product_catalog_at(spark: SparkSession, folder: str) -> DataFrame:
    """Clean name and main category for every product text."""
    return build_product_catalog(tables.purchases(spark, folder))


def price_outliers_at(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases priced far outside their product's usual range."""
    return price_outliers(tables.purchases(spark, folder))


def products_bought_together_at(spark: SparkSession, folder: str) -> DataFrame:
    """Ten companions for every product, by the number of buyers of both."""
    return products_bought_together(tables.purchases(spark, folder))


def trending_products_at(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products of each day that gained the most on the day before."""
    return trending_products(tables.purchases(spark, folder))
