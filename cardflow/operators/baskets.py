"""Products that the same customers buy, and how much more often than chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Products of one basket that a task pairs with the rest of the basket.
BLOCK_PRODUCTS = 1000


def bought_together(purchases: DataFrame, block: int = BLOCK_PRODUCTS) -> DataFrame:
    """(product_a, product_b, buyers, lift) for each pair in any basket; product_a is the smaller.

    ``purchases`` has distinct rows of username and product_id without nulls,
    and is read several times, so it should be stored.  A large basket is dealt
    into blocks of about ``block`` products, so several tasks share its pairs.
    """
    sizes = purchases.groupBy("username").agg(
        F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    baskets = purchases.join(sizes, "username")
    left = baskets.select("username", F.col("product_id").alias("product_a"),
                          F.pmod(F.hash("product_id"), "blocks").alias("block"))
    right = baskets.select("username", F.col("product_id").alias("product_b"),
                           F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    pairs = (left.join(right, ["username", "block"]).where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("buyers")))
    holders = purchases.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    a = holders.select(F.col("product_id").alias("product_a"), F.col("n").alias("n_a"))
    b = holders.select(F.col("product_id").alias("product_b"), F.col("n").alias("n_b"))
    total = sizes.agg(F.count(F.lit(1)).cast("double").alias("n"))
    return (pairs.join(a, "product_a").join(b, "product_b").crossJoin(F.broadcast(total))
            .select("product_a", "product_b", "buyers",
                    (F.col("buyers") * F.col("n") / (F.col("n_a").cast("double") * F.col("n_b")))
                    .alias("lift")))
