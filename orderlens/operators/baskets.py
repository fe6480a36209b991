"""Products bought in the same orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import safe_div
from orderlens.operators.common import not_null

CHUNK_PRODUCTS = 200


def order_products(tx: DataFrame) -> DataFrame:
    """Every product of every order once, from lines that name both."""
    return tx.where(not_null("order_id", "product_id")).select("order_id", "product_id").distinct()


def product_pairs(baskets: DataFrame, chunk_products: int = CHUNK_PRODUCTS) -> DataFrame:
    """``orders_together`` of every two products that share an order, ``product_a`` before ``product_b``.

    An order's products are paired within one row.  An order with more than
    ``chunk_products`` is split into chunks of about that size, and each two
    chunks meet in a row of their own, so that no task handles all its pairs.
    """
    sizes = baskets.groupBy("order_id").agg(F.count("*").alias("products")).where(F.col("products") > chunk_products)
    chunks = F.ceil(F.coalesce("products", F.lit(1)) / chunk_products)
    dealt = baskets.join(sizes, "order_id", "left").select(
        "order_id", "product_id", chunks.alias("chunks"), F.pmod(F.xxhash64("product_id"), chunks).alias("chunk")
    )
    held = dealt.groupBy("order_id", "chunks", "chunk").agg(F.sort_array(F.collect_list("product_id")).alias("products"))
    first = held.select(F.posexplode("products").alias("place", "product_a"), "products")
    later = F.slice("products", F.col("place") + 2, F.size("products"))
    inside = first.select("product_a", F.explode(later).alias("product_b"))
    large = held.where(F.col("chunks") > 1)
    other = large.select("order_id", F.col("chunk").alias("other"), F.col("products").alias("others"))
    met = large.join(other, "order_id").where(F.col("chunk") < F.col("other")).select("products", "others")
    across = met.select(F.explode("products").alias("x"), "others").select("x", F.explode("others").alias("y"))
    pairs = inside.union(across.select(F.least("x", "y"), F.greatest("x", "y")))
    return pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))


def bought_together(tx: DataFrame) -> DataFrame:
    """All pairs of products that share an order, with their lift over chance.

    ``lift`` compares the orders with both products with what independent
    purchases would give: orders_together * all orders / (orders_a * orders_b).
    """
    baskets = order_products(tx)
    orders = baskets.agg(F.count_distinct("order_id")).first()[0]
    single = baskets.groupBy("product_id").agg(F.count("*").alias("orders"))
    found = product_pairs(baskets)
    for side in ("a", "b"):
        found = found.join(single.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return found.select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b", safe_div(F.col("orders_together").cast("double") * orders, chance).alias("lift")
    )
