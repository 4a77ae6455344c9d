"""Products that customers order together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Products of an order that are paired in one go.
BLOCK_PRODUCTS = 64


def product_pairs(baskets: DataFrame, keep: list[str], block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """Each order's pairs of products, once, as ``p`` and ``q`` structs of ``keep`` (the product id first).

    ``baskets`` has one row per ``order_id`` and product. The products of a long
    order are dealt into blocks, and each two blocks are paired apart from the
    others, so no order's pairs gather in one task.
    """
    sizes = baskets.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / block_products).cast("int").alias("blocks"))
    dealt = baskets.join(sizes, "order_id").select(
        "order_id", "blocks", F.pmod(F.xxhash64(keep[0]), F.col("blocks")).cast("int").alias("block"), F.struct(*keep).alias("product"))
    lower = dealt.select("order_id", F.col("block").alias("low"),
                         F.explode(F.sequence("block", F.col("blocks") - 1)).alias("high"), F.col("product").alias("p"))
    upper = dealt.select("order_id", F.explode(F.sequence(F.lit(0), "block")).alias("low"),
                         F.col("block").alias("high"), F.col("product").alias("q"))
    return (lower.join(upper, ["order_id", "low", "high"]).where((F.col("low") < F.col("high")) | (F.col("p") < F.col("q")))
            .select(F.least("p", "q").alias("p"), F.greatest("p", "q").alias("q")))


def _exact_rank(together: Column, orders: Column) -> list[Column]:
    """Sort keys that order ``together / sqrt(orders)`` exactly, highest first: the whole and the rest of its square."""
    square = together * together
    rest = (square % orders).cast("decimal(26,15)") / orders.cast("decimal(11,0)")
    return [F.expr("-(together * together div other_orders)"), -rest]


def bought_together(lines: DataFrame, min_together: int = 2, top: int = 5) -> DataFrame:
    """For every product the ``top`` partners with the highest cosine similarity over orders.

    Returns ``product_id, rank, other_product_id, together, similarity``. An
    order counts a product once. Pairs in fewer than ``min_together`` common
    orders are ignored, so products in fewer orders take no part at all. Ties go
    to the smaller id. Lines without an order or a product are ignored.
    """
    baskets = lines.where("order_id is not null and product_id is not null").select("order_id", "product_id").distinct()
    orders = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_together)
    pairs = product_pairs(baskets.join(orders, "product_id"), ["product_id", "orders"])
    counted = (pairs.groupBy("p", "q").agg(F.count(F.lit(1)).alias("together")).where(F.col("together") >= min_together))
    sides = F.explode(F.array(F.struct(F.col("p").alias("own"), F.col("q").alias("other")),
                              F.struct(F.col("q").alias("own"), F.col("p").alias("other"))))
    both = counted.select("together", sides.alias("side")).select(
        F.col("side.own.product_id").alias("product_id"), F.col("side.own.orders").alias("own_orders"),
        F.col("side.other.product_id").alias("other_product_id"), F.col("side.other.orders").alias("other_orders"), "together")
    best = Window.partitionBy("product_id").orderBy(*_exact_rank(F.col("together"), F.col("other_orders")), "other_product_id")
    similarity = F.col("together") / F.sqrt(F.col("own_orders").cast("double") * F.col("other_orders"))
    return (both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("product_id", "rank", "other_product_id", "together", similarity.alias("similarity")))
