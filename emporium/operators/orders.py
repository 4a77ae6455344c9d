"""Read views over stored orders: history, enriched lines and the delivery queue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.text import text_key
from emporium.functions.timefmt import hours_between, iso_timestamp
from emporium.operators.catalog import category_lists


def enrich_lines(lines: DataFrame, products: DataFrame, links: DataFrame) -> DataFrame:
    """Lines of known products with name, unit price and all product categories."""
    priced = lines.join(products.select("product_id", "name", "price"), "product_id")
    with_categories = priced.join(category_lists(links), "product_id", "left")
    return with_categories.select(
        "line_id", "order_id", "product_id", "name", "price", "quantity",
        F.coalesce(F.col("categories"), F.array().cast("array<string>")).alias("categories"))


def customer_orders(orders: DataFrame, email: str) -> DataFrame:
    """One customer's orders, matching the email ignoring case."""
    return orders.where(text_key("customer_email") == email.lower())


def order_history(orders: DataFrame, lines: DataFrame, products: DataFrame, links: DataFrame,
                  email: str | None = None) -> DataFrame:
    """Every order with its products (sorted by name), stored price, status and
    ISO creation time; ``email`` keeps one customer's orders, ignoring case."""
    if email is not None:
        orders = customer_orders(orders, email)
        lines = lines.join(orders.select("order_id"), "order_id", "left_semi")
    enriched = enrich_lines(lines, products, links)
    item = F.struct("name", "categories", "price", "quantity")
    nested = enriched.groupBy("order_id").agg(F.array_sort(F.collect_list(item)).alias("_items"))
    products_col = F.transform(F.col("_items"), lambda e: F.struct(
        e["categories"].alias("categories"), e["name"].alias("name"),
        e["price"].alias("price"), e["quantity"].alias("quantity")))
    empty = F.array().cast("array<struct<categories:array<string>,name:string,"
                           "price:decimal(18,4),quantity:bigint>>")
    joined = orders.join(nested, "order_id", "left")
    return joined.select("order_id", "customer_email",
                         F.coalesce(products_col, empty).alias("products"),
                         "price", "status", iso_timestamp(F.col("created_at")).alias("timestamp"))


def orders_to_deliver(orders: DataFrame) -> DataFrame:
    """Orders still CREATED, paid or not: the couriers' queue."""
    return (orders.where(F.col("status") == "CREATED")
            .select(F.col("order_id").alias("id"), F.col("customer_email").alias("email")))


def queue_ageing(orders: DataFrame, as_of: str | None = None) -> DataFrame:
    """Hours that each order of the couriers' queue has waited at ``as_of``.

    ``as_of`` is a zone-less time such as ``2026-05-01 12:00:00``; by default
    the newest creation time of any order. Orders created later are left out.
    """
    if as_of is None:
        as_of = orders.agg(F.max("created_at").cast("string")).first()[0]
    now = F.lit(as_of).cast("timestamp_ntz")
    return (orders.where((F.col("status") == "CREATED") & (F.col("created_at") <= now))
            .select("order_id", "created_at", hours_between(F.col("created_at"), now).alias("hours_waiting")))


def queue_summary(ageing: DataFrame) -> DataFrame:
    """One row: orders waiting, their mean and their longest wait in hours."""
    return ageing.agg(F.count(F.lit(1)).alias("orders_waiting"), F.avg("hours_waiting").alias("mean_hours"),
                      F.max("hours_waiting").alias("longest_hours"))


def iso_order_timestamps(orders: DataFrame) -> DataFrame:
    return orders.select("order_id", iso_timestamp(F.col("created_at")).alias("created"))
