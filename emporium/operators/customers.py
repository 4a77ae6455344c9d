"""What stored orders tell about customers: who returns, and which emails are one buyer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.text import text_key
from emporium.operators.components import connected_components
from emporium.session import checkpoint_root


def customer_retention(orders: DataFrame) -> DataFrame:
    """Per month of first order and each month since: customers, how many ordered, and their spend.

    Months without orders are included up to the last month of the table.
    Emails are compared ignoring case; orders without an email or a time belong
    to no cohort. Orders are summed per customer and month first, so a customer
    never has more rows than there are months.
    """
    month = F.trunc(F.col("created_at").cast("date"), "month")
    last_month = orders.agg(F.max(month)).first()[0]
    monthly = (orders.where(F.col("customer_email").isNotNull() & F.col("created_at").isNotNull())
               .groupBy(text_key("customer_email").alias("customer"), month.alias("month"))
               .agg(F.sum("price").alias("spend")))
    cohorts = (monthly.withColumn("cohort", F.min("month").over(Window.partitionBy("customer")))
               .groupBy("cohort", "month")
               .agg(F.count(F.lit(1)).alias("active"), F.sum("spend").cast("decimal(38,4)").alias("spend"))
               .groupBy("cohort")
               .agg(F.map_from_entries(F.collect_list(F.struct("month", F.struct("active", "spend")))).alias("by_month")))
    months = F.sequence("cohort", F.lit(last_month).cast("date"), F.expr("interval 1 month"))
    found = F.try_element_at("by_month", F.col("month"))
    return (cohorts.withColumn("month", F.explode(months))
            .select("cohort", "month", F.try_element_at("by_month", F.col("cohort"))["active"].alias("customers"),
                    F.coalesce(found["active"], F.lit(0)).cast("bigint").alias("active"),
                    F.coalesce(found["spend"], F.lit(0)).cast("decimal(38,4)").alias("spend")))


def customer_identity_groups(orders: DataFrame) -> DataFrame:
    """Every customer email with the group of emails that it shares payment accounts with.

    Emails are linked through a common ``buyer_address``, in chains of any
    length. An account used by many emails links each of them to its first
    email only, so links never outnumber orders. Emails and addresses are
    compared ignoring case; orders without an email are left out, and a missing
    address links nobody.
    """
    checkpoint_root(orders.sparkSession)
    used = (orders.where(F.col("customer_email").isNotNull())
            .groupBy(text_key("customer_email").alias("email"), text_key("buyer_address").alias("account"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("price").alias("spend")).checkpoint())
    first = used.where(F.col("account").isNotNull()).groupBy("account").agg(F.min("email").alias("first_email"))
    roots = connected_components(used.join(first, "account"), "email", "first_email")
    grouped = (used.join(roots, F.col("email") == F.col("node"), "left")
               .select("email", "account", "orders", "spend", F.coalesce("component", "email").alias("group_email"))
               .checkpoint())
    totals = grouped.groupBy("group_email").agg(
        F.count_distinct("email").alias("emails"), F.count_distinct("account").alias("accounts"),
        F.sum("orders").alias("orders"), F.coalesce(F.sum("spend"), F.lit(0)).cast("decimal(38,4)").alias("spend"))
    return (grouped.select("email", "group_email").distinct().join(totals, "group_email")
            .select("email", "group_email", "emails", "accounts", "orders", "spend"))
