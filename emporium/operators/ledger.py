"""The exported payment chain: blocks with their transaction lists.

Blocks exported twice are identical rows with the same number; every job
removes the copies first, after projecting only the columns it needs, so the
de-duplicating shuffle moves as little as possible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions.money import wei_to_ether
from emporium.operators.running import with_running_totals


def unique_blocks(blocks: DataFrame, *columns: str) -> DataFrame:
    return blocks.select("number", *columns).dropDuplicates(["number"])


def transactions(blocks: DataFrame) -> DataFrame:
    """One row per transaction, tx_index its position; empty blocks give one
    row whose transaction fields are null."""
    unique = unique_blocks(blocks, "mined_at", "transactions")
    flat = unique.select("number", "mined_at", F.posexplode_outer("transactions").alias("tx_index", "tx"))
    return flat.select(F.col("number").alias("block_number"), "mined_at",
                       F.col("tx_index").cast("int").alias("tx_index"),
                       F.col("tx.hash").alias("tx_hash"), F.col("tx.sender").alias("sender"),
                       F.col("tx.recipient").alias("recipient"), F.col("tx.value").alias("value_wei"))


def net_flows(blocks: DataFrame) -> DataFrame:
    """Per address: wei received, wei sent and the net change in ether."""
    tx = transactions(blocks).where(F.col("sender").isNotNull() | F.col("recipient").isNotNull())
    sides = F.explode(F.array(
        F.struct(F.col("recipient").alias("address"), F.col("value_wei").alias("received"),
                 F.lit(0).cast("decimal(30,0)").alias("sent")),
        F.struct(F.col("sender").alias("address"), F.lit(0).cast("decimal(30,0)").alias("received"),
                 F.col("value_wei").alias("sent"))))
    legs = tx.select(sides.alias("leg")).select("leg.*").where(F.col("address").isNotNull())
    totals = legs.groupBy("address").agg(
        F.coalesce(F.sum("received"), F.lit(0)).cast("decimal(38,0)").alias("received_wei"),
        F.coalesce(F.sum("sent"), F.lit(0)).cast("decimal(38,0)").alias("sent_wei"))
    return totals.select("address", "received_wei", "sent_wei",
                         wei_to_ether(F.col("received_wei") - F.col("sent_wei")).alias("net_ether"))


def account_balances(blocks: DataFrame) -> DataFrame:
    """``address, block_number, tx_index, change_wei, balance_wei``: what each account holds after each transaction.

    One row per transaction and account taking part; every account starts at 0.
    A transfer to oneself changes nothing, and a null value counts as 0.
    """
    value = F.coalesce("value_wei", F.lit(0)).cast("decimal(38,0)")

    def leg(address: str, change: Column) -> Column:
        return F.struct(F.col(address).alias("address"), change.cast("decimal(38,0)").alias("change_wei"))

    legs = (F.when(F.col("sender") == F.col("recipient"), F.array(leg("sender", value - value)))
            .otherwise(F.array(leg("sender", -value), leg("recipient", value))))
    changes = (transactions(blocks).where("tx_index is not null").select("block_number", "tx_index", F.explode(legs).alias("leg"))
               .select("leg.address", "block_number", "tx_index", "leg.change_wei")
               .where("address is not null"))
    running = with_running_totals(changes, ["address"], ["block_number", "tx_index"], {"balance_wei": F.col("change_wei")})
    return running.withColumn("balance_wei", F.col("balance_wei").cast("decimal(38,0)"))


def daily_volume(blocks: DataFrame) -> DataFrame:
    """Per day: blocks, empty blocks, transactions and wei moved."""
    per_block = unique_blocks(blocks, "mined_at", "transactions").select(
        F.to_date("mined_at").alias("day"),
        F.size("transactions").alias("n"),
        F.aggregate("transactions", F.lit(0).cast("decimal(38,0)"),
                    lambda acc, t: (acc + F.coalesce(t["value"], F.lit(0))).cast("decimal(38,0)")).alias("wei"))
    return per_block.groupBy("day").agg(
        F.count(F.lit(1)).alias("blocks"),
        F.count_if(F.col("n") == 0).alias("empty_blocks"),
        F.sum("n").cast("bigint").alias("transactions"),
        F.sum("wei").cast("decimal(38,0)").alias("value_wei"))
