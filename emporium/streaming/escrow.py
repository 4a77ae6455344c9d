"""The escrow kept current from a stream of pay, pick-up and confirm actions.

An order's escrow is fixed by three milestones (see
:mod:`emporium.operators.escrow`). These, the order's opening escrow and the
last ``seq`` applied to it are kept beside the query's checkpoint, in buckets
of neighbouring orders (see :mod:`emporium.streaming.buckets`). A micro-batch
reads the buckets of its orders, lays its actions out by order once, and there moves
the milestones on and judges every action by the same rules as the batch jobs. So its
cost follows its actions and not the log before it. An escrow never expires, since a closed order still answers. An
action at or below the last applied seq of its order is a redelivery and
changes nothing. Actions whose order id is unusable or names no order are
rejected.

Product totals for the live statistics are computed once per output folder;
each micro-batch then only looks up the lines between the first and the last order
it closed, a scan that prunes best when ``order_lines`` is stored sorted by ``order_id``.

Each micro-batch writes, under its epoch: the verdict of every applied
action, the latest state of every touched order, the product units moved to
"sold" by accepted confirmations and the orders that left the delivery queue
by accepted pick-ups. Readers assemble the current state, statistics and
queue from those tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.identifiers import parse_order_id
from emporium.operators.escrow import final_state, opening_state, settle, unsettled, verdicts
from emporium.streaming.buckets import BucketedTable
from emporium.streaming.epochs import path_exists, read_epochs, write_epoch
from emporium.streaming.intake import start_foreach_batch

_ESCROWS = ("order_id bigint, price decimal(18,4), buyer string, due decimal(30,0), pay_seq bigint, paid_at timestamp_ntz, "
            "pickup_seq bigint, courier string, picked_at timestamp_ntz, confirm_seq bigint, confirmed_at timestamp_ntz, last_seq bigint")


class EscrowSink:
    """``foreachBatch`` writer that applies each micro-batch's actions to the escrows under ``state_dir``.

    With the static ``lines`` and ``products`` it also rewrites the live
    product statistics table after every micro-batch.
    """

    def __init__(self, spark: SparkSession, output_dir: str, state_dir: str, orders: DataFrame,
                 lines: DataFrame | None = None, products: DataFrame | None = None, ids_per_bucket: int | None = None):
        self.spark = spark
        self.output_dir = output_dir
        self.escrows = BucketedTable(spark, state_dir, "escrows", "order_id", _ESCROWS, ids_per_bucket)
        self.lines = lines
        self.orders = orders
        self.products = products

    def start(self) -> None:
        """Open every order's escrow, unless an earlier start has done so."""
        if not self.escrows.started():
            orders = self.orders.where(F.col("order_id").isNotNull()).select("order_id", "price", "buyer_address")
            opened = unsettled(orders.repartition("order_id").dropDuplicates(["order_id"]))
            self.escrows.start(opened.withColumn("last_seq", F.lit(None).cast("bigint")), ids=orders)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        # an action without a usable id gets a key that no order has
        actions = batch.withColumn("_key", F.coalesce(parse_order_id(F.col("order_id_raw")), -1 - F.col("seq")))
        buckets = self.escrows.buckets_of(actions.where("_key >= 0").withColumnRenamed("_key", "order_id"))
        stored = self.escrows.rows(buckets, before=epoch_id)
        settled = settle(actions, stored).persist()
        outcomes = verdicts(settled).select(
            "seq", "order_id", "action", "error", F.col("status_after").alias("status"), F.col("paid_after").alias("paid"),
            F.col("courier_after").alias("courier"), F.col("closed_after").alias("closed"), "due")
        write_epoch(outcomes, self.output_dir, "outcomes", epoch_id)

        moved = settled.where("latest AND order_id IS NOT NULL").withColumn("last_seq", F.col("seq"))
        escrows = moved.select(*stored.columns)
        self.escrows.replace(stored.join(escrows, "order_id", "left_anti").unionByName(escrows), buckets, epoch_id)
        states = final_state(moved, "seq")
        write_epoch(states.drop("due"), self.output_dir, "states", epoch_id)
        # an order is picked up, and closed, by the one action that is its milestone
        write_epoch(settled.where("seq = pickup_seq").select("order_id"), self.output_dir, "picked", epoch_id)
        if self.lines is not None:
            closed = settled.where("seq = confirm_seq").select("order_id")
            # neighbouring lines are stored together, so most files are passed over
            low, high = closed.agg(F.min("order_id"), F.max("order_id")).first()
            lines = self.lines.where(F.col("order_id").between(F.lit(low), F.lit(high)))
            units = (lines.join(closed, "order_id").groupBy("product_id")
                     .agg(F.sum("quantity").cast("bigint").alias("units")))
            write_epoch(units, self.output_dir, "sold_units", epoch_id)
            if self.products is not None:
                totals = ensure_product_totals(self.spark, self.output_dir, self.lines, self.orders, self.products)
                stats = live_statistics(self.spark, self.output_dir, totals, through=epoch_id)
                write_epoch(stats, self.output_dir, "statistics", epoch_id)
        settled.unpersist()


def start_escrow_stream(spark: SparkSession, actions: DataFrame, orders: DataFrame, output_dir: str,
                        checkpoint_dir: str, lines: DataFrame | None = None,
                        products: DataFrame | None = None, available_now: bool = True,
                        partitions: int | None = None):
    """Start the escrow query; returns the running ``StreamingQuery``."""
    sink = EscrowSink(spark, output_dir, f"{checkpoint_dir}/orders", orders, lines, products)
    sink.start()
    return start_foreach_batch(actions, sink, checkpoint_dir, available_now, partitions)


def current_states(spark: SparkSession, output_dir: str, orders: DataFrame) -> DataFrame:
    """Escrow state of every order: its latest written state, else its opening state."""
    states = read_epochs(spark, output_dir, "states",
                         "order_id long, status string, paid decimal(30,0), courier string, "
                         "closed boolean, seq long")
    latest = states.groupBy("order_id").agg(
        F.max_by(F.struct("status", "paid", "courier", "closed"), "seq").alias("s"))
    opened = opening_state(orders)
    joined = opened.join(latest, "order_id", "left")
    return joined.select(
        "order_id",
        F.coalesce(F.col("s.status"), F.col("status")).alias("status"), "due",
        F.coalesce(F.col("s.paid"), F.when(F.col("due") == 0, F.col("due")).otherwise(F.col("paid")))
        .cast("decimal(30,0)").alias("paid"),
        F.coalesce(F.col("s.courier"), F.col("courier")).alias("courier"),
        F.coalesce(F.col("s.closed"), F.col("closed")).alias("closed"))


def delivery_queue(spark: SparkSession, output_dir: str, orders: DataFrame) -> DataFrame:
    """Orders not yet picked up: the couriers' queue."""
    picked = read_epochs(spark, output_dir, "picked", "order_id long").select("order_id")
    return (orders.join(picked, "order_id", "left_anti")
            .select(F.col("order_id").alias("id"), F.col("customer_email").alias("email")))


def product_totals(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: its name and all units on lines whose order and product exist."""
    ordered = (lines.join(orders.select("order_id"), "order_id")
               .groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("total")))
    return ordered.join(products.select("product_id", "name"), "product_id")


def ensure_product_totals(spark: SparkSession, output_dir: str, lines: DataFrame, orders: DataFrame,
                          products: DataFrame) -> DataFrame:
    """The product totals, computed from the static tables once per output folder."""
    path = f"{output_dir}/product_totals"
    if not path_exists(spark, path):
        product_totals(lines, orders, products).write.mode("overwrite").parquet(path)
    return spark.read.schema("product_id long, total long, name string").parquet(path)


def live_statistics(spark: SparkSession, output_dir: str, totals: DataFrame,
                    through: int | None = None) -> DataFrame:
    """Product statistics by live status: all units wait until a confirm moves
    them to sold. ``through`` limits the confirmations to epochs up to it."""
    deltas = read_epochs(spark, output_dir, "sold_units", "product_id long, units bigint",
                         before=None if through is None else through + 1)
    moved = deltas.groupBy("product_id").agg(F.sum("units").cast("bigint").alias("sold"))
    joined = totals.join(moved, "product_id", "left")
    sold = F.coalesce(F.col("sold"), F.lit(0)).cast("bigint")
    return joined.select("name", sold.alias("sold"), (F.col("total") - sold).cast("bigint").alias("waiting"))


def latest_statistics(spark: SparkSession, output_dir: str) -> DataFrame:
    """The statistics table as written after the newest micro-batch."""
    stats = read_epochs(spark, output_dir, "statistics", "name string, sold bigint, waiting bigint")
    newest = stats.agg(F.max("epoch")).first()[0]
    return stats.where(F.col("epoch") == newest).drop("epoch")
