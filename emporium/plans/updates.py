"""Catalog uploads and order requests worked through in successive runs.

Each run starts from the stored tables and everything that finished runs
appended, and takes only the part of its log that none of them has settled. It
writes what it appends to new folders and then records itself as finished. A run
that broke off is simply started again, and starting a finished one again
appends nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators import catalog, requests
from emporium.session import work_folder
from emporium.sources.progress import finish_run, read_progress
from emporium.sources.snapshots import write_added, write_snapshot
from emporium.sources.tables import read_table

UPLOADS, REQUESTS = "catalog_lines", "order_requests"


def current_table(spark: SparkSession, data_dir: str, root: str, name: str) -> DataFrame:
    """A stored table with all rows that finished runs under ``root`` appended."""
    return read_progress(spark, root, UPLOADS, REQUESTS).with_appended(read_table(spark, data_dir, name), name)


def load_uploads(spark: SparkSession, data_dir: str, root: str, up_to: str | None = None) -> int:
    """Import the files after the last one settled, up to path ``up_to``; returns how many there were."""
    lines = read_table(spark, data_dir, UPLOADS)
    settled = read_progress(spark, root, UPLOADS).position
    if settled is not None:
        lines = lines.where(F.col("file") > settled)
    if up_to is not None:
        lines = lines.where(F.col("file") <= up_to)
    last = lines.agg(F.max("file")).first()[0]
    if last is None:
        return 0
    result = catalog.import_catalog(lines, current_table(spark, data_dir, root, "products"),
                                    current_table(spark, data_dir, root, "product_categories"))
    folders = {"products": write_added(result.new_products, root, "products"),
               "product_categories": write_added(result.new_links, root, "product_categories"),
               "categories": write_added(result.new_categories, root, "categories"),
               "catalog_quarantine": write_snapshot(result.quarantine, root, "catalog_quarantine")}
    files = result.verdicts.count()
    for frame in result.cached:
        frame.unpersist()
    finish_run(spark, root, UPLOADS, last, folders)
    return files


def load_requests(spark: SparkSession, data_dir: str, root: str, up_to: int | None = None) -> int:
    """Place the order requests after the last one settled, up to ``seq`` ``up_to``; returns how many there were."""
    spark.conf.set(requests.DUPLICATE_KEYS, "true")
    rows = read_table(spark, data_dir, REQUESTS)
    settled = read_progress(spark, root, REQUESTS).position
    if settled is not None:
        rows = rows.where(F.col("seq") > int(settled))
    if up_to is not None:
        rows = rows.where(F.col("seq") <= up_to)
    last, found = rows.agg(F.max("seq"), F.count_distinct("seq")).first()
    if last is None:
        return 0
    placed = requests.place_orders(rows, *(current_table(spark, data_dir, root, name)
                                           for name in ("products", "shop_orders", "order_lines")))
    folders = {"shop_orders": write_added(placed["new_orders"], root, "shop_orders"),
               "order_lines": write_added(placed["new_lines"], root, "order_lines"),
               "order_quarantine": write_snapshot(placed["quarantine"], root, "order_quarantine")}
    for frame in placed["cached"]:
        frame.unpersist()
    finish_run(spark, root, REQUESTS, str(last), folders)
    return found


def halves(spark: SparkSession, data_dir: str) -> tuple[str | None, int | None]:
    """A file path and a ``seq`` that cut the two logs roughly in half."""
    lines = read_table(spark, data_dir, UPLOADS)
    uploaded = F.unix_micros(F.col("uploaded_at").cast("timestamp"))
    middle = lines.agg(F.percentile_approx(uploaded, 0.5)).first()[0]
    path = lines.where(uploaded <= F.lit(middle)).agg(F.max_by("file", F.struct("uploaded_at", "file"))).first()[0]
    return path, read_table(spark, data_dir, REQUESTS).agg(F.percentile_approx("seq", 0.5)).first()[0]


def shop_tables_update(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                       upload_cuts: list[str] | None = None, request_cuts: list[int] | None = None) -> DataFrame:
    """Bring products and orders up to date from all catalog uploads, then all order requests.

    Each log is worked through in a run per cut and a last one for the rest; by
    default there is one cut in its middle. Where the cuts are changes nothing.
    Returns every product and order that results, with the number of its category
    links or lines.
    """
    root = output_dir or work_folder(spark, "shop_tables_update")
    path, seq = halves(spark, data_dir)
    for cut in [*([path] if upload_cuts is None else upload_cuts), None]:
        load_uploads(spark, data_dir, root, cut)
    for cut in [*([seq] if request_cuts is None else request_cuts), None]:
        load_requests(spark, data_dir, root, cut)
    products, links, orders, lines = (current_table(spark, data_dir, root, name) for name in
                                      ("products", "product_categories", "shop_orders", "order_lines"))

    def entries(table: DataFrame, name: str, id_col: str, label: str, parts: DataFrame) -> DataFrame:
        counts = parts.groupBy(id_col).agg(F.count(F.lit(1)).alias("entries"))
        return table.join(counts, id_col, "left").select(
            F.lit(name).alias("table_name"), F.col(id_col).alias("id"), F.col(label).alias("name"), "price",
            F.coalesce("entries", F.lit(0)).cast("bigint").alias("entries"))

    return entries(products, "products", "product_id", "name", links).unionByName(
        entries(orders, "shop_orders", "order_id", "customer_email", lines))
