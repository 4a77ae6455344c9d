"""Successive runs over the upload and request logs give the same tables wherever the logs are cut."""

import datetime
import decimal
import os

import pytest

from emporium.plans import  updates
from emporium.sources.snapshots import write_snapshot
from emporium.sources.tables import SCHEMAS, read_table


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_cuts_and_repeated_runs_change_nothing(spark, tmp_path, small_dir):
    files = sorted({r.file for r in read_table(spark, small_dir, "catalog_lines").select("file").collect()})
    whole = rows(updates.shop_tables_update(spark, small_dir, f"{tmp_path}/whole", [], []))
    cut = rows(updates.shop_tables_update(spark, small_dir, f"{tmp_path}/cut", [files[3], files[-2]], [5, 40]))
    assert cut == whole
    assert len({r[:2] for r in whole}) == len(whole)
    # a run that broke off leaves folders behind, but nothing that later runs read
    write_snapshot(read_table(spark, small_dir, "products"), f"{tmp_path}/cut", "products_added")
    assert (updates.load_uploads(spark, small_dir, f"{tmp_path}/cut"), updates.load_requests(spark, small_dir, f"{tmp_path}/cut")) == (0, 0)
    assert rows(updates.shop_tables_update(spark, small_dir, f"{tmp_path}/cut")) == whole


def test_a_product_uploaded_now_can_be_ordered_now(spark, tmp_path):
    day, to = datetime.datetime(2026, 3, 1), "0x" + "a" * 40
    tables = {"products": [(7, "Old", decimal.Decimal(1))], "product_categories": [(7, "x")], "shop_orders": [], "order_lines": [],
              "catalog_lines": [("a.csv", 0, "x|y,New,2.5", day), ("b.csv", 0, "x,new,3", day), ("c.csv", 0, "z,Third,4", day)],
              "order_requests": [(1, day, "m@shop.example", "customer", f'{{"requests": [{{"id": 9, "quantity": 2}}], "address": "{to}"}}'),
                                 (2, day, "m@shop.example", "customer", f'{{"requests": [{{"id": 10, "quantity": 2}}], "address": "{to}"}}')]}
    for name, data in tables.items():
        spark.createDataFrame(data, SCHEMAS[name]).write.parquet(f"{tmp_path}/in/{name}.parquet")
    got = updates.shop_tables_update(spark, f"{tmp_path}/in", f"{tmp_path}/out", ["a.csv", "b.csv"], [1])
    assert [(t, i, n, float(p), e) for t, i, n, p, e in rows(got)] == [
        ("products", 7, "Old", 1.0, 1), ("products", 8, "New", 2.5, 2), ("products", 9, "Third", 4.0, 1),
        ("shop_orders", 1, "m@shop.example", 8.0, 1)]
