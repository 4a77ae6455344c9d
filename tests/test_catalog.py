"""Catalog jobs against Python's csv module and a file-by-file import loop."""

import csv
import datetime
import decimal
import os
import re

import pyarrow.parquet as pq
import pytest

from emporium.operators import catalog as ops
from emporium.operators.catalog import settle_contested_files
from emporium.sources.tables import SCHEMAS

_NUMBER = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")


def py_fields(text):
    line = text[:-1] if text.endswith("\r") else text
    return next(csv.reader([line])) if line else [""]


def py_price(raw):
    if raw is None:
        return None
    text = raw.strip()
    if not _NUMBER.fullmatch(text):
        return None
    value = decimal.Decimal(text).quantize(decimal.Decimal("0.0001"), decimal.ROUND_HALF_UP)
    return value if decimal.Decimal(0) < value < decimal.Decimal("1e14") else None


def py_lines(folder):
    rows = pq.read_table(f"{folder}/catalog_lines.parquet").to_pylist()
    out = {}
    for r in rows:
        f = py_fields(r["text"])
        out[(r["file"], r["line_no"])] = (len(f), *(f + [None, None, None])[:3])
    return out


def py_error(n, name, price_raw, line_no, taken):
    if n < 3:
        return f"Incorrect number of values on line {line_no}."
    if py_price(price_raw) is None:
        return f"Incorrect price on line {line_no}."
    if name.lower() in taken:
        return f"Product {name} already exists."
    return None


def py_import(folder):
    lines = py_lines(folder)
    taken = {r["name"].lower() for r in pq.read_table(f"{folder}/products.parquet").to_pylist()}
    files = sorted({f for f, _ in lines})
    verdicts = {}
    for f in files:
        mine = sorted((k[1], v) for k, v in lines.items() if k[0] == f)
        err = None
        for line_no, (n, cats, name, price) in mine:
            err = py_error(n, name, price, line_no, taken)
            if err:
                break
        names = {v[2].lower() for _, v in mine} if err is None else set()
        verdicts[f] = (err, len(names))
        taken |= names
    return verdicts


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.mark.parametrize("few_rows", [0, 4, 50_000])
def test_settling_chains_of_shared_names(spark, few_rows):
    # f1-f2 share a, f2-f3 share b, f3-f4 share c, f5 alone, f4-f6 share d
    pairs = [("a", "f1"), ("a", "f2"), ("b", "f2"), ("b", "f3"), ("c", "f3"), ("c", "f4"),
             ("e", "f5"), ("d", "f4"), ("d", "f6")]
    membership = spark.createDataFrame(pairs, "name_key string, file string")
    got = {r.file: r.accepted for r in settle_contested_files(membership, few_rows).collect()}
    assert got == {"f1": True, "f2": False, "f3": True, "f4": False, "f5": True, "f6": True}


def test_settling_a_long_chain(spark):
    pairs = [(f"k{i + n}", f"f{i:04}") for i in range(400) for n in (0, 1)]
    membership = spark.createDataFrame(pairs, "name_key string, file string")
    got = {r.file: r.accepted for r in settle_contested_files(membership).collect()}
    assert got == {f"f{i:04}": i % 2 == 0 for i in range(400)}


def test_search_terms_use_wildcards_and_ignore_case(spark):
    from emporium.operators.catalog import search_categories, search_products
    products = spark.createDataFrame([(1, "Green Tea", 1.0), (2, "Tea cup", 2.0), (3, "50% off\\x", 3.0),
                                      (4, "lonely", 4.0)],
                                     "product_id long, name string, price double")
    links = spark.createDataFrame([(1, "Drinks"), (1, "Kitchen"), (2, "Kitchen"), (3, "Sale"), (1, "Drinks")],
                                  "product_id long, category string")
    got = {r.product_id: list(r.categories) for r in search_products(products, links, "TEA", "drink").collect()}
    assert got == {1: ["Drinks", "Drinks", "Kitchen"]}
    assert {r.category for r in search_categories(products, links, "t_a", "").collect()} == {"Drinks", "Kitchen"}
    assert {r.product_id for r in search_products(products, links, "0%\\").collect()} == {3}
    assert {r.product_id for r in search_products(products, links).collect()} == {1, 2, 3}


def test_only_names_that_several_files_use_are_settled(spark, monkeypatch):
    day = datetime.datetime(2026, 3, 1)
    lines = spark.createDataFrame([
        ("a.csv", 0, "x,One,1", day), ("a.csv", 1, "x,Two,1", day), ("b.csv", 0, "x,Three,1", day), ("b.csv", 1, "x,TWO,1", day),
        ("c.csv", 0, "x,Three,1", day), ("c.csv", 1, "y,three,2", day), ("d.csv", 0, "x,two,1", day), ("d.csv", 1, "x,Five,free", day),
        ("e.csv", 0, "x,Six,1", day)], SCHEMAS["catalog_lines"])
    settled = []

    def recorded(membership, *args):
        settled.extend(map(tuple, membership.collect()))
        return settle_contested_files(membership, *args)

    monkeypatch.setattr(ops, "settle_contested_files", recorded)
    result = ops.import_catalog(lines, spark.createDataFrame([], SCHEMAS["products"]), spark.createDataFrame([], SCHEMAS["product_categories"]))
    assert sorted(map(tuple, result.verdicts.collect())) == [
        ("a.csv", None, 2), ("b.csv", "Product TWO already exists.", 0), ("c.csv", None, 1),
        ("d.csv", "Product two already exists.", 0), ("e.csv", None, 1)]
    assert sorted((r.product_id, r.name) for r in result.new_products.collect()) == [(1, "One"), (2, "Two"), (3, "Three"), (4, "Six")]
    assert sorted(settled) == [("three", "b.csv"), ("three", "c.csv"), ("two", "a.csv"), ("two", "b.csv")]
