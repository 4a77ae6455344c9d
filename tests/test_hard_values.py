"""Very long, very large and oddly spelled values change their own row only. All values are made up for the tests."""

from decimal import Decimal

from pyspark.sql import functions as F

from emporium.functions.email import is_valid_email
from emporium.functions.identifiers import parse_order_id
from emporium.functions.money import parse_price
from emporium.functions.text import csv_unquote, revert_reason
from emporium.operators import requests as ops
from emporium.sources.snapshots import new_snapshot_folder, with_added_rows, write_added


def values(spark, inputs, function):
    rows = spark.createDataFrame(list(enumerate(inputs)), "i int, v string")
    return [r[0] for r in rows.select("i", function(F.col("v")).alias("out")).orderBy("i").select("out").collect()]


def test_long_emails(spark):
    dotted = "a." * 500_000 + "a"
    assert values(spark, [dotted + "@shop.example", dotted, "a@b@shop.example", "a@b", "", None, "@shop.example"],
                  is_valid_email) == [True, False, True, False, False, None, False]


def test_prices_with_long_exponents(spark):
    assert values(spark, ["1e00002", "1e-00001", "1e99999", "5e-99999", "\u00a07\u00a0"], parse_price) == [
        Decimal("100.0000"), Decimal("0.1000"), None, None, Decimal("7.0000")]


def test_order_ids_with_any_white_space(spark):
    assert values(spark, ["\u00a012\u00a0", "12\n", "1 2"], parse_order_id) == [12, 12, None]


def test_quoted_field_with_line_ends(spark):
    assert values(spark, ['"a"b\rc', '"a""b"\u2028x'], csv_unquote) == ["ab\rc", 'a"b\u2028x']
    assert values(spark, ["plain"], revert_reason) == ["plain"]


def test_a_huge_quantity_rejects_its_own_request_only(spark):
    address = "0x" + "a" * 40
    bodies = ['{"requests": [{"id": 1, "quantity": 2}], "address": "%s"}',
              '{"requests": [{"id": 1, "quantity": 1}, {"id": 1, "quantity": 9000000000000000000}], "address": "%s"}',
              '{"requests": [{"id": 1, "quantity": 90000000000000000000}], "address": "%s"}']
    log = spark.createDataFrame([(i, body % address) for i, body in enumerate(bodies)], "seq long, body string")
    products = spark.createDataFrame([(1, Decimal("2.5"))], "product_id long, price decimal(18,4)")
    fields = ops.request_fields(log)
    items = ops.request_items(fields, products)
    verdicts = {r.seq: (r.error, r.order_price) for r in ops.request_verdicts(fields, items).collect()}
    assert verdicts == {0: (None, Decimal("5.0000")),
                        1: ("Invalid product quantity for request number 1.", None),
                        2: ("Invalid product quantity for request number 0.", None)}
    assert [tuple(r) for r in ops.request_totals(fields, items).collect()] == [(0, Decimal("5.0000"))]


def test_all_appended_rows_are_read(spark, tmp_path):
    table = spark.createDataFrame([(1,)], "id long")
    for i in (2, 3):
        write_added(spark.createDataFrame([(i,)], "id long"), str(tmp_path), "things")
    assert sorted(r.id for r in with_added_rows(spark, table, str(tmp_path), "things").collect()) == [1, 2, 3]
    names = [new_snapshot_folder("r", "t") for _ in range(1000)]
    assert names == sorted(names)
