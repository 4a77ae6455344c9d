import json

import pytest

NAMES = ["ORDERS_TO_DELIVER", "ISO_ORDER_TIMESTAMPS", "ORDER_LINES_ENRICHED", "ORDER_HISTORY",
         "ORDER_REQUEST_FIELDS", "ORDER_ITEM_ERRORS", "ORDER_REQUEST_VERDICTS", "MERGED_ORDER_ITEMS",
         "ORDER_REQUEST_TOTALS", "PLACE_ORDERS"]


def test_item_checks_on_made_up_bodies(spark):
    from emporium.operators import requests as ops
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # made-up request bodies, some deliberately malformed
    bodies = [
        (1, '{"requests":[{"id":1,"quantity":2},{"id":1,"quantity":3}],"address":"0x' + "a" * 40 + '"}'),
        (2, '{"requests":[{"id":1,"quantity":1.0}],"address":"0x' + "a" * 40 + '"}'),
        (3, '{"requests":[{"id":"1","quantity":1}]}'),
        (4, '{"requests":[{"quantity":1},{"id":true}]}'),
        (5, '{"requests":[{"id":7,"quantity":1}],"address":""}'),
        (6, '{"requests":[],"address":"' + "B" * 40 + '"}'),
        (7, '{"requests":[5],"address":"0x12"}'),
        (8, '{"requests":{"id":1}}'),
        (9, '{"requests":[{"id":1,"quantity":1}],"address":"0x12"'),
        (10, '{"requests":[{"id":100000000000000000000,"quantity":1}],"address":"0x12"}'),
        (11, '{"requests":[{"id":1,"quantity":1}],"address":5}'),
        (12, '{"requests":[{"id":1,"quantity":1}]}'),
    ]
    requests = spark.createDataFrame(bodies, "seq long, body string")
    products = spark.createDataFrame([(1, 2.5)], "product_id long, price double").selectExpr(
        "product_id", "cast(price as decimal(18,4)) as price")
    fields = ops.request_fields(requests)
    items = ops.request_items(fields, products)
    verdicts = {r.seq: (r.error, r.order_price) for r in ops.request_verdicts(fields, items).collect()}
    assert verdicts[1] == (None, 12.5)
    assert verdicts[2][0] == "Invalid product quantity for request number 0."
    assert verdicts[3][0] == "Invalid product id for request number 0."
    assert verdicts[4][0] == "Product id is missing for request number 0."
    assert verdicts[5][0] == "Invalid product for request number 0."
    assert verdicts[6] == (None, 0)
    assert verdicts[7][0] == "Product id is missing for request number 0."
    assert verdicts[8][0] == "Field requests is missing."
    assert verdicts[9][0] == "Field requests is missing."
    assert verdicts[10][0] == "Invalid product for request number 0."
    assert verdicts[11][0] == "Invalid address."
    assert verdicts[12][0] == "Field address is missing."
    merged = {(r.seq, r.product_id): r.quantity for r in ops.merged_items(items).collect()}
    assert merged[(1, 1)] == 5
