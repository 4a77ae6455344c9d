"""Column helpers on hand-written cases with expected values written out."""

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from emporium.functions.identifiers import normalize_address, parse_order_id
from emporium.functions.money import floor_div5, parse_price, wei_to_ether
from emporium.functions.text import csv_field, csv_raw_fields, strip_trailing_cr
from emporium.functions.timefmt import hour_start, hours_between, iso_timestamp


def one_column(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {ddl}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_prices(spark):
    cases = {"12.50": Decimal("12.5000"), " 12 ": Decimal("12.0000"), "+5": Decimal("5.0000"),
             ".5": Decimal("0.5000"), "5.": Decimal("5.0000"), "1e3": Decimal("1000.0000"),
             "1E-2": Decimal("0.0100"), "0.00005": Decimal("0.0001"), "0.00004": None, "0": None,
             "-1": None, "nan": None, "inf": None, "1_0": None, "abc": None, "": None, '"12"': None,
             "99999999999999.9999": Decimal("99999999999999.9999"), "99999999999999.99995": None,
             "1e99999": None}
    got = one_column(spark, list(cases), "string", parse_price)
    assert dict(zip(cases, got)) == cases


def test_order_ids(spark):
    cases = {"12": 12, " 12 ": 12, "+12": 12, "007": 7, "12.0": None, "-3": None, "0": None, "": None,
             "abc": None, "99999999999999999999999": None, None: None}
    got = one_column(spark, list(cases), "string", parse_order_id)
    assert dict(zip(cases, got)) == cases


def test_addresses(spark):
    hexes = "aB" * 20
    cases = {"0x" + hexes: "0x" + hexes.lower(), hexes: "0x" + hexes.lower(), "0X" + hexes: "0x" + hexes.lower(), "0x" + hexes + "\n": None,
             "0x12": None, "": None, " 0x" + hexes: None, "0x" + "g" * 40: None, None: None,
             "0x" + "0" * 40: "0x" + "0" * 40}
    got = one_column(spark, list(cases), "string", normalize_address)
    assert dict(zip(cases, got)) == cases


def test_wei_arithmetic(spark):
    values = [Decimal("100000000000000000003"), Decimal("4"), Decimal("0")]
    assert one_column(spark, values, "decimal(30,0)", floor_div5) == [
        Decimal("20000000000000000000"), Decimal("0"), Decimal("0")]
    assert one_column(spark, [Decimal("-1500000000000000000"), Decimal("123")], "decimal(38,0)", wei_to_ether) == [
        Decimal("-1.500000000000000000"), Decimal("0.000000000000000123")]


def test_timestamps(spark):
    whole = datetime.datetime(2026, 3, 8, 2, 30, 5)
    fraction = datetime.datetime(2026, 3, 8, 2, 30, 5, 120)
    assert one_column(spark, [whole, fraction], "timestamp_ntz", iso_timestamp) == [
        "2026-03-08T02:30:05", "2026-03-08T02:30:05.000120"]
    assert one_column(spark, [fraction], "timestamp_ntz", hour_start) == [datetime.datetime(2026, 3, 8, 2)]
    df = spark.createDataFrame([(whole, whole + datetime.timedelta(hours=2, minutes=30))], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(hours_between(F.col("a"), F.col("b"))).first()[0] == 2.5


def test_csv_fields(spark):
    # made-up upload lines
    cases = {'Kitchen,"Tea, ""green""",1.5\r': (3, ["Kitchen", 'Tea, "green"', "1.5"]),
             "": (1, [""]), "a,,b,": (4, ["a", "", "b"]), '"open,quote': (1, ["open,quote"]),
             'a,b"c,d': (3, ["a", 'b"c', "d"])}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    raw = csv_raw_fields(strip_trailing_cr(F.col("t")))
    rows = df.select("t", F.size(raw), *[csv_field(raw, i) for i in range(3)]).collect()
    for r in rows:
        n, fields = cases[r[0]]
        assert r[1] == n
        assert [x for x in r[2:5] if x is not None] == fields
