"""Order requests: raw JSON bodies turned into priced orders.

A body should be ``{"requests": [{"id": ..., "quantity": ...}, ...],
"address": "0x..."}``. Bodies are parsed once into Spark's ``VARIANT`` type,
which keeps JSON types: an absent key is SQL NULL, a JSON null is a variant
null, ``1`` is an integer and ``1.0``, strings and booleans are not. Only
integers too large for ``bigint`` share a decimal type with values such as
``1.0``; for those the raw number text decides.

A request is checked in this order: the ``requests`` list, then its items by
position (id present, quantity present, id a positive integer, quantity a
positive integer, product known), then the address.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.identifiers import is_valid_address, normalize_address
from emporium.operators.numbering import with_row_numbers

#: Session setting: Python's JSON reader keeps the last of repeated keys; the same for bodies here.
DUPLICATE_KEYS = "spark.sql.variant.allowDuplicateKeys"
#: The largest price an order can have.
MAX_PRICE = "99999999999999.9999"
_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """One row per ``seq``: rows sharing a seq are redelivered copies."""
    return requests.dropDuplicates(["seq"])


def _body() -> Column:
    return F.try_parse_json(F.col("body"))


def request_fields(requests: DataFrame) -> DataFrame:
    """Per request: parsed, address, has_requests, item_count and the item array.

    ``address`` is the JSON string value, ``''`` when the key is absent and
    null when it has another type or the body is not a JSON object.
    """
    # each variant and its type is computed once, in its own projection
    body = requests.withColumn("_v", _body())
    body = body.select("*", F.schema_of_variant("_v").alias("_type"),
                       F.try_variant_get("_v", "$.address", "variant").alias("_address"),
                       F.try_variant_get("_v", "$.requests", "variant").alias("_requests"))
    body = body.select("*", F.schema_of_variant("_address").alias("_address_type"),
                       F.schema_of_variant("_requests").alias("_requests_type"))
    is_object = F.coalesce(F.col("_type").startswith("OBJECT"), F.lit(False))
    has_requests = is_object & F.coalesce(F.col("_requests_type").startswith("ARRAY"), F.lit(False))
    address = (F.when(~is_object, F.lit(None).cast("string"))
               .when(F.col("_address").isNull(), F.lit(""))
               .when(F.col("_address_type") == "STRING", F.try_variant_get("_address", "$", "string")))
    items = F.when(has_requests, F.try_variant_get("_requests", "$", "array<variant>"))
    fields = body.select(
        "*", is_object.alias("parsed"), address.alias("address"), has_requests.alias("has_requests"),
        items.alias("_items"))
    return (fields.withColumn("item_count", F.when(F.col("has_requests"), F.size("_items")).cast("int"))
            .drop("_v", "_type", "_address", "_requests", "_address_type", "_requests_type"))


def _positive_integer(vtype: Column, value: Column, raw_text: Column) -> Column:
    """True when a variant of type ``vtype`` holds a JSON integer above 0."""
    integral = (vtype.isin(*_INTEGER_TYPES)
                | (vtype.rlike(r"^DECIMAL\(\d+,0\)$") & F.coalesce(raw_text.rlike(r"^[0-9]+$"), F.lit(False))))
    positive = F.try_variant_get(value, "$", "decimal(38,0)") > 0
    return F.coalesce(integral & positive, F.lit(False))


def request_items(fields: DataFrame, products: DataFrame) -> DataFrame:
    """One row per item of every request list, with its first failing check.

    Columns: seq, pos, product_id, quantity, error, valid, price (catalog).
    """
    exploded = fields.select("seq", "body", F.posexplode("_items").alias("pos", "_item"))
    exploded = exploded.select("seq", "body", F.col("pos").cast("int").alias("pos"),
                               F.try_variant_get("_item", "$.id", "variant").alias("_id_v"),
                               F.try_variant_get("_item", "$.quantity", "variant").alias("_qty_v"))
    typed = exploded.select("*", F.schema_of_variant("_id_v").alias("_id_t"),
                            F.schema_of_variant("_qty_v").alias("_qty_t"))
    path = F.concat(F.lit("$.requests["), F.col("pos").cast("string"), F.lit("]."))

    def raw_number(key: str, vtype: str) -> Column:
        # only decimals need the number's text: 1.0 and a 21-digit integer share a type
        text = F.call_function("get_json_object", F.col("body"), F.concat(path, F.lit(key)))
        return F.when(F.col(vtype).startswith("DECIMAL"), text)

    checked = typed.select(
        "seq", "pos",
        F.col("_id_v").isNull().alias("_no_id"), F.col("_qty_v").isNull().alias("_no_qty"),
        _positive_integer(F.col("_id_t"), F.col("_id_v"), raw_number("id", "_id_t")).alias("_id_ok"),
        _positive_integer(F.col("_qty_t"), F.col("_qty_v"), raw_number("quantity", "_qty_t")).alias("_qty_ok"),
        F.try_variant_get("_id_v", "$", "bigint").alias("_id"),
        F.try_variant_get("_qty_v", "$", "bigint").alias("_qty"))
    checked = checked.select(
        "seq", "pos", "_no_id", "_no_qty", "_id_ok", "_qty_ok",
        F.when(F.col("_id_ok"), F.col("_id")).alias("product_id"),
        F.when(F.col("_qty_ok"), F.col("_qty")).alias("quantity"))
    # items without a usable id join under distinct negative keys (no product has one)
    key = F.coalesce(F.col("product_id"), -1 - F.pmod(F.xxhash64("seq", "pos"), F.lit(1 << 40)))
    catalog = products.select(F.col("product_id").alias("_key"), F.col("price"))
    joined = checked.withColumn("_key", key).join(catalog, "_key", "left").drop("_key")
    n = F.col("pos")
    error = (F.when(F.col("_no_id"), F.format_string("Product id is missing for request number %d.", n))
             .when(F.col("_no_qty"), F.format_string("Product quantity is missing for request number %d.", n))
             .when(~F.col("_id_ok"), F.format_string("Invalid product id for request number %d.", n))
             .when(~F.col("_qty_ok") | F.col("quantity").isNull(),
                   F.format_string("Invalid product quantity for request number %d.", n))
             .when(F.col("price").isNull(), F.format_string("Invalid product for request number %d.", n)))
    return joined.select("seq", "pos", "product_id", "quantity", error.alias("error"),
                         error.isNull().alias("valid"), "price")


def item_summary(items: DataFrame) -> DataFrame:
    """Per request: first item error, number of bad items, the exact total, and the
    position of the item from which on the total is more than an order can cost."""
    amount = (F.col("quantity").cast("decimal(20,0)") * F.col("price")).cast("decimal(38,4)")
    so_far = F.sum(F.when(F.col("valid"), amount)).over(Window.partitionBy("seq").orderBy("pos"))
    too_dear = so_far > F.lit(MAX_PRICE).cast("decimal(18,4)")
    return items.withColumn("too_dear", too_dear).groupBy("seq").agg(
        F.min(F.when(F.col("too_dear"), F.col("pos"))).alias("too_dear_from"),
        F.min_by("error", F.when(F.col("error").isNotNull(), F.col("pos"))).alias("item_error"),
        F.count_if(~F.col("valid")).alias("bad_items"),
        F.sum(F.when(F.col("valid"), amount)).alias("total"))


def request_verdicts(fields: DataFrame, items: DataFrame) -> DataFrame:
    """Per request: error (null when accepted) and the order price when accepted."""
    summary = item_summary(items)
    joined = fields.join(summary, "seq", "left")
    error = (F.when(~F.col("has_requests"), "Field requests is missing.")
             .when(F.col("item_error").isNotNull(), F.col("item_error"))
             .when(F.col("too_dear_from").isNotNull(), F.format_string(
                 "Invalid product quantity for request number %d.", F.col("too_dear_from")))
             .when(F.col("address") == "", "Field address is missing.")
             .when(~is_valid_address(F.col("address")), "Invalid address."))
    price = F.coalesce(F.col("total"), F.lit(0)).try_cast("decimal(18,4)")
    return joined.select("*", error.alias("error"),
                         F.when(error.isNull(), price).alias("order_price"))


def merged_items(items: DataFrame) -> DataFrame:
    """Valid items with repeats of a product in one request summed (null if no ``bigint`` holds the sum)."""
    return (items.where(F.col("valid")).groupBy("seq", "product_id")
            .agg(F.sum(F.col("quantity").cast("decimal(38,0)")).try_cast("bigint").alias("quantity")))


def request_totals(fields: DataFrame, items: DataFrame) -> DataFrame:
    """Price of each request whose list is present, whose items are all valid and which an order can hold."""
    summary = item_summary(items)
    joined = fields.where(F.col("has_requests")).join(summary, "seq", "left")
    return (joined.where((F.coalesce(F.col("bad_items"), F.lit(0)) == 0) & F.col("too_dear_from").isNull())
            .select("seq", F.coalesce(F.col("total"), F.lit(0)).cast("decimal(18,4)").alias("price")))


def place_orders(requests: DataFrame, products: DataFrame, orders: DataFrame,
                 lines: DataFrame, first_order_id: int | None = None,
                 first_line_id: int | None = None) -> dict[str, DataFrame]:
    """Turn requests into CREATED orders with merged lines.

    Accepted requests get consecutive order ids after the current maximum, in
    ``seq`` order. Returns ``outcomes`` (seq, error, order_id, price),
    ``new_orders``, ``new_lines`` and ``quarantine``, and under ``cached`` the
    intermediate frames kept for their several uses, to be unpersisted by the
    caller once the outputs are written.
    """
    fields = request_fields(dedupe_requests(requests)).persist(StorageLevel.MEMORY_AND_DISK)
    items = request_items(fields, products).persist(StorageLevel.MEMORY_AND_DISK)
    verdicts = (request_verdicts(fields, items)
                .select("seq", "received_at", "customer_email", "address", "error", "order_price")
                .persist(StorageLevel.MEMORY_AND_DISK))
    if first_order_id is None:
        first_order_id = (orders.agg(F.max("order_id")).first()[0] or 0) + 1
    accepted = with_row_numbers(verdicts.where(F.col("error").isNull()).select("seq"),
                                [F.col("seq")], "order_id", start=first_order_id)
    outcomes = (verdicts.join(accepted, "seq", "left")
                .select("seq", "error", "order_id", F.col("order_price").alias("price")))
    placed = verdicts.join(accepted, "seq")
    new_orders = placed.select(
        "order_id", F.col("order_price").alias("price"), F.lit("CREATED").alias("status"),
        F.col("received_at").alias("created_at"), "customer_email",
        normalize_address(F.col("address")).alias("buyer_address"))
    merged = merged_items(items).join(accepted, "seq")
    if first_line_id is None:
        first_line_id = (lines.agg(F.max("line_id")).first()[0] or 0) + 1
    new_lines = with_row_numbers(merged.select("order_id", "product_id", "quantity"),
                                 [F.col("order_id"), F.col("product_id")], "line_id", start=first_line_id)
    quarantine = (fields.select("seq", "received_at", "customer_email", "role", "body")
                  .join(verdicts.where(F.col("error").isNotNull()).select("seq", "error"), "seq"))
    return {"outcomes": outcomes,
            "new_orders": new_orders,
            "new_lines": new_lines.select("line_id", "order_id", "product_id", "quantity"),
            "quarantine": quarantine,
            "cached": [fields, items, verdicts]}
