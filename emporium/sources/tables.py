"""Declared schemas of the shop's stored tables and raw logs, and their readers.

Every table is read with its declared schema instead of an inferred one, so a
file whose columns drift fails fast (``read_table(..., strict=True)`` compares
the file's own schema with the declaration before any work is scheduled).
Column selection and filters applied later still reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_MONEY = T.DecimalType(18, 4)
_WEI = T.DecimalType(30, 0)
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TRANSACTION = _schema(("hash", _S), ("sender", _S), ("recipient", _S), ("value", _WEI))

SCHEMAS: dict[str, T.StructType] = {
    # stored state
    "products": _schema(("product_id", _L), ("name", _S), ("price", _MONEY)),
    "product_categories": _schema(("product_id", _L), ("category", _S)),
    "roles": _schema(("role_id", _L), ("role", _S)),
    "users": _schema(("user_id", _L), ("email", _S), ("credential_digest", _S),
                     ("forename", _S), ("surname", _S)),
    "user_roles": _schema(("user_id", _L), ("role_id", _L)),
    "shop_orders": _schema(("order_id", _L), ("price", _MONEY), ("status", _S),
                           ("created_at", _TS), ("customer_email", _S),
                           ("buyer_address", _S)),
    "order_lines": _schema(("line_id", _L), ("order_id", _L), ("product_id", _L),
                           ("quantity", _L)),
    # raw inputs
    "catalog_lines": _schema(("file", _S), ("line_no", _L), ("text", _S),
                             ("uploaded_at", _TS)),
    "catalog_uploads": _schema(("upload_id", _L), ("file", _S), ("uploader_email", _S)),
    "order_requests": _schema(("seq", _L), ("received_at", _TS), ("customer_email", _S),
                              ("role", _S), ("body", _S)),
    "order_actions": _schema(("seq", _L), ("sent_at", _TS), ("action", _S),
                             ("order_id_raw", _S), ("address", _S),
                             ("credential_state", _S), ("balance", _WEI), ("role", _S)),
    "user_requests": _schema(("seq", _L), ("received_at", _TS), ("kind", _S),
                             ("forename", _S), ("surname", _S), ("email", _S),
                             ("password_length", T.IntegerType()),
                             ("credential_digest", _S)),
    "catalog_drafts": _schema(("draft_id", _L), ("name", _S), ("product_id", _L), ("category", _S)),
    "search_requests": _schema(("seq", _L), ("received_at", _TS), ("customer_email", _S), ("name_term", _S),
                               ("category_term", _S)),
    "table_changes": _schema(("change_id", _L), ("table_name", _S), ("operation", _S), ("line_id", _L), ("order_id", _L),
                             ("product_id", _L), ("quantity", _L), ("status", _S)),
    "ledger_blocks": _schema(("number", _L), ("mined_at", _TS), ("miner", _S),
                             ("transactions", T.ArrayType(TRANSACTION, True))),
}


class SchemaMismatch(ValueError):
    """A stored file does not carry the declared columns and types."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(actual: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise when ``actual`` lacks a declared column or types it differently."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(f"{field.name} is {found[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, root: str, name: str, strict: bool = False) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema.

    With ``strict`` the file footer's schema is compared with the declaration
    first (a metadata-only read) and a mismatch raises :class:`SchemaMismatch`.
    """
    schema = SCHEMAS[name]
    path = table_path(root, name)
    if strict:
        check_schema(spark.read.parquet(path).schema, schema, name)
    return spark.read.schema(schema).parquet(path)


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, name) for name in names]
