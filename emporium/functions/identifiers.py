"""Order ids and account addresses as sent by clients."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from emporium.functions.text import SPACE

ZERO_ADDRESS = "0x" + "0" * 40

_ORDER_ID_TEXT = rf"\A{SPACE}*\+?([0-9]+){SPACE}*\z"
_ADDRESS_TEXT = r"\A(?:0[xX])?([0-9a-fA-F]{40})\z"


def parse_order_id(raw: Column) -> Column:
    """Digits (after optional white space and ``+``) as a positive long, else null.

    ``12.0``, negative numbers, words and the empty string give null.
    """
    digits = F.regexp_extract(raw, _ORDER_ID_TEXT, 1)
    value = F.when(digits != "", digits).try_cast("bigint")
    return F.when(value > 0, value)


def is_valid_address(raw: Column) -> Column:
    """True for 40 hex digits in any case, optionally after ``0x`` or ``0X``."""
    return F.coalesce(raw.rlike(_ADDRESS_TEXT), F.lit(False))


def normalize_address(raw: Column) -> Column:
    """Canonical ``0x`` + lower-case hex address, or null when malformed."""
    return F.when(is_valid_address(raw),
                  F.concat(F.lit("0x"), F.lower(F.regexp_extract(raw, _ADDRESS_TEXT, 1))))


def canonical_account(raw: Column) -> Column:
    """Stored account in lower case with a ``0x`` prefix (prefix added if absent)."""
    lowered = F.lower(raw)
    return F.when(lowered.startswith("0x"), lowered).otherwise(F.concat(F.lit("0x"), lowered))
