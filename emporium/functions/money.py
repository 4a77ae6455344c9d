"""Prices and whole-wei amounts.

Prices are ``decimal(18,4)``; wei amounts are whole numbers that exceed 2^63,
kept as decimals. Division of wei is done so that nothing is rounded or wraps:
``floor(x / 5)`` is ``(x - pmod(x, 5)) / 5`` on exact decimals, and wei are
turned into ether by moving the decimal point in the number's text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from emporium.functions.text import SPACE

PRICE_TYPE = "decimal(18,4)"
WEI_TYPE = "decimal(30,0)"

# A decimal number with optional sign, fraction and exponent (ASCII digits only;
# nan, inf and digit separators such as 1_0 do not match). Exponents lose their
# leading zeros first; one that still has five digits or more makes any price
# too large for the type or rounds it to zero.
_DECIMAL_TEXT = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]{1,4})?$"
_SURROUNDING_SPACE = rf"\A{SPACE}+|{SPACE}+\z"
_EXPONENT_ZEROS = r"([eE][+-]?)0+(?=[0-9])"


def parse_price(raw: Column) -> Column:
    """Text to a positive ``decimal(18,4)`` (half-up rounding), else null.

    Surrounding white space is allowed. Null for empty text, words, nan, inf,
    underscores, zero or negative values, values that round to zero and values
    too large for the type.
    """
    text = F.regexp_replace(F.regexp_replace(raw, _SURROUNDING_SPACE, ""), _EXPONENT_ZEROS, "$1")
    value = F.when(text.rlike(_DECIMAL_TEXT), text.try_cast(PRICE_TYPE))
    return F.when(value > 0, value)


def floor_div5(amount: Column) -> Column:
    """Exact ``floor(amount / 5)`` for non-negative whole-wei decimals."""
    return ((amount - F.pmod(amount, F.lit(5))) / F.lit(5)).cast("decimal(38,0)")


def wei_to_ether(wei: Column) -> Column:
    """Exact ether value of a whole-wei decimal, as ``decimal(38,18)``."""
    return F.concat(wei.cast("string"), F.lit("E-18")).cast("decimal(38,18)")
