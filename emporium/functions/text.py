"""Text keys and CSV record splitting as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field, matched where a field may start (line start or after a comma):
# a quoted field (doubled quotes inside, closing quote optional so that an
# unterminated quote runs to the end of the line, text after the closing quote
# kept) or an unquoted run without commas. Possessive quantifiers keep the
# match linear in the line length.
CSV_FIELD_PATTERN = r'(?<=^|,)("(?:[^"]|"")*+(?:"[^,]*+)?|[^,]*+)'
_QUOTED_FIELD = r'(?s)\A"((?:[^"]|"")*+)"?(.*)\z'

# One white-space character of any script; prices and order ids may be padded with it.
SPACE = r"[\s\x{85}\p{Z}]"


def text_key(col: Column | str) -> Column:
    """Case-insensitive key for names, emails and categories (lower-case mapping)."""
    return F.lower(F.col(col) if isinstance(col, str) else col)


def strip_trailing_cr(col: Column) -> Column:
    """Drop one carriage return that ends a line."""
    return F.regexp_replace(col, r"\r\z", "")


def csv_raw_fields(line: Column) -> Column:
    """Split one CSV record into its raw (still quoted) fields.

    A blank line is one empty field; ``a,b,`` has three fields.
    """
    return F.regexp_extract_all(line, F.lit(CSV_FIELD_PATTERN), 1)


def csv_unquote(raw: Column) -> Column:
    """Value of one raw CSV field: quotes removed and doubled quotes collapsed.

    Text after a closing quote is appended as written; spaces are never trimmed.
    """
    inner = F.regexp_extract(raw, _QUOTED_FIELD, 1)
    trail = F.regexp_extract(raw, _QUOTED_FIELD, 2)
    return (F.when(raw.isNull(), F.lit(None).cast("string"))
            .when(raw.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), trail))
            .otherwise(raw))


def csv_field(raw_fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a raw field array, unquoted; null when absent."""
    return csv_unquote(F.get(raw_fields, index))


def like_contains_pattern(term: str) -> str:
    """``LIKE`` pattern that finds ``term`` anywhere, lower-cased.

    ``%`` and ``_`` in the term keep their wildcard meaning; a backslash is a
    literal character, so it is escaped for ``LIKE``.
    """
    return "%" + term.lower().replace("\\", "\\\\") + "%"


# Prefix the chain node puts before a contract's revert message.
REVERT_PREFIX = "execution reverted: VM Exception while processing transaction: revert "


def revert_reason(message: Column) -> Column:
    """A logged contract error without the node's fixed prefix (unchanged when absent)."""
    return F.when(message.startswith(REVERT_PREFIX),
                  F.substr(message, F.lit(len(REVERT_PREFIX) + 1))).otherwise(message)
