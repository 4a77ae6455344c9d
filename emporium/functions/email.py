"""The user service's email rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Before the last @: ASCII letter/digit runs joined by single characters from
# . / : ; < = > ? @ [ \\ ] ^ _
LOCAL_PATTERN = r"\A[A-Za-z0-9]++(?:[./:;<=>?@\[\\\]^_][A-Za-z0-9]++)*+\z"
# After it: a label of letters, digits and hyphens, then one or more groups of a
# dot and two or more letters or pipes.
DOMAIN_PATTERN = r"\A[A-Za-z0-9-]++(?:\.[A-Za-z|]{2,}+)++\z"


def is_valid_email(col: Column) -> Column:
    """True when the whole value satisfies the email rule (null for null).

    Possessive groups never step back, so very long values are checked in one
    pass and without deep recursion.
    """
    domain = F.substring_index(col, "@", -1)
    local = F.left(col, F.length(col) - F.length(domain) - 1)
    return col.contains("@") & local.rlike(LOCAL_PATTERN) & domain.rlike(DOMAIN_PATTERN)
