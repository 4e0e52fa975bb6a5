"""Text predicates and sort keys as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Blank text: null, or only Unicode White_Space and the separators U+001C..U+001F
# (the characters a Python-style strip() removes). (?U) makes \s Unicode-aware.
_NON_BLANK = r"(?U)[^\s\x{1c}-\x{1f}]"
_EDGE_BLANKS = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"


def is_blank(c: Column) -> Column:
    """True when the text is null or holds only white space."""
    return c.isNull() | ~c.rlike(_NON_BLANK)


def strip_blanks(c: Column) -> Column:
    """Remove leading and trailing white space (Unicode-aware)."""
    return F.regexp_replace(c, _EDGE_BLANKS, "")


def listing_order(*cols: Column) -> list[Column]:
    """Sort keys for listing order of text columns.

    Each text compares by its upper-case form first and then by its code
    points; nulls come first. Binary UTF-8 order equals code-point order.
    """
    keys: list[Column] = []
    for c in cols:
        keys.append(F.upper(c).asc_nulls_first())
        keys.append(c.asc_nulls_first())
    return keys


def listing_key(c: Column) -> Column:
    """A struct that orders text in listing order inside arrays (nulls first)."""
    return F.struct(c.isNotNull().alias("present"), F.upper(c).alias("upper"), c.alias("text"))


def name_key(c: Column) -> Column:
    """The comparison form of a name under a case- and trailing-blank-insensitive
    collation: trailing spaces removed, then upper-cased."""
    return F.upper(F.rtrim(c))


def safe_name(c: Column) -> Column:
    """Replace each code point outside ASCII letters, digits and '-' with '_'."""
    return F.regexp_replace(c, r"[^A-Za-z0-9-]", "_")
