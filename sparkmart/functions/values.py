"""Conversions of feed text to typed values, with the reason a value fails.

Each parser returns ``(value, problem)`` columns: ``problem`` is NULL when the
text is absent or converts, else ``'unparsable'`` or ``'out_of_range'``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkmart.schemas import ID_MAX_LENGTH

# 'YYYY-MM-DD HH:MM:SS' with a space or 'T', and an optional fraction of up to six digits.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
# An optionally signed whole number.
INTEGER_TEXT = r"^-?[0-9]+$"
# A JSON number, or the same written as text.
NUMBER_TEXT = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# What follows the fifteenth decimal.
SPARE_DIGITS = r"(\.[0-9]{15})[0-9]+"
# Largest magnitude a decimal(14,2) holds.
MONEY_LIMIT = "999999999999.99"


def parse_timestamp(text: Column) -> tuple[Column, Column]:
    shaped = text.rlike(TIMESTAMP_TEXT)
    value = F.when(shaped, text.try_cast("timestamp_ntz"))
    problem = F.when(text.isNotNull() & value.isNull(), F.lit("unparsable"))
    return value, problem


def parse_integer(text: Column) -> tuple[Column, Column]:
    value = F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))
    problem = F.when(text.isNotNull() & value.isNull(), F.lit("unparsable"))
    return value, problem


def parse_amount(text: Column) -> tuple[Column, Column]:
    """Money from a JSON number or numeric text, rounded half away from zero to cents."""
    numeric = text.rlike(NUMBER_TEXT)
    # Digits that a decimal cannot hold are cut off, not rounded, so that
    # rounding happens once.
    held = F.regexp_replace(text, SPARE_DIGITS, "$1")
    wide = F.when(numeric, F.round(held.try_cast("decimal(38,22)"), 2))
    in_range = F.abs(wide) <= F.lit(MONEY_LIMIT).cast("decimal(14,2)")
    value = F.when(in_range, wide.cast("decimal(14,2)"))
    problem = (
        F.when(text.isNull(), F.lit(None))
        .when(~numeric, F.lit("unparsable"))
        .when(wide.isNull() | ~in_range, F.lit("out_of_range"))
    )
    return value, problem


def content_hash(fields: list[str]) -> Column:
    """A 64-bit hash of the fields and of which are NULL."""
    return F.xxhash64(*fields, *[F.col(c).isNull() for c in fields])


def too_long(text: Column) -> Column:
    """Whether a source id exceeds the declared 30 characters."""
    return F.coalesce(F.length(text) > ID_MAX_LENGTH, F.lit(False))
