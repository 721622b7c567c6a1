"""CSV lines as Spark columns: tokenising and strict typed conversion.

A landed line is parsed with regular expressions evaluated in the JVM, so a
file of any size is parsed as a plain projection, one line per row, with no
Python in the path. The grammar is RFC 4180 on a single line: fields are
separated by commas; a field is either quoted (``"..."``, a doubled quote
standing for one quote) or contains neither commas nor quotes. A line that
does not match the grammar (for example an unclosed quote) is malformed.

Conversions are strict: a value converts only when its whole text has the
declared form (no trimming, no rounding, no partial parse), otherwise it is
NULL and the field counts as a type error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One field: quoted (possessive, so long values never backtrack) or bare.
FIELD_PATTERN = '"(?:[^"]++|"")*+"|[^,"]*+'
LINE_PATTERN = f"^(?:{FIELD_PATTERN})(?:,(?:{FIELD_PATTERN}))*+\\z"

BYTE_ORDER_MARK = "\ufeff"

# Whole-text forms accepted for each declared type. \z is the very end; $ would also match before a last line break.
INT_PATTERN = r"^[+-]?[0-9]+\z"
DOUBLE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def strip_line_end(text: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(text, r"\r\z", "")


def strip_bom(text: Column) -> Column:
    """Remove one leading byte-order mark."""
    return F.regexp_replace(text, f"^{BYTE_ORDER_MARK}", "")


def is_well_formed(line: Column) -> Column:
    """True when the whole line matches the single-line CSV grammar."""
    return line.rlike(LINE_PATTERN)


def raw_fields(line: Column) -> Column:
    """The line's fields as written (quotes still on quoted fields).

    A comma is prefixed so that every field, the first included, is matched
    as ``,field`` and empty fields are never skipped.
    """
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({FIELD_PATTERN})"), F.lit(1))


def field_value(token: Column) -> Column:
    """Unquote one field; an empty field (bare or quoted) is NULL."""
    inner = token.substr(F.lit(2), F.length(token) - 2)
    unquoted = F.when(token.startswith('"'), F.regexp_replace(inner, '""', '"')).otherwise(token)
    empty = (F.length(token) == 0) | (token == '""')
    return F.when(empty, F.lit(None).cast("string")).otherwise(unquoted)


def fields(line: Column) -> Column:
    """Array of unquoted field values (NULL for empty fields)."""
    return F.transform(raw_fields(line), field_value)


def convert(value: Column, dtype: T.DataType) -> Column:
    """Strictly convert a string value to ``dtype``; NULL when it does not fit."""
    if isinstance(dtype, T.StringType):
        return value
    if isinstance(dtype, T.IntegerType):
        return F.when(value.rlike(INT_PATTERN), value.try_cast("int"))
    if isinstance(dtype, T.LongType):
        return F.when(value.rlike(INT_PATTERN), value.try_cast("bigint"))
    if isinstance(dtype, T.DoubleType):
        return F.when(value.rlike(DOUBLE_PATTERN), value.try_cast("double"))
    if isinstance(dtype, T.DateType):
        return F.when(value.rlike(DATE_PATTERN), value.try_cast("date"))
    if isinstance(dtype, T.TimestampNTZType):
        return F.when(value.rlike(TIMESTAMP_PATTERN), value.try_cast("timestamp_ntz"))
    raise TypeError(f"no strict conversion for {dtype.simpleString()}")


def day_first_as_iso(value: Column) -> Column:
    """A leading ``dd/MM/yyyy`` written as ``yyyy-MM-dd``; any other text stays as it is."""
    return F.regexp_replace(value, r"^([0-9]{2})/([0-9]{2})/([0-9]{4})(?= |\z)", "$3-$2-$1")


def conversion_failed(value: Column, converted: Column) -> Column:
    """A non-empty value whose conversion gave NULL."""
    return value.isNotNull() & converted.isNull()
