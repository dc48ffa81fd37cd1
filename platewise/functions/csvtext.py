"""Column expressions that turn one line of CSV text into typed values.

Landed files arrive as raw text lines (one row per line).  These helpers split
and type them with built-in Spark functions only, so parsing stays inside the
JVM and whole-stage code generation, and behaves the same whether a query
counts rows or collects them (unlike a CSV reader whose column pruning changes
which rows are malformed).

Rules, shared by every loader in the package:

* a final carriage return is dropped, so CRLF and LF files read alike;
* fields are split on commas outside double quotes; a quoted field loses its
  outer quotes and a doubled quote inside it stands for one quote;
* the token ``NULL`` and the empty field are null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that load as null (after unquoting), as in the stage file format.
NULL_TOKENS = ("", "NULL")

# A comma and the field after it, whose quoted parts may hold commas; one pass over the line.
_FIELD = ',((?:[^",]++|"[^"]*+")*+)'
_QUOTED = '(?s)^"(.*)"\\z'

INTEGER_PATTERN = r"^[+-]?\d+\z"
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"
CENTS_PATTERN = r"^[+-]?(\d+(\.\d{0,2})?|\.\d{1,2})\z"
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"


def strip_cr(line: Column) -> Column:
    """The line without a final carriage return."""
    return F.regexp_replace(line, "\r\\z", "")


def split_fields(line: Column) -> Column:
    """``array<string>`` of the unquoted fields of a CSV line, nulls mapped.

    A line with an unbalanced quote is read as if the quote closed at the end
    of the line, which is how a quote-toggling reader sees it.
    """
    text = strip_cr(line)
    quotes = F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))
    balanced = F.when(quotes % 2 == 1, F.concat(text, F.lit('"'))).otherwise(text)
    raw = F.regexp_extract_all(F.concat(F.lit(","), balanced), F.lit(_FIELD), F.lit(1))

    def unquote(field: Column) -> Column:
        inner = F.regexp_extract(field, _QUOTED, 1)
        value = F.when(field.rlike(_QUOTED), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)
        return F.when(value.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(value)

    return F.transform(raw, unquote)


def field(fields: Column, position: int) -> Column:
    """The field at a 0-based position, null when the line is shorter."""
    return F.get(fields, position)


def parse_long(text: Column) -> Column:
    """BIGINT from an integer literal; null for null or anything else."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_int(text: Column) -> Column:
    """INT from an integer literal; null for null, non-integers or overflow."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def parse_decimal(text: Column, precision: int, scale: int) -> Column:
    """DECIMAL(precision, scale) from a plain decimal literal, rounded half up."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(f"decimal({precision},{scale})"))


def parse_cents(text: Column) -> Column:
    """DECIMAL(18,2) from a literal with at most two decimals."""
    return F.when(text.rlike(CENTS_PATTERN), text.try_cast("decimal(18,2)"))


def parse_date(text: Column) -> Column:
    """DATE from ``yyyy-MM-dd``; null for invalid calendar dates."""
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def unparsed(text: Column, parsed: Column) -> Column:
    """True when a present value failed to parse."""
    return text.isNotNull() & parsed.isNull()
