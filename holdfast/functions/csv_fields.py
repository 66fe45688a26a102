"""Strict field-level parsing and validation of CSV lines.

Spark's CSV reader is too lenient in some ways and too strict in others: it accepts ``1d`` and ``Infinity`` as numbers,
but supports only one null token and rejects 310.0 as an integer. These expressions validate the lines it would parse
incorrectly. All patterns use possessive quantifiers, so matching takes linear time even on long malformed lines.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens treated as missing values.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "NULL", "null")

_FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+"?)*+)'
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def strip_line_ending(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.rtrim(line, F.lit("\r"))).otherwise(line)


def is_blank(line: Column) -> Column:
    return F.trim(strip_line_ending(line)) == ""


def _unquote(field: Column) -> Column:
    return F.trim(F.regexp_replace(F.trim(field), r'(?s)\A"(.*)"\z', "$1"))


def split_fields(line: Column) -> Column:
    """Split a line on commas outside double quotes, stripping each field's enclosing quotes and surrounding spaces."""
    text = strip_line_ending(line)
    regex_fields = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD_PATTERN)),
        _unquote,
    )
    return F.when(line.contains('"') | line.contains(" "), regex_fields).otherwise(
        F.split(text, ",")
    )


def parse_header(line: Column) -> Column:
    """Parse column names from a header line, stripping any byte-order mark. A blank header yields an empty array."""
    text = F.regexp_replace(line, "\\A\ufeff", "")
    return F.when(is_blank(text), F.array().cast("array<string>")).otherwise(
        split_fields(text)
    )


def is_missing(field: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    return field.isin(*tokens)


def is_integer(field: Column) -> Column:
    """Check whether the field consists of ASCII digits with an optional sign, regardless of magnitude."""
    return field.rlike(_INTEGER_PATTERN)


def is_number(field: Column) -> Column:
    """Check whether the field is a finite ASCII decimal number with an optional sign, fraction and exponent."""
    return F.when(
        field.rlike(_DECIMAL_PATTERN), F.abs(field.try_cast("double")) < float("inf")
    ).otherwise(False)


def parse_bigint(field: Column) -> Column:
    """Parse an integral value such as 310, 310.0 or 3.1e2 as a bigint; return null if invalid or out of range.

    The number is parsed as significant digits times a power of ten, because a cast would silently drop a fractional
    part beyond its precision.
    """
    digits = F.translate(F.regexp_extract(field, r"[0-9.]++", 0), ".", "")
    significant_digits = F.trim(digits, F.lit("0"))
    n_trailing_zeros = F.length(digits) - F.length(F.rtrim(digits, F.lit("0")))
    n_decimals = F.length(F.regexp_extract(field, r"\.([0-9]*+)", 1))
    exponent = F.coalesce(
        F.nullif(F.regexp_extract(field, r"[eE](.++)", 1), F.lit("")), F.lit("0")
    )
    power = exponent.try_cast("double") + n_trailing_zeros - n_decimals
    sign = F.when(field.startswith("-"), "-").otherwise("")
    integer_text = F.concat(
        sign, significant_digits, F.repeat(F.lit("0"), power.try_cast("int"))
    )
    return (
        F.when(is_integer(field), field.try_cast("bigint"))
        .when(~field.rlike(_DECIMAL_PATTERN), None)
        .when(significant_digits == "", 0)
        .when(power.between(0, 18), integer_text.try_cast("bigint"))
    )


def normalize_field(
    field: Column, data_type: Column, missing_tokens: Sequence[str] = MISSING_TOKENS
) -> Column:
    """Normalize a ``data_type`` field for Spark's CSV reader. Return an empty string if missing, or null if invalid."""
    bigint_value = parse_bigint(field)
    return (
        F.when(is_missing(field, missing_tokens), "")
        .when(data_type == "double", F.when(is_number(field), field))
        .when(data_type == "bigint", bigint_value.cast("string"))
        .otherwise(bigint_value.try_cast("int").cast("string"))
    )
