"""Strict parsers for string columns. Each returns null for malformed input.

Spark's built-in casts and parsers are lenient: they accept ``1e3`` as a decimal, a bare date as a
timestamp and ``[1] junk`` as a string array. Input is therefore validated with a regex first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

# Maximum length of string columns in the summary and forecast tables.
TEXT_LIMIT = 50

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = rf"{_DATE} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_INTEGER = r"-?\d+"
_BASE64 = r"[A-Za-z0-9+/]*+={0,2}"

_SPACE = r"[ \t\r\n]*+"
_ESCAPE = r"""\\(?:["'\\/bfnrt]|u\p{XDigit}{4})"""
_QUOTED = "|".join(rf"{q}(?:[^{q}\\\x00-\x1f]++|{_ESCAPE})*+{q}" for q in "\"'")
_ITEM = rf"(?:{_QUOTED}){_SPACE}"
_STRING_LIST = rf"{_SPACE}\[{_SPACE}(?:{_ITEM}(?:,{_SPACE}{_ITEM})*+)?\]{_SPACE}"


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text)


def truncate_text(text: Column | str, limit: int = TEXT_LIMIT) -> Column:
    """Truncate ``text`` to ``limit`` code points, by default the summary tables' column width."""
    return F.substring(text, 1, limit)


def parse_as(text: Column, data_type: DataType) -> Column:
    """Cast ``text`` to ``data_type``, returning null if it is malformed or out of range."""
    if isinstance(data_type, (TimestampNTZType, TimestampType)):
        text = _null_unless_matches(text, _TIME)
    elif isinstance(data_type, DateType):
        text = _null_unless_matches(text, _DATE)
    elif isinstance(data_type, IntegralType):
        text = _null_unless_matches(text, _INTEGER)
    elif isinstance(data_type, DecimalType):
        integer_pattern = rf"-?\d{{1,{max(data_type.precision - data_type.scale, 1)}}}"
        fraction_pattern = rf"(\.\d{{1,{data_type.scale}}})?" if data_type.scale else ""
        text = _null_unless_matches(text, integer_pattern + fraction_pattern)
    return text.try_cast(data_type)


def parse_string_list(text: Column) -> Column:
    """Parse a JSON list of strings into an array column. Single quotes are allowed."""
    return F.from_json(_null_unless_matches(text, _STRING_LIST), "array<string>")


def decode_base64(text: Column) -> Column:
    """Decode standard, padded base64 into a UTF-8 string."""
    encoded = F.when(F.length(text) % 4 == 0, _null_unless_matches(text, _BASE64))
    return F.try_validate_utf8(F.unbase64(encoded).cast("string"))
