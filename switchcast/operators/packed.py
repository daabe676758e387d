"""Decode packed columns, which store several fields as base64 of colon-separated UTF-8 text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchcast.functions.text import decode_base64


def unpack_fields(df: DataFrame, key_col: str, packed_col: str) -> DataFrame:
    """Return one row per key and field. Empty fields are kept so the text can be reconstructed."""
    fields = F.split(decode_base64(F.col(packed_col)), ":", -1)
    return df.select(key_col, F.posexplode(fields).alias("field_index", "field_value"))


def find_undecodable_values(df: DataFrame, key_col: str, packed_col: str) -> DataFrame:
    """Return the non-null values that :func:`unpack_fields` cannot decode, with a ``reason``."""
    value = F.col(packed_col)
    invalid_df = df.filter(value.isNotNull() & decode_base64(value).isNull())
    return invalid_df.select(
        key_col,
        packed_col,
        F.lit(f"{packed_col} is not base64 of UTF-8").alias("reason"),
    )
