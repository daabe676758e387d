"""Prepare rows for a target table: clean values, conform to its schema and detect invalid rows."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from switchcast.functions.text import TEXT_LIMIT, truncate_text, parse_as
from switchcast.functions.timegrid import floor_time

# The minimum date that a SQL Server datetime column accepts. Terminals report earlier dates as
# placeholders.
EARLIEST_DATE = date(1753, 1, 1)

# Metadata key for a target column's maximum string length.
MAX_LENGTH = "max_length"

_NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)


def column_named(name: str) -> Column:
    """Return the column ``name``, quoted so that dots (as in flattened paths) are taken literally."""
    return F.col("`" + name.replace("`", "``") + "`")


def clean_value(
    value: Column,
    data_type: DataType,
    text_limit: int = TEXT_LIMIT,
    min_date: date = EARLIEST_DATE,
) -> Column:
    """Apply the cleaning rule for ``data_type``. Nulls and types without a rule are unchanged."""
    if isinstance(data_type, StringType):
        return truncate_text(value, text_limit)
    if isinstance(data_type, (FloatType, DoubleType)):
        return F.nanvl(value, F.lit(0).cast(data_type))
    if isinstance(data_type, _NESTED_TYPES):
        return F.to_json(value, {"ignoreNullFields": "false"})
    if isinstance(data_type, TimestampNTZType):
        truncated = floor_time(value, timedelta(seconds=1))
    elif isinstance(data_type, TimestampType):
        truncated = F.date_trunc("second", value)
    elif isinstance(data_type, DateType):
        truncated = value
    else:
        return value
    return F.when(value >= F.lit(str(min_date)).cast(data_type), truncated)


def normalize_values(
    df: DataFrame, text_limit: int = TEXT_LIMIT, min_date: date = EARLIEST_DATE
) -> DataFrame:
    """Clean every column according to its data type.

    Strings are truncated, NaN becomes 0, timestamps are truncated to seconds, dates before
    ``min_date`` become null, and nested values are serialized to JSON.
    """
    cleaned = [
        clean_value(column_named(field.name), field.dataType, text_limit, min_date)
        for field in df.schema
    ]
    return df.select(cleaned).toDF(*df.columns)


def conform_to_schema(df: DataFrame, target: StructType) -> DataFrame:
    """Conform ``df`` to the target's columns, order and types. Name matching is case-sensitive.

    Extra columns are dropped, and missing columns are filled with null.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    if list(source_types.items()) == [(field.name, field.dataType) for field in target]:
        return df
    values = {
        name: column_named(name) if name in source_types else F.lit(None)
        for name in target.names
    }
    return df.select([values[f.name].cast(f.dataType).alias(f.name) for f in target])


class TargetSchemaValidator:
    """Validates rows of a source schema against a target schema and converts their values.

    A value is ``missing`` if it is null in a required column or is a blank string for a non-string
    column, ``invalid`` if it cannot be cast to the target type, and ``too_long`` if it exceeds the
    column's maximum length. ``required`` lists columns that need a value even though they are
    nullable in the target. Values that need no parsing are cleaned first, unless ``clean`` is false.
    """

    def __init__(
        self,
        source: StructType,
        target: StructType,
        required: Collection[str] = (),
        clean: bool = True,
    ) -> None:
        self._rules = {
            field.name: _build_column_rule(
                source[field.name], field, field.name in required, clean
            )
            for field in target
            if field.name in source.names
        }
        if not self._rules:
            raise ValueError(f"the target has none of the columns {source.names}")
        self._faults = {
            name: F.coalesce(*rule.faults)
            for name, rule in self._rules.items()
            if rule.faults
        }

    @property
    def can_refuse(self) -> bool:
        """Whether any row can be rejected. False if the schemas alone guarantee validity."""
        return bool(self._faults)

    def accepted(self, df: DataFrame) -> DataFrame:
        """Return the valid rows, cleaned and projected to the columns shared with the target."""
        values = [rule.value.alias(name) for name, rule in self._rules.items()]
        if not self.can_refuse:
            return self._read(df).select(values)
        is_valid = F.coalesce(*self._faults.values()).isNull()
        return self._read(df).select(_filter_via_generator(is_valid, values))

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return the invalid rows unchanged, with a ``reason`` column listing each validation error."""
        messages = [
            F.concat(F.lit(f"{name} "), error) for name, error in self._faults.items()
        ]
        validated_df = self._read(df).withColumn("reason", F.concat_ws(", ", *messages))
        output_columns = [*map(column_named, df.columns), F.col("reason")]
        return validated_df.select(
            _filter_via_generator(F.col("reason") != "", output_columns)
        )

    def faults(self, df: DataFrame, *id_columns: str) -> DataFrame:
        """Return one row per rejected value: ``id_columns``, ``column_name``, ``raw_value``, ``reason``."""
        error_structs = [
            F.struct(
                F.lit(name).alias("column_name"),
                column_named(name).cast("string").alias("raw_value"),
                self._faults.get(name, F.lit(None).cast("string")).alias("reason"),
            )
            for name in self._rules
        ]
        validated_df = self._read(df).select(
            *id_columns, F.inline(F.array(error_structs))
        )
        return validated_df.dropna(subset="reason")

    def _read(self, df: DataFrame) -> DataFrame:
        return df.select("*", *[rule.reading for rule in self._rules.values()])


class _ColumnRule(NamedTuple):
    """A column's expensive parse or clean expression (``reading``), reused by ``value`` and ``faults``."""

    reading: Column
    value: Column
    faults: list[Column]


def _build_column_rule(
    source: StructField, target: StructField, required: bool, clean: bool
) -> _ColumnRule:
    is_required = required or not target.nullable
    raw = column_named(source.name)
    target_type = target.dataType
    parsed_name = f"{source.name} as read"
    parsed = column_named(parsed_name)
    is_string_target = isinstance(target_type, StringType)

    if isinstance(source.dataType, StringType) and not is_string_target:
        value = clean_value(parsed, target_type)
        is_rejected = (
            value.isNull() if is_required else value.isNull() & raw.isNotNull()
        )
        error = F.when(
            is_rejected, F.when(F.trim(raw) != "", "invalid").otherwise("missing")
        )
        return _ColumnRule(
            parse_as(F.trim(raw), target_type).alias(parsed_name), value, [error]
        )

    value, errors = parsed.try_cast(target_type), []
    if source.dataType != target_type:
        errors.append(F.when(parsed.isNotNull() & value.isNull(), "invalid"))
    if is_required:
        errors.append(F.when(parsed.isNull(), "missing"))
    if MAX_LENGTH in target.metadata:
        errors.append(F.when(F.length(value) > target.metadata[MAX_LENGTH], "too_long"))
    keep_nested = isinstance(source.dataType, _NESTED_TYPES) and not is_string_target
    cleaned = raw if keep_nested or not clean else clean_value(raw, source.dataType)
    return _ColumnRule(cleaned.alias(parsed_name), value, errors)


def _filter_via_generator(condition: Column, columns: list[Column]) -> Column:
    """Filter with a generator, since predicate pushdown would duplicate every parse expression."""
    return F.inline(F.when(condition, F.array(F.struct(columns))))
