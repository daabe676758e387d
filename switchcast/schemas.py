"""Schemas of the tables that the jobs read and write.

Column names follow the bank's tables: ``tanggal`` is the event time, ``fitur`` the feature
(transaction type), ``isocode`` the message type and ``is_success`` a three-valued outcome label.
All timestamps are timezone-naive.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIME = TimestampNTZType()
AMOUNT = DecimalType(18, 2)
TOTAL_AMOUNT = DecimalType(28, 2)


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def extend_schema(schema: StructType, **types: DataType) -> StructType:
    """Return ``schema`` with additional nullable columns appended."""
    return StructType([*schema, *columns(**types)])


TRANSACTION = columns(
    trx_id=LONG,
    tanggal=TIME,
    fitur=TEXT,
    isocode=INT,
    responcode=TEXT,
    amount=AMOUNT,
    terminal_id=LONG,
    received_at=TIME,
)

SUMMARY = columns(
    trx_date=TIME,
    fitur=TEXT,
    isocode=INT,
    responcode=TEXT,
    total_trx=LONG,
    total_amount=TOTAL_AMOUNT,
    is_success=TEXT,
)

# Summary totals aggregated across response codes, per outcome.
SERIES_TOTALS = StructType([field for field in SUMMARY if field.name != "responcode"])

FORECAST_CONFIG = columns(
    config_id=LONG,
    predict_desc=TEXT,
    is_active=TEXT,
    fitur=TEXT,
    isocode=INT,
    is_success=TEXT,
    query_text=TEXT,
    column_ds=TEXT,
    column_to_predict=TEXT,
)

FORECAST = columns(
    trx_date=TIME,
    fitur=TEXT,
    isocode=INT,
    is_success=TEXT,
    total_trx=DOUBLE,
    total_amount=DOUBLE,
)

JOB_SETTINGS = columns(seq=LONG, key_group=TEXT, key_name=TEXT, key_value=TEXT)

SUMMARY_IMPORT = columns(
    line_id=LONG,
    fitur=TEXT,
    trx_date=TEXT,
    responcode=TEXT,
    isocode=TEXT,
    total_amount=TEXT,
    total_trx=TEXT,
    remark=TEXT,
)

TERMINAL_STATUS = columns(
    report_id=LONG,
    terminal_id=LONG,
    reported_at=TIME,
    serviced_on=DateType(),
    site_note=TEXT,
    cash_level=DOUBLE,
    is_online=BOOLEAN,
    faults=ArrayType(TEXT),
    device=columns(model=TEXT, firmware=TEXT),
    packed=TEXT,
)

SWITCH_MESSAGE = columns(message_id=LONG, body=TEXT)
