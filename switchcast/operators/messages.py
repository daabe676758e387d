"""Parse and flatten nested switch messages (``message_id`` and a JSON ``body``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchcast.functions.strict_json import json_leaves, json_shape, with_json_fields
from switchcast.functions.text import parse_as
from switchcast.schemas import AMOUNT, INT, TIME

# JSON paths of the transaction fields in a message, and their JSON types.
_TRANSACTION_FIELDS = {
    ("header", "isocode"): float,
    ("header", "tanggal"): str,
    ("trx", "fitur"): str,
    ("trx", "responcode"): str,
    ("trx", "amount"): str,
}

_INVALID_JSON_REASON = "body is not JSON"


def _repartition_for_parsing(messages: DataFrame) -> DataFrame:
    """Repartition across all cores if the input partitions would use at most half of them.

    JSON compresses well, so even a few input splits can take a lot of parsing.
    """
    num_cores = messages.sparkSession.sparkContext.defaultParallelism
    return (
        messages.repartition(num_cores)
        if 2 * messages.rdd.getNumPartitions() <= num_cores
        else messages
    )


def parse(messages: DataFrame, separator: str = ".") -> DataFrame:
    """Parse each message into ``leaves``. Malformed ones keep their body and get a ``reason``."""
    parsed_df = _repartition_for_parsing(messages).withColumn(
        "leaves", json_leaves("body", separator)
    )
    is_malformed = F.isnull("leaves")
    return parsed_df.withColumns(
        {
            "body": F.when(is_malformed, F.col("body")),
            "reason": F.when(is_malformed, _INVALID_JSON_REASON),
        }
    )


def explode_leaves(parsed_df: DataFrame) -> DataFrame:
    """Return one row per message and leaf, with its path of object keys and array indices."""
    is_number = F.col("leaf_type") == "number"
    return parsed_df.select("message_id", F.inline("leaves")).select(
        "message_id",
        "path",
        "leaf_type",
        F.when(~is_number, F.col("value")).alias("text_value"),
        F.when(is_number, F.col("value").cast("double")).alias("number_value"),
    )


def to_leaf_maps(parsed_df: DataFrame) -> DataFrame:
    """Return one row per valid message, with ``leaves`` as a map sorted by path."""
    entries = F.transform(
        F.sort_array("leaves"),
        lambda leaf: F.struct(leaf["path"], leaf.dropFields("path")),
    )
    valid_df = parsed_df.filter(F.isnotnull("leaves"))
    return valid_df.select("message_id", F.map_from_entries(entries).alias("leaves"))


def flatten(messages: DataFrame, separator: str = ".") -> DataFrame:
    """Parse the messages and flatten the valid ones with :func:`explode_leaves`."""
    return explode_leaves(parse(messages, separator))


def profile_json_paths(messages: DataFrame) -> DataFrame:
    """Count the occurrences of each path and type, and the messages that contain it.

    Each message emits each of its paths once, so counting messages needs no distinct aggregate.
    """
    return (
        _repartition_for_parsing(messages)
        .select(F.inline(json_shape("body")))
        .groupBy("path", "leaf_type")
        .agg(F.sum("leaves").alias("leaf_count"), F.count("*").alias("message_count"))
    )


def to_transactions(messages: DataFrame) -> DataFrame:
    """Map messages to the log's columns. Invalid ones keep their body and get a ``reason``."""
    fields = F.col("fields")
    event_time = parse_as(fields["tanggal"], TIME)
    isocode = fields["isocode"].try_cast(INT)
    reason = F.when(fields.isNull(), _INVALID_JSON_REASON).when(
        event_time.isNull(), "tanggal invalid"
    )
    parsed_df = with_json_fields(
        _repartition_for_parsing(messages), "body", _TRANSACTION_FIELDS
    )
    return parsed_df.select(
        "message_id",
        event_time.alias("tanggal"),
        "fields.fitur",
        F.when(isocode == fields["isocode"], isocode).alias("isocode"),
        "fields.responcode",
        parse_as(fields["amount"], AMOUNT).alias("amount"),
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("body")).alias("body"),
    )
