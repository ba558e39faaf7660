"""Decode topic messages into typed rows and encode them back. Works on both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from cartwheel.functions import strict_json
from cartwheel.functions.columns import expand_struct, first_matching_label
from cartwheel.functions.times import from_iso
from cartwheel.schemas import LEGACY_ORDER_MESSAGE_SCHEMA, ORDER_MESSAGE_SCHEMA

_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "true",
}


def decode_messages(
    messages: DataFrame, schema: str = ORDER_MESSAGE_SCHEMA, keep: tuple = ()
) -> DataFrame:
    """Decode each message into a row with its msg_offset, the ``schema`` fields and the message columns in ``keep``.

    No rows are dropped or cleaned. Malformed messages yield nulls, and ``*_time`` fields are parsed as timestamps.
    """
    decoded = messages.select(
        "msg_offset",
        expand_struct(strict_json.decode(col("value"), f"struct<{schema}>")),
        *keep,
    )
    time_columns = [
        name
        for name, data_type in decoded.dtypes
        if name.endswith("_time") and data_type == "string"
    ]
    return decoded.withColumns({name: from_iso(name) for name in time_columns})


def decode_legacy_messages(
    messages: DataFrame, schema: str = LEGACY_ORDER_MESSAGE_SCHEMA
) -> DataFrame:
    """Apply ``decode_messages`` with a legacy schema in which ``items`` is an integer.

    Most producers now send an array in that field, and a type mismatch triples the cost of decoding a message. The
    field is therefore read as a string first, and parsed as an integer only where it looks numeric.
    """
    decoded = decode_messages(
        messages, schema.replace("items int", "items string"), keep=("value",)
    )
    items_as_int = strict_json.decode(col("value"), "struct<items: int>")["items"]
    return decoded.withColumn(
        "items", when(col("items").rlike(r"^-?\d"), items_as_int)
    ).drop("value")


def encode_messages(orders: DataFrame) -> DataFrame:
    """Serialize each order as a JSON message keyed by order id, preserving its offset. Null fields are omitted."""
    payload = struct(*[name for name in orders.columns if name != "msg_offset"])
    return orders.select(
        "msg_offset",
        current_timestamp().alias("arrived_at"),
        col("order_id").alias("msg_key"),
        to_json(payload, _JSON_OPTIONS).alias("value"),
    )


def find_invalid_messages(messages: DataFrame) -> DataFrame:
    """Return the raw messages that cannot be decoded or lack a valid event time, with the first matching ``reason``."""
    value, decoded = col("value"), col("decoded")
    decode_error = first_matching_label(
        empty=value.isNull() | ~value.rlike(r"[^ \t\r\n]"),
        malformed=~strict_json.is_json(value),
        not_object=lit(True),
    )
    reason = when(decoded.isNull(), decode_error).when(
        from_iso(decoded["event_time"]).isNull(), "bad_event_time"
    )
    return (
        messages.select(
            "*",
            expand_struct(
                struct(
                    strict_json.decode(value, "struct<event_time: string>").alias(
                        "decoded"
                    )
                )
            ),
        )
        .select("msg_offset", "arrived_at", "value", reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )


def choose_by_offset(choices: range, salt: str) -> Column:
    """Pick a value from ``choices`` roughly uniformly by hashing the message offset, so replays are deterministic."""
    return choices.start + pmod(xxhash64("msg_offset", lit(salt)), lit(len(choices)))
