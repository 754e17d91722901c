"""Serialise and deserialise topic messages, each a key and a JSON body with a declared schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapemill import schemas
from tapemill.functions.numbers import is_finite
from tapemill.functions.strict_json import to_json, decode_utf8, with_json_struct


def body(df: DataFrame, schema: StructType) -> Column:
    """Serialise the ``schema`` fields present in ``df`` to JSON, in schema order."""
    return to_json(*[name for name in schema.names if name in df.columns])


def encode(df: DataFrame, key: Column | str, schema: StructType) -> DataFrame:
    """Encode each row as a ``(key, value)`` message."""
    return df.select(key, body(df, schema)).toDF("key", "value")


def decode(messages: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``value`` into one column per ``schema`` field and cast ``key`` to the string ``message_key``.

    No messages are dropped. If the body is not a UTF-8 JSON object, all its fields are null. An invalid
    field is set to null without affecting the others.
    """
    parsed = with_json_struct(messages, "body", decode_utf8(F.col("value")), schema)
    passthrough_columns = [
        name for name in messages.columns if name not in ("key", "value")
    ]
    return parsed.select(
        *passthrough_columns, F.col("key").cast("string").alias("message_key"), "body.*"
    )


def decode_trades(messages: DataFrame) -> DataFrame:
    """Decode messages into trade records. A price or volume that overflows a double is set to null."""
    records = decode(messages, schemas.TRADE)
    return records.withColumns(
        {
            name: F.when(is_finite(F.col(name)), F.col(name))
            for name in ("price", "volume")
        }
    )
