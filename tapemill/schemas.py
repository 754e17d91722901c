"""Explicit schemas for all record types. No schema is inferred from data."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
BYTES = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampType()


def record(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``fields``, all nullable."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields of ``schema``."""
    return StructType([schema[name] for name in names])


def stored(schema: StructType) -> StructType:
    """Return ``schema`` with ``written_at`` appended, the last-write timestamp used for TTL expiry."""
    return record(schema, written_at=TIME)


# Raw feed inputs.
FEED_FRAME = record(frame_id=LONG, run_id=LONG, received_at=TIME, payload=TEXT)
PRODUCER_RUN = record(run_id=LONG, started_at=TIME, symbols=TEXT)
REPLAY_LINE = record(line_id=LONG, file_name=TEXT, line_no=LONG, payload=TEXT)

# Store tables.
_WINDOW = record(symbol=TEXT, bucket_date=DATE, window_start=TIME, window_end=TIME)
_ACTIVITY = record(volume=DOUBLE, trade_count=LONG, vwap=DOUBLE)
_OHLCV = record(record(open=DOUBLE, high=DOUBLE, low=DOUBLE, close=DOUBLE), _ACTIVITY)

BAR = record(_WINDOW, _OHLCV, last_event_ts=TIME, src=TEXT)
MINUTE_BAR = record(_WINDOW, _OHLCV, pct_change_1m=DOUBLE, last_event_ts=TIME, src=TEXT)
INDICATOR = record(_WINDOW, vwap_1m=DOUBLE, vol_1m=DOUBLE)
SIGNAL = record(
    symbol=TEXT,
    bucket_date=DATE,
    ts=TIME,
    type=TEXT,
    pct_change=DOUBLE,
    close=DOUBLE,
    vwap=DOUBLE,
    volume=DOUBLE,
    src=TEXT,
)
RAW_TRADE = record(
    symbol=TEXT,
    bucket_date=DATE,
    event_time=TIME,
    price=DOUBLE,
    volume=DOUBLE,
    key=TEXT,
)
SLIDING_WINDOW = record(_WINDOW, record(high=DOUBLE, low=DOUBLE), _ACTIVITY)
LAST_TRADE = record(symbol=TEXT, last_time=TIME, last_price=DOUBLE, last_volume=DOUBLE)

# Append-only stream outputs.
CLEAN_TRADE = record(
    symbol=TEXT, event_ts=LONG, price=DOUBLE, volume=DOUBLE, event_time=TIME
)
ACTIVITY_SESSION = record(
    record(symbol=TEXT, first_time=TIME, last_time=TIME), _ACTIVITY
)

# Topic messages and their JSON payloads.
MESSAGE = record(
    topic_partition=LONG, topic_offset=LONG, appended_at=TIME, key=BYTES, value=BYTES
)
HEADERS = ArrayType(record(key=TEXT, value=BYTES))
MESSAGE_WITH_HEADERS = record(MESSAGE, headers=HEADERS)
CAPTURED_MESSAGE = record(record(message_id=LONG), MESSAGE)
TRADE = record(
    type=TEXT,
    source=TEXT,
    ingest_ts=TEXT,
    event_ts=LONG,
    symbol=TEXT,
    price=DOUBLE,
    volume=DOUBLE,
    conditions=ArrayType(TEXT),
    key=TEXT,
)
REJECT = record(
    origin=TEXT,
    record_id=LONG,
    file_name=TEXT,
    line_no=LONG,
    element_no=INT,
    reason=TEXT,
    payload=TEXT,
)
SIGNAL_MESSAGE = select_fields(
    SIGNAL, "type", "symbol", "ts", "pct_change", "close", "vwap", "volume", "src"
)
BAR_MESSAGE = record(
    **{f.name: TEXT if f.dataType in (DATE, TIME) else f.dataType for f in MINUTE_BAR}
)
BAR_UPDATE = record(
    update_id=LONG, symbol=TEXT, window_start=TIME, emitted_at=TIME, payload=TEXT
)

READ_REQUEST = record(
    request_id=LONG,
    requested_at=TIME,
    endpoint=TEXT,
    symbol=TEXT,
    date_text=TEXT,
    row_limit=INT,
    field_name=TEXT,
    signal_type=TEXT,
    min_abs=DOUBLE,
    range_start=TIME,
    range_end=TIME,
)
