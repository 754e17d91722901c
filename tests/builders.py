"""Test data builders. All symbols, prices and messages are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from tapemill import schemas

MIDNIGHT = datetime(2025, 3, 7, tzinfo=UTC)
NOON = datetime(2025, 3, 6, 12, tzinfo=UTC)
NOON_MS = int(NOON.timestamp()) * 1_000
STORED_BAR = schemas.stored(schemas.MINUTE_BAR)


def at(minutes=0, seconds=0, origin=NOON):
    return origin + timedelta(minutes=minutes, seconds=seconds)


def make_arrow_table(schema, records):
    """Build an Arrow table from dict records, filling missing fields with null."""
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def make_df(spark, schema, records):
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_sorted(df, *columns):
    """Collect rows in the DataFrame's existing order, as tuples or as scalars if one column is given."""
    row_tuples = [
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    ]
    return [row[0] for row in row_tuples] if len(columns) == 1 else row_tuples


def rows(df, *columns):
    """Collect rows like :func:`collect_sorted`, then sort them by value with nulls first."""

    def nulls_first_key(row):
        return [
            (value is not None, value)
            for value in (row if isinstance(row, tuple) else (row,))
        ]

    return sorted(collect_sorted(df, *columns), key=nulls_first_key)


def trade(seconds=0.0, price=10.0, volume=1.0, symbol="AAA", **overrides):
    """Build a valid trade record with an event time ``seconds`` after noon."""
    event_ts = NOON_MS + int(seconds * 1_000)
    return {
        "type": "trade",
        "source": "live",
        "ingest_ts": "2025-03-06T12:00:00+00:00",
        "event_ts": event_ts,
        "symbol": symbol,
        "price": price,
        "volume": volume,
        "conditions": [],
        "key": f"{symbol}|{event_ts}|{price}|{volume}",
        **overrides,
    }


def messages(spark, payloads, **overrides):
    """Build a DataFrame of captured messages numbered from 0. Each payload is a dict, str, bytes or None."""

    def encode_payload(payload):
        text = json.dumps(payload) if isinstance(payload, dict) else payload
        return text.encode() if isinstance(text, str) else text

    records = [
        {
            "message_id": i,
            "topic_partition": 0,
            "topic_offset": i,
            "appended_at": at(seconds=i),
            **overrides,
        }
        | {"value": encode_payload(payload)}
        for i, payload in enumerate(payloads)
    ]
    return make_df(spark, schemas.CAPTURED_MESSAGE, records)


def make_trade_element(**overrides):
    return {"p": 10.5, "s": "AAA", "t": NOON_MS, "v": 3, **overrides}


def make_envelope(*elements):
    return json.dumps({"type": "trade", "data": elements})


def feed_frames(spark, payloads, run_id=1):
    records = [
        {"frame_id": i, "run_id": run_id, "received_at": at(i), "payload": payload}
        for i, payload in enumerate(payloads)
    ]
    return make_df(spark, schemas.FEED_FRAME, records)


def bar(minute=0, close=10.0, symbol="AAA", origin=NOON, **overrides):
    """Build a stored one-minute bar record whose OHLC prices and VWAP all default to ``close``."""
    start = at(minute, origin=origin)
    return {
        "symbol": symbol,
        "bucket_date": start.date(),
        "window_start": start,
        "window_end": start + timedelta(minutes=1),
        **dict.fromkeys(("open", "high", "low", "close", "vwap"), close),
        "volume": 1.0,
        "trade_count": 1,
        "pct_change_1m": 0.0,
        "last_event_ts": start,
        "src": "test",
        "written_at": start,
        **overrides,
    }


def make_stored_bars(spark, records):
    return make_df(spark, STORED_BAR, records)


def make_signal(minute=0, pct_change=0.02, symbol="AAA", origin=NOON, **overrides):
    start = at(minute, origin=origin)
    record = {
        "symbol": symbol,
        "bucket_date": start.date(),
        "ts": start,
        "pct_change": pct_change,
    }
    return {**record, "type": "pct_change", "close": 10.0, **overrides}


def list_data_files(directory):
    """Return the Parquet paths under a directory. Writes create new file names, so equal sets mean no changes."""
    return {str(path) for path in Path(directory).rglob("*.parquet")}


def get_query_plan(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out
