"""Test message decoding and validation. All corrupted messages here are synthetic."""

import json

from tapemill import schemas
from tapemill.operators.messages import decode_trades
from tapemill.operators.trades import is_usable, mark_usable
from tests.builders import NOON_MS, at, messages, get_query_plan, rows, trade

INVALID_PAYLOADS = [
    None,
    b"",
    b"\xff\xfe",
    b'{"symbol":"\xff"}',
    json.dumps(trade())[:-1],
    json.dumps([trade()]),
    "3",
]


def drop_fields(record, *names):
    return {name: value for name, value in record.items() if name not in names}


def test_invalid_payload_decodes_to_nulls(spark):
    decoded_df = mark_usable(decode_trades(messages(spark, INVALID_PAYLOADS)))
    assert rows(decoded_df, *schemas.TRADE.names, "usable") == [
        (*[None] * 9, False)
    ] * len(INVALID_PAYLOADS)


def test_invalid_field_does_not_affect_other_fields(spark):
    payloads = [
        trade(price="10.0"),
        trade(price="NaN"),
        trade(price={"value": 1}),
        json.dumps(trade()).replace('"price": 10.0', '"price": 1e999'),
        trade(event_ts=NOON_MS + 0.0),
        trade(event_ts=2**63),
        trade(event_ts=-1),
        trade(price=-2, conditions="none", venue=[1]),
    ]
    decoded_df = mark_usable(decode_trades(messages(spark, payloads)))
    assert [
        row[1:]
        for row in rows(
            decoded_df, "message_id", "event_ts", "price", "volume", "usable"
        )
    ] == [
        *[(NOON_MS, None, 1.0, False)] * 4,
        *[(None, 10.0, 1.0, False)] * 2,
        (-1, 10.0, 1.0, False),
        (NOON_MS, -2.0, 1.0, True),
    ]


def test_non_string_values_in_string_fields_decode_as_compact_json(spark):
    decoded_df = decode_trades(
        messages(spark, [trade(symbol=12, source={"a": [1, 2]}, key=True)])
    )
    assert rows(decoded_df, "symbol", "source", "key") == [
        ("12", '{"a":[1,2]}', "true")
    ]


def test_filters_do_not_reparse_json(spark, capsys):
    valid_df = decode_trades(messages(spark, [trade()]).repartition(2)).filter(
        is_usable()
    )
    assert get_query_plan(valid_df, capsys).count("from_json(") == 1
