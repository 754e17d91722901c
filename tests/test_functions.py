import json
import math
import random
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from tapemill import schemas
from tapemill.functions import clock, market, numbers, strict_json, text
from tests.builders import make_df, collect_sorted


def apply_column_function(spark, function, data_type, values):
    input_df = make_df(
        spark, schemas.record(value=data_type), [{"value": value} for value in values]
    )
    return collect_sorted(input_df, function(F.col("value")))


def test_shortest_text_matches_python_repr(spark):
    rng = random.Random(1)
    values = [
        0.0,
        7.0,
        100.0,
        -2.5,
        1e-3,
        1e-4,
        9.9e-5,
        5e-5,
        1e7,
        1.2e7,
        1e15,
        1e16,
        2e23,
        -8.4828e21,
        1e300,
        1e-300,
    ]
    values += [rng.choice((-1, 1)) * 10 ** rng.uniform(-12, 16) for _ in range(5_000)]
    values += [
        float(f"{rng.randint(1, 99_999)}e{rng.randint(-30, 30)}") for _ in range(5_000)
    ]
    assert apply_column_function(
        spark, numbers.shortest_text, schemas.DOUBLE, values
    ) == [repr(value) for value in values]


def test_parse_number_accepts_only_decimal_literals(spark):
    valid = {"1.5": 1.5, "-2": -2.0, "+.5": 0.5, "3.": 3.0, " 1e3 ": 1000.0}
    invalid = ["", "n/a", "NaN", "Infinity", "1d", "0x10", "1,5", "true", None]
    assert apply_column_function(
        spark, numbers.parse_number, schemas.TEXT, [*valid, *invalid]
    ) == [*valid.values(), *[None] * len(invalid)]


def test_is_finite(spark):
    values = [0.0, -1e308, math.inf, -math.inf, math.nan, None]
    assert apply_column_function(spark, numbers.is_finite, schemas.DOUBLE, values) == [
        True,
        True,
        False,
        False,
        False,
        None,
    ]


def test_event_time_truncates_to_seconds_and_is_null_when_out_of_range(spark):
    values = [
        0,
        1_999,
        clock.MAX_EPOCH_MS,
        clock.MAX_EPOCH_MS + 1,
        -1,
        2**63 - 1,
        -(2**63),
    ]
    seconds = apply_column_function(
        spark,
        lambda millis: F.unix_seconds(clock.event_time(millis)),
        schemas.LONG,
        values,
    )
    assert seconds == [0, 1, clock.MAX_EPOCH_MS // 1_000, None, None, None, None]


def test_event_time_rejects_unknown_precision(spark):
    with pytest.raises(ValueError, match="precision"):
        clock.event_time(F.lit(0), "minute")


def test_utc_date_and_text_are_unaffected_by_dst_transition(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 5, 999_999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
    ]
    assert apply_column_function(spark, clock.utc_date, schemas.TIME, timestamps) == [
        date(2025, 3, 9),
        date(1969, 12, 31),
    ]
    assert apply_column_function(
        spark, clock.utc_text, schemas.TIME, [*timestamps, None]
    ) == [
        "2025-03-09T02:30:05Z",
        "1969-12-31T23:59:59Z",
        None,
    ]


def test_parse_date_requires_valid_iso_date(spark):
    invalid = [
        "2025-02-29",
        "2025-3-6",
        "06/03/2025",
        "2025-03-06T00:00:00",
        " 2025-03-06",
        "2025-03-06\n",
        "0000-01-01",
    ]
    parsed = apply_column_function(
        spark, clock.parse_date, schemas.TEXT, ["2024-02-29", *invalid]
    )
    assert parsed == [date(2024, 2, 29), *[None] * len(invalid)]


def test_parse_instant_requires_utc_offset(spark):
    values = [
        "2025-03-06T12:00:00Z",
        "2025-03-06T13:30:00.25+01:30",
        "2025-03-06T12:00:00",
        "2025-03-06T25:00:00Z",
    ]
    assert apply_column_function(spark, clock.parse_instant, schemas.TEXT, values) == [
        datetime(2025, 3, 6, 12, tzinfo=UTC),
        datetime(2025, 3, 6, 12, 0, 0, 250_000, UTC),
        None,
        None,
    ]


def test_is_symbol_validates_format(spark):
    valid = ["BRK.B", "BF-B", "A" * 20]
    invalid = ["X:Y", "A1", "A" * 21, "", "aaa", "AAA\n", " AAA"]
    assert apply_column_function(
        spark, market.is_symbol, schemas.TEXT, valid + invalid
    ) == [True] * len(valid) + [False] * len(invalid)


def test_strip_trims_ascii_and_unicode_whitespace(spark):
    assert apply_column_function(
        spark, text.strip, schemas.TEXT, [" \ta b\r\n", " a　", " "]
    ) == ["a b", "a", ""]


# Synthetic, deliberately malformed JSON.
MALFORMED_JSON = ['{"a":1', '{"a":1}x', '{"a":1}}', '{"a":1}]', '{"a":1},{"a":2}']
MALFORMED_JSON += ["{'a':1}", '{"a":NaN}', '{"a":1,}', "", None]
MALFORMED_JSON += ['{"a":1},1]', '{"a":1},null] junk', '{"a":1},{"_seal":0}]']


def test_json_parsers_require_single_complete_document(spark):
    payloads = [' {"a":1}\n', '[{"a":1}]', "null", *MALFORMED_JSON]
    input_df = make_df(
        spark,
        schemas.record(text=schemas.TEXT),
        [{"text": value} for value in payloads],
    )
    struct_df = strict_json.with_json_struct(
        input_df, "parsed", F.col("text"), schemas.record(a=schemas.LONG)
    )
    variant_df = strict_json.with_json_variant(input_df, "parsed", F.col("text"))
    assert collect_sorted(struct_df, "parsed.a") == [
        1,
        None,
        None,
        *[None] * len(MALFORMED_JSON),
    ]
    assert collect_sorted(variant_df, F.to_json("parsed")) == [
        '{"a":1}',
        '[{"a":1}]',
        "null",
        *[None] * len(MALFORMED_JSON),
    ]


def test_json_parsers_match_python_on_corrupted_payloads(spark):
    # Generate every truncation and many single-character corruptions of a synthetic message.
    valid_json = '{"type":"trade","source":{"a":[1,true]},"price":1.5,"volume":[2],"conditions":["R1",null],"key":"abc"}'
    offsets = range(len(valid_json) + 1)
    payloads = {valid_json[:end] for end in offsets}
    payloads |= {
        valid_json[:i] + char + valid_json[i + skip :]
        for i in offsets
        for char in '{}[],:"x.'
        for skip in (0, 1)
    }

    def is_json(candidate):
        try:
            return json.loads(candidate) is not None
        except ValueError:
            return False

    input_df = make_df(
        spark,
        schemas.record(text=schemas.TEXT),
        [{"text": candidate} for candidate in payloads],
    )
    struct_df = strict_json.with_json_struct(
        input_df, "parsed", F.col("text"), schemas.TRADE
    )
    variant_df = strict_json.with_json_variant(input_df, "parsed", F.col("text"))
    for parsed_df in (struct_df, variant_df):
        assert set(
            collect_sorted(parsed_df.filter(F.col("parsed").isNotNull()), "text")
        ) == set(filter(is_json, payloads))
