import json
import math
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from tapemill import schemas
from tapemill.operators import bars, signals
from tapemill.operators.indicators import compute_minute_indicators
from tapemill.operators.trades import distinct_trades, deduplicate_by_key
from tests.builders import (
    MIDNIGHT,
    NOON_MS,
    at,
    bar,
    collect_dicts,
    make_df,
    rows,
    make_signal,
    make_stored_bars,
    trade,
)

TICKS = [(10.0, 1.0), (11.0, 2.0), (9.5, 1.0), (10.5, 3.0)]


def make_trades_df(spark, records):
    return distinct_trades(make_df(spark, schemas.TRADE, records))


@pytest.mark.parametrize(
    ("spacing", "precision", "first", "last"),
    [
        (1.0, "second", 10.0, 10.5),
        (0.1, "second", 9.5, 11.0),
        (0.1, "millisecond", 10.0, 10.5),
    ],
)
def test_aggregates_trades_into_minute_bar(spark, spacing, precision, first, last):
    records = [trade(i * spacing, *tick) for i, tick in enumerate(TICKS)]
    bars_df = bars.build_minute_bars(make_trades_df(spark, records), precision)
    assert rows(
        bars_df,
        "window_start",
        "window_end",
        "open",
        "high",
        "low",
        "close",
        "volume",
        "trade_count",
    ) == [(at(0), at(1), first, 11.0, 9.5, last, 7.0, 4)]
    assert rows(bars_df, "pct_change_1m") == [(last - first) / first]
    assert rows(compute_minute_indicators(bars_df), "vwap_1m", "vol_1m") == [
        approx((73 / 7, 0.088044), abs=1e-6)
    ]


def test_zero_price_and_volume_produce_null_ratios(spark):
    bars_df = bars.build_minute_bars(
        make_trades_df(spark, [trade(0, 0.0, 0.0), trade(1, 5.0, 0.0)])
    )
    assert rows(bars_df, "open", "close", "vwap", "pct_change_1m") == [
        (0.0, 5.0, None, None)
    ]
    assert rows(compute_minute_indicators(bars_df), "vol_1m") == [None]
    assert signals.generate_signals(bars_df).isEmpty()


def test_distinct_trades_drops_invalid_and_duplicate_records(spark):
    invalid_fields = [
        {"type": "Trade"},
        {"symbol": None},
        {"price": math.nan},
        {"volume": math.inf},
        {"event_ts": 2**62},
    ]
    duplicates = [trade(), trade(), trade(source="replay", key=None)]
    valid_df = make_trades_df(
        spark,
        [
            *duplicates,
            trade(price=-1.0),
            {},
            *[trade(5) | field for field in invalid_fields],
        ],
    )
    assert rows(valid_df, "price") == [-1.0, 10.0]


def test_durations_must_be_positive(spark):
    with pytest.raises(ValueError, match="durations"):
        bars.build_bars(make_trades_df(spark, [trade()]), [0])


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 400_000),
            st.integers(-2, 9),
            st.integers(-1, 4),
            st.sampled_from("AB"),
        ),
        min_size=20,
        max_size=80,
    )
)
def test_multi_duration_bars_match_python_reference(spark, ticks):
    durations = (2, 60, 90)
    groups = defaultdict(list)
    for millis, price, volume, symbol in set(ticks):
        for seconds in durations:
            start = at(seconds=millis // 1_000 // seconds * seconds)
            groups[seconds, symbol, start].append((millis // 1_000, price, volume))
    expected = []
    for key, group in groups.items():
        _, prices, volumes = zip(*sorted(group))
        vwap = (
            sum(p * v for p, v in zip(prices, volumes)) / sum(volumes)
            if sum(volumes) > 0
            else None
        )
        expected.append(
            (
                *key,
                prices[0],
                max(prices),
                min(prices),
                prices[-1],
                sum(volumes),
                len(group),
                vwap,
            )
        )

    records = [
        trade(0, price, volume, symbol, event_ts=NOON_MS + millis)
        for millis, price, volume, symbol in ticks
    ]
    bars_df = bars.build_bars(make_trades_df(spark, records + records[::-1]), durations)
    metric_columns = ("open", "high", "low", "close", "volume", "trade_count", "vwap")
    assert rows(
        bars_df, "duration_s", "symbol", "window_start", *metric_columns
    ) == sorted(expected)


def test_deduplicate_by_key_keeps_earliest_ingested_record(spark):
    records = [
        trade(0.1, 1.0, key="k", ingest_ts=None),
        trade(0.2, 2.0, key="k", ingest_ts="a", source=None),
        trade(0.3, 3.0, key="k", ingest_ts="a", source="replay"),
        trade(1.0, 4.0, key="k"),
        trade(2.0, 5.0),
        trade(2.0, 5.0, key=None),
        trade(2.0, 6.0, key=None),
    ]
    deduplicated_df = deduplicate_by_key(make_df(spark, schemas.TRADE, records))
    assert rows(deduplicated_df, "price", "copies") == [
        (3.0, 3),
        (4.0, 1),
        (5.0, 2),
        (6.0, 1),
    ]


def test_daily_rollup_skips_missing_values(spark):
    records = [
        bar(0, 9.0, open=None, vwap=None),
        bar(1, 10.0, high=20.0, volume=3.0),
        bar(2, None, volume=None),
    ]
    [day] = collect_dicts(bars.build_daily_bars(make_stored_bars(spark, records)))
    assert (day["bars"], day["open"], day["close"], day["volume"], day["vwap"]) == (
        3,
        10.0,
        10.0,
        4.0,
        10.0,
    )
    assert day["day_vol"] == approx(math.sqrt(math.log(2) / 4))


def test_signal_threshold_applies_to_unrounded_change(spark):
    prices_by_symbol = {
        "UP": (200.0, 202.0),
        "MISS": (210.0, 212.1),
        "DOWN": (100.0, 99.0),
        "BACK": (100.0, 150.0, 100.0),
    }
    records = [
        trade(second, price, symbol=symbol)
        for symbol, prices in prices_by_symbol.items()
        for second, price in enumerate(prices)
    ]
    signals_df = signals.generate_signals(
        bars.build_minute_bars(make_trades_df(spark, records))
    )
    assert rows(signals_df, "symbol", "ts", "pct_change") == [
        ("DOWN", at(0), -0.01),
        ("UP", at(0), 0.01),
    ]


def test_encode_signals_rounds_values_and_omits_nulls(spark):
    signals_df = make_df(
        spark,
        schemas.SIGNAL,
        [make_signal(pct_change=-0.0123455, volume=0.0, src="test")],
    )
    [(key, value)] = rows(signals.encode_signals(signals_df))
    assert key == "AAA"
    assert list(json.loads(value).items()) == [
        ("type", "pct_change"),
        ("symbol", "AAA"),
        ("ts", "2025-03-06T12:00:00.000Z"),
        ("pct_change", -0.012346),
        ("close", 10.0),
        ("volume", 0.0),
        ("src", "test"),
    ]


def test_threshold_sweep_counts_moves_that_revert(spark):
    records = [
        bar(0, 100.0, high=103.0),
        bar(1, 98.0, open=100.0),
        bar(2, None, open=100.0),
        bar(3, 0.0),
    ]
    sweep_df = signals.sweep_thresholds(make_stored_bars(spark, records), [0.02, 0.05])
    assert rows(sweep_df) == [
        ("AAA", 0.02, 2, 0, 1, 1, 0.5),
        ("AAA", 0.05, 2, 0, 0, 0, 0.0),
    ]


def test_forward_returns_use_last_valid_close_per_horizon(spark):
    closes = {-1: 99.0, 2: 11.0, 4: 0.0, 14: 9.0, 15: 99.0}
    bars_df = make_stored_bars(
        spark, [bar(minute, close, origin=MIDNIGHT) for minute, close in closes.items()]
    )
    signal_records = [
        make_signal(-1, origin=MIDNIGHT, type=""),
        make_signal(-2, origin=MIDNIGHT, type="volume"),
    ]
    returns_df = signals.compute_forward_returns(
        make_df(spark, schemas.SIGNAL, signal_records), bars_df, [1, 5, 15]
    )
    assert rows(
        returns_df, "horizon_min", "exit_start", "forward_return", "outcome"
    ) == [
        (1, None, None, "no_data"),
        (5, at(2, origin=MIDNIGHT), 0.1, "continued"),
        (15, at(14, origin=MIDNIGHT), -0.1, "reversed"),
    ]
