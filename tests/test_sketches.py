"""Test that approximate aggregates match exact results within their error bounds."""

import bisect
import random
from collections import defaultdict
from datetime import UTC, datetime, timedelta

from tapemill import schemas
from tapemill.operators import sketches
from tapemill.operators.trades import distinct_trades
from tapemill.plans import trades, trades_sql
from tests.builders import NOON, at, collect_dicts, make_df, rows, trade
from tests.comparison import assert_same_rows


def assert_near_rank(estimate, values, quantile):
    sorted_values = sorted(values)
    tolerance = 0.001 * len(values) + 1
    min_rank = bisect.bisect_left(sorted_values, estimate) + 1
    max_rank = bisect.bisect_right(sorted_values, estimate)
    assert min_rank <= max_rank
    assert min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance


def test_lag_percentiles(spark):
    rng = random.Random(1)
    lags = [int(rng.lognormvariate(8, 2)) - 500 for _ in range(30_000)]
    records = [
        trade(ingest_ts=(NOON + timedelta(milliseconds=lag + 0.9)).isoformat())
        for lag in lags
    ]
    invalid_records = [
        trade(ingest_ts="unknown", source="x"),
        trade(ingest_ts="2025-02-30T00:00:00Z"),
        trade(event_ts=-1),
        {},
    ]
    records += [*invalid_records, trade(source=None)]
    estimates_df = sketches.estimate_ingest_lag(
        make_df(spark, schemas.TRADE, records).repartition(8)
    )
    live, unknown = collect_dicts(estimates_df.orderBy("source"))
    assert (live["event_hour"], live["records"], live["max_lag_ms"]) == (
        NOON,
        len(lags),
        max(lags),
    )
    for name, quantile in (("p50_ms", 0.5), ("p95_ms", 0.95), ("p99_ms", 0.99)):
        assert_near_rank(live[name], lags, quantile)
    assert (unknown["source"], unknown["p99_ms"]) == ("unknown", 0)


def test_size_percentiles(spark):
    rng = random.Random(2)
    ticks = [(rng.uniform(1, 9), rng.paretovariate(1)) for _ in range(30_000)]
    records = [
        trade(0, *tick) for tick in [*ticks, *ticks[:100], (0.0, 5.0), (5.0, -1.0)]
    ]
    [daily_stats] = collect_dicts(
        sketches.estimate_trade_sizes(
            distinct_trades(make_df(spark, schemas.TRADE, records)).repartition(8)
        )
    )
    prices, volumes = zip(*ticks)
    assert (daily_stats["trade_count"], daily_stats["max_volume"]) == (
        len(ticks),
        max(volumes),
    )
    assert_near_rank(daily_stats["price_p50"], prices, 0.5)
    for name, quantile in (
        ("volume_p50", 0.5),
        ("volume_p90", 0.9),
        ("volume_p99", 0.99),
    ):
        assert_near_rank(daily_stats[name], volumes, quantile)


def test_key_repeated_across_hours_counts_once_per_period(spark):
    rng = random.Random(3)
    events = [
        (rng.choice((0, 1, 12)), str(rng.randrange(25_000))) for _ in range(40_000)
    ]
    keys_by_period = defaultdict(list)
    for hour, key in events:
        start = at(60 * hour)
        for period in (
            ("hour", start),
            ("day", start.replace(hour=0)),
            ("all", datetime(1970, 1, 1, tzinfo=UTC)),
        ):
            keys_by_period[period].append(key)
    records = [trade(3_600 * hour, key=key) for hour, key in events]
    estimates = collect_dicts(
        sketches.estimate_distinct_counts(make_df(spark, schemas.TRADE, records))
    )
    assert len(estimates) == len(keys_by_period)
    for row in estimates:
        period_keys = keys_by_period[row["grain"], row["period_start"]]
        assert (row["records"], row["distinct_symbols"]) == (len(period_keys), 1)
        assert abs(row["distinct_keys"] - len(set(period_keys))) <= 0.05 * len(
            set(period_keys)
        )


def test_distinct_counts_include_empty_strings_and_exclude_nulls(spark):
    records = [trade(symbol=symbol, key=None) for symbol in ("", " ", "a", "A", None)]
    counts_df = sketches.estimate_distinct_counts(
        make_df(spark, schemas.TRADE, records)
    )
    assert rows(counts_df, "distinct_keys", "distinct_symbols") == [(0, 4)] * 3


def pair_with_exact_rows(estimates_df, exact_table):
    """Pair each estimated row with its exact row, using the first two columns as the key."""
    key_columns = estimates_df.columns[:2]
    sorted_estimates = estimates_df.toArrow().sort_by(
        [(key, "ascending") for key in key_columns]
    )
    assert_same_rows(
        sorted_estimates.select(key_columns), exact_table.select(key_columns)
    )
    return zip(sorted_estimates.to_pylist(), exact_table.to_pylist())


def test_archive_ingest_lag_within_error_bounds(spark, data_dir, sql):
    for row, exact in pair_with_exact_rows(
        trades.approx_ingest_lag(spark, data_dir), sql(trades_sql.EXACT_INGEST_LAGS)
    ):
        assert (row["records"], row["max_lag_ms"]) == (
            len(exact["lags"]),
            max(exact["lags"]),
        )
        assert_near_rank(row["p95_ms"], exact["lags"], 0.95)


def test_archive_trade_sizes_within_error_bounds(spark, data_dir, sql):
    for row, exact in pair_with_exact_rows(
        trades.approx_trade_size(spark, data_dir), sql(trades_sql.EXACT_TRADE_SIZES)
    ):
        assert (row["trade_count"], row["max_volume"]) == (
            len(exact["volumes"]),
            max(exact["volumes"]),
        )
        assert_near_rank(row["volume_p90"], exact["volumes"], 0.9)
        assert_near_rank(row["price_p50"], exact["prices"], 0.5)


def test_archive_distinct_counts_within_error_bounds(spark, data_dir, sql):
    for row, exact in pair_with_exact_rows(
        trades.approx_distinct_trades(spark, data_dir),
        sql(trades_sql.EXACT_DISTINCT_COUNTS),
    ):
        assert row["records"] == exact["records"]
        for name in ("distinct_keys", "distinct_symbols"):
            assert abs(row[name] - exact[name]) <= max(2, 0.05 * exact[name])
