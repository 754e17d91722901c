"""DuckDB reference queries for :mod:`tapemill.plans.bars`."""

from tapemill.plans.common_sql import (
    ARCHIVED_TRADES,
    bars_of,
    indicators_sql,
    signals_sql,
)

_MINUTE_BARS = bars_of(ARCHIVED_TRADES, 60)

BARS_1S = f"SELECT * EXCLUDE (pct_change_1m) FROM {bars_of(ARCHIVED_TRADES, 1)}"

BARS_1S_MILLISECOND = f"SELECT * EXCLUDE (pct_change_1m, src) FROM {bars_of(ARCHIVED_TRADES, 1, tick_ms=1)}"

BARS_1M = f"SELECT * FROM {_MINUTE_BARS}"

BARS_MULTI_DURATION = " UNION ALL ".join(
    f"SELECT {duration_s} AS duration_s, * EXCLUDE (bucket_date, pct_change_1m, last_event_ts, src)"
    f" FROM {bars_of(ARCHIVED_TRADES, duration_s)}"
    for duration_s in (300, 900, 3600, 86400)
)

INDICATORS_1M = indicators_sql(_MINUTE_BARS)

SIGNALS_1M = signals_sql(_MINUTE_BARS)

TIME_PRECISION_BIAS = f"""
SELECT symbol, bucket_date, count(*) AS bars,
       count(*) FILTER (open_differs) AS open_differs, count(*) FILTER (close_differs) AS close_differs,
       count(*) FILTER (coarse AND fine) AS fires_both, count(*) FILTER (coarse AND NOT fine) AS fires_coarse_only,
       count(*) FILTER (fine AND NOT coarse) AS fires_fine_only
FROM (SELECT symbol, c.bucket_date, c.open <> f.open AS open_differs, c.close <> f.close AS close_differs,
             coalesce(abs(c.pct_change_1m) >= 0.01, false) AS coarse,
             coalesce(abs(f.pct_change_1m) >= 0.01, false) AS fine
      FROM {_MINUTE_BARS} c JOIN {bars_of(ARCHIVED_TRADES, 60, tick_ms=1)} f USING (symbol, window_start))
GROUP BY 1, 2"""
