"""DuckDB SQL reference queries for :mod:`tapemill.plans.streams`, with an explicit watermark per delivery."""

from tapemill.plans.common_sql import (
    DECODED_MESSAGES,
    PARKINSON,
    TRADE_VWAP,
    bars_of,
    decoded_messages_sql,
    final_watermark_sql,
    indicators_sql,
    signals_sql,
)


def _delivery_ctes_sql(delivery_expr: str, messages_sql: str = DECODED_MESSAGES) -> str:
    """Build CTEs for ``classified`` messages and ``accepted`` trades, tagging each trade with its first delivery."""
    return f"""
WITH messages AS (SELECT *, {delivery_expr} AS delivery FROM {messages_sql}),
cutoffs AS (
  SELECT delivery, max(max(event_time) FILTER (usable))
           OVER (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 30 SECOND AS cutoff
  FROM messages GROUP BY delivery),
classified AS (
  SELECT *, usable AND coalesce(event_time <= cutoff, false) AS late FROM messages JOIN cutoffs USING (delivery)),
accepted AS (
  SELECT symbol, event_ts, price, volume, event_time, min(delivery) AS delivery
  FROM classified WHERE usable AND NOT late GROUP BY ALL)"""


_BACKLOG_CTES = _delivery_ctes_sql("0")
_HOURLY_CTES = _delivery_ctes_sql("date_trunc('hour', appended_at)")
_SECOND_BARS = bars_of("accepted", 1)
_MINUTE_BARS = bars_of("accepted", 60)
_FINAL_SIGNALS = signals_sql(
    f"(SELECT * FROM {_MINUTE_BARS} WHERE window_end <= {final_watermark_sql('accepted')})"
)

STREAM_MARKET_JOB = f"""{_HOURLY_CTES},
seconds AS (SELECT symbol, date_trunc('minute', window_start) AS window_start, count(*) AS second_bars
            FROM {_SECOND_BARS} GROUP BY 1, 2),
alerts AS (SELECT symbol, ts AS window_start, true AS fired FROM ({_FINAL_SIGNALS}))
SELECT symbol, window_start, open, close, volume, trade_count, second_bars, {PARKINSON} AS vol_1m,
       fired IS TRUE AS signal_stored, fired IS TRUE AS signal_published
FROM {_MINUTE_BARS} JOIN seconds USING (symbol, window_start) LEFT JOIN alerts USING (symbol, window_start)"""

STREAM_BARS_1S = f"{_BACKLOG_CTES} SELECT * EXCLUDE (pct_change_1m) FROM {_SECOND_BARS}"

STREAM_BARS_1M = f"{_BACKLOG_CTES} SELECT * FROM {_MINUTE_BARS}"

STREAM_INDICATORS_1M = f"{_BACKLOG_CTES} {indicators_sql(_MINUTE_BARS)}"

STREAM_SIGNALS_TABLE = f"{_BACKLOG_CTES} {_FINAL_SIGNALS}"

STREAM_SIGNALS_TOPIC = f"""{_BACKLOG_CTES}
SELECT symbol AS message_key, type, symbol, ts,
       coalesce(round(try_cast(pct_change::VARCHAR AS DECIMAL(38, 20)), 6)::DOUBLE, pct_change) AS pct_change,
       close, vwap, volume, src
FROM ({_FINAL_SIGNALS})"""

STREAM_SLIDING_VWAP = f"""{_BACKLOG_CTES}
SELECT symbol, window_start, window_start + INTERVAL 5 MINUTE AS window_end, max(price) AS high, min(price) AS low,
       sum(volume) AS volume, count(*) AS trade_count, {TRADE_VWAP} AS vwap
FROM (SELECT *, date_trunc('minute', event_time) - to_minutes(unnest(range(5))) AS window_start FROM accepted)
GROUP BY 1, 2"""

STREAM_LAST_TRADE = f"""{_BACKLOG_CTES}
SELECT symbol, epoch_ms(event_ts) AS last_time, price AS last_price, volume AS last_volume,
       max(event_ts) OVER () - event_ts AS idle_ms
FROM accepted QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY event_ts DESC, price DESC, volume DESC) = 1"""

STREAM_ACTIVITY_SESSIONS = f"""{_BACKLOG_CTES},
starts AS (
  SELECT *, event_time > lag(event_time) OVER (PARTITION BY symbol ORDER BY event_time) + INTERVAL 30 SECOND AS is_start
  FROM accepted),
spells AS (SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY symbol ORDER BY event_time) AS spell FROM starts)
SELECT symbol, min(event_time) AS first_time, max(event_time) AS last_time, sum(volume) AS volume,
       count(*) AS trade_count, {TRADE_VWAP} AS vwap
FROM spells GROUP BY symbol, spell HAVING last_time + INTERVAL 30 SECOND <= {final_watermark_sql("accepted")}"""

STREAM_TRADES_DEDUPE = f"{_HOURLY_CTES} SELECT * EXCLUDE (delivery) FROM accepted"

STREAM_LATE_DROP = f"""{_HOURLY_CTES}
SELECT *, received - unusable - late - accepted AS repeated
FROM (SELECT delivery AS delivery_hour, cutoff, count(*) AS received, count(*) FILTER (NOT usable) AS unusable,
             count(*) FILTER (late) AS late,
             (SELECT count(*) FROM accepted WHERE accepted.delivery = classified.delivery) AS accepted
      FROM classified GROUP BY delivery, cutoff)"""

STREAM_BAR_CHANGELOG = f"""{_HOURLY_CTES},
timed AS (SELECT *, date_trunc('minute', event_time) AS window_start FROM accepted),
revisions AS (SELECT DISTINCT symbol, window_start, delivery AS delivery_hour FROM timed)
SELECT symbol, window_start, delivery_hour, first(price ORDER BY event_time, price) AS open, max(price) AS high,
       min(price) AS low, last(price ORDER BY event_time, price) AS close, sum(volume) AS volume,
       count(*) AS trade_count, {TRADE_VWAP} AS vwap,
       delivery_hour = max(delivery_hour) OVER (PARTITION BY symbol, window_start) AS is_latest
FROM revisions JOIN timed USING (symbol, window_start) WHERE delivery <= delivery_hour GROUP BY 1, 2, 3"""

STREAM_RESTART_RECOVERY = f"""{_delivery_ctes_sql("appended_at >= TIMESTAMP '2025-03-13 22:00:30'")}
SELECT symbol, window_start, open, high, low, close, volume, trade_count, vwap FROM {_MINUTE_BARS}"""

_FUTURE_FLAGGED_MESSAGES = f"""(
SELECT * REPLACE (usable AND NOT future AS usable)
FROM (SELECT *, usable AND event_ts > epoch_us(appended_at) // 1000 + 30000 AS future
      FROM {decoded_messages_sql("misdated_messages")}))"""

STREAM_FUTURE_TRADE_GUARD = f"""{_delivery_ctes_sql("date_trunc('hour', appended_at)", _FUTURE_FLAGGED_MESSAGES)},
copies AS (
  SELECT symbol, date_trunc('minute', event_time) AS window_start, count(*) FILTER (future) AS future_messages,
         count(*) FILTER (late) AS late_messages
  FROM classified WHERE usable OR future GROUP BY 1, 2)
SELECT copies.*, coalesce(trade_count, 0) AS trade_count, open, close, volume
FROM copies LEFT JOIN {_MINUTE_BARS} USING (symbol, window_start)"""

STREAM_LATE_CORRECTION = f"""{_HOURLY_CTES},
all_trades AS (SELECT DISTINCT symbol, event_ts, price, volume FROM classified WHERE usable),
streamed AS (SELECT symbol, window_start, trade_count AS counted, abs(pct_change_1m) >= 0.01 AS fired FROM {_MINUTE_BARS})
SELECT symbol, window_start, trade_count - coalesce(counted, 0) AS added_trades, open, close, volume, trade_count,
       CASE WHEN abs(pct_change_1m) >= 0.01 THEN if(fired, 'kept', 'raised') ELSE if(fired, 'withdrawn', 'none') END
         AS alert
FROM {bars_of("all_trades", 60)} LEFT JOIN streamed USING (symbol, window_start) WHERE added_trades > 0"""
