"""DuckDB SQL reference queries for :mod:`tapemill.plans.trades`, with exact baselines for its approximate plans."""

from tapemill.plans.common_sql import (
    ARCHIVED_TRADES,
    DECODED_MESSAGES,
    IN_TIME_RANGE,
    JSON_NUMBER,
    MESSAGE_BODIES,
    TRADE_KEY,
    USABLE_RECORDS,
    bars_of,
    violations_sql,
)

MESSAGE_DECODE = f"SELECT * EXCLUDE (appended_at) FROM {DECODED_MESSAGES}"

_NON_NEGATIVE_NUMBER_RULE = (
    f"{{kind}} IN {JSON_NUMBER} AND try_cast({{text}} AS DOUBLE) >= 0"
)

TRADE_CONTRACT_CHECK = violations_sql(
    MESSAGE_BODIES,
    "message_id",
    {
        "type": "{text} = 'trade'",
        "source": "{text} IN ('live', 'replay')",
        "ingest_ts": "{kind} = 'VARCHAR'",
        "event_ts": f"{_NON_NEGATIVE_NUMBER_RULE} AND try_cast({{text}} AS DOUBLE) {IN_TIME_RANGE}"
        " AND try_cast({text} AS DOUBLE) % 1 = 0",
        "symbol": "{kind} = 'VARCHAR' AND regexp_full_match({text}, '[A-Z.-]{{1,20}}')",
        "price": _NON_NEGATIVE_NUMBER_RULE,
        "volume": _NON_NEGATIVE_NUMBER_RULE,
        "conditions": "{kind} = 'ARRAY' AND len([t FOR t IN json_type(body, '$.conditions[*]') IF t <> 'VARCHAR']) = 0",
        "key": "{kind} = 'VARCHAR' AND length({text}) >= 3",
    },
    optional="conditions",
    unfit="bad",
)

TOPIC_OFFSET_AUDIT = """
SELECT topic_partition, count(*) AS messages, min(topic_offset) AS first_offset, max(topic_offset) AS last_offset,
       count(*) FILTER (missing > 0) AS gaps,
       max(topic_offset) - min(topic_offset) + 1 - count(*) AS lost_messages,
       greatest(max(missing), 0) AS longest_gap, count(*) FILTER (key IS NULL) AS null_keys,
       max(key_messages) AS top_key_messages
FROM (SELECT *, count(key) OVER (PARTITION BY topic_partition, key) AS key_messages,
             lead(topic_offset) OVER (PARTITION BY topic_partition ORDER BY topic_offset) - topic_offset - 1 AS missing
      FROM trade_messages)
GROUP BY 1"""

LATENESS_ALLOWANCE_SWEEP = f"""
WITH arrivals AS (
  SELECT symbol, event_ts // 1000 AS second, min(appended_at) AS arrival
  FROM {DECODED_MESSAGES} WHERE usable GROUP BY symbol, event_ts, price, volume),
delays AS (
  SELECT symbol, second // 60 AS minute,
         max(second) OVER (ORDER BY epoch_us(arrival) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - second AS behind
  FROM arrivals)
SELECT allowance_s, (SELECT count(*) FROM delays) AS total_trades,
       (SELECT count(*) FROM delays WHERE behind >= allowance_s) AS at_risk_trades,
       (SELECT count(DISTINCT (symbol, minute)) FROM delays WHERE behind >= allowance_s) AS at_risk_bars
FROM unnest([5, 10, 30, 60, 300, 3600]) allowances(allowance_s)"""

TRADES_DEDUPE = f"""
SELECT key, event_time, symbol, event_ts, price, volume, source, ingest_ts,
       count(*) OVER (PARTITION BY key, event_time) AS copies
FROM (SELECT * REPLACE (coalesce(key, {TRADE_KEY}) AS key), epoch_ms(event_ts // 1000 * 1000) AS event_time
      FROM {USABLE_RECORDS})
QUALIFY row_number() OVER (PARTITION BY key, event_time
                           ORDER BY ingest_ts NULLS LAST, source NULLS LAST, event_ts, symbol, price, volume) = 1"""

TRADE_KEY_AUDIT = f"""
WITH shared AS (
  SELECT key FROM {USABLE_RECORDS} WHERE key IS NOT NULL
  GROUP BY key HAVING count(DISTINCT (symbol, event_ts, price, volume)) > 1)
SELECT symbol, sum(records)::BIGINT AS records, count(*) AS distinct_trades,
       sum(null_keys)::BIGINT AS null_key_records, count(*) FILTER (keys > 1) AS split_trades,
       count(*) FILTER (collides) AS colliding_trades
FROM (SELECT symbol, count(*) AS records, count(*) FILTER (key IS NULL) AS null_keys, count(DISTINCT key) AS keys,
             bool_or(key IN (SELECT key FROM shared)) AS collides
      FROM {USABLE_RECORDS} GROUP BY symbol, event_ts, price, volume)
GROUP BY 1"""

OFF_MARKET_TRADES = f"""
SELECT t.*, m.window_start AS reference_start, m.vwap AS reference_vwap, (t.price - m.vwap) / m.vwap AS deviation
FROM {ARCHIVED_TRADES} t
ASOF JOIN (SELECT * FROM {bars_of(ARCHIVED_TRADES, 60)} WHERE vwap > 0) m
  ON t.symbol = m.symbol AND t.event_ts >= epoch_ms(m.window_end)
WHERE abs((t.price - m.vwap) / m.vwap) > 0.05"""

TRADE_CONDITION_MIX = f"""
WITH days AS (SELECT epoch_ms(event_ts)::DATE AS bucket_date, sum(volume) AS total FROM {ARCHIVED_TRADES} GROUP BY 1)
SELECT bucket_date, condition, count(*) AS trade_count, sum(volume) AS volume,
       if(total > 0, sum(volume) / total, NULL) AS volume_share
FROM (SELECT DISTINCT symbol, event_ts, price, volume, unnest(conditions) AS condition FROM {USABLE_RECORDS})
JOIN days ON bucket_date = epoch_ms(event_ts)::DATE
WHERE condition IS NOT NULL GROUP BY bucket_date, condition, total"""

TRADES_REPUBLISH = f"""
SELECT CASE WHEN (type = 'trade') IS NOT TRUE THEN 'bad_type'
            WHEN (source IN ('live', 'replay')) IS NOT TRUE THEN 'bad_source'
            WHEN ingest_ts IS NULL THEN 'bad_ingest_ts'
            WHEN (event_ts {IN_TIME_RANGE}) IS NOT TRUE THEN 'bad_event_ts'
            WHEN regexp_full_match(symbol, '[A-Z.-]{{1,20}}') IS NOT TRUE THEN 'bad_symbol'
            WHEN (isfinite(price) AND price >= 0) IS NOT TRUE THEN 'bad_price'
            WHEN (isfinite(volume) AND volume >= 0) IS NOT TRUE THEN 'bad_volume'
            WHEN list_count(conditions) < len(conditions) THEN 'bad_conditions'
            WHEN (length(key) >= 3) IS NOT TRUE THEN 'bad_key'
            ELSE 'sent' END AS outcome,
       coalesce(symbol, '') AS message_key, count(*) AS records,
       min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM trades GROUP BY 1, 2"""

_TIMED_RECORDS = f"(SELECT *, epoch_ms(event_ts) AS time FROM trades WHERE type = 'trade' AND event_ts {IN_TIME_RANGE})"

EXACT_INGEST_LAGS = f"""
SELECT coalesce(source, 'unknown') AS source, date_trunc('hour', time) AS event_hour, list(lag) AS lags
FROM (SELECT *, epoch_us(try_cast(ingest_ts AS TIMESTAMPTZ)) // 1000 - event_ts AS lag FROM {_TIMED_RECORDS})
WHERE lag IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""

EXACT_TRADE_SIZES = f"""
SELECT symbol, epoch_ms(event_ts)::DATE AS bucket_date, list(volume) AS volumes, list(price) AS prices
FROM {ARCHIVED_TRADES} WHERE price > 0 AND volume > 0 GROUP BY 1, 2 ORDER BY 1, 2"""

EXACT_DISTINCT_COUNTS = f"""
SELECT grain, period_start, count(*) AS records, count(DISTINCT key) AS distinct_keys,
       count(DISTINCT symbol) AS distinct_symbols
FROM (SELECT key, symbol, unnest(['hour', 'day', 'all']) AS grain,
             unnest([date_trunc('hour', time), date_trunc('day', time), epoch_ms(0)]) AS period_start
      FROM {_TIMED_RECORDS})
GROUP BY 1, 2 ORDER BY 1, 2"""
