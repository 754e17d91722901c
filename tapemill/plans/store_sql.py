"""DuckDB SQL reference queries for :mod:`tapemill.plans.store`."""

from tapemill.plans.common_sql import (
    ARCHIVED_TRADES,
    CHANGE_ALERTS,
    JSON_NUMBER,
    MINUTE_BARS,
    SECOND_BARS,
    STORED_ROWS,
    TRADE_KEY,
    bars_of,
    utc_table_sql,
    json_number_sql,
    json_object_sql,
    violations_sql,
)

_UPDATES = f"""(
SELECT *, {json_object_sql("payload")} AS body
FROM (SELECT DISTINCT * FROM {utc_table_sql("bar_updates", "window_start", "emitted_at")}))"""
_IS_LATEST = "row_number() OVER (PARTITION BY symbol, window_start ORDER BY emitted_at DESC, update_id DESC) = 1"
_REQUIRED_FIELDS = ("open", "high", "low", "close", "volume")

STORE_LOAD_AND_SCAN = f"""
SELECT table_name, symbol, bucket_date, time, close, vwap, volume, src, written_at
FROM {STORED_ROWS} WHERE symbol = 'ZQIDX' AND bucket_date = DATE '2025-03-06'"""

STORE_RETENTION = f"""
SELECT table_name, bucket_date, count(*) FILTER (NOT kept) AS rows_expired, count(*) FILTER (kept) AS rows_kept,
       count(DISTINCT symbol) FILTER (kept) AS symbols_kept, min(written_at) FILTER (kept) AS oldest_write
FROM (SELECT *, table_name = 'signals'
                OR written_at + to_days(if(table_name = 'bars_1s', 7, 30)) > TIMESTAMP '2025-03-12 23:58:00' AS kept
      FROM {STORED_ROWS})
GROUP BY 1, 2"""

BACKFILL_STORE = f"""
WITH fresh AS {bars_of(ARCHIVED_TRADES, 60)}, stored AS {MINUTE_BARS}
SELECT symbol, bucket_date, window_start, open, high, low, close, volume, trade_count, vwap, pct_change_1m, outcome
FROM (SELECT fresh.*, if(stored.symbol IS NULL, 'inserted', 'replaced') AS outcome
      FROM fresh LEFT JOIN stored USING (symbol, window_start)
      UNION ALL BY NAME SELECT *, 'kept' AS outcome FROM stored ANTI JOIN fresh USING (symbol, window_start))"""

TRADES_ARCHIVE = f"""
SELECT symbol, epoch_ms(event_ts)::DATE AS bucket_date, epoch_ms(event_ts // 1000 * 1000) AS event_time,
       price, volume, {TRADE_KEY} AS key
FROM {ARCHIVED_TRADES}"""

BAR_CHANGELOG_COMPACT = f"""
SELECT symbol, window_start, update_id, emitted_at, payload,
       count(*) OVER (PARTITION BY symbol, window_start) AS revisions
FROM {_UPDATES} QUALIFY {_IS_LATEST} AND payload IS NOT NULL"""

BAR_CHANGELOG_MERGE = f"""
WITH stored AS {MINUTE_BARS},
latest AS (
  SELECT * FROM (SELECT *, {", ".join(f"{json_number_sql(name)} AS {name}" for name in _REQUIRED_FIELDS)} FROM {_UPDATES})
  WHERE payload IS NULL OR open + high + low + close + volume IS NOT NULL QUALIFY {_IS_LATEST}),
applied AS (
  SELECT latest.*, if(stored.symbol IS NULL, 'inserted', 'replaced') AS outcome
  FROM latest LEFT JOIN stored USING (symbol, window_start) WHERE coalesce(emitted_at > written_at, true))
SELECT symbol, window_start::DATE AS bucket_date, window_start, open, high, low, close, volume,
       emitted_at AS written_at, outcome
FROM applied WHERE payload IS NOT NULL
UNION ALL
SELECT symbol, bucket_date, window_start, open, high, low, close, volume, written_at, 'kept'
FROM stored ANTI JOIN applied USING (symbol, window_start)"""

BAR_CONTRACT_CHECK = violations_sql(
    f"(SELECT * FROM {_UPDATES} WHERE payload IS NOT NULL)",
    "update_id",
    {
        **dict.fromkeys(
            (
                "symbol",
                "bucket_date",
                "window_start",
                "window_end",
                "last_event_ts",
                "src",
            ),
            "{kind} = 'VARCHAR'",
        ),
        **dict.fromkeys(
            (*_REQUIRED_FIELDS, "vwap", "pct_change_1m"), f"{{kind}} IN {JSON_NUMBER}"
        ),
        "trade_count": f"{{kind}} IN {JSON_NUMBER} AND try_cast({{text}} AS DOUBLE) % 1 = 0",
    },
    optional="pct_change_1m",
    unfit="type",
)

BARS_RECONCILE = f"""
WITH seconds AS (
  SELECT symbol, date_trunc('minute', window_start) AS window_start, sum(trade_count)::BIGINT AS trade_count,
         max(high) AS high, min(low) AS low
  FROM {SECOND_BARS} GROUP BY 1, 2)
SELECT symbol, window_start,
       CASE WHEN m.symbol IS NULL THEN 'no_minute_bar' WHEN s.symbol IS NULL THEN 'no_second_bars'
            WHEN s.trade_count IS DISTINCT FROM m.trade_count OR s.high IS DISTINCT FROM m.high
              OR s.low IS DISTINCT FROM m.low THEN 'differs' END AS problem,
       s.trade_count AS seconds_trades, m.trade_count AS minute_trades, s.high AS seconds_high,
       m.high AS minute_high, s.low AS seconds_low, m.low AS minute_low
FROM seconds s FULL JOIN {MINUTE_BARS} m USING (symbol, window_start)
WHERE problem IS NOT NULL AND window_start >= (SELECT min(window_start) FROM seconds)"""

MINUTE_BARS_REPAIR = f"""
WITH rebuilt AS (
  SELECT symbol, bucket_date, minute AS window_start, arg_min(open, second) AS open, max(high) AS high,
         min(low) AS low, arg_max(close, second) AS close, sum(volume) AS volume,
         sum(trade_count)::BIGINT AS trade_count, if(sum(volume) > 0, sum(notional) / sum(volume), NULL) AS vwap
  FROM (SELECT *, window_start AS second, date_trunc('minute', window_start) AS minute,
               if(volume = 0, 0, vwap * volume) AS notional
        FROM {SECOND_BARS})
  GROUP BY 1, 2, 3 HAVING count(open + high + low + close + trade_count + notional) = count(*)),
repaired AS (
  SELECT rebuilt.*, if(stored.symbol IS NULL, 'inserted', 'replaced') AS outcome
  FROM rebuilt LEFT JOIN {MINUTE_BARS} stored USING (symbol, window_start)
  WHERE rebuilt.trade_count > coalesce(stored.trade_count, 0))
FROM repaired
UNION ALL BY NAME
SELECT symbol, window_start::DATE AS bucket_date, window_start, 'unrepaired' AS outcome,
       CASE WHEN problem = 'no_second_bars' THEN problem
            WHEN seconds_trades <= coalesce(minute_trades, 0) THEN 'no_trades_to_add'
            ELSE 'incomplete_seconds' END AS reason
FROM ({BARS_RECONCILE}) ANTI JOIN repaired USING (symbol, window_start)"""

STORE_COMPACTION = f"""
WITH pieces AS (
  SELECT table_name, bucket_date, ceil(count(*) / 1e6)::BIGINT AS files
  FROM {STORED_ROWS} GROUP BY table_name, bucket_date, date_trunc('hour', written_at)),
days AS (SELECT table_name, bucket_date, sum(files)::BIGINT AS files_before FROM pieces GROUP BY ALL)
SELECT table_name, bucket_date, bucket_date < DATE '2025-03-10' AS finished, files_before,
       if(finished, ceil(count(*) / 1e6)::BIGINT, files_before) AS files_after, count(*) AS row_count,
       count(DISTINCT symbol) AS symbols, count(DISTINCT date_trunc('hour', written_at)) AS write_hours,
       max(written_at) AS last_write
FROM {STORED_ROWS} JOIN days USING (table_name, bucket_date) GROUP BY table_name, bucket_date, files_before"""

SIGNALS_RECONCILE = f"""
SELECT symbol, ts,
       CASE WHEN s.symbol IS NULL THEN if(fires, 'missing_signal', NULL) WHEN b.symbol IS NULL THEN 'no_bar'
            WHEN fires IS NOT TRUE THEN 'not_firing'
            WHEN pct_change IS DISTINCT FROM pct_change_1m THEN 'differs' END AS problem,
       pct_change AS signal_change, pct_change_1m AS bar_change
FROM {CHANGE_ALERTS} s
FULL JOIN (SELECT *, window_start AS ts, abs(pct_change_1m) >= 0.01 AS fires FROM {MINUTE_BARS}) b USING (symbol, ts)
WHERE problem IS NOT NULL"""
