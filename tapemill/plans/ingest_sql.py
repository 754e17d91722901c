"""DuckDB reference queries for :mod:`tapemill.plans.ingest`."""

from tapemill.plans.common_sql import (
    DEFAULT_SYMBOLS,
    TRADE_KEY,
    bars_of,
    final_watermark_sql,
    utc_table_sql,
)

_FRAMES = f"(SELECT *, frame_id AS record_id FROM {utc_table_sql('feed_frames', 'received_at')})"
_LINES = "(SELECT *, line_id AS record_id FROM replay_lines)"


def _classify_payloads_sql(payloads: str) -> str:
    return rf"""(
SELECT *, CASE WHEN payload IS NULL OR regexp_full_match(payload, '\s*') THEN 'blank'
               WHEN document IS NULL THEN 'bad_json'
               WHEN (document ->> '$.type') = 'trade' AND json_type(document, '$.data') = 'ARRAY' THEN 'envelope'
               ELSE 'other' END AS kind
FROM (SELECT *, try_cast(payload AS JSON) AS document FROM {payloads}))"""


def _elements_sql(payloads: str) -> str:
    return f"""(
SELECT *, CASE WHEN NOT list_has_all(json_keys(element), ['p', 's', 't', 'v']) THEN 'skipped'
               WHEN (symbol IS NOT NULL AND isfinite(price) AND isfinite(volume) AND isfinite(time)) IS NOT TRUE
                 THEN 'bad_value'
               WHEN NOT regexp_full_match(symbol, '[A-Z.-]{{1,20}}') THEN 'bad_symbol'
               WHEN least(price, volume, time) < 0 OR time >= 253402300800000 THEN 'out_of_range'
               ELSE 'good' END AS finding,
       CASE WHEN regexp_full_match(element ->> '$.t', '-?[0-9]+') THEN try_cast(element ->> '$.t' AS BIGINT)
            ELSE try_cast(trunc(time) AS BIGINT) END AS event_ts
FROM (SELECT *, CASE WHEN json_type(element, '$.s') = 'VARCHAR' THEN upper(element ->> '$.s') END AS symbol,
             try_cast(element ->> '$.p' AS DOUBLE) AS price, try_cast(element ->> '$.v' AS DOUBLE) AS volume,
             try_cast(element ->> '$.t' AS DOUBLE) AS time
      FROM (SELECT * EXCLUDE (payload, document), unnest(document -> '$.data[*]') AS element,
                   (generate_subscripts(document -> '$.data[*]', 1) - 1)::INTEGER AS element_no
            FROM {_classify_payloads_sql(payloads)} WHERE kind = 'envelope')))"""


def _messages_sql(trades: str, source: str) -> str:
    return f"""
SELECT symbol AS message_key, '{source}' AS source, symbol, event_ts, price, volume, {TRADE_KEY} AS key
FROM {trades}"""


def _rejects_sql(payloads: str, origin: str) -> str:
    return f"""
SELECT '{origin}' AS origin, record_id, element_no, finding AS reason
FROM {_elements_sql(payloads)} WHERE finding NOT IN ('good', 'skipped')
UNION ALL SELECT '{origin}', record_id, -1, kind FROM {_classify_payloads_sql(payloads)} WHERE kind = 'bad_json'"""


_WATCHLISTS = rf"""(
SELECT DISTINCT run_id, upper(regexp_replace(entry, '^\s+|\s+$', '', 'g')) AS symbol
FROM (SELECT run_id, unnest(string_split(coalesce(symbols, {DEFAULT_SYMBOLS}), ',')) AS entry
      FROM producer_runs FULL JOIN (SELECT DISTINCT run_id FROM feed_frames) USING (run_id))
WHERE symbol <> '')"""

_LIVE = f"(SELECT * FROM {_elements_sql(_FRAMES)} WHERE finding = 'good')"
_REPLAYED = f"(SELECT * FROM {_elements_sql(_LINES)} WHERE finding = 'good')"
_SUBSCRIBED = f"(SELECT * FROM {_LIVE} SEMI JOIN {_WATCHLISTS} USING (run_id, symbol))"

ENVELOPE_FLATTEN = f"""
SELECT frame_id, element_no, symbol, price, volume, event_ts,
       coalesce(array_to_string(element ->> '$.c[*]', ','), '') AS conditions
FROM {_elements_sql(_FRAMES)} WHERE finding NOT IN ('skipped', 'bad_value') AND event_ts IS NOT NULL"""

INGEST_COUNTERS = f"""
WITH lines AS (
  SELECT file_name, count(*) AS total_lines, count(*) FILTER (kind = 'blank') AS blank_lines,
         count(*) FILTER (kind = 'bad_json') AS bad_json_lines, count(*) FILTER (kind = 'other') AS other_lines,
         count(*) FILTER (kind = 'envelope') AS envelopes
  FROM {_classify_payloads_sql(_LINES)} GROUP BY 1)
SELECT lines.*, count(*) FILTER (finding = 'skipped') AS skipped, count(*) FILTER (finding <> 'skipped') AS produced,
       count(*) FILTER (finding = 'good') AS sent, count(*) FILTER (finding NOT IN ('good', 'skipped')) AS failed
FROM lines LEFT JOIN {_elements_sql(_LINES)} USING (file_name) GROUP BY ALL"""

INGEST_REJECTS = (
    f"{_rejects_sql(_FRAMES, 'live')} UNION ALL {_rejects_sql(_LINES, 'replay')}"
)

WATCHLIST_COVERAGE = f"""
SELECT run_id, symbol, asked.run_id IS NOT NULL AS subscribed, coalesce(deliveries, 0) AS deliveries, last_received_at
FROM {_WATCHLISTS} asked
FULL JOIN (SELECT run_id, symbol, count(*) AS deliveries, max(received_at) AS last_received_at
           FROM {_elements_sql(_FRAMES)} WHERE symbol IS NOT NULL GROUP BY 1, 2) USING (run_id, symbol)"""

LIVE_REPLAY_MERGE = f"""
SELECT symbol, event_ts, price, volume, count(*) FILTER (origin = 'live') AS live_copies,
       count(*) FILTER (origin = 'replay') AS replay_copies,
       CASE WHEN count(DISTINCT origin) = 2 THEN 'both' ELSE min(origin) END AS seen_in
FROM (SELECT *, 'live' AS origin FROM {_LIVE} UNION ALL BY NAME SELECT *, 'replay' AS origin FROM {_REPLAYED})
GROUP BY 1, 2, 3, 4"""

REPLAY_FILE_INGEST = _messages_sql(_REPLAYED, "replay")

LIVE_FEED_INGEST = _messages_sql(_SUBSCRIBED, "live")

REPLAY_TO_LATEST_BARS = f"""
WITH tape AS (SELECT DISTINCT symbol, event_ts, price, volume FROM {_REPLAYED})
SELECT symbol, bucket_date,
       (row_number() OVER (PARTITION BY symbol, bucket_date ORDER BY window_start DESC))::INTEGER AS row_no,
       window_start, open, high, low, close, volume, trade_count, vwap, pct_change_1m
FROM {bars_of("tape", 60)} QUALIFY row_no <= 100"""

LIVE_FEED_TO_SIGNALS = f"""
WITH tape AS (SELECT DISTINCT symbol, event_ts, price, volume FROM {_SUBSCRIBED})
SELECT symbol, window_start, open, close, trade_count,
       coalesce(abs(pct_change_1m) >= 0.01 AND window_end <= {final_watermark_sql("tape")}, false) AS signalled
FROM {bars_of("tape", 60)}"""

REPLAY_ORDERED_PUBLISH = f"""
SELECT file_name, symbol,
       row_number() OVER (PARTITION BY file_name, symbol ORDER BY line_no, line_id, element_no) AS sequence_no,
       line_no, element_no, event_ts, price, volume
FROM {_REPLAYED}"""

REPLAY_TO_MARKET_STREAM = f"""
WITH tape AS (SELECT DISTINCT symbol, event_ts, price, volume FROM {_REPLAYED}),
seconds AS (
  SELECT symbol, epoch_ms(event_ts // 60000 * 60000) AS window_start, count(DISTINCT event_ts // 1000) AS second_bars
  FROM tape GROUP BY 1, 2)
SELECT symbol, window_start, open, close, volume, trade_count, second_bars,
       coalesce(abs(pct_change_1m) >= 0.01 AND window_end <= {final_watermark_sql("tape")}, false) AS signalled
FROM {bars_of("tape", 60)} JOIN seconds USING (symbol, window_start)"""
