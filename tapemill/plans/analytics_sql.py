"""DuckDB reference queries for :mod:`tapemill.plans.analytics`.

These queries are deliberately naive, using full-history scans and all-pairs symbol joins, so that they
verify the distributed plans independently. They are only suitable for small datasets.
"""

from tapemill.plans.common_sql import CHANGE_ALERTS, MINUTE_BARS, PARKINSON_SQUARED

_BARS = f"""(
SELECT *, if(vwap IS NOT NULL AND volume > 0, volume, NULL) AS weight, {PARKINSON_SQUARED} AS variance
FROM {MINUTE_BARS})"""

_MISSING_MINUTES = f"""(
SELECT *, window_start + to_minutes(unnest(range(1, missing_minutes + 1))) AS missing
FROM (SELECT symbol, window_start, lead(window_start) OVER (PARTITION BY symbol ORDER BY window_start) AS gap_end,
             (date_diff('minute', window_start, gap_end) - 1)::INTEGER AS missing_minutes
      FROM {MINUTE_BARS})
WHERE missing_minutes BETWEEN 1 AND 60)"""

_PAIRS = f"""
returns AS (
  SELECT b.symbol, b.window_start, ln(b.close / a.close) AS r
  FROM {MINUTE_BARS} a JOIN {MINUTE_BARS} b
    ON a.symbol = b.symbol AND b.window_start = a.window_start + INTERVAL 1 MINUTE
  WHERE a.close > 0 AND b.close > 0),
pairs AS (
  SELECT a.symbol, b.symbol AS peer, count(*) AS common_minutes,
         CASE WHEN min(b.r) < max(b.r) THEN covar_pop(a.r, b.r) / var_pop(b.r) END AS beta,
         CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation
  FROM returns a JOIN returns b ON a.window_start = b.window_start AND a.symbol <> b.symbol
  GROUP BY 1, 2 HAVING count(*) >= 20)"""

BARS_ROLLUP_DAILY = f"""
SELECT * EXCLUDE (day_vol), (close - open) / nullif(open, 0) AS pct_change, day_vol
FROM (SELECT symbol, bucket_date, count(*) AS bars, arg_min(open, window_start) AS open, max(high) AS high,
             min(low) AS low, arg_max(close, window_start) AS close, sum(volume) AS volume,
             sum(trade_count)::BIGINT AS trade_count, sum(vwap * weight) / sum(weight) AS vwap,
             sqrt(sum(variance)) AS day_vol
      FROM {_BARS} GROUP BY 1, 2)"""

TOP_MOVERS = f"""
WITH days AS (
  SELECT symbol, bucket_date, coalesce(sum(trade_count), 0)::BIGINT AS trade_count,
         (arg_max(close, window_start) - arg_min(open, window_start)) / arg_min(open, window_start) AS pct_change
  FROM {MINUTE_BARS} WHERE open > 0 AND close > 0 GROUP BY 1, 2)
SELECT bucket_date, board,
       (row_number() OVER (PARTITION BY bucket_date, board ORDER BY merit DESC, symbol))::INTEGER AS place,
       symbol, pct_change, trade_count
FROM (SELECT *, 'gainers' AS board, pct_change AS merit FROM days WHERE pct_change > 0
      UNION ALL SELECT *, 'losers', -pct_change FROM days WHERE pct_change < 0
      UNION ALL SELECT *, 'active', trade_count FROM days)
QUALIFY place <= 10"""

INTRADAY_VOLUME_PROFILE = f"""
SELECT symbol, slot_minute, count(*) AS traded_days, sum(day_volume) AS volume, median(day_volume) AS median_volume,
       sum(day_volume) / sum(sum(day_volume)) OVER (PARTITION BY symbol) AS volume_share
FROM (SELECT symbol, (hour(window_start) * 60 + minute(window_start) // 5 * 5)::INTEGER AS slot_minute, bucket_date,
             sum(volume) AS day_volume
      FROM {MINUTE_BARS} WHERE volume > 0 GROUP BY 1, 2, 3)
GROUP BY 1, 2"""

BAR_GAPS = f"""
SELECT symbol, min(missing) AS gap_start, gap_end, missing_minutes,
       (count(*) FILTER (missing NOT IN (SELECT window_start FROM {MINUTE_BARS})))::INTEGER AS outage_minutes
FROM {_MISSING_MINUTES} GROUP BY symbol, gap_end, missing_minutes"""

BARS_GAP_FILL = f"""
SELECT symbol, window_start,
       last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY window_start) AS close, volume, filled
FROM (SELECT symbol, window_start, close, volume, false AS filled FROM {MINUTE_BARS}
      UNION ALL SELECT symbol, missing, NULL, 0, true FROM {_MISSING_MINUTES})"""

RUNNING_DAY_VWAP = f"""
SELECT symbol, bucket_date, window_start, sum(coalesce(volume, 0)) OVER so_far AS day_volume,
       sum(vwap * weight) OVER so_far / sum(weight) OVER so_far AS day_vwap,
       max(high) OVER so_far AS day_high, min(low) OVER so_far AS day_low
FROM {_BARS} WINDOW so_far AS (PARTITION BY symbol, bucket_date ORDER BY window_start)"""

ROLLING_INDICATORS = f"""
SELECT symbol, window_start, (count(*) OVER span)::INTEGER AS bars, avg(close) OVER span AS mean_close,
       sum(vwap * weight) OVER span / sum(weight) OVER span AS vwap_20m, sqrt(avg(variance) OVER span) AS vol_20m
FROM {_BARS} WINDOW span AS (PARTITION BY symbol ORDER BY window_start RANGE INTERVAL 19 MINUTE PRECEDING)"""

EXPONENTIAL_AVERAGES = f"""
WITH RECURSIVE steps AS MATERIALIZED (
  SELECT symbol, window_start, close, pow((close - open) / open, 2) AS square,
         row_number() OVER (PARTITION BY symbol ORDER BY window_start) AS step
  FROM {MINUTE_BARS} WHERE open > 0 AND close > 0),
averages AS (
  SELECT symbol, window_start, step, close AS ema_12, close AS ema_26, square AS variance FROM steps WHERE step = 1
  UNION ALL
  SELECT s.symbol, s.window_start, s.step, ema_12 + 2 / 13 * (close - ema_12), ema_26 + 2 / 27 * (close - ema_26),
         0.94 * variance + 0.06 * square
  FROM averages a JOIN steps s ON s.symbol = a.symbol AND s.step = a.step + 1)
SELECT symbol, window_start, ema_12, ema_26, sqrt(variance) AS ewma_vol FROM averages"""

SIGNAL_THRESHOLD_SWEEP = f"""
SELECT symbol, threshold, count(*) AS bars, count(*) FILTER (change >= threshold) AS up_signals,
       count(*) FILTER (change <= -threshold) AS down_signals,
       count(*) FILTER (reach >= threshold AND abs(change) < threshold) AS reverted,
       count(*) FILTER (abs(change) >= threshold) / count(*) AS signal_share
FROM (SELECT symbol, (close - open) / open AS change, greatest((high - open) / open, (open - low) / open) AS reach,
             unnest([0.0025, 0.005, 0.01, 0.02, 0.05]::DOUBLE[]) AS threshold
      FROM {MINUTE_BARS} WHERE open > 0 AND high + low + close IS NOT NULL)
GROUP BY 1, 2"""

SIGNAL_FORWARD_RETURNS = f"""
SELECT symbol, ts, horizon_min, exit_start, forward_return,
       CASE sign(forward_return) * sign(pct_change) WHEN 1 THEN 'continued' WHEN -1 THEN 'reversed'
            WHEN 0 THEN 'flat' ELSE 'no_data' END AS outcome
FROM (SELECT s.symbol, ts, horizon_min, pct_change, max(window_start) AS exit_start,
             (arg_max(b.close, window_start) - s.close) / s.close AS forward_return
      FROM (SELECT *, unnest([1, 5, 15]) AS horizon_min FROM {CHANGE_ALERTS} WHERE close > 0 AND pct_change <> 0) s
      LEFT JOIN {MINUTE_BARS} b
        ON b.symbol = s.symbol AND b.close > 0 AND window_start > ts AND window_start <= ts + to_minutes(horizon_min)
      GROUP BY s.symbol, ts, horizon_min, pct_change, s.close)"""

INDEX_BETA = f"WITH {_PAIRS} SELECT symbol, common_minutes AS pairs, beta, correlation FROM pairs WHERE peer = 'ZQIDX'"

RETURN_CORRELATION_PEERS = f"""
WITH {_PAIRS}
SELECT symbol, (row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 9) DESC, peer))::INTEGER AS place,
       peer, common_minutes, correlation
FROM pairs WHERE correlation IS NOT NULL QUALIFY place <= 5"""

COMOVEMENT_GROUPS = f"""
WITH RECURSIVE {_PAIRS},
links AS MATERIALIZED (SELECT symbol, peer FROM pairs WHERE correlation >= 0.6),
reach AS (
  SELECT DISTINCT symbol, symbol AS other FROM stored_bars_1m
  UNION SELECT reach.symbol, peer FROM reach JOIN links ON links.symbol = reach.other)
SELECT symbol, min(other) AS group_symbol, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.symbol = reach.symbol) AS links
FROM reach GROUP BY symbol"""
