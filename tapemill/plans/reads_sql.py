"""DuckDB reference queries for :mod:`tapemill.plans.reads`."""

from tapemill.plans.common_sql import (
    MINUTE_BARS,
    PARKINSON,
    SECOND_BARS,
    SIGNALS,
    STORED_ROWS,
    utc_table_sql,
    indicators_sql,
)

_VALIDATED_REQUESTS = f"""(
SELECT * REPLACE (upper(symbol) AS symbol,
                  coalesce(row_limit, CASE WHEN endpoint LIKE '/range/%' THEN 10
                                           WHEN endpoint LIKE '/ts/%' AND endpoint NOT LIKE '%/signals/%' THEN 1000
                                           ELSE 100 END) AS row_limit),
       if(coalesce(date_text, '') = '', requested_at::DATE, try_cast(date_text AS DATE)) AS bucket_date,
       CASE WHEN NOT regexp_full_match(endpoint, '(/ts)?/(ohlcv/1[sm]|indicators/1m|signals/recent)|/range/ohlcv/1m')
              THEN 'unknown_endpoint'
            WHEN coalesce(symbol, '') = '' THEN 'bad_symbol'
            WHEN endpoint LIKE '/ts/ohlcv/%' AND field_name NOT IN ('open', 'high', 'low', 'close', 'vwap')
              OR endpoint = '/ts/indicators/1m' AND field_name NOT IN ('vwap_1m', 'vol_1m') THEN 'bad_field'
            WHEN row_limit NOT BETWEEN 1 AND if(endpoint LIKE '%/signals/%', 2000, 5000) THEN 'bad_limit'
            WHEN endpoint LIKE '%/signals/%' AND min_abs < 0 THEN 'bad_min_abs'
            WHEN date_text <> '' AND (try_cast(date_text AS DATE) IS NULL
              OR NOT regexp_full_match(date_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')) THEN 'bad_date'
            ELSE 'ok' END AS status
FROM {utc_table_sql("read_requests", "requested_at", "range_start", "range_end")})"""

_INDICATORS = f"({indicators_sql(MINUTE_BARS)})"
_SIGNAL_TYPE = "coalesce(nullif(type, ''), 'pct_change') AS type"
_SIGNAL_FILTER = """(coalesce(type, '') IN ('', coalesce(signal_type, 'pct_change')) OR signal_type = '')
                    AND abs(coalesce(pct_change, 0)) >= coalesce(min_abs, 0)"""


def _format_timestamp_sql(column: str, alias: str | None = None) -> str:
    return f"strftime({column}, '%Y-%m-%dT%H:%M:%SZ') AS {alias or column}"


def _responses_sql(
    endpoint_path: str,
    table: str,
    columns: str,
    order: str = "window_start DESC",
    before: str = "true",
    after: str = "true",
) -> str:
    """Build an endpoint's response query. ``before`` and ``after`` filter rows before and after the row limit."""
    return f"""
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY place))::INTEGER AS row_no, {columns}
FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY {order}) AS place
      FROM {_VALIDATED_REQUESTS} JOIN {table} USING (symbol, bucket_date)
      WHERE endpoint = '{endpoint_path}' AND status = 'ok' AND {before})
WHERE place <= row_limit AND {after}"""


def _bar_columns_sql(pct_change_expr: str) -> str:
    return f"""symbol, bucket_date::VARCHAR AS bucket_date, {_format_timestamp_sql("window_start")}, {_format_timestamp_sql("window_end")},
               open, high, low, close, volume, trade_count, vwap, {pct_change_expr} AS pct_change_1m,
               {_format_timestamp_sql("last_event_ts")}, src"""


def _series_sql(
    endpoint_path: str, table: str, default_field: str, *other_fields: str
) -> str:
    when_clauses = " ".join(f"WHEN '{field}' THEN {field}" for field in other_fields)
    value_expr = f"CASE field_name {when_clauses} ELSE {default_field} END"
    return _responses_sql(
        endpoint_path,
        table,
        f"{_format_timestamp_sql('window_start', 'time')}, {value_expr} AS value",
        after=f"{value_expr} IS NOT NULL",
    )


def _latest_per_day_sql(table: str, row_limit: int) -> str:
    return f"""(
SELECT *, (row_number() OVER (PARTITION BY symbol, bucket_date ORDER BY window_start DESC))::INTEGER AS row_no
FROM {table} QUALIFY row_no <= {row_limit})"""


READ_REQUEST_CHECK = f"""
SELECT request_id, status, if(status = 'ok', symbol, NULL) AS symbol,
       if(status = 'ok', bucket_date, NULL) AS bucket_date, if(status = 'ok', row_limit, NULL) AS row_limit
FROM {_VALIDATED_REQUESTS}"""

READ_LATEST_BARS_1S = _responses_sql(
    "/ohlcv/1s", SECOND_BARS, _bar_columns_sql("NULL::DOUBLE")
)

READ_LATEST_BARS_1M = _responses_sql(
    "/ohlcv/1m", MINUTE_BARS, _bar_columns_sql("pct_change_1m")
)

READ_LATEST_INDICATORS = _responses_sql(
    "/indicators/1m",
    _INDICATORS,
    f"symbol, bucket_date::VARCHAR AS bucket_date, {_format_timestamp_sql('window_start')}, {_format_timestamp_sql('window_end')}, vwap_1m, vol_1m",
)

READ_RECENT_SIGNALS = _responses_sql(
    "/signals/recent",
    SIGNALS,
    f"symbol, bucket_date::VARCHAR AS bucket_date, {_format_timestamp_sql('ts')}, {_SIGNAL_TYPE}, pct_change, close, vwap, volume, src",
    order="ts DESC",
    after=_SIGNAL_FILTER,
)

READ_SERIES_BARS_1S = _series_sql(
    "/ts/ohlcv/1s", SECOND_BARS, "close", "open", "high", "low", "vwap"
)

READ_SERIES_BARS_1M = _series_sql(
    "/ts/ohlcv/1m", MINUTE_BARS, "close", "open", "high", "low", "vwap"
)

READ_SERIES_INDICATORS = _series_sql(
    "/ts/indicators/1m", _INDICATORS, "vwap_1m", "vol_1m"
)

READ_SERIES_SIGNALS = _responses_sql(
    "/ts/signals/recent",
    SIGNALS,
    f"{_format_timestamp_sql('ts', 'time')}, pct_change AS value, {_SIGNAL_TYPE}",
    order="ts DESC",
    after=_SIGNAL_FILTER,
)

READ_BARS_RANGE = _responses_sql(
    "/range/ohlcv/1m",
    MINUTE_BARS,
    "symbol, window_start, open, high, low, close, volume, vwap",
    order="window_start",
    before="coalesce(window_start >= range_start, true) AND coalesce(window_start < range_end, true)",
)

LATEST_PER_SYMBOL_DAY = f"""
SELECT table_name, symbol, bucket_date,
       (row_number() OVER (PARTITION BY table_name, symbol, bucket_date ORDER BY time DESC))::INTEGER AS row_no,
       time, close, vwap, volume
FROM {STORED_ROWS} QUALIFY row_no <= if(table_name = 'signals', 10, 5)"""

DASHBOARD_TAPE_1S = f"""
SELECT symbol, bucket_date, row_no, window_start AS time, open, high, low, close, volume
FROM {_latest_per_day_sql(SECOND_BARS, 500)}"""

DASHBOARD_CHART_FEEDS = f"""
SELECT symbol, bucket_date, 'close_1s' AS series, window_start AS time, close AS value
FROM {_latest_per_day_sql(SECOND_BARS, 2000)}
UNION ALL
SELECT symbol, bucket_date, unnest(['close_1m', 'volume_1m', 'vwap_1m', 'trade_count_1m', 'vol_1m']), window_start,
       unnest([close, volume, vwap, trade_count::DOUBLE, {PARKINSON}])
FROM {_latest_per_day_sql(MINUTE_BARS, 1000)}"""

DASHBOARD_SNAPSHOT = f"""
SELECT symbol, bucket_date, max(window_start) AS last_bar, arg_max(close, window_start) AS last_close,
       arg_max(pct_change_1m, window_start) AS last_pct_change, arg_max(vwap, window_start) AS last_vwap,
       arg_max(volume, window_start) AS last_volume
FROM {_latest_per_day_sql(MINUTE_BARS, 1000)} GROUP BY 1, 2"""
