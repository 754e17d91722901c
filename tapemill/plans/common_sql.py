"""DuckDB SQL fragments shared by the ``*_sql`` modules. Output timestamps are timezone-naive UTC."""

IN_TIME_RANGE = "BETWEEN 0 AND 253402300799999"
PARKINSON = (
    "CASE WHEN high / nullif(low, 0) > 0 THEN abs(ln(high / low)) / sqrt(4 * ln(2)) END"
)
PARKINSON_SQUARED = (
    "CASE WHEN high > 0 AND low > 0 THEN pow(ln(high / low), 2) / (4 * ln(2)) END"
)
TRADE_VWAP = "CASE WHEN sum(volume) > 0 THEN sum(price * volume) / sum(volume) END"
TRADE_KEY = "concat_ws('|', symbol, event_ts, price, volume)"
JSON_NUMBER = "('BIGINT', 'UBIGINT', 'DOUBLE')"
DEFAULT_SYMBOLS = "'ZQIDX,ZQAVO,ZQEMU'"


def utc_table_sql(table: str, *columns: str) -> str:
    """Build a subquery that converts the given columns of ``table`` to naive UTC timestamps."""
    replacements = ", ".join(
        f"make_timestamp(epoch_us({name})) AS {name}" for name in columns
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


SECOND_BARS = utc_table_sql(
    "stored_bars_1s", "window_start", "window_end", "last_event_ts", "written_at"
)
MINUTE_BARS = utc_table_sql(
    "stored_bars_1m", "window_start", "window_end", "last_event_ts", "written_at"
)
SIGNALS = utc_table_sql("stored_signals", "ts", "written_at")
CHANGE_ALERTS = (
    f"(SELECT * FROM {SIGNALS} WHERE coalesce(type, '') IN ('', 'pct_change'))"
)

STORED_ROWS = f"""(
SELECT 'bars_1s' AS table_name, window_start AS time, * FROM {SECOND_BARS}
UNION ALL BY NAME SELECT 'bars_1m' AS table_name, window_start AS time, * FROM {MINUTE_BARS}
UNION ALL BY NAME SELECT 'signals' AS table_name, ts AS time, * FROM {SIGNALS})"""

USABLE_RECORDS = f"""(
SELECT * FROM trades
WHERE type = 'trade' AND symbol IS NOT NULL AND isfinite(price) AND isfinite(volume)
  AND event_ts {IN_TIME_RANGE})"""

ARCHIVED_TRADES = (
    f"(SELECT DISTINCT symbol, event_ts, price, volume FROM {USABLE_RECORDS})"
)


def json_object_sql(text_expr: str) -> str:
    """Build an expression that parses ``text_expr`` as a JSON object, yielding null for anything else."""
    return f"CASE WHEN json_type(try_cast({text_expr} AS JSON)) = 'OBJECT' THEN try_cast({text_expr} AS JSON) END"


def json_number_sql(field: str) -> str:
    """Build an expression that extracts a field of ``body``, yielding null unless it is an unquoted number."""
    return f"CASE WHEN json_type(body, '$.{field}') IN {JSON_NUMBER} THEN try_cast(body ->> '$.{field}' AS DOUBLE) END"


def message_bodies_sql(messages_table: str) -> str:
    """Build a subquery that parses each captured message's value as a JSON object."""
    return f"""(
SELECT message_id, appended_at, {json_object_sql("try(decode(value))")} AS body
FROM {utc_table_sql(messages_table, "appended_at")})"""


def decoded_messages_sql(messages_table: str) -> str:
    """Build a subquery that decodes each captured message into a trade record with a ``usable`` flag."""
    return f"""(
SELECT *, coalesce(type = 'trade' AND symbol IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL
                   AND event_time IS NOT NULL, false) AS usable
FROM (SELECT *, CASE WHEN event_ts {IN_TIME_RANGE} THEN epoch_ms(event_ts // 1000 * 1000) END AS event_time
      FROM (SELECT message_id, appended_at, body ->> '$.type' AS type, body ->> '$.source' AS source,
                   body ->> '$.ingest_ts' AS ingest_ts,
                   CASE WHEN json_type(body, '$.event_ts') IN ('BIGINT', 'UBIGINT')
                        THEN try_cast(body ->> '$.event_ts' AS BIGINT) END AS event_ts,
                   body ->> '$.symbol' AS symbol, {json_number_sql("price")} AS price,
                   {json_number_sql("volume")} AS volume, body ->> '$.key' AS key
            FROM {message_bodies_sql(messages_table)})))"""


MESSAGE_BODIES = message_bodies_sql("trade_messages")
DECODED_MESSAGES = decoded_messages_sql("trade_messages")


def bars_of(trades: str, duration_s: int, tick_ms: int = 1000) -> str:
    """Build a subquery that aggregates distinct trades into bars, truncating trade timestamps to ``tick_ms``."""
    return f"""(
SELECT symbol, window_start::DATE AS bucket_date, window_start,
       window_start + INTERVAL {duration_s} SECOND AS window_end, open, high, low, close, volume, trade_count, vwap,
       (close - open) / nullif(open, 0) AS pct_change_1m, last_event_ts, 'tapemill' AS src
FROM (SELECT symbol, epoch_ms(event_ts // {duration_s * 1000} * {duration_s * 1000}) AS window_start,
             first(price ORDER BY event_ts // {tick_ms}, price) AS open, max(price) AS high, min(price) AS low,
             last(price ORDER BY event_ts // {tick_ms}, price) AS close, {TRADE_VWAP} AS vwap,
             sum(volume) AS volume, count(*) AS trade_count,
             epoch_ms(max(event_ts) // {tick_ms} * {tick_ms}) AS last_event_ts
      FROM {trades} GROUP BY 1, 2))"""


def indicators_sql(bars: str) -> str:
    """Build a query that returns an indicator row for each minute bar."""
    return f"SELECT symbol, bucket_date, window_start, window_end, vwap AS vwap_1m, {PARKINSON} AS vol_1m FROM {bars}"


def signals_sql(bars: str) -> str:
    """Build a query that returns a signal row for each minute bar with an absolute change of at least 1%."""
    return f"""
SELECT symbol, bucket_date, window_start AS ts, 'pct_change' AS type, pct_change_1m AS pct_change,
       close, vwap, volume, src
FROM {bars} WHERE abs(pct_change_1m) >= 0.01"""


def final_watermark_sql(trades: str) -> str:
    """Build a scalar subquery for the watermark after all trades are streamed. Windows ending by then are final."""
    return f"(SELECT epoch_ms(max(event_ts) // 1000 * 1000) - INTERVAL 30 SECOND FROM {trades})"


def violations_sql(
    bodies: str, id_column: str, rules: dict[str, str], optional: str, unfit: str
) -> str:
    """Build a query that validates each JSON ``body`` and lists its violations.

    Each rule is a SQL predicate template over a field's JSON type ``{kind}`` and text value ``{text}``.
    ``optional`` names the field that may be missing, and ``unfit`` is the violation label for a failed rule.
    """
    checks = []
    for field, rule in rules.items():
        predicate = rule.format(
            kind=f"json_type(body, '$.{field}')", text=f"(body ->> '$.{field}')"
        )
        missing_violation = "NULL" if field == optional else f"'missing:{field}'"
        checks.append(
            f"CASE WHEN NOT json_exists(body, '$.{field}') THEN {missing_violation}"
            f" WHEN NOT coalesce({predicate}, false) THEN '{unfit}:{field}' END"
        )
    return f"""
SELECT {id_column}, violations = '' AS valid, violations
FROM (SELECT {id_column}, CASE WHEN body IS NULL THEN 'not_object' ELSE coalesce(array_to_string(list_sort(
               list_distinct([{", ".join(checks)}]
               || ['extra:' || name FOR name IN json_keys(body) IF name NOT IN {tuple(rules)}])), ','), '')
             END AS violations
      FROM {bodies})"""
