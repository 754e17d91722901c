"""DuckDB reference queries for the features and labels of :mod:`tapemill.plans.models`, excluding fitted values."""

from tapemill.plans.common_sql import MINUTE_BARS, PARKINSON


def _training_examples_sql(metric_expr: str, columns: str) -> str:
    return f"""
WITH measured AS (SELECT symbol, window_start, {metric_expr} AS measure FROM {MINUTE_BARS} WHERE measure IS NOT NULL)
SELECT own.symbol, own.window_start, {columns}
FROM measured own JOIN measured later
  ON later.symbol = own.symbol AND later.window_start = own.window_start + INTERVAL 1 MINUTE
WHERE own.window_start >= TIMESTAMP '2025-03-06 12:00:00'"""


VOLATILITY_EXAMPLES = _training_examples_sql(
    f"if(high > 0 AND low > 0, {PARKINSON}, NULL)",
    "own.measure AS current_vol, later.measure AS actual_vol",
)

ALERT_EXAMPLES = _training_examples_sql(
    "pct_change_1m", "abs(later.measure) >= 0.01 AS fires_next"
)

SYMBOL_TRAITS = f"""
SELECT symbol, ln(avg(trade_count)) AS activity, ln(sum(volume) / sum(trade_count)) AS trade_size,
       avg({PARKINSON}) AS volatility
FROM stored_bars_1m WHERE trade_count > 0 AND volume > 0 AND high > 0 AND low > 0 GROUP BY 1"""

CHANGE_SERIES = """
SELECT symbol, list(pct_change_1m ORDER BY window_start) AS changes
FROM stored_bars_1m WHERE pct_change_1m IS NOT NULL GROUP BY 1 HAVING count(*) >= 50 AND bool_or(pct_change_1m <> 0)"""
