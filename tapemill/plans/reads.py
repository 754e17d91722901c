"""Plans that execute the logged read requests and build the dashboard feeds."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapemill.operators import dashboard, endpoints
from tapemill.operators.indicators import compute_minute_indicators
from tapemill.operators.reads import execute_requests, get_latest_per_day
from tapemill.plans.sandbox import read_stored_rows
from tapemill.sources.datasets import read_dataset
from tapemill.sources.tables import BARS_1M, BARS_1S, INDICATORS_1M, SIGNALS, TABLES

SPOT_CHECK_ROWS = ((BARS_1S, 5), (BARS_1M, 5), (SIGNALS, 10))


def read_request_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's validation status and, if valid, its resolved symbol, date and limit."""
    validated_requests = endpoints.validate_requests(
        read_dataset(spark, data_dir, "read_requests")
    )
    return validated_requests.select(
        "request_id", "status", "symbol", "bucket_date", "row_limit"
    )


def read_latest_bars_1s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute all requests for the latest one-second bars of a symbol and day."""
    return _execute_endpoint_requests(spark, data_dir, endpoints.LATEST_BARS_1S)


def read_latest_bars_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute all requests for the latest one-minute bars of a symbol and day."""
    return _execute_endpoint_requests(spark, data_dir, endpoints.LATEST_BARS_1M)


def read_latest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute all requests for the latest VWAP and volatility of a symbol and day."""
    return _execute_endpoint_requests(spark, data_dir, endpoints.LATEST_INDICATORS)


def read_recent_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute all requests for the recent signals of a symbol and day, filtered by type and magnitude."""
    return _execute_endpoint_requests(spark, data_dir, endpoints.RECENT_SIGNALS)


def read_series_bars_1s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute all time series requests for a price field of one-second bars."""
    return _execute_endpoint_requests(spark, data_dir, endpoints.SERIES_BARS_1S)


def read_series_bars_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute all time series requests for a price field of one-minute bars."""
    return _execute_endpoint_requests(spark, data_dir, endpoints.SERIES_BARS_1M)


def read_series_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute all time series requests for VWAP or volatility."""
    return _execute_endpoint_requests(spark, data_dir, endpoints.SERIES_INDICATORS)


def read_series_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute all time series requests for signals."""
    return _execute_endpoint_requests(spark, data_dir, endpoints.SERIES_SIGNALS)


def read_bars_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute all requests for the earliest one-minute bars in a time range."""
    return _execute_endpoint_requests(spark, data_dir, endpoints.RANGE_BARS_1M)


def latest_per_symbol_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest few bars and signals per symbol and day as a spot check of the store."""
    latest_dfs = [
        get_latest_per_day(
            read_stored_rows(spark, data_dir, spec), row_limit, spec.layout.column
        ).select(
            F.lit(spec.name).alias("table_name"),
            "symbol",
            "bucket_date",
            "row_no",
            F.col(spec.layout.column).alias("time"),
            "close",
            "vwap",
            "volume",
        )
        for spec, row_limit in SPOT_CHECK_ROWS
    ]
    return reduce(DataFrame.unionByName, latest_dfs)


def dashboard_tape_1s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 500 one-second bars per symbol and day for the dashboard tape."""
    return dashboard.tape(read_stored_rows(spark, data_dir, BARS_1S))


def dashboard_chart_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time series for all dashboard charts per symbol and day."""
    return dashboard.build_chart_feeds(
        read_stored_rows(spark, data_dir, BARS_1S),
        read_stored_rows(spark, data_dir, BARS_1M),
    )


def dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest close, change, VWAP and volume per symbol and day."""
    return dashboard.build_snapshot(read_stored_rows(spark, data_dir, BARS_1M))


def _execute_endpoint_requests(
    spark: SparkSession, data_dir: str, endpoint: endpoints.Endpoint
) -> DataFrame:
    if endpoint.table == INDICATORS_1M.name:
        table_df = compute_minute_indicators(read_stored_rows(spark, data_dir, BARS_1M))
    else:
        table_df = read_stored_rows(spark, data_dir, TABLES[endpoint.table])
    return execute_requests(
        read_dataset(spark, data_dir, "read_requests"), endpoint, table_df
    )
