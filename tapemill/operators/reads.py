"""Execute read requests, individually or in bulk."""

from collections.abc import Callable
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapemill import schemas
from tapemill.operators.endpoints import (
    ARGUMENTS,
    OK,
    Endpoint,
    TimeRangeEndpoint,
    validate_requests,
)
from tapemill.operators.skew import Salt

SYMBOL_DAY = ["symbol", "bucket_date"]

# Target number of response rows per task for a single symbol-day.
ROWS_PER_SALT_BUCKET = 200_000


def get_latest_per_day(
    df: DataFrame, limit: int | Column, time_column: str = "window_start"
) -> DataFrame:
    """Return the latest ``limit`` rows per symbol and day, numbered from 1 in ``row_no``.

    Window partitions are bounded in size because a symbol has at most one row per second.
    """
    latest_first_window = Window.partitionBy(*SYMBOL_DAY).orderBy(F.desc(time_column))
    return df.withColumn("row_no", F.row_number().over(latest_first_window)).filter(
        F.col("row_no") <= limit
    )


def latest(
    df: DataFrame, symbol: str, day: date, limit: int, time_column: str = "window_start"
) -> DataFrame:
    """Return the latest ``limit`` stored rows for one symbol and day, newest first."""
    return (
        df.filter(_matches_symbol_day(symbol, day))
        .orderBy(F.desc(time_column))
        .limit(limit)
    )


def execute_request(
    spark: SparkSession,
    endpoint: Endpoint,
    read_partition: Callable[[date], DataFrame],
    **arguments: object,
) -> DataFrame:
    """Return the ordered response to one request, raising ``ValueError`` for an invalid argument.

    ``read_partition`` returns the table's rows for a date. ``arguments`` are named after the columns of
    :data:`tapemill.schemas.READ_REQUEST` and go through the same validation as bulk requests.
    """
    if unknown := sorted(set(arguments) - set(ARGUMENTS)):
        raise ValueError(f"unknown arguments: {', '.join(unknown)}")
    request_values = {
        "endpoint": endpoint.path,
        "requested_at": datetime.now(UTC),
        **arguments,
    }
    literals = {
        f.name: F.lit(request_values.get(f.name)).cast(f.dataType)
        for f in schemas.READ_REQUEST
    }
    request = validate_requests(
        spark.range(1, numPartitions=1).withColumns(literals), endpoint
    ).first()
    if request.status != OK:
        raise ValueError(f"{endpoint.path}: {request.status}")

    filters = {
        name: F.lit(request[name]) for name in ("field_name", "signal_type", "min_abs")
    }
    bounds = {name: literals[name] for name in ("range_start", "range_end")}
    df = read_partition(request.bucket_date).withColumns({**filters, **bounds})
    time_column = endpoint.time_column
    if isinstance(endpoint, TimeRangeEndpoint):
        in_range = _matches_symbol_day(
            request.symbol, request.bucket_date
        ) & endpoint.covers(F.col(time_column))
        selected = df.filter(in_range).orderBy(time_column).limit(request.row_limit)
    else:
        selected = latest(
            df, request.symbol, request.bucket_date, request.row_limit, time_column
        )
    packed = selected.withColumn("row", endpoint.pack(df))
    row = F.col("row")
    row_filter = endpoint.keeps(row)
    return (packed if row_filter is None else packed.filter(row_filter)).select(
        *endpoint.response(row)
    )


def execute_requests(
    requests: DataFrame,
    endpoint: Endpoint,
    table_df: DataFrame,
    rows_per_lane: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Execute all valid requests to ``endpoint``, returning one row per ``request_id`` and ``row_no``.

    Each requested symbol-day is sorted once and collected into an array that each request slices,
    so the cost scales with the response size. Requests for a hot symbol-day are salted across as
    many buckets as needed, and the array is replicated to each bucket.
    """
    valid_requests = validate_requests(
        requests.filter(F.col("endpoint") == endpoint.path), endpoint
    ).filter(F.col("status") == OK)
    request_stats = valid_requests.groupBy(*SYMBOL_DAY).agg(
        F.max("row_limit").alias("depth"), F.sum("row_limit").alias("asked")
    )
    salt = Salt.of_loads(request_stats, SYMBOL_DAY, "asked", rows_per_lane)
    daily_arrays = _collect_daily_arrays(
        table_df.join(request_stats, SYMBOL_DAY), endpoint
    )
    # Use a sort-merge join: a broadcast join would leave all of a day's salt buckets in the task that built its array.
    joined = salt.join(valid_requests, daily_arrays.hint("merge"), by=["request_id"])
    responses = joined.select(
        "request_id",
        "field_name",
        F.posexplode(_select_requested_rows(endpoint)).alias("place", "row"),
    )
    return responses.select(
        "request_id",
        (F.col("place") + 1).alias("row_no"),
        *endpoint.response(F.col("row")),
    )


def _collect_daily_arrays(df: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Collect one array per symbol-day in response order, bounded by the largest limit or the minutes in a day."""
    oldest_first = isinstance(endpoint, TimeRangeEndpoint)
    if not oldest_first:
        df = get_latest_per_day(df, F.col("depth"), endpoint.time_column)
    entry = F.struct(endpoint.time_column, endpoint.pack(df).alias("row"))
    sorted_entries = F.sort_array(F.collect_list(entry), asc=oldest_first)
    return df.groupBy(*SYMBOL_DAY).agg(sorted_entries["row"].alias("rows"))


def _select_requested_rows(endpoint: Endpoint) -> Column:
    rows = F.col("rows")
    if isinstance(endpoint, TimeRangeEndpoint):
        rows = F.filter(rows, lambda row: endpoint.covers(row[endpoint.time_column]))
    rows = F.slice(rows, 1, F.col("row_limit"))
    return (
        rows if endpoint.keeps(F.col("row")) is None else F.filter(rows, endpoint.keeps)
    )


def _matches_symbol_day(symbol: str, day: date) -> Column:
    return (F.col("symbol") == symbol) & (F.col("bucket_date") == F.lit(day))
