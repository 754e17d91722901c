"""Endpoint definitions for the read service: arguments, defaults, filters and responses.

Every read covers one symbol and one UTC date. The row limit is applied before the type, magnitude and
null filters, so a response may have fewer rows than its limit even though more rows match.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapemill import schemas
from tapemill.functions.clock import parse_date, utc_date, utc_text
from tapemill.functions.text import is_empty
from tapemill.operators.signals import SIGNAL_TYPE, signal_type

OK = "ok"

ARGUMENTS = (
    "symbol",
    "date_text",
    "row_limit",
    "field_name",
    "signal_type",
    "min_abs",
    "range_start",
    "range_end",
)


@dataclass(frozen=True)
class Endpoint:
    """Endpoint that returns a table's latest rows, with dates and timestamps formatted as strings.

    Methods that take ``row``, a struct built by :meth:`pack`, can also reference the validated request's columns.
    """

    path: str
    table: str
    schema: StructType
    default_limit: int = 100
    max_limit: int = 5_000
    time_column: str = "window_start"
    metrics: tuple[str, ...] = ()
    default_metric: str | None = None

    def pack(self, table_df: DataFrame) -> Column:
        """Build a struct of the fields needed for a response. Fields missing from the table are null."""
        fields = []
        for field in self.schema:
            value = (
                F.col(field.name)
                if field.name in table_df.columns
                else F.lit(None).cast(field.dataType)
            )
            if field.dataType == schemas.TIME:
                value = utc_text(value)
            elif field.dataType == schemas.DATE:
                value = value.cast("string")
            fields.append(value.alias(field.name))
        return F.struct(*fields)

    def keeps(self, row: Column) -> Column | None:
        """Return the filter predicate applied after the row limit, if any."""
        return None

    def response(self, row: Column) -> list[Column]:
        """Return the response columns."""
        return [row[name].alias(name) for name in self.schema.names]


class SeriesEndpoint(Endpoint):
    """Endpoint that returns one metric as chart points, dropping rows where it is null."""

    def keeps(self, row: Column) -> Column:
        return self._metric(row).isNotNull()

    def response(self, row: Column) -> list[Column]:
        return [row[self.time_column].alias("time"), self._metric(row).alias("value")]

    def _metric(self, row: Column) -> Column:
        return F.coalesce(
            *[F.when(F.col("field_name") == name, row[name]) for name in self.metrics]
        )


class SignalsEndpoint(Endpoint):
    """Endpoint that filters signals by type and magnitude. An empty requested or stored type is a wildcard."""

    def keeps(self, row: Column) -> Column:
        requested_type = F.col("signal_type")
        type_matches = (
            is_empty(requested_type)
            | is_empty(row["type"])
            | (row["type"] == requested_type)
        )
        return type_matches & (
            F.abs(F.coalesce(row["pct_change"], F.lit(0.0))) >= F.col("min_abs")
        )

    def response(self, row: Column) -> list[Column]:
        return super().response(row.withField("type", signal_type(row["type"])))


class SignalSeriesEndpoint(SignalsEndpoint):
    """Endpoint that returns signals as chart points."""

    def response(self, row: Column) -> list[Column]:
        return [
            row["ts"].alias("time"),
            row["pct_change"].alias("value"),
            signal_type(row["type"]).alias("type"),
        ]


class TimeRangeEndpoint(Endpoint):
    """Endpoint that returns the earliest rows in a time range, preserving their stored data types."""

    def pack(self, table_df: DataFrame) -> Column:
        return F.struct(*self.schema.names)

    def covers(self, timestamp: Column) -> Column:
        """Return the ``[start, end)`` predicate applied before the row limit. A null bound means unbounded."""
        start = F.col("range_start")
        end = F.col("range_end")
        return (start.isNull() | (timestamp >= start)) & (
            end.isNull() | (timestamp < end)
        )


def _build_series_endpoint(
    path: str,
    table: str,
    schema: StructType,
    metrics: tuple[str, ...],
    default_metric: str,
) -> SeriesEndpoint:
    point_schema = schemas.select_fields(schema, "window_start", *metrics)
    return SeriesEndpoint(
        path,
        table,
        point_schema,
        default_limit=1_000,
        metrics=metrics,
        default_metric=default_metric,
    )


_PRICE_COLUMNS = ("open", "high", "low", "close", "vwap")
_SIGNAL_POINT_SCHEMA = schemas.select_fields(schemas.SIGNAL, "ts", "type", "pct_change")
_RANGE_BAR_SCHEMA = schemas.select_fields(
    schemas.BAR,
    "symbol",
    "window_start",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "vwap",
)

LATEST_BARS_1S = Endpoint("/ohlcv/1s", "bars_1s", schemas.MINUTE_BAR)
LATEST_BARS_1M = Endpoint("/ohlcv/1m", "bars_1m", schemas.MINUTE_BAR)
LATEST_INDICATORS = Endpoint("/indicators/1m", "indicators_1m", schemas.INDICATOR)
RECENT_SIGNALS = SignalsEndpoint(
    "/signals/recent", "signals", schemas.SIGNAL, max_limit=2_000, time_column="ts"
)
SERIES_BARS_1S = _build_series_endpoint(
    "/ts/ohlcv/1s", "bars_1s", schemas.BAR, _PRICE_COLUMNS, "close"
)
SERIES_BARS_1M = _build_series_endpoint(
    "/ts/ohlcv/1m", "bars_1m", schemas.BAR, _PRICE_COLUMNS, "close"
)
SERIES_INDICATORS = _build_series_endpoint(
    "/ts/indicators/1m",
    "indicators_1m",
    schemas.INDICATOR,
    ("vwap_1m", "vol_1m"),
    "vwap_1m",
)
SERIES_SIGNALS = SignalSeriesEndpoint(
    "/ts/signals/recent",
    "signals",
    _SIGNAL_POINT_SCHEMA,
    max_limit=2_000,
    time_column="ts",
)
RANGE_BARS_1M = TimeRangeEndpoint(
    "/range/ohlcv/1m", "bars_1m", _RANGE_BAR_SCHEMA, default_limit=10
)

ENDPOINTS = {
    endpoint.path: endpoint
    for endpoint in (
        LATEST_BARS_1S,
        LATEST_BARS_1M,
        LATEST_INDICATORS,
        RECENT_SIGNALS,
        SERIES_BARS_1S,
        SERIES_BARS_1M,
        SERIES_INDICATORS,
        SERIES_SIGNALS,
        RANGE_BARS_1M,
    )
}


def validate_requests(requests: DataFrame, *enabled_endpoints: Endpoint) -> DataFrame:
    """Fill in request defaults and add ``bucket_date`` and ``status`` (``ok`` or the first validation error).

    A missing date defaults to the UTC date of the request. ``symbol``, ``bucket_date`` and
    ``row_limit`` are null for invalid requests. All endpoints are enabled if none are given.
    """
    config = F.coalesce(
        *[
            F.when(F.col("endpoint") == endpoint.path, _endpoint_config(endpoint))
            for endpoint in enabled_endpoints or ENDPOINTS.values()
        ]
    )
    date_text = F.col("date_text")
    metrics = F.col("terms.metrics")
    requests_with_defaults = requests.withColumn("terms", config).withColumns(
        {
            "bucket_date": F.when(
                is_empty(date_text), utc_date("requested_at")
            ).otherwise(parse_date(date_text)),
            "row_limit": F.coalesce("row_limit", "terms.default_limit"),
            "field_name": F.coalesce("field_name", "terms.default_metric"),
            "signal_type": F.coalesce("signal_type", F.lit(SIGNAL_TYPE)),
            "min_abs": F.coalesce(F.nanvl("min_abs", F.lit(0.0)), F.lit(0.0)),
        }
    )
    status = (
        F.when(F.col("terms").isNull(), "unknown_endpoint")
        .when(is_empty(F.col("symbol")), "bad_symbol")
        .when(
            (F.size(metrics) > 0) & ~F.array_contains(metrics, F.col("field_name")),
            "bad_field",
        )
        .when(~F.col("row_limit").between(1, F.col("terms.max_limit")), "bad_limit")
        .when(F.col("terms.filters_size") & (F.col("min_abs") < 0), "bad_min_abs")
        .when(F.col("bucket_date").isNull(), "bad_date")
        .otherwise(OK)
    )
    lookup_columns = {
        "symbol": F.upper("symbol"),
        "bucket_date": F.col("bucket_date"),
        "row_limit": F.col("row_limit"),
    }
    return (
        requests_with_defaults.withColumn("status", status)
        .withColumns(
            {
                name: F.when(F.col("status") == OK, value)
                for name, value in lookup_columns.items()
            }
        )
        .drop("terms")
    )


def _endpoint_config(endpoint: Endpoint) -> Column:
    return F.struct(
        F.lit(endpoint.default_limit).alias("default_limit"),
        F.lit(endpoint.max_limit).alias("max_limit"),
        F.lit(list(endpoint.metrics)).cast("array<string>").alias("metrics"),
        F.lit(endpoint.default_metric).cast("string").alias("default_metric"),
        F.lit(isinstance(endpoint, SignalsEndpoint)).alias("filters_size"),
    )
