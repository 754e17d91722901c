"""Serving layer for querying the store by endpoint, symbol and date."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tapemill.operators import reads
from tapemill.operators.endpoints import ENDPOINTS, Endpoint
from tapemill.sources.store import AnyStore
from tapemill.sources.tables import TABLES, TableSpec


@dataclass(frozen=True)
class ReadService:
    """Read endpoints backed by one store. A single request scans only its own date partition."""

    store: AnyStore

    def get(
        self, path: str, columns: Sequence[str] = (), **params: object
    ) -> DataFrame:
        """Answer one request, such as ``get("/ts/ohlcv/1m", symbol="zqidx", field_name="vwap")``.

        The arguments are ``symbol``, ``date_text``, ``row_limit``, ``field_name``, ``signal_type``,
        ``min_abs``, ``range_start`` and ``range_end``. A bad one raises ``ValueError``. With
        ``columns``, the answer has only these.
        """
        endpoint = _get_endpoint(path)
        read_day = partial(self.store.read_day, TABLES[endpoint.table])
        result_df = reads.execute_request(
            self.store.spark, endpoint, read_day, **params
        )
        if not set(columns) <= set(result_df.columns):
            raise ValueError(
                f"{path}: choose columns from {', '.join(result_df.columns)}"
            )
        return result_df.select(*(columns or result_df.columns))

    def get_all(self, path: str, requests_df: DataFrame) -> DataFrame:
        """Execute all valid requests in ``requests_df`` for one endpoint."""
        endpoint = _get_endpoint(path)
        return reads.execute_requests(
            requests_df, endpoint, self.store.read(TABLES[endpoint.table])
        )

    def latest(
        self,
        spec: TableSpec,
        symbol: str,
        day: date,
        limit: int,
        columns: Sequence[str] = (),
    ) -> DataFrame:
        """Return the latest rows for a symbol and date in their stored types, optionally selecting ``columns``."""
        latest_df = reads.latest(
            self.store.read_day(spec, day), symbol, day, limit, spec.layout.column
        )
        return latest_df.select(*(columns or spec.schema.names))


def _get_endpoint(path: str) -> Endpoint:
    if path not in ENDPOINTS:
        raise ValueError(f"{path}: unknown_endpoint")
    return ENDPOINTS[path]
