"""Storage backends for keyed tables: a Parquet directory or an external database."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapemill.session import run_concurrently
from tapemill.sources.parquet_table import Table
from tapemill.sources.tables import TableSpec


@dataclass(frozen=True)
class Store:
    """A store backed by a directory of Parquet tables.

    ``names`` overrides the default table names. ``slice_minutes`` sets the maximum slice duration for
    writes, keyed by default table name. It can differ between writes.
    """

    spark: SparkSession
    root: str
    slice_minutes: Mapping[str, int] = field(default_factory=dict)
    names: Mapping[str, str] = field(default_factory=dict)

    def table(self, spec: TableSpec) -> Table:
        if spec.name in self.slice_minutes:
            spec = replace(
                spec, layout=replace(spec.layout, minutes=self.slice_minutes[spec.name])
            )
        path = f"{self.root}/{self.names.get(spec.name, spec.name)}"
        if (path, spec) not in self._tables:
            self._tables[path, spec] = Table(self.spark, path, spec)
        return self._tables[path, spec]

    def create(self, *specs: TableSpec) -> None:
        """Create any missing tables, preserving the data in existing ones."""
        for spec in specs:
            self.table(spec).create()

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def read_day(self, spec: TableSpec, day: date) -> DataFrame:
        return self.table(spec).read_days(day)

    def upsert(self, spec: TableSpec, df: DataFrame) -> None:
        self.table(spec).upsert(df)

    @cached_property
    def _tables(self) -> dict[tuple[str, TableSpec], Table]:
        """Table instances, reused across writes because each caches metadata about its latest slices."""
        return {}


@dataclass(frozen=True)
class ConnectorStore:
    """A store backed by a database that upserts on write, accessed through a Spark connector.

    The database manages table definitions and TTL expiry. The table name is passed as the ``table``
    option; ``names`` overrides the default table names.
    """

    spark: SparkSession
    format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    names: Mapping[str, str] = field(default_factory=dict)

    def read(self, spec: TableSpec) -> DataFrame:
        return self.spark.read.load(format=self.format, **self._options_for(spec))

    def read_day(self, spec: TableSpec, day: date) -> DataFrame:
        return self.read(spec).filter(F.col("bucket_date") == F.lit(day))

    def upsert(self, spec: TableSpec, df: DataFrame) -> None:
        df.select(*spec.schema.names).write.save(
            format=self.format, mode="append", **self._options_for(spec)
        )

    def _options_for(self, spec: TableSpec) -> dict[str, str]:
        return {**self.options, "table": self.names.get(spec.name, spec.name)}


AnyStore = Store | ConnectorStore


def upsert_concurrently(store: AnyStore, *updates: tuple[TableSpec, DataFrame]) -> None:
    """Upsert into multiple tables concurrently."""
    run_concurrently(
        store.spark, *[partial(store.upsert, spec, df) for spec, df in updates]
    )
