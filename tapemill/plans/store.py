"""Plans to load, backfill, repair, expire and validate stored data. Changes are applied to a copy of the store."""

from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapemill.functions.clock import HOUR, period_index, utc_date
from tapemill.jobs import maintenance
from tapemill.operators import reconcile, validation
from tapemill.operators.changelog import BAR_KEY
from tapemill.operators.returns import INDEX_SYMBOL
from tapemill.plans.sandbox import Sandbox, by_write_hour, read_stored_rows
from tapemill.sources.datasets import read_dataset
from tapemill.sources.scratch import materialize
from tapemill.sources.store import Store
from tapemill.sources.tables import BARS_1M, BARS_1S, SIGNALS, TRADES_RAW, TableSpec

STORED_TABLES = (BARS_1S, BARS_1M, SIGNALS)
SCAN_DAY = date(2025, 3, 6)
EXPIRY_TIME = datetime(2025, 3, 12, 23, 58, tzinfo=UTC)
COMPACTION_TIME = datetime(2025, 3, 10, 23, 58, tzinfo=UTC)

_BAR_COLUMNS = (
    "symbol",
    "bucket_date",
    "window_start",
    "open",
    "high",
    "low",
    "close",
    "volume",
)


def store_load_and_scan(
    spark: SparkSession, data_dir: str, symbol: str = INDEX_SYMBOL, day: date = SCAN_DAY
) -> DataFrame:
    """Load all stored rows into date-partitioned tables, then read one symbol and day back from each."""
    store = Sandbox(spark, "load").load_store(data_dir, *STORED_TABLES)

    def scan_table(spec: TableSpec) -> DataFrame:
        df = store.read_day(spec, day).filter(F.col("symbol") == symbol)
        time_col = F.col(spec.layout.column).alias("time")
        return df.select(
            "symbol",
            "bucket_date",
            time_col,
            "close",
            "vwap",
            "volume",
            "src",
            "written_at",
        )

    return _union_table_reports(STORED_TABLES, scan_table)


def store_retention(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = EXPIRY_TIME,
    specs: Sequence[TableSpec] = STORED_TABLES,
) -> DataFrame:
    """Expire rows past their TTL and report expired and retained rows per table and date."""
    store = Sandbox(spark, "retention").load_store(data_dir, *specs)
    maintenance.expire(store, as_of, specs)
    return _union_table_reports(
        specs,
        lambda spec: reconcile.build_expiry_report(
            store.read(spec), read_stored_rows(spark, data_dir, spec)
        ),
    )


def store_compaction(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = COMPACTION_TIME,
    specs: Sequence[TableSpec] = STORED_TABLES,
) -> DataFrame:
    """Compact small files in completed date partitions and report file and row counts per table and date."""
    store = Sandbox(spark, "compaction").load_store(
        data_dir, *specs, deal=by_write_hour
    )

    def count_files(output_col: str) -> DataFrame:
        sizes = _union_table_reports(specs, lambda spec: store.table(spec).day_sizes())
        return sizes.select(
            "table_name", "bucket_date", F.col("files").alias(output_col)
        )

    def compute_partition_stats(spec: TableSpec) -> DataFrame:
        return (
            store.read(spec)
            .groupBy("bucket_date")
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct("symbol").alias("symbols"),
                F.size(F.collect_set(period_index("written_at", HOUR)))
                .cast("long")
                .alias("write_hours"),
                F.max("written_at").alias("last_write"),
            )
        )

    join_keys = ["table_name", "bucket_date"]
    is_finished = F.col("bucket_date") < F.lit(as_of.astimezone(UTC).date())
    counts_before = materialize(
        count_files("files_before").select(
            *join_keys, is_finished.alias("finished"), "files_before"
        ),
        "file-counts",
    )
    maintenance.compact(store, as_of, specs)
    return counts_before.join(count_files("files_after"), join_keys).join(
        _union_table_reports(specs, compute_partition_stats), join_keys
    )


def backfill_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert bars, indicators and signals from the archive, and return each minute bar with its write outcome."""
    store = Sandbox(spark, "backfill").load_store(data_dir, *STORED_TABLES)
    maintenance.backfill(read_dataset(spark, data_dir, "trades"), store)
    return _get_minute_write_outcomes(store, data_dir).select(
        *_BAR_COLUMNS, "trade_count", "vwap", "pct_change_1m", "outcome"
    )


def trades_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean trades to the raw trade table, and read it back."""
    store = Sandbox(spark, "archive").store
    maintenance.archive_trades(read_dataset(spark, data_dir, "trades"), store)
    return store.read(TRADES_RAW).drop("written_at")


def bar_changelog_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the changelog to the latest message per bar, write it, and read it back."""
    updates = read_dataset(spark, data_dir, "bar_updates")
    return maintenance.compact_changelog(
        updates, Sandbox(spark, "compact").path("feed")
    )


def bar_changelog_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the changelog into the minute bars and return each bar with its write outcome."""
    store = Sandbox(spark, "merge").load_store(data_dir, BARS_1M)
    maintenance.merge_changelog(_read_bar_updates(spark, data_dir), store)
    return _get_minute_write_outcomes(store, data_dir).select(
        *_BAR_COLUMNS, "written_at", "outcome"
    )


def bar_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each published bar against the bar contract and list all violations."""
    published = _read_bar_updates(spark, data_dir).filter(F.col("payload").isNotNull())
    validated = validation.check_json(
        published, F.col("payload"), validation.BAR_CONTRACT, unfit="type"
    )
    # Deduplicate redelivered messages after validation to shuffle the results instead of the payloads.
    return validated.select("update_id", "valid", "violations").distinct()


def bars_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutes in which the stored one-second and one-minute bars do not match."""
    return reconcile.reconcile_bars(
        read_stored_rows(spark, data_dir, BARS_1S),
        read_stored_rows(spark, data_dir, BARS_1M),
    )


def minute_bars_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild missing and partial minute bars from the one-second bars, along with their indicators and alerts.

    Returns the bars that were ``inserted`` or ``replaced``, and the ``unrepaired`` minutes with a reason.
    """
    store = Sandbox(spark, "repair").load_store(data_dir, *STORED_TABLES)
    unrepaired = maintenance.repair_minute_bars(store)
    unrepaired = unrepaired.select(
        *BAR_KEY, utc_date("window_start").alias("bucket_date"), "reason"
    )
    repaired = _get_minute_write_outcomes(store, data_dir).filter(
        F.col("outcome") != "kept"
    )
    repaired = repaired.select(*_BAR_COLUMNS, "trade_count", "vwap", "outcome")
    return repaired.unionByName(
        unrepaired.withColumn("outcome", F.lit("unrepaired")), allowMissingColumns=True
    )


def signals_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts that are missing from the store, spurious or inconsistent with the stored bars."""
    return reconcile.reconcile_signals(
        read_stored_rows(spark, data_dir, SIGNALS),
        read_stored_rows(spark, data_dir, BARS_1M),
    )


def _union_table_reports(
    specs: Sequence[TableSpec], build_report: Callable[[TableSpec], DataFrame]
) -> DataFrame:
    reports = [
        build_report(spec).select(F.lit(spec.name).alias("table_name"), "*")
        for spec in specs
    ]
    return reduce(DataFrame.unionByName, reports)


def _get_minute_write_outcomes(store: Store, data_dir: str) -> DataFrame:
    original = read_stored_rows(store.spark, data_dir, BARS_1M)
    return reconcile.with_write_outcome(
        store.read(BARS_1M), original, list(BARS_1M.key)
    )


def _read_bar_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "bar_updates")
