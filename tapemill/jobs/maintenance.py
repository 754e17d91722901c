"""Idempotent backfill, repair, compaction and retention jobs for the store."""

import logging
from collections.abc import Iterable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapemill.functions.clock import MINUTE, event_time, period_start
from tapemill.operators import bars, changelog
from tapemill.operators.changelog import BAR_KEY
from tapemill.operators.indicators import compute_minute_indicators
from tapemill.operators.reconcile import (
    rebuild_incomplete_minute_bars,
    find_unrepaired_minutes,
)
from tapemill.operators.signals import (
    DEFAULT_THRESHOLD,
    filter_change_alerts,
    meets_threshold,
    generate_signals,
)
from tapemill.operators.skew import prepare_for_aqe_skew_join
from tapemill.operators.trades import (
    TRADE_IDENTITY_COLUMNS,
    to_archive_rows,
    from_archive_rows,
    distinct_trades,
)
from tapemill.session import cached, run_concurrently
from tapemill.sources import tables
from tapemill.sources.scratch import materialize, staged
from tapemill.sources.store import AnyStore, Store, upsert_concurrently
from tapemill.sources.tables import TimeLayout, TableSpec

log = logging.getLogger(__name__)

DATED_TABLES = tuple(
    spec for spec in tables.TABLES.values() if isinstance(spec.layout, TimeLayout)
)


def backfill(
    records_df: DataFrame,
    store: AnyStore,
    threshold: float = DEFAULT_THRESHOLD,
    precision: str = "second",
) -> None:
    """Recompute bars, indicators and signals from archived trade records and upsert them.

    The archive is read and deduplicated once; minute bars are rolled up from the one-second summaries.
    """
    with (
        staged(
            bars.summarise_trades(distinct_trades(records_df), [1], precision),
            "second-summaries",
        ) as summaries_df,
        cached(
            bars.finalise_bars(bars.roll_up_summaries(summaries_df, [MINUTE]))
        ) as minute_bars_df,
    ):
        bar_upserts = (tables.BARS_1S, bars.finalise_bars(summaries_df)), (
            tables.BARS_1M,
            minute_bars_df,
        )
        upsert_concurrently(
            store, *bar_upserts, *_build_derived_tables(minute_bars_df, threshold)
        )


def repair_minute_bars(
    store: AnyStore, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Rebuild missing and incomplete minute bars from one-second bars, and update their indicators and alerts.

    Returns the minutes that still do not reconcile with their one-second bars, with the reason each was skipped.
    """
    repairs_df = rebuild_incomplete_minute_bars(
        store.read(tables.BARS_1S), store.read(tables.BARS_1M)
    )
    # Materialize the repairs first, because the upsert modifies one of their source tables.
    with staged(repairs_df, "repairs") as minute_bars_df:
        _upsert_minute_bars(store, minute_bars_df, threshold)
    return find_unrepaired_minutes(
        store.read(tables.BARS_1S), store.read(tables.BARS_1M)
    )


def merge_late_trades(
    late_df: DataFrame,
    store: AnyStore,
    threshold: float = DEFAULT_THRESHOLD,
    precision: str = "second",
    second_bars: bool = True,
) -> DataFrame:
    """Merge late-arriving trades into finalised minute bars, and update their indicators and alerts.

    Late trades are deduplicated against the raw trade table before bars are rebuilt, to avoid double
    counting. Minutes whose raw trades have expired are skipped. Returns the corrected minutes with
    ``added_trades`` and ``alert``, which is ``raised``, ``withdrawn``, ``kept`` or ``none``.
    """
    window_start = period_start(event_time("event_ts"), MINUTE).alias("window_start")
    late_df = late_df.select(
        *TRADE_IDENTITY_COLUMNS, window_start, F.lit(False).alias("is_stored")
    )
    stored_df = from_archive_rows(store.read(tables.TRADES_RAW)).select(
        *TRADE_IDENTITY_COLUMNS, window_start, F.lit(True).alias("is_stored")
    )
    stored_df = stored_df.join(
        prepare_for_aqe_skew_join(late_df.select(*BAR_KEY).distinct()),
        BAR_KEY,
        "left_semi",
    )
    merged_df = (
        stored_df.unionByName(late_df)
        .groupBy(*TRADE_IDENTITY_COLUMNS)
        .agg(F.max("is_stored").alias("is_stored"))
    )
    existing_bars_df = store.read(tables.BARS_1M).select(
        *BAR_KEY,
        F.col("trade_count").alias("counted"),
        meets_threshold(F.col("pct_change_1m"), threshold).alias("fired"),
    )
    with staged(merged_df, "late-minutes") as trades_df:
        rebuilt_bars_df = bars.finalise_bars(
            bars.summarise_trades(
                trades_df,
                [MINUTE],
                precision,
                [F.count_if("is_stored").alias("stored")],
            )
        )
        joined_df = rebuilt_bars_df.join(existing_bars_df, BAR_KEY, "left").fillna(
            {"counted": 0, "fired": False}
        )
        corrected_df = materialize(
            joined_df.filter("trade_count > counted AND stored >= counted"),
            "corrections",
        )
        affected_trades_df = (
            trades_df.select(*TRADE_IDENTITY_COLUMNS, window_start)
            .join(corrected_df, BAR_KEY, "left_semi")
            .select(*TRADE_IDENTITY_COLUMNS)
        )
        second_bar_upserts = (
            [(tables.BARS_1S, bars.second_bars(affected_trades_df, precision))]
            if second_bars
            else []
        )
        upsert_concurrently(
            store,
            (tables.TRADES_RAW, to_archive_rows(affected_trades_df)),
            *second_bar_upserts,
        )
    _upsert_minute_bars(store, corrected_df, threshold)
    was_firing = F.col("fired")
    is_firing = meets_threshold(F.col("pct_change_1m"), threshold)
    alert_status = (
        F.when(was_firing & is_firing, "kept")
        .when(is_firing, "raised")
        .when(was_firing, "withdrawn")
        .otherwise("none")
    )
    return corrected_df.select(
        *BAR_KEY,
        F.expr("trade_count - counted AS added_trades"),
        alert_status.alias("alert"),
    )


def archive_trades(records_df: DataFrame, store: AnyStore) -> None:
    """Upsert valid, deduplicated trades into the raw trade table."""
    with staged(distinct_trades(records_df), "distinct-trades") as trades_df:
        store.upsert(tables.TRADES_RAW, to_archive_rows(trades_df))


def merge_changelog(updates_df: DataFrame, store: Store) -> None:
    """Apply a changelog's inserts, updates and deletes to the stored minute bars."""
    with cached(changelog.latest_changes(updates_df)) as changes_df:
        store.table(tables.BARS_1M).rewrite(
            changes_df, lambda stored_df: changelog.apply_changes(stored_df, changes_df)
        )


def compact_changelog(updates_df: DataFrame, output_path: str) -> DataFrame:
    """Write the latest update for each bar to a new folder, and return the written rows."""
    compacted_df = changelog.compact(updates_df)
    compacted_df.write.parquet(output_path)
    return updates_df.sparkSession.read.schema(compacted_df.schema).parquet(output_path)


def expire(
    store: Store, as_of: datetime, specs: Iterable[TableSpec] = DATED_TABLES
) -> None:
    """Delete rows that are past their table's ``time_to_live`` at ``as_of``, measured from their last write."""
    as_of, ttl_specs = _to_utc(as_of), [
        spec for spec in specs if spec.time_to_live is not None
    ]
    run_concurrently(
        store.spark,
        *[
            partial(store.table(spec).expire, as_of - spec.time_to_live)
            for spec in ttl_specs
        ],
    )


def compact(
    store: Store, as_of: datetime, specs: Iterable[TableSpec] = DATED_TABLES
) -> None:
    """Compact small files left by streaming writes in partitions before the UTC date of ``as_of``."""
    cutoff_date = _to_utc(as_of).date()
    run_concurrently(
        store.spark,
        *[partial(store.table(spec).compact, cutoff_date) for spec in specs],
    )


def _to_utc(as_of: datetime) -> datetime:
    if as_of.tzinfo is None:
        raise ValueError("as_of needs a time zone")
    return as_of.astimezone(UTC)


def _upsert_minute_bars(
    store: AnyStore, minute_bars_df: DataFrame, threshold: float
) -> None:
    """Update indicators and alerts, then upsert the bars last so a retry after a failure finds the same minutes."""
    upsert_concurrently(store, *_build_derived_tables(minute_bars_df, threshold))
    below_threshold_df = minute_bars_df.filter(
        ~meets_threshold(F.col("pct_change_1m"), threshold)
    ).select("symbol", F.col("window_start").alias("ts"))
    join_keys = list(tables.SIGNALS.key)
    stale_alerts_df = filter_change_alerts(store.read(tables.SIGNALS)).join(
        below_threshold_df, join_keys, "left_semi"
    )
    if isinstance(store, Store):
        store.table(tables.SIGNALS).rewrite(
            stale_alerts_df,
            lambda alerts_df: alerts_df.join(stale_alerts_df, join_keys, "left_anti"),
        )
    elif stale_count := stale_alerts_df.count():
        log.warning(
            "%d alerts no longer fire, but a connector cannot delete them", stale_count
        )
    store.upsert(tables.BARS_1M, minute_bars_df)


def _build_derived_tables(
    minute_bars_df: DataFrame, threshold: float
) -> list[tuple[TableSpec, DataFrame]]:
    return [
        (tables.INDICATORS_1M, compute_minute_indicators(minute_bars_df)),
        (tables.SIGNALS, generate_signals(minute_bars_df, threshold)),
    ]
