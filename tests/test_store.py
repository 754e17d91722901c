import json
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tapemill import schemas
from tapemill.jobs import maintenance
from tapemill.operators.reconcile import reconcile_signals
from tapemill.sources.parquet_table import Table
from tapemill.sources.tables import (
    BARS_1M,
    BARS_1S,
    INDICATORS_1M,
    SIGNALS,
    TRADES_RAW,
    TimeLayout,
    assign_slice_starts,
)
from tests.builders import (
    NOON,
    at,
    bar,
    list_data_files,
    make_df,
    collect_sorted,
    get_query_plan,
    rows,
    make_signal,
    make_stored_bars,
    trade,
)

MINUTES_PER_DAY = 1_440


def list_partition_files(store, spec, minute):
    return list_data_files(f"{store.root}/{spec.name}/bucket_date={at(minute).date()}")


def update(update_id, minute, emitted_minute, close):
    payload = (
        json.dumps(dict.fromkeys(("open", "high", "low", "close", "volume"), close))
        if close
        else None
    )
    return dict(
        zip(
            schemas.BAR_UPDATE.names,
            (update_id, "AAA", at(minute), at(emitted_minute), payload),
        )
    )


def test_new_table_is_empty_with_declared_schema(store):
    missing_table_df = store.read(BARS_1M)
    store.create(BARS_1M)
    for df in (
        missing_table_df,
        store.read(BARS_1M),
        store.read_day(BARS_1M, NOON.date()),
    ):
        assert df.schema == schemas.stored(schemas.MINUTE_BAR)
        assert df.isEmpty()


def test_upsert_replaces_full_rows_and_preserves_other_slices(spark, store):
    store.upsert(
        BARS_1M,
        make_stored_bars(
            spark,
            [bar(0), bar(1), bar(0, symbol="BBB"), bar(-600), bar(MINUTES_PER_DAY)],
        ),
    )
    other_slice_files = {
        path
        for path in list_data_files(store.root)
        if f"{NOON.date()}/slice=720" not in path
    }

    for _ in range(2):
        store.upsert(
            BARS_1M,
            make_stored_bars(
                spark, [bar(0, None), bar(2, 12.0), bar(2 * MINUTES_PER_DAY, 13.0)]
            ),
        )

    assert rows(store.read(BARS_1M), "symbol", "window_start", "close") == [
        ("AAA", at(-600), 10.0),
        ("AAA", at(0), None),
        ("AAA", at(1), 10.0),
        ("AAA", at(2), 12.0),
        ("AAA", at(MINUTES_PER_DAY), 10.0),
        ("AAA", at(2 * MINUTES_PER_DAY), 13.0),
        ("BBB", at(0), 10.0),
    ]
    assert len(other_slice_files) == 2 and other_slice_files <= list_data_files(
        store.root
    )


def test_slice_length_can_change_between_writes(spark, store):
    replace(store, slice_minutes={BARS_1M.name: 1}).upsert(
        BARS_1M, make_stored_bars(spark, map(bar, range(5)))
    )
    files_before = list_data_files(store.root)
    store.upsert(BARS_1M, make_stored_bars(spark, [bar(1, 11.0)]))
    assert len(files_before & list_data_files(store.root)) == 4
    assert rows(store.read(BARS_1M), "close") == [10.0] * 4 + [11.0]


def test_upsert_rewrites_only_nearby_minutes(spark, store):
    def upsert_and_get_rewritten_minutes(minute):
        files_before = list_data_files(store.root)
        store.upsert(BARS_1M, make_stored_bars(spark, [bar(minute, 11.0)]))
        return sorted(
            set(
                rows(
                    spark.read.parquet(*list_data_files(store.root) - files_before),
                    "window_start",
                )
            )
        )

    store.upsert(
        BARS_1M,
        make_stored_bars(
            spark,
            [
                bar(minute, symbol=symbol)
                for minute in range(200)
                for symbol in ("AAA", "BBB")
            ],
        ),
    )
    assert upsert_and_get_rewritten_minutes(199) == [at(198), at(199)]
    assert [upsert_and_get_rewritten_minutes(minute) for minute in (199, 200, 200)] == [
        [at(199)],
        [at(200)],
        [at(200)],
    ]
    assert len(
        upsert_and_get_rewritten_minutes(100)
    ) > 100 and upsert_and_get_rewritten_minutes(100) == [at(100)]
    assert store.read(BARS_1M).count() == 401


def test_upsert_detects_external_write_to_latest_slice(spark, store):
    store.upsert(BARS_1M, make_stored_bars(spark, [bar(0)]))
    replace(store).upsert(
        BARS_1M,
        make_stored_bars(spark, [bar(0, 11.0), bar(1, 11.0), bar(1, 11.0, "BBB")]),
    )
    store.upsert(BARS_1M, make_stored_bars(spark, [bar(1, 12.0)]))
    assert rows(store.read(BARS_1M), "symbol", "window_start", "close") == [
        ("AAA", at(0), 11.0),
        ("AAA", at(1), 12.0),
        ("BBB", at(1), 11.0),
    ]


@given(
    st.lists(
        st.sets(
            st.integers(MINUTES_PER_DAY - 40, MINUTES_PER_DAY + 40),
            min_size=1,
            max_size=6,
        ),
        max_size=8,
    )
)
def test_slice_assignment_matches_lookup_and_leaves_no_empty_slices(writes):
    layout, slice_by_minute = TimeLayout("window_start", 30), {}
    for minutes in writes:
        existing_slices = sorted(set(slice_by_minute.values()))
        affected_slices = sorted(
            {layout.holder(minute, existing_slices) for minute in minutes} - {None}
        )
        stored_minutes = {
            minute
            for minute, start in slice_by_minute.items()
            if start in affected_slices
        }
        slice_by_minute |= assign_slice_starts(
            layout,
            minutes | stored_minutes,
            affected_slices,
            range(min(minutes), max(minutes) + 1),
        )
        assert set(existing_slices) <= set(slice_by_minute.values())
        assert all(
            layout.holder(minute, sorted(set(slice_by_minute.values()))) == start
            for minute, start in slice_by_minute.items()
        )


@pytest.mark.parametrize("step", ["_overwrite", "_overwrite_day"])
def test_recovers_from_crash_during_swap_without_data_loss(
    spark, store, monkeypatch, step
):
    def upsert_and_compact():
        store.upsert(BARS_1M, make_stored_bars(spark, [bar(1, 11.0)]))
        maintenance.compact(store, at(MINUTES_PER_DAY), [BARS_1M])

    def crash_after_deleting_files(table, *_):
        table._overwrite_with_nothing([NOON.date()])
        raise RuntimeError("application killed")

    store.upsert(
        BARS_1M, make_stored_bars(spark, [bar(0), bar(1), bar(1, symbol="BBB")])
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(Table, step, crash_after_deleting_files)
        upsert_and_compact()
    assert store.read(BARS_1M).isEmpty()
    upsert_and_compact()
    assert rows(store.read(BARS_1M), "symbol", "close") == [
        ("AAA", 10.0),
        ("AAA", 11.0),
        ("BBB", 10.0),
    ]


def test_compaction_merges_only_completed_days_and_preserves_data(spark, store):
    records = [
        bar(minute, None, symbol)
        for minute in (
            2,
            -600,
            300,
            MINUTES_PER_DAY,
            MINUTES_PER_DAY + 300,
            -MINUTES_PER_DAY,
        )
        for symbol in ("BBB", "AAA")
    ]
    store.upsert(BARS_1M, make_stored_bars(spark, records))
    rows_before = rows(store.read(BARS_1M))
    other_day_files = list_partition_files(
        store, BARS_1M, MINUTES_PER_DAY
    ) | list_partition_files(store, BARS_1M, -MINUTES_PER_DAY)

    maintenance.compact(store, at(MINUTES_PER_DAY))
    files_after_first_run = list_data_files(store.root)
    maintenance.compact(store, at(MINUTES_PER_DAY))

    keys = collect_sorted(store.read_day(BARS_1M, NOON.date()), *BARS_1M.key)
    assert rows(store.read(BARS_1M)) == rows_before and keys == sorted(keys)
    assert len(
        files_after_first_run - other_day_files
    ) == 1 and other_day_files <= files_after_first_run == list_data_files(store.root)
    store.upsert(BARS_1M, make_stored_bars(spark, [bar(2, 12.0)]))
    assert rows(store.read(BARS_1M), "close") == [None] * 11 + [12.0]


def test_compaction_keeps_original_files_when_validation_fails(
    spark, store, monkeypatch
):
    store.upsert(BARS_1M, make_stored_bars(spark, [bar(0), bar(300)]))
    files_before = list_partition_files(store, BARS_1M, 0)
    original_saved_rows = Table._saved_rows
    monkeypatch.setattr(
        Table,
        "_saved_rows",
        lambda table, swap: original_saved_rows(table, swap).withColumn(
            "low", F.lit(1.0)
        ),
    )
    with pytest.raises(OSError, match="differs"):
        maintenance.compact(store, at(MINUTES_PER_DAY), [BARS_1M])
    store.create(BARS_1M)
    assert list_partition_files(store, BARS_1M, 0) == files_before


def test_supports_custom_table_names(spark, store):
    custom_store = replace(store, names={BARS_1M.name: "candles"})
    custom_store.upsert(BARS_1M, make_stored_bars(spark, [bar(0)]))
    assert custom_store.read(BARS_1M).count() == 1 and list_data_files(
        store.root
    ) == list_data_files(f"{store.root}/candles")


def test_does_not_overwrite_unmanaged_directory(spark, store):
    external_df = make_stored_bars(spark, [bar(0)]).withColumn("slice", F.lit(720))
    external_df.write.partitionBy("bucket_date", "slice").parquet(
        f"{store.root}/{BARS_1M.name}"
    )
    files_before = list_data_files(store.root)
    with pytest.raises(ValueError, match="not a table"):
        store.upsert(BARS_1M, make_stored_bars(spark, [bar(0)]))
    with pytest.raises(ValueError, match="not a table"):
        maintenance.expire(store, at(99 * MINUTES_PER_DAY))
    assert list_data_files(store.root) == files_before


def test_failed_write_leaves_table_unchanged(spark, store):
    store.upsert(BARS_1M, make_stored_bars(spark, [bar(0), bar(1)]))
    files_before = list_data_files(store.root)
    failing_df = (
        make_stored_bars(spark, [bar(0, 0.0)])
        .repartition(2)
        .withColumn("close", 1 / F.col("close"))
    )
    with pytest.raises(PySparkException):
        store.upsert(BARS_1M, failing_df)
    assert list_data_files(store.root) == files_before


def test_upsert_sets_written_at(spark, store):
    started_at = datetime.now(UTC)
    store.upsert(SIGNALS, make_df(spark, schemas.SIGNAL, [make_signal()]))
    [written_at] = rows(store.read(SIGNALS), "written_at")
    assert started_at <= written_at <= datetime.now(UTC)


def test_read_day_returns_sorted_rows_and_prunes_partitions(spark, store, capsys):
    records = [
        bar(minute, symbol=symbol)
        for minute in (2, 0, 1, MINUTES_PER_DAY)
        for symbol in ("BBB", "AAA")
    ]
    store.upsert(BARS_1M, make_stored_bars(spark, records))
    day_df = store.read_day(BARS_1M, NOON.date())
    keys = [tuple(row) for row in day_df.select(*BARS_1M.key).collect()]
    assert len(keys) == 6 and keys == sorted(keys)
    assert {
        path.removeprefix("file://") for path in day_df.inputFiles()
    } == list_partition_files(store, BARS_1M, 0)
    assert "EqualTo(symbol,AAA)" in get_query_plan(
        day_df.filter("symbol = 'AAA'"), capsys
    )


def test_ttl_is_measured_from_last_write(spark, store):
    recent_ts = at(0, 1)
    records = [
        bar(-3 * MINUTES_PER_DAY),
        bar(-3 * MINUTES_PER_DAY - 600),
        bar(-2 * MINUTES_PER_DAY, written_at=recent_ts),
        bar(-MINUTES_PER_DAY, written_at=at(0)),
        bar(-MINUTES_PER_DAY + 1, written_at=recent_ts),
        bar(-MINUTES_PER_DAY - 600),
    ]
    store.upsert(BARS_1M, make_stored_bars(spark, records))
    store.upsert(
        SIGNALS,
        make_df(
            spark,
            schemas.stored(schemas.SIGNAL),
            [make_signal(written_at=at(-999 * MINUTES_PER_DAY))],
        ),
    )
    unexpired_files = list_partition_files(store, BARS_1M, -2 * MINUTES_PER_DAY)

    maintenance.expire(store, NOON + timedelta(days=30))
    files_after_first_run = list_data_files(store.root)
    maintenance.expire(store, NOON + timedelta(days=30))

    assert rows(store.read(BARS_1M), "window_start") == [
        at(-2 * MINUTES_PER_DAY),
        at(-MINUTES_PER_DAY + 1),
    ]
    assert store.read(SIGNALS).count() == 1
    assert not Path(
        store.root, BARS_1M.name, f"bucket_date={at(-3 * MINUTES_PER_DAY).date()}"
    ).exists()
    assert list_partition_files(store, BARS_1M, -2 * MINUTES_PER_DAY) == unexpired_files
    assert list_data_files(store.root) == files_after_first_run


def test_upsert_succeeds_after_all_rows_expire(spark, store):
    store.upsert(BARS_1M, make_stored_bars(spark, [bar(0)]))
    maintenance.expire(
        store, at(60), [replace(BARS_1M, time_to_live=timedelta(hours=1))]
    )
    assert store.read(BARS_1M).isEmpty()
    store.upsert(BARS_1M, make_stored_bars(spark, [bar(1)]))
    assert rows(store.read(BARS_1M), "window_start") == [at(1)]


def test_expire_rejects_naive_datetime(store):
    with pytest.raises(ValueError, match="time zone"):
        maintenance.expire(store, datetime(2025, 3, 6))


def test_backfill_populates_all_four_tables_and_is_idempotent(spark, store):
    store.upsert(
        BARS_1M, make_stored_bars(spark, [bar(0, 99.0), bar(MINUTES_PER_DAY, 98.0)])
    )
    other_day_files = list_partition_files(store, BARS_1M, MINUTES_PER_DAY)
    trades_df = make_df(
        spark,
        schemas.TRADE,
        [trade(1, 100.0), trade(1, 100.0), trade(59, 102.0, 3.0), trade(60, 50.0)],
    )

    for _ in range(2):
        maintenance.backfill(trades_df, store)

    assert rows(store.read(BARS_1S), "close") == [50.0, 100.0, 102.0]
    assert rows(store.read(BARS_1M), "window_start", "close") == [
        (at(0), 102.0),
        (at(1), 50.0),
        (at(MINUTES_PER_DAY), 98.0),
    ]
    assert rows(store.read(INDICATORS_1M), "vwap_1m") == [50.0, 101.5]
    assert rows(store.read(SIGNALS), "ts", "pct_change") == [(at(0), 0.02)]
    assert list_partition_files(store, BARS_1M, MINUTES_PER_DAY) == other_day_files


def test_repair_rebuilds_only_partial_and_missing_minute_bars(spark, store):
    second_bars = [
        bar(minute + offset, close)
        for minute in range(4)
        for offset, close in ((0, 100.0), (0.5, 102.0))
    ]
    store.upsert(BARS_1S, make_stored_bars(spark, [*second_bars, bar(3.75, None)]))
    store.upsert(
        BARS_1M,
        make_stored_bars(
            spark, [bar(0, 102.0), bar(2, 7.0, trade_count=2), bar(3, 8.0), bar(4)]
        ),
    )

    unrepaired_df = maintenance.repair_minute_bars(store)

    assert rows(store.read(BARS_1M), "window_start", "open", "vwap", "trade_count") == [
        (at(0), 100.0, 101.0, 2),
        (at(1), 100.0, 101.0, 2),
        (at(2), 7.0, 7.0, 2),
        (at(3), 8.0, 8.0, 1),
        (at(4), 10.0, 10.0, 1),
    ]
    assert rows(store.read(SIGNALS), "ts") == [at(0), at(1)]
    assert rows(unrepaired_df, "window_start", "reason") == [
        (at(2), "no_trades_to_add"),
        (at(3), "incomplete_seconds"),
        (at(4), "no_second_bars"),
    ]


def test_repair_withdraws_alert_raised_by_partial_bar(spark, store):
    second_bars = [
        bar(minute + offset, close)
        for minute in (0, 1)
        for offset, close in ((0, 102.0), (0.3, 100.0), (0.5, 102.0))
    ]
    partial_bars = [
        bar(minute, 102.0, open=100.0, trade_count=2, pct_change_1m=0.02)
        for minute in (0, 1)
    ]
    store.upsert(BARS_1S, make_stored_bars(spark, second_bars))
    store.upsert(BARS_1M, make_stored_bars(spark, partial_bars))
    store.upsert(
        SIGNALS,
        make_df(
            spark, schemas.SIGNAL, [make_signal(0), make_signal(1, type="volume_spike")]
        ),
    )

    assert maintenance.repair_minute_bars(store).isEmpty()

    assert rows(store.read(SIGNALS), "type") == ["volume_spike"]
    assert reconcile_signals(store.read(SIGNALS), store.read(BARS_1M)).isEmpty()


def test_merge_late_trades_corrects_bars_and_alerts_idempotently(spark, store):
    def make_trades_df(*time_price_pairs):
        return make_df(
            spark, schemas.TRADE, [trade(*pair) for pair in time_price_pairs]
        )

    on_time_df = make_trades_df(
        (1, 100.0), (30, 102.0), (61, 100.0), (121, 100.0), (150, 102.0), (181, 100.0)
    )
    maintenance.backfill(on_time_df.unionByName(make_trades_df((301, 100.0))), store)
    maintenance.archive_trades(on_time_df, store)
    # Cases in order: reverted, new and larger price moves; a duplicate; a new minute; a minute with no archived trades.
    late_df = make_trades_df(
        (50, 100.0),
        (90, 98.0),
        (170, 104.0),
        (181, 100.0),
        (241, 100.0),
        (302, 1.0),
        (303, 1.0),
    )

    corrections_df = maintenance.merge_late_trades(late_df, store)

    assert rows(corrections_df, "window_start", "added_trades", "alert") == [
        (at(minute), 1, alert)
        for minute, alert in ((0, "withdrawn"), (1, "raised"), (2, "kept"), (4, "none"))
    ]
    assert rows(store.read(SIGNALS), "ts", "pct_change") == [
        (at(1), -0.02),
        (at(2), 0.04),
    ]
    assert [
        count for _, count in rows(store.read(BARS_1M), "window_start", "trade_count")
    ] == [3, 2, 3, 1, 1, 1]
    assert (at(1), 99.0) in rows(store.read(INDICATORS_1M), "window_start", "vwap_1m")
    assert store.read(BARS_1S).count() == 11
    files_after_first_run = list_data_files(store.root)
    assert (
        maintenance.merge_late_trades(late_df, store).isEmpty()
        and list_data_files(store.root) == files_after_first_run
    )


def test_archive_trades_deduplicates_overlapping_batches(spark, store):
    for batch in ([trade(0.1, key="wrong"), trade(0.2)], [trade(0.2), trade(0.3)]):
        maintenance.archive_trades(make_df(spark, schemas.TRADE, batch), store)
    assert rows(store.read(TRADES_RAW), "key") == [
        trade(seconds)["key"] for seconds in (0.1, 0.2, 0.3)
    ]


def test_merge_changelog_applies_last_write_wins(spark, store):
    store.upsert(
        BARS_1M,
        make_stored_bars(
            spark,
            [
                bar(minute, written_at=at(10))
                for minute in (0, 1, 2, MINUTES_PER_DAY, 2 * MINUTES_PER_DAY)
            ],
        ),
    )
    other_day_files = list_partition_files(store, BARS_1M, 2 * MINUTES_PER_DAY)
    changelog = [
        update(1, 0, 11, 1.0),
        update(2, 0, 12, "quoted"),
        update(3, 1, 10, 3.0),
        update(4, 2, 9, None),
        update(5, 3, 1, 5.0),
        update(6, 4, 11, None),
        update(7, MINUTES_PER_DAY, 11, None),
        update(8, -MINUTES_PER_DAY, 11, 8.0),
    ]
    for _ in range(2):
        maintenance.merge_changelog(
            make_df(spark, schemas.BAR_UPDATE, changelog), store
        )

    assert rows(store.read(BARS_1M), "window_start", "close", "written_at") == [
        (at(-MINUTES_PER_DAY), 8.0, at(11)),
        (at(0), 1.0, at(11)),
        (at(1), 10.0, at(10)),
        (at(2), 10.0, at(10)),
        (at(3), 5.0, at(1)),
        (at(2 * MINUTES_PER_DAY), 10.0, at(10)),
    ]
    assert list_partition_files(store, BARS_1M, 2 * MINUTES_PER_DAY) == other_day_files
