import time
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from tapemill.operators.messages import decode
from tapemill.plans.common_sql import DECODED_MESSAGES
from tapemill.plans.streams import stream_capped_catch_up
from tapemill.sources import tables
from tapemill.sources.parquet_table import Table
from tapemill.sources.store import Store
from tapemill.sources.topics import FolderTopic
from tapemill.streaming import boards
from tapemill.streaming.cleaning import start_clean_trades
from tapemill.streaming.runtime import StreamSettings, await_all_queries, start_query
from tests.builders import at, messages, rows, trade

# Trade times in seconds after noon for six micro-batches: duplicates within and across batches, then late trades.
MICRO_BATCHES = [[1, 1, 20], [1, 100], [70, 71, 110], [5, 65, 95], [200], [400]]

PROGRESS_FIELDS = ("batch_id", "messages", "bars_upserted", "position", "backlog")


class CrashAfterPublishing(FolderTopic):
    def publish(self, messages, segment=None):
        super().publish(messages, segment)
        raise RuntimeError("crash before the batch is committed")


class CrashAfterUpsert(Store):
    def upsert(self, spec, df):
        super().upsert(spec, df)
        raise RuntimeError("crash before the batch is committed")


@pytest.fixture
def topic(new_topic):
    return new_topic("trades")


@pytest.fixture
def once(tmp_path):
    return replace(
        StreamSettings.backlog(str(tmp_path / "checkpoints")), state_partitions=2
    )


@pytest.fixture
def on_arrival(once):
    return replace(once, trigger="0 seconds")


def publish_records(topic, *records):
    topic.publish(messages(topic.spark, records).coalesce(1))


def test_deduplicates_within_partitions_before_global_deduplication(
    spark, topic, once, tmp_path
):
    topic.publish(messages(spark, [trade()] * 2_000).repartition(4))
    query = start_clean_trades(topic, str(tmp_path / "clean"), once)
    await_all_queries(query)
    global_dedup_operator, _ = query.lastProgress.stateOperators
    assert global_dedup_operator.customMetrics["numDroppedDuplicateRows"] < 4
    assert spark.read.parquet(str(tmp_path / "clean")).count() == 1


def test_stream_with_new_checkpoint_is_not_treated_as_retry(topic, once, tmp_path):
    publish_records(topic, trade())
    segments = []
    for checkpoint_name in ("first", "second"):
        settings = replace(once, checkpoint_root=str(tmp_path / checkpoint_name))
        await_all_queries(
            start_query(
                "copy", topic, settings, lambda batch: segments.append(batch.segment)
            )
        )
    assert len(set(segments)) == 2


def test_query_failure_stops_other_queries(spark, topic, on_arrival):
    publish_records(topic, trade())
    healthy_query = start_query("healthy", topic, on_arrival, lambda batch: None)
    failing_query = start_query("failing", topic, on_arrival, lambda batch: 1 / 0)
    with pytest.raises(StreamingQueryException):
        await_all_queries(healthy_query, failing_query)
    assert not spark.streams.active


def test_out_of_order_trade_does_not_overwrite_latest_trade(topic, store, once):
    for records in (
        [trade(500, 1.0), trade(2.5, 5.0, symbol="BBB")],
        [trade(499, 9.0), trade(2.5, 5.0, 7.0, symbol="BBB"), trade(1, symbol="CCC")],
    ):
        publish_records(topic, *records)
        await_all_queries(boards.start_last_trades(topic, store, once))
    assert rows(
        boards.read_last_trade_snapshot(store),
        "symbol",
        "last_price",
        "last_volume",
        "idle_ms",
    ) == [
        ("AAA", 1.0, 1.0, 0),
        ("BBB", 5.0, 7.0, 497_500),
        ("CCC", 10.0, 1.0, 499_000),
    ]


def test_sessions_merge_across_runs_and_close_when_gap_is_exceeded(
    spark, topic, once, tmp_path
):
    output_dir = str(tmp_path / "spells")
    for trade_times in ([0, 30.9], [60, 91, 151]):
        publish_records(topic, *map(trade, trade_times))
        await_all_queries(boards.start_activity_spells(topic, output_dir, once))
    assert rows(
        spark.read.parquet(output_dir), "first_time", "last_time", "trade_count"
    ) == [
        (at(0), at(1), 3),
        (at(seconds=91), at(seconds=91), 1),
    ]


def test_sliding_windows_are_updated_after_restart(topic, store, once):
    for record in (trade(0, 10.0), trade(60, 20.0)):
        publish_records(topic, record)
        await_all_queries(boards.start_sliding_vwap(topic, store, once))
    assert rows(store.read(tables.SLIDING_VWAP), "window_start", "vwap") == [
        (at(minute), vwap)
        for minute, vwap in zip(range(-4, 2), (10.0, 15.0, 15.0, 15.0, 15.0, 20.0))
    ]


def test_capped_catch_up_processes_all_messages(spark, data_dir, sql):
    progress = stream_capped_catch_up(spark, data_dir).collect()
    count_exprs = "count(*), count(*) FILTER (NOT usable), count(DISTINCT (symbol, event_ts, price, volume)) FILTER (usable)"
    [expected] = sql(f"SELECT {count_exprs} FROM {DECODED_MESSAGES}").to_pylist()
    totals = [
        sum(row[metric] for row in progress)
        for metric in ("messages", "unusable", "accepted")
    ]
    assert totals == list(expected.values())
    assert (
        max(row.messages for row in progress) <= 5_000
        and min(row.backlog for row in progress) == 0
    )


def test_capped_catch_up_derives_state_partition_count_from_batch_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "tapemill.plans.sandbox.workspace", lambda *_: str(tmp_path / "run")
    )
    monkeypatch.setattr("tapemill.streaming.runtime.is_local", lambda _: False)
    messages(spark, [trade(1), trade(1), trade(61)]).write.parquet(
        str(tmp_path / "trade_messages.parquet")
    )
    assert rows(stream_capped_catch_up(spark, str(tmp_path)), *PROGRESS_FIELDS) == [
        (0, 3, 2, 3, 0)
    ]
    assert len(list(tmp_path.glob("run/checkpoints/*/state/0/[0-9]*"))) == 2


@pytest.mark.parametrize(
    "bad", [{"start": "yesterday"}, {"max_rows": 0}, {"lateness_seconds": -1}]
)
def test_rejects_invalid_stream_settings(bad):
    with pytest.raises(ValueError):
        StreamSettings("checkpoints", **bad)
