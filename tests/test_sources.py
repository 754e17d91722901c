from pathlib import Path
from unittest.mock import MagicMock, patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from tapemill import schemas
from tapemill.operators.components import find_component_roots
from tapemill.session import overridden, run_concurrently
from tapemill.sources import scratch
from tapemill.sources.datasets import dataset_feed
from tapemill.sources.files import Location
from tapemill.sources.store import ConnectorStore
from tapemill.sources.tables import BARS_1M
from tapemill.sources.topics import KafkaTopic
from tests.builders import bar, messages, rows, make_stored_bars


def test_segment_publish_is_idempotent(spark, new_topic):
    topic = new_topic("trades")
    for payload, segment in (
        ("a", "first"),
        ("a", "first"),
        ("b", "second"),
        ("c", None),
        ("c", None),
    ):
        topic.publish(messages(spark, [payload]), segment)
    assert rows(topic.read(), "value") == [b"a", b"b", b"c", b"c"]


def test_uncommitted_segment_is_not_visible_to_readers(spark, new_topic):
    topic = new_topic("trades")
    with patch(
        "tapemill.sources.files.Location.move_to", side_effect=OSError
    ), pytest.raises(OSError):
        topic.publish(messages(spark, ["a"]), "first")
    assert topic.read().isEmpty()
    topic.publish(messages(spark, ["a"]), "first")
    assert rows(topic.read(), "value") == [b"a"]


def test_kafka_stream_sets_offset_rate_limit_and_security_options(spark):
    topic = KafkaTopic(
        spark, "broker.invalid:9092", "trades", {"kafka.security.protocol": "SASL_SSL"}
    )
    kafka_df = spark.sql(
        "SELECT X'41' key, X'42' value, 3 partition, 7L offset, current_timestamp() timestamp"
    )
    with patch.object(DataStreamReader, "load", return_value=kafka_df) as load:
        stream_df = topic.read_stream("latest", 5_000)
    assert load.call_args.kwargs == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.security.protocol": "SASL_SSL",
        "subscribe": "trades",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "5000",
        "failOnDataLoss": "false",
    }
    assert stream_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schemas.MESSAGE
    ]


def test_kafka_writes_wait_for_all_replicas(spark):
    with patch.object(DataFrameWriter, "save") as save:
        KafkaTopic(spark, "broker.invalid:9092", "signals").publish(
            messages(spark, ["a"])
        )
    assert {
        "format": "kafka",
        "topic": "signals",
        "kafka.acks": "all",
    }.items() <= save.call_args.kwargs.items()


@pytest.mark.parametrize(
    ("names", "table"), [({}, "bars_1m"), ({"bars_1m": "candles"}, "candles")]
)
def test_connector_store_appends_to_configured_table(spark, names, table):
    with patch.object(DataFrameWriter, "save") as save:
        ConnectorStore(spark, "keyed", {"keyspace": "market"}, names).upsert(
            BARS_1M, make_stored_bars(spark, [bar()])
        )
    assert save.call_args.kwargs == {
        "format": "keyed",
        "mode": "append",
        "table": table,
        "keyspace": "market",
    }


def test_dataset_feed_raises_for_missing_dataset(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        dataset_feed(spark, str(tmp_path), "trade_messages")


def test_scratch_tables_use_configured_shared_directory(spark):
    session = MagicMock()
    session.conf.get.return_value = "hdfs://cluster.invalid/shared/"
    assert scratch.workspace(session, "job").startswith(
        "hdfs://cluster.invalid/shared/job-"
    )

    materialized_df = scratch.materialize(spark.range(3), "numbers")
    shared_dir = Path(scratch.workspace(spark, "other").removeprefix("file:")).parent
    assert rows(materialized_df, "id") == [0, 1, 2]
    assert all(str(shared_dir) in path for path in materialized_df.inputFiles())


def test_staged_table_is_deleted_on_context_exit(spark):
    with scratch.staged(spark.range(3), "numbers") as staged_df:
        assert rows(staged_df, "id") == [0, 1, 2]
        staging_dir = Path(staged_df.inputFiles()[0].removeprefix("file:")).parent
    assert staging_dir.parent.exists() and not staging_dir.exists()


def test_connected_components_cleans_up_intermediate_tables(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "_shared_root", lambda session: str(tmp_path))
    roots_df = find_component_roots(
        spark.range(8).selectExpr("id + 1 AS node", "id AS parent")
    )
    assert rows(roots_df, "parent") == [0] * 8 and len(list(tmp_path.iterdir())) == 1


def test_temporary_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError), Location(
        spark, str(tmp_path)
    ).temporary_folder():
        pass
    assert tmp_path.exists()


def test_directory_listing_handles_special_characters(spark, tmp_path):
    directory = Location(spark, str(tmp_path))
    names = ["a b", "c,d", "e\nf", "g=%20", "ü"]
    assert directory.names() == []
    for name in (*names, "_mark"):
        (tmp_path / name).mkdir()
    assert (directory.names(), directory.names(hidden=True)) == (names, ["_mark"])
    assert all((directory / name).exists() for name in names)


def test_workspace_requires_shared_directory_on_cluster():
    session = MagicMock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.workspace(session, "job")


def test_overridden_settings_are_restored_after_an_error(spark):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.openCostInBytes": "5",
    }
    with pytest.raises(KeyError), overridden(spark, settings):
        raise KeyError
    assert [spark.conf.get(name, None) for name in settings] == ["8", None]


def test_run_concurrently_propagates_exceptions(spark):
    assert run_concurrently(spark, lambda: 1, lambda: 2) == [1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
