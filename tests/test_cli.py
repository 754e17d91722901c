import json

import pytest

from tapemill import cli, schemas
from tapemill.operators.messages import decode_trades
from tapemill.sources import tables
from tapemill.sources.store import ConnectorStore
from tapemill.sources.topics import KafkaTopic
from tapemill.streaming.runtime import StreamSettings
from tests.builders import (
    NOON_MS,
    at,
    list_data_files,
    make_trade_element,
    make_envelope,
    feed_frames,
    make_df,
    messages,
    rows,
    trade,
)

RUN_ONCE_ARGS = (
    "--checkpoints {0}/checkpoints --start earliest --once --state-partitions 2"
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a CLI runner that replaces ``{0}`` with a temporary directory and parses the JSON output."""

    def run_command(command):
        cli.main([arg.format(tmp_path) for arg in command.split()], spark)
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


def test_end_to_end_replay_read_compact_and_expire(run, tmp_path, new_topic):
    ticks = [
        make_trade_element(p=100),
        make_trade_element(p=103, t=NOON_MS + 5_000),
        make_trade_element(p=104, t=NOON_MS + 120_000),
    ]
    (tmp_path / "tapes").mkdir()
    (tmp_path / "tapes" / "day.jsonl").write_text(make_envelope(*ticks))
    read_args = "--store {0}/store --symbol aaa --date 2025-03-06"

    assert (
        run("replay --recordings {0}/tapes --trades {0}/trades --errors {0}/errors")[0][
            "sent"
        ]
        == 3
    )
    run(
        "market --trades {0}/trades --store {0}/store --signal-topic {0}/signals "
        + RUN_ONCE_ARGS
    )
    assert run(f"read /ts/ohlcv/1m {read_args}") == [
        {"time": "2025-03-06T12:02:00Z", "value": 104.0},
        {"time": "2025-03-06T12:00:00Z", "value": 103.0},
    ]
    assert new_topic("signals").read().count() == 1

    run("compact --store {0}/store")
    assert run(f"read /ohlcv/1m {read_args} --limit 1 --columns close,volume") == [
        {"close": 104.0, "volume": 3.0}
    ]

    run("expire --store {0}/store --keep-days bars_1m=0")
    assert run(f"read /ohlcv/1m {read_args}") == []
    assert [
        signal["pct_change"] for signal in run(f"read /signals/recent {read_args}")
    ] == [0.03]


def test_replay_market_is_idempotent(run, tmp_path):
    (tmp_path / "tapes").mkdir()
    (tmp_path / "tapes" / "day.jsonl").write_text(
        make_envelope(make_trade_element(t=NOON_MS + 600_000), make_trade_element())
    )
    command = "replay-market --recordings {0}/tapes --trades {0}/trades --errors {0}/errors --progress {0}/progress"
    command += (
        " --store {0}/store --table-name bars_1m=candles --rows-per-file 1 --max-rows 1 "
        + RUN_ONCE_ARGS
    )
    assert (
        run(command)
        == run(command)
        == [{"messages": 2, "unusable": 0, "late": 0, "repeated": 0, "accepted": 2}]
    )
    assert len(list_data_files(tmp_path / "store" / "candles")) == 2


def test_late_trades_are_quarantined_then_merged(spark, run, store, new_topic):
    for record in (trade(600), trade(1)):
        new_topic("trades").publish(messages(spark, [record]))
        run(
            "market --trades {0}/trades --store {0}/store --set-aside {0}/aside --accounts {0}/accounts "
            + RUN_ONCE_ARGS
        )
    assert run("correct --store {0}/store --set-aside {0}/aside") == [
        {"corrected": {"none": 1}}
    ]
    assert rows(store.read(tables.BARS_1M), "window_start") == [at(0), at(10)]
    assert run("repair --store {0}/store") == [{"unrepaired": {}}]


def test_backfill_and_changelog_merge_produce_same_bars(spark, run, tmp_path, store):
    make_df(spark, schemas.TRADE, [trade(1, 100.0), trade(2, 101.0)]).write.parquet(
        str(tmp_path / "archive")
    )
    read_args = "--symbol AAA --date 2025-03-06"

    run("backfill --archive {0}/archive --store {0}/store --threshold 0.5")
    run("archive --archive {0}/archive --store {0}/store")
    run("republish --archive {0}/archive --trades {0}/trades --errors {0}/errors")
    run("view bar-changelog --trades {0}/trades --output {0}/changes " + RUN_ONCE_ARGS)
    run("merge --changes {0}/changes --store {0}/replica")

    backfilled_bars = run("read /ohlcv/1m --store {0}/store " + read_args)
    assert (
        len(backfilled_bars) == 1
        and run("read /ohlcv/1m --store {0}/replica " + read_args) == backfilled_bars
    )
    assert (
        store.read(tables.SIGNALS).isEmpty()
        and store.read(tables.TRADES_RAW).count() == 2
    )


def test_live_ingest_with_a_single_watchlist(spark, run, tmp_path, new_topic):
    feed_frames(
        spark, [make_envelope(make_trade_element(), make_trade_element(s="BBB"))]
    ).write.parquet(str(tmp_path / "frames"))
    run(
        "live --frames {0}/frames --symbols bbb,ccc --trades {0}/trades --errors {0}/errors "
        + RUN_ONCE_ARGS
    )
    assert rows(decode_trades(new_topic("trades").read()), "symbol", "source") == [
        ("BBB", "live")
    ]


def test_query_writes_all_result_rows(spark, data_dir, tmp_path):
    cli.main(
        [
            "query",
            "read_request_check",
            "--data",
            data_dir,
            "--output",
            str(tmp_path / "out"),
        ],
        spark,
    )
    requests_df = spark.read.parquet(f"{data_dir}/read_requests.parquet")
    assert spark.read.parquet(str(tmp_path / "out")).count() == requests_df.count()


def test_job_context_resolves_defaults_and_connector_options(spark):
    command = "market --trades t --store keyed --checkpoints c --connector --connector-option a=b=c --kafka-option x=y"
    context = cli.Invocation(spark, cli.build_parser().parse_args(command.split()))
    assert context.settings() == StreamSettings("c", "latest", "5 seconds", 5_000, 30)
    assert context.topic("kafka://a:1,b:2/trades") == KafkaTopic(
        spark, "a:1,b:2", "trades", {"x": "y"}
    )
    assert context.store("keyed") == ConnectorStore(spark, "keyed", {"a": "b=c"})


@pytest.mark.parametrize(
    "line",
    [
        "read /ohlcv/1m --store {0} --symbol AAA --limit 0",
        "read /ohlcv/1m --store {0} --symbol AAA --columns nothing",
        "expire --store {0} --keep-days nowhere=1",
        "replay --recordings {0} --trades kafka://no-topic --errors {0}",
    ],
)
def test_invalid_arguments_exit_with_usage_error(run, line):
    with pytest.raises(SystemExit, match="2"):
        run(line)
