"""Run the library's jobs from the command line.

A TOPIC is kafka://host:port[,host:port]/name or a folder. Arguments can also be read from a file, one
per line, with @file, which keeps passwords out of the process list.
"""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapemill import schemas
from tapemill.functions.clock import PRECISIONS
from tapemill.jobs import maintenance, publish
from tapemill.operators.changelog import decode_revisions
from tapemill.operators.endpoints import ARGUMENTS, ENDPOINTS
from tapemill.operators.watchlists import DEFAULT_WATCHLIST
from tapemill.plans.catalog import PLANS
from tapemill.serving import ReadService
from tapemill.session import build_session, create_empty_df
from tapemill.sources.store import AnyStore, ConnectorStore, Store
from tapemill.sources.tables import TABLES
from tapemill.sources.topics import (
    ROWS_PER_FILE,
    FileFeed,
    FolderTopic,
    KafkaTopic,
    Topic,
)
from tapemill.streaming import accounting, boards, cleaning, market, screening
from tapemill.streaming.catch_up import catch_up, replay_into_market
from tapemill.streaming.live_ingest import start_live_ingest
from tapemill.streaming.progress import follow
from tapemill.streaming.runtime import StreamSettings, await_all_queries

_KAFKA_SCHEME = "kafka://"
_DATED_TABLES = [spec.name for spec in maintenance.DATED_TABLES]


@dataclass(frozen=True)
class Invocation:
    """Builds a job's topics, stores and settings from the parsed command-line arguments."""

    spark: SparkSession
    args: argparse.Namespace

    def topic(self, address: str) -> Topic:
        if not address.startswith(_KAFKA_SCHEME):
            return FolderTopic(self.spark, address, self.args.rows_per_file)
        servers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
        if not servers or not name:
            raise ValueError(
                f"{address} is not of the form {_KAFKA_SCHEME}host:port/name"
            )
        return KafkaTopic(self.spark, servers, name, dict(self.args.kafka_option))

    def store(self, location: str) -> AnyStore:
        if self.args.connector:
            return ConnectorStore(
                self.spark,
                location,
                dict(self.args.connector_option),
                dict(self.args.table_name),
            )
        return self.parquet_store(location)

    def parquet_store(self, path: str) -> Store:
        slice_minutes = {
            name: int(minutes) for name, minutes in self.args.slice_minutes
        }
        return Store(self.spark, path, slice_minutes, dict(self.args.table_name))

    def signal_topic(self) -> Topic | None:
        return self.topic(self.args.signal_topic) if self.args.signal_topic else None

    def rules(self) -> market.MarketRules:
        return market.MarketRules(
            self.args.precision, self.args.signals, self.args.threshold
        )

    def parquet(self, path: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(path)

    def settings(self) -> StreamSettings:
        return StreamSettings(
            checkpoint_root=self.args.checkpoints,
            start=self.args.start,
            trigger=None if self.args.once else self.args.trigger,
            max_rows=self.args.max_rows or None,
            lateness_seconds=self.args.lateness,
            state_partitions=self.args.state_partitions,
            max_lead_seconds=self.args.max_lead,
        )


def replay(run: Invocation) -> None:
    """Replay a folder of recorded JSON-lines files into the trade topic."""
    args = run.args
    topics = run.topic(args.trades), run.topic(args.errors)
    counts = publish.replay_recordings(
        run.spark, args.recordings, *topics, args.keep_conditions, args.order
    )
    _print_json(asdict(counts))


def republish(run: Invocation) -> None:
    """Republish archived trade records to the trade topic."""
    args = run.args
    records_df = run.parquet(args.archive, schemas.TRADE)
    _print_json(
        asdict(
            publish.republish(
                records_df, run.topic(args.trades), run.topic(args.errors), args.order
            )
        )
    )


def live(run: Invocation) -> None:
    """Stream feed frames into the trade topic."""
    args = run.args

    def read_producer_runs() -> DataFrame:
        return (
            run.parquet(args.runs, schemas.PRODUCER_RUN)
            if args.runs
            else create_empty_df(run.spark, schemas.PRODUCER_RUN)
        )

    feed = FileFeed(run.spark, args.frames, schemas.FEED_FRAME)
    topics = run.topic(args.trades), run.topic(args.errors)
    await_all_queries(
        start_live_ingest(
            feed,
            read_producer_runs,
            *topics,
            run.settings(),
            args.symbols,
            args.keep_conditions,
        )
    )


def market_job(run: Invocation) -> None:
    """Update bars and indicators from the trade topic, emit signals, and report progress for each trigger."""
    args, settings = run.args, run.settings()
    if bool(args.set_aside) != bool(args.accounts):
        raise ValueError("--set-aside and --accounts go together")
    topic = run.topic(args.trades)
    store = run.store(args.store)
    if args.set_aside:
        outputs = market.MarketOutputs(
            store, run.signal_topic(), settings, run.rules(), market.BAR_TABLES
        )
        quarantine_topic = run.topic(args.set_aside)
        accounting_topic = run.topic(args.accounts)
        await_all_queries(
            screening.start_screened_job(
                topic, outputs, quarantine_topic, accounting_topic, keep_trades=True
            )
        )
    else:
        for report in follow(
            market.start_market_job(
                topic, store, run.signal_topic(), settings, run.rules()
            )
        ):
            _print_json(report._asdict())


def catch_up_job(run: Invocation) -> None:
    """Process the trade topic's backlog with a rate limit, then stop."""
    args = run.args
    _print_totals(
        catch_up(
            run.topic(args.trades),
            run.store(args.store),
            run.topic(args.progress),
            run.settings(),
        )
    )


def replay_market(run: Invocation) -> None:
    """Replay recorded files through the trade topic into the market job with a rate limit, then stop."""
    args = run.args
    topics = [
        *map(run.topic, (args.trades, args.errors, args.progress)),
        run.signal_topic(),
    ]
    _print_totals(
        replay_into_market(
            args.recordings, *topics, run.store(args.store), run.settings(), run.rules()
        )
    )


def view(run: Invocation) -> None:
    """Maintain a streaming view of the trade topic in a folder, a topic or the store."""
    start_view, build_sink = _VIEWS[run.args.name]
    await_all_queries(
        start_view(
            run.topic(run.args.trades), build_sink(run, run.args.output), run.settings()
        )
    )


def backfill(run: Invocation) -> None:
    """Recompute bars, indicators and signals from archived trade records."""
    args = run.args
    records_df = run.parquet(args.archive, schemas.TRADE)
    maintenance.backfill(
        records_df, run.store(args.store), args.threshold, args.precision
    )


def archive(run: Invocation) -> None:
    """Upsert an archive's valid, deduplicated trades into the raw trade table."""
    maintenance.archive_trades(
        run.parquet(run.args.archive, schemas.TRADE), run.store(run.args.store)
    )


def merge(run: Invocation) -> None:
    """Apply a topic of bar revisions to a Parquet store."""
    updates_df = decode_revisions(run.topic(run.args.changes).read())
    maintenance.merge_changelog(updates_df, run.parquet_store(run.args.store))


def repair(run: Invocation) -> None:
    """Rebuild missing and incomplete minute bars from one-second bars, and count unrepaired minutes by reason."""
    unrepaired_df = maintenance.repair_minute_bars(
        run.store(run.args.store), run.args.threshold
    )
    _print_json({"unrepaired": dict(unrepaired_df.groupBy("reason").count().collect())})


def correct(run: Invocation) -> None:
    """Merge late trades quarantined by the market job into the store, and count corrected minutes by alert status."""
    args = run.args
    late_df = screening.read_quarantined_trades(run.topic(args.set_aside)).filter(
        F.col("reason") == screening.LATE
    )
    corrected_df = maintenance.merge_late_trades(
        late_df, run.store(args.store), args.threshold, args.precision
    )
    _print_json({"corrected": dict(corrected_df.groupBy("alert").count().collect())})


def compact(run: Invocation) -> None:
    """Compact small files in a Parquet store's completed date partitions."""
    maintenance.compact(
        run.parquet_store(run.args.store), run.args.as_of or datetime.now(UTC)
    )


def expire(run: Invocation) -> None:
    """Delete rows that are past their TTL from a Parquet store."""
    specs = dict(TABLES)
    for name, days in run.args.keep_days:
        specs[name] = replace(specs[name], time_to_live=timedelta(days=float(days)))
    maintenance.expire(
        run.parquet_store(run.args.store),
        run.args.as_of or datetime.now(UTC),
        specs.values(),
    )


def read(run: Invocation) -> None:
    """Query a read endpoint and print the result as JSON lines."""
    params = {name: getattr(run.args, name) for name in ARGUMENTS}
    result_df = ReadService(run.store(run.args.store)).get(
        run.args.endpoint, run.args.columns, **params
    )
    for row in result_df.toArrow().to_pylist():
        _print_json(row)


def query(run: Invocation) -> None:
    """Run a predefined query over a data folder."""
    result_df = PLANS[run.args.name](run.spark, run.args.data)
    if run.args.output:
        result_df.write.parquet(run.args.output)
    else:
        result_df.show(truncate=False)


_VIEWS = {
    "clean-trades": (cleaning.start_clean_trades, lambda run, path: path),
    "activity-spells": (boards.start_activity_spells, lambda run, path: path),
    "accounting": (accounting.start_accounting, Invocation.topic),
    "bar-changelog": (market.start_bar_changelog, Invocation.topic),
    "sliding-vwap": (boards.start_sliding_vwap, Invocation.store),
    "last-trades": (boards.start_last_trades, Invocation.store),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tapemill", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable[[Invocation], None], *arg_groups: Callable
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        command_parser.set_defaults(job=job)
        for add_args in arg_groups:
            add_args(command_parser)
        return command_parser

    add_command(
        "replay", replay, _recordings, _trade_topic, _error_topic, _conditions, _order
    )
    add_command("republish", republish, _archive, _trade_topic, _error_topic, _order)

    subparser = add_command(
        "live", live, _trade_topic, _error_topic, _conditions, _streaming
    )
    subparser.add_argument(
        "--frames",
        required=True,
        metavar="FOLDER",
        help="where Parquet files of frames arrive",
    )
    subparser.add_argument(
        "--runs", metavar="PATH", help="Parquet table of runs and their watchlists"
    )
    subparser.add_argument(
        "--symbols",
        default=DEFAULT_WATCHLIST,
        help="watchlist of runs without their own",
    )
    subparser.set_defaults(max_rows=0)

    subparser = add_command(
        "market", market_job, _trade_topic, _store, _streaming, _market_rules
    )
    subparser.add_argument(
        "--set-aside",
        metavar="TOPIC",
        help="keep late and future trades there; needs --accounts",
    )
    subparser.add_argument(
        "--accounts", metavar="TOPIC", help="where the counts of what is set aside go"
    )

    catch_up_arg_groups = (_trade_topic, _store, _streaming, _progress)
    add_command("catch-up", catch_up_job, *catch_up_arg_groups)
    add_command(
        "replay-market",
        replay_market,
        _recordings,
        _error_topic,
        _market_rules,
        *catch_up_arg_groups,
    )

    subparser = add_command("view", view, _trade_topic, _store_kind, _streaming)
    subparser.add_argument("name", choices=_VIEWS)
    subparser.add_argument("--output", required=True)

    add_command("backfill", backfill, _archive, _store, _bar_rules)
    add_command("archive", archive, _archive, _store)
    add_command("repair", repair, _store, _threshold)
    add_command("compact", compact, _parquet_store, _as_of)

    subparser = add_command("correct", correct, _store, _bar_rules, _topics)
    subparser.add_argument("--set-aside", required=True, metavar="TOPIC")

    subparser = add_command("merge", merge, _parquet_store, _topics)
    subparser.add_argument("--changes", required=True, metavar="TOPIC")

    subparser = add_command("expire", expire, _parquet_store, _as_of)
    subparser.add_argument(
        "--keep-days",
        type=_table_pair,
        action="append",
        default=[],
        metavar="TABLE=DAYS",
    )

    subparser = add_command("read", read, _store)
    subparser.add_argument(
        "endpoint", choices=ENDPOINTS, metavar="ENDPOINT", help=", ".join(ENDPOINTS)
    )
    subparser.add_argument("--symbol", required=True)
    subparser.add_argument(
        "--date", dest="date_text", metavar="YYYY-MM-DD", help="today in UTC by default"
    )
    subparser.add_argument("--limit", dest="row_limit", type=int)
    subparser.add_argument(
        "--columns", type=lambda text: text.split(","), default=[], metavar="NAME,..."
    )
    subparser.add_argument("--field", dest="field_name")
    subparser.add_argument("--type", dest="signal_type")
    subparser.add_argument("--min-abs", type=float)
    subparser.add_argument("--from", dest="range_start", type=_instant, metavar="TIME")
    subparser.add_argument("--to", dest="range_end", type=_instant, metavar="TIME")

    subparser = add_command("query", query)
    subparser.add_argument("name", choices=PLANS, metavar="NAME", help=", ".join(PLANS))
    subparser.add_argument("--data", required=True, metavar="FOLDER")
    subparser.add_argument(
        "--output",
        metavar="FOLDER",
        help="a new Parquet folder; without it, show the first rows",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("tapemill").setLevel(logging.INFO)
    try:
        args.job(
            Invocation(spark or build_session(f"tapemill {args.job.__name__}"), args)
        )
    except ValueError as error:
        parser.error(str(error))


def _topics(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--rows-per-file",
        type=int,
        default=ROWS_PER_FILE,
        help="of a time-ordered folder topic",
    )
    parser.add_argument(
        "--kafka-option", type=_pair, action="append", default=[], metavar="NAME=VALUE"
    )


def _trade_topic(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--trades", required=True, metavar="TOPIC")
    _topics(parser)


def _error_topic(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--errors", required=True, metavar="TOPIC", help="where refused input goes"
    )


def _recordings(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--recordings", required=True, metavar="FOLDER")


def _order(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--order",
        type=publish.Order,
        choices=list(publish.Order),
        default=publish.Order.TIME,
    )


def _progress(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--progress",
        required=True,
        metavar="TOPIC",
        help="where each trigger's counts go",
    )
    parser.set_defaults(start="earliest")


def _as_of(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--as-of", type=_instant, metavar="TIME", help="ISO 8601; now by default"
    )


def _conditions(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--keep-conditions", action="store_true", help="pass on trade condition codes"
    )


def _archive(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--archive",
        required=True,
        metavar="PATH",
        help="Parquet table of trade records",
    )


def _tables(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--table-name",
        type=_table_pair,
        action="append",
        default=[],
        metavar="TABLE=NAME",
    )
    parser.add_argument(
        "--slice-minutes",
        type=_table_pair,
        action="append",
        default=[],
        metavar="TABLE=MINUTES",
    )


def _store_kind(parser: argparse.ArgumentParser) -> None:
    _tables(parser)
    parser.add_argument(
        "--connector",
        action="store_true",
        help="the store is a Spark format, not a folder",
    )
    parser.add_argument(
        "--connector-option",
        type=_pair,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )


def _store(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--store", required=True)
    _store_kind(parser)


def _parquet_store(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--store", required=True, metavar="FOLDER")
    _tables(parser)


def _threshold(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--threshold",
        type=float,
        default=market.MarketRules.threshold,
        help="as a fraction",
    )


def _bar_rules(parser: argparse.ArgumentParser) -> None:
    _threshold(parser)
    parser.add_argument(
        "--precision", choices=PRECISIONS, default=market.MarketRules.precision
    )


def _market_rules(parser: argparse.ArgumentParser) -> None:
    _bar_rules(parser)
    parser.add_argument("--signal-topic", metavar="TOPIC")
    parser.add_argument(
        "--signals", action=argparse.BooleanOptionalAction, default=True
    )


def _streaming(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoints",
        required=True,
        metavar="FOLDER",
        help="keep it to resume after a stop",
    )
    parser.add_argument(
        "--start", choices=("earliest", "latest"), default=StreamSettings.start
    )
    parser.add_argument("--trigger", default=StreamSettings.trigger)
    parser.add_argument(
        "--once", action="store_true", help="process what is there now, then stop"
    )
    parser.add_argument(
        "--max-rows",
        type=int,
        default=StreamSettings.max_rows,
        help="per trigger; 0 for no cap",
    )
    parser.add_argument(
        "--lateness",
        type=int,
        default=StreamSettings.lateness_seconds,
        metavar="SECONDS",
    )
    parser.add_argument(
        "--max-lead",
        type=int,
        metavar="SECONDS",
        help="ignore trades dated further ahead",
    )
    parser.add_argument("--state-partitions", type=int)


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return key, value


def _table_pair(text: str) -> tuple[str, str]:
    table_name, value = _pair(text)
    if table_name not in _DATED_TABLES:
        raise argparse.ArgumentTypeError(
            f"choose a table from {', '.join(_DATED_TABLES)}"
        )
    return table_name, value


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _print_totals(progress_df: DataFrame) -> None:
    totals = [
        F.sum(name).alias(name)
        for name in ("messages", "unusable", "late", "repeated", "accepted")
    ]
    _print_json(progress_df.agg(*totals).fillna(0).first().asDict())


def _print_json(fields: dict[str, object]) -> None:
    print(json.dumps(fields, default=lambda value: value.isoformat()))
