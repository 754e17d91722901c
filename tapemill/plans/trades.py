"""Plans to decode, validate, deduplicate and profile trade messages and archived trade records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapemill import schemas
from tapemill.functions.strict_json import decode_utf8, with_json_struct
from tapemill.jobs.publish import Order, republish
from tapemill.operators import sketches, topic_audits, trade_audits, trades, validation
from tapemill.operators.ingest import SENT
from tapemill.operators.messages import decode, decode_trades
from tapemill.plans.sandbox import Sandbox
from tapemill.sources.datasets import read_dataset

ALLOWANCES = (5, 10, 30, 60, 300, 3_600)


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each topic message into typed trade columns, with its event time and a ``usable`` flag."""
    fields = [name for name in schemas.TRADE.names if name != "conditions"]
    flagged = trades.mark_usable(decode_trades(_read_trade_messages(spark, data_dir)))
    return flagged.select("message_id", *fields, "event_time", "usable")


def trade_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each raw topic message against the trade contract and list all violations."""
    validated = validation.check_json(
        _read_trade_messages(spark, data_dir),
        decode_utf8(F.col("value")),
        validation.TRADE_CONTRACT,
    )
    return validated.select("message_id", "valid", "violations")


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing offsets and key skew per topic partition, which the streaming jobs silently ignore."""
    return topic_audits.audit_offsets(read_dataset(spark, data_dir, "trade_messages"))


def lateness_allowance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trades and bars at risk for each allowed lateness, to help tune the watermark delay."""
    return topic_audits.lateness_sweep(
        _read_trade_messages(spark, data_dir), ALLOWANCES
    )


def trades_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate usable records by their incoming key and count the copies of each."""
    return trades.deduplicate_by_key(_read_trade_records(spark, data_dir))


def trade_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where deduplicating by incoming key would merge distinct trades or miss duplicates."""
    return trade_audits.audit_dedup_keys(_read_trade_records(spark, data_dir))


def off_market_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades more than 5% away from the last completed minute's VWAP. These outliers distort bars."""
    return trade_audits.find_off_market_trades(_read_trade_records(spark, data_dir))


def trade_condition_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trade count and volume per condition code and day."""
    return trade_audits.compute_condition_mix(_read_trade_records(spark, data_dir))


def trades_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the archive to a trade topic, then count sent and rejected records by outcome and message key."""
    sandbox = Sandbox(spark, "republish")
    trades_topic = sandbox.topic("trades")
    errors_topic = sandbox.topic("errors")
    republish(
        read_dataset(spark, data_dir, "trades"), trades_topic, errors_topic, Order.ANY
    )
    sent = decode_trades(trades_topic.read()).select(
        F.lit(SENT).alias("outcome"), "message_key", "event_ts"
    )
    parsed_errors = with_json_struct(
        decode(errors_topic.read(), schemas.REJECT),
        "record",
        F.col("payload"),
        schemas.TRADE,
    )
    rejected = parsed_errors.select(
        "reason", F.coalesce("record.symbol", F.lit("")), "record.event_ts"
    )
    return (
        sent.union(rejected)
        .groupBy("outcome", "message_key")
        .agg(
            F.count("*").alias("records"),
            F.min("event_ts").alias("first_event_ts"),
            F.max("event_ts").alias("last_event_ts"),
        )
    )


def approx_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the lag between event time and ingestion time, per source and hour."""
    return sketches.estimate_ingest_lag(_read_trade_records(spark, data_dir))


def approx_trade_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical and block trade sizes and the median price, per symbol and day."""
    return sketches.estimate_trade_sizes(
        trades.distinct_trades(_read_trade_records(spark, data_dir))
    )


def approx_distinct_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct key and symbol counts per hour, per day and overall, to monitor duplication and coverage."""
    return sketches.estimate_distinct_counts(_read_trade_records(spark, data_dir))


def _read_trade_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "trades")


def _read_trade_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "trade_messages")
