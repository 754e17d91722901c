"""Readers for the Parquet market datasets, each a file or directory named ``<dataset>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tapemill import schemas
from tapemill.session import configure
from tapemill.sources.files import Location
from tapemill.sources.topics import FileFeed

DATASETS = {
    "trades": schemas.TRADE,
    "trade_messages": schemas.CAPTURED_MESSAGE,
    "misdated_messages": schemas.CAPTURED_MESSAGE,
    "feed_frames": schemas.FEED_FRAME,
    "producer_runs": schemas.PRODUCER_RUN,
    "replay_lines": schemas.REPLAY_LINE,
    "stored_bars_1s": schemas.stored(schemas.BAR),
    "stored_bars_1m": schemas.stored(schemas.MINUTE_BAR),
    "stored_signals": schemas.stored(schemas.SIGNAL),
    "bar_updates": schemas.BAR_UPDATE,
    "read_requests": schemas.READ_REQUEST,
}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full dataset with its declared schema."""
    return (
        configure(spark)
        .read.schema(DATASETS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def dataset_feed(spark: SparkSession, data_dir: str, name: str) -> FileFeed:
    """Return a streaming source that reads the dataset in place."""
    if not Location(spark, f"{data_dir}/{name}.parquet").exists():
        raise FileNotFoundError(f"no dataset {name} in {data_dir}")
    # The streaming file source rejects a single file path but accepts a glob, which also matches a directory.
    return FileFeed(configure(spark), f"{data_dir}/{{{name}.parquet}}", DATASETS[name])
