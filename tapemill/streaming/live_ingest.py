"""Live ingestion: convert feed frames into validated trade messages, filtered by each run's watchlist."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapemill.jobs.publish import Order, publish
from tapemill.operators.ingest import IngestCounts, dispatch_payloads
from tapemill.operators.watchlists import DEFAULT_WATCHLIST
from tapemill.sources.topics import Feed, Topic
from tapemill.streaming.runtime import Batch, StreamSettings, start_query


def start_live_ingest(
    frames: Feed,
    read_runs: Callable[[], DataFrame],
    trade_topic: Topic,
    error_topic: Topic,
    settings: StreamSettings,
    default_watchlist: str = DEFAULT_WATCHLIST,
    keep_conditions: bool = False,
    metrics_callback: Callable[[IngestCounts], object] | None = None,
) -> StreamingQuery:
    """Start a query that publishes valid trades from the feed frames and quarantines invalid records.

    ``read_runs`` is called for every micro-batch to pick up the watchlists of newly started runs.
    Each batch's counts are logged and passed to ``metrics_callback``.
    """

    def ingest_batch(batch: Batch) -> None:
        payloads = batch.rows.select(
            F.col("frame_id").alias("record_id"), "run_id", "payload"
        )
        routed_df = dispatch_payloads(
            payloads, "live", read_runs(), default_watchlist, keep_conditions
        )
        counts = publish(routed_df, trade_topic, error_topic, Order.ANY, batch.segment)
        if metrics_callback is not None:
            metrics_callback(counts)

    return start_query("live_ingest", frames, settings, ingest_batch)
