"""SparkSession configuration and execution helpers."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MAX_CONCURRENT_ACTIONS = 8

_JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # One trigger of the market job generates more classes than Spark's default codegen cache of 100 holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each job has a dedicated cluster session, so its streams can share generated classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression doubles the cost of building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_DEFAULTS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let adaptive query execution resize the partitions of cached DataFrames too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # A duplicate key in one element must not invalidate the whole envelope; the last value is kept.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Spark's default, INT96, has no min/max statistics, so time range filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

_SMALL_BATCH_CONF_KEY = "tapemill.fewRows"

# For small batches, codegen, broadcasts and adaptive planning cost several times as much as the query itself.
SMALL_BATCH_SETTINGS = {
    _SMALL_BATCH_CONF_KEY: "true",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    # Spark keeps the descriptions of its last 1,000 query plans in memory.
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    app_name: str, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a session for a job. Master, memory and the checkpoint directory come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_JOB_SETTINGS, **(settings or {})}
    )
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's defaults to an existing session without overriding explicit settings."""
    for key, value in _DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def is_small_batch_session(spark: SparkSession) -> bool:
    """Return whether the session uses :data:`SMALL_BATCH_SETTINGS`, for batches too small to justify a shuffle."""
    return spark.conf.get(_SMALL_BATCH_CONF_KEY, None) == "true"


def release_finished_jobs(spark: SparkSession) -> None:
    """Trigger JVM garbage collection so that Spark cleans up the broadcasts and shuffle files of finished jobs."""
    getattr(spark._jvm, "java.lang.System").gc()


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so no tasks are scheduled for it."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(1).selectExpr(*null_exprs).filter(F.lit(False))


@contextmanager
def overridden(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for reuse within the context. Lost partitions are recomputed from lineage."""
    if df.is_cached:
        yield df
        return
    try:
        yield df.persist()
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently to use otherwise idle cores."""
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
