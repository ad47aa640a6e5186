"""Start streaming queries with durable checkpoints and await their termination."""

import hashlib
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from homefeed import storage
from homefeed.functions.times import interval
from homefeed.streaming.stamps import SettingsStamp, validate_stamp, write_stamp

BatchHandler = Callable[[DataFrame, str], None]

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_QUERY_ID = "sql.streaming.queryId"
_POLL_SECONDS = 0.05
# Only a few of a cluster's executors may have registered when a query starts.
_MIN_CLUSTER_STATE_STORES = 200
_SETTINGS_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamRunner:
    """Starts streaming queries that checkpoint to `<checkpoint_dir>/<name>`.

    If `every` is set, a query triggers at that interval until stopped. Otherwise, it processes the
    available data and terminates. In both cases, a restart resumes from the checkpoint.

    `stamp` holds the settings that a query's state depends on. They are stored in the checkpoint,
    and a query with different settings cannot resume from it. `spark_settings` apply only to
    queries started by this runner.
    """

    checkpoint_dir: str
    every: timedelta | None = None
    stamp: SettingsStamp | None = None
    spark_settings: Mapping[str, str] = field(default_factory=dict)

    def stamped(self, stamp: SettingsStamp) -> "StreamRunner":
        return replace(self, stamp=stamp)

    def check(self, spark: SparkSession, name: str) -> bool:
        """Return whether query `name` would resume. Raises `CheckpointMismatch` if incompatible."""
        return validate_stamp(spark, f"{self.checkpoint_dir}/{name}", self.stamp)

    def state_folder(self, name: str) -> str:
        """Return the directory for a job's state tables."""
        return f"{self.checkpoint_dir}/{name}-state"

    def append(self, name: str, df: DataFrame, path: str) -> StreamingQuery:
        """Append finalized rows to a Parquet table with exactly-once semantics."""
        return self.start(
            name, df, lambda writer: writer.format("parquet").option("path", path)
        )

    def each_batch(
        self, name: str, df: DataFrame, handler: BatchHandler, mode: str = "append"
    ) -> StreamingQuery:
        """Call `handler(batch_df, batch_id)` for each micro-batch.

        A `batch_id` repeats only when the same batch is replayed after a failure.
        """

        def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(_QUERY_ID)
            if query_id is None:
                raise RuntimeError(
                    "cannot tell batches apart; PYSPARK_PIN_THREAD must stay on"
                )
            handler(batch_df, f"{query_id}-{epoch_id}")

        return self.start(
            name, df, lambda writer: writer.foreachBatch(process_batch), mode
        )

    def start(
        self,
        name: str,
        df: DataFrame,
        configure_sink: Callable[[DataStreamWriter], DataStreamWriter],
        mode: str = "append",
    ) -> StreamingQuery:
        spark = df.sparkSession
        checkpoint = f"{self.checkpoint_dir}/{name}"
        if not self.check(spark, name) and self.stamp:
            write_stamp(spark, checkpoint, self.stamp)
        trigger = (
            {"processingTime": interval(self.every)}
            if self.every
            else {"availableNow": True}
        )
        # Active queries need unique names, even when the same job runs twice in a session.
        suffix = hashlib.sha256(checkpoint.encode()).hexdigest()[:8]
        writer = (
            df.writeStream.queryName(f"{name}-{suffix}")
            .outputMode(mode)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
        )
        with _override_settings(
            spark, _get_stream_settings(spark, checkpoint), self.spark_settings
        ):
            return configure_sink(writer).start()


def _get_stream_settings(spark: SparkSession, checkpoint: str) -> dict[str, str]:
    sc = spark.sparkContext
    min_state_stores = 1 if sc.master.startswith("local") else _MIN_CLUSTER_STATE_STORES
    settings = {
        # Keep state on disk rather than on the heap, and upload only each batch's changes.
        "spark.sql.streaming.stateStore.providerClass": (
            f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Tracking the state store's row count would add a lookup to every write.
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        # Merge sessions before the shuffle so that a hot key does not cause task skew.
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
        # The first batch permanently fixes the number of state stores: one per core.
        "spark.sql.shuffle.partitions": str(
            max(sc.defaultParallelism, min_state_stores)
        ),
    }
    if storage.is_local(spark, checkpoint):
        # On a local filesystem, the default manager spawns several processes for every rename.
        settings["spark.sql.streaming.checkpointFileManagerClass"] = (
            f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
        )
    return settings


@contextmanager
def _override_settings(
    spark: SparkSession, defaults: Mapping[str, str], forced: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the `forced` settings, plus any `defaults` not set on the session.

    A query copies the session's settings when it starts.
    """
    with _SETTINGS_LOCK:
        overrides = {
            key: value
            for key, value in defaults.items()
            if not spark.conf.get(key, None)
        }
        overrides.update(forced)
        original_settings = {key: spark.conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def await_all(*queries: StreamingQuery, stop: threading.Event | None = None) -> None:
    """Wait for all queries to terminate, or stop them once `stop` is set.

    If one fails, the others are stopped and its error is raised.
    """
    active_queries = list(queries)
    try:
        while active_queries and not (stop and stop.is_set()):
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in active_queries:
            query.stop()


@contextmanager
def started_together() -> Iterator[list[StreamingQuery]]:
    """Yield a list for collecting queries. If one fails to start, stop those already started."""
    queries: list[StreamingQuery] = []
    try:
        yield queries
    except BaseException:
        for query in queries:
            query.stop()
        raise


def stop_when_idle(*queries: StreamingQuery) -> None:
    """Drain long-running queries, then stop them. Pass upstream queries first."""
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
