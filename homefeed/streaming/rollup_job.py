"""Streaming job that aggregates messages and writes closed windows to the index."""

from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from homefeed.functions.times import MINUTE
from homefeed.operators.documents import rollup_to_documents
from homefeed.operators.rollups import flatten_window
from homefeed.sinks.console import ConsoleView
from homefeed.sinks.index import Index
from homefeed.sinks.tables import cached
from homefeed.streaming.ledger import LossLedger, extract_message_metadata
from homefeed.streaming.rollups import (
    LATENESS,
    RollupSettings,
    message_rollup,
    start_console,
)
from homefeed.streaming.runner import StreamRunner, await_all, started_together
from homefeed.streaming.stamps import CheckpointMismatch

# By default, Spark drops late rows using the previous batch's watermark but closes windows using
# the current one. With a single watermark for both, lateness can be derived from the messages alone.
_SINGLE_WATERMARK_CONF = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}


@dataclass(frozen=True)
class RollupJob:
    """Writes to the index and an optional console, each with a checkpoint that records `settings`.

    The optional `ledger` shares the index's batches and checkpoint. Documents are tagged with
    `source`.
    """

    index: Index
    console: ConsoleView | None = None
    settings: RollupSettings = RollupSettings()
    ledger: LossLedger | None = None
    source: str = "stream"

    def check(self, spark: SparkSession, runner: StreamRunner) -> None:
        """Raise `CheckpointMismatch` if a checkpoint or output is incompatible. Writes nothing."""
        is_resuming = self._index_runner(runner).check(spark, "index")
        if self.console:
            runner.stamped(self.settings.stamp()).check(spark, "console")
        if self.ledger and not is_resuming and not self.ledger.is_empty():
            raise CheckpointMismatch(
                "the ledger was kept under another checkpoint; name a new one"
            )
        # Document IDs encode a window's start but not its size, so longer windows would overwrite
        # some documents and overlap the rest.
        if (
            existing_size := self.index.window()
        ) and existing_size != self.settings.size:
            raise CheckpointMismatch(
                f"the index holds windows of {existing_size}, not {self.settings.size}; name a new one"
            )

    def start(self, messages: DataFrame, runner: StreamRunner) -> list[StreamingQuery]:
        self.check(messages.sparkSession, runner)
        rollup = message_rollup(messages, **vars(self.settings))
        with started_together() as queries:
            queries.append(
                self._start_index(messages, rollup, self._index_runner(runner))
            )
            if self.console:
                stamped_runner = runner.stamped(self.settings.stamp())
                queries.append(
                    start_console(flatten_window(rollup), self.console, stamped_runner)
                )
        return queries

    def _index_runner(self, runner: StreamRunner) -> StreamRunner:
        if not self.ledger:
            return runner.stamped(self.settings.stamp())
        stamp = {**self.settings.stamp(), "ledger": self.ledger.path}
        return replace(runner, stamp=stamp, spark_settings=_SINGLE_WATERMARK_CONF)

    def _start_index(
        self, messages: DataFrame, rollup: DataFrame, runner: StreamRunner
    ) -> StreamingQuery:
        documents = rollup_to_documents(rollup, self.source)
        if not self.ledger:
            return runner.each_batch("index", documents, self.index.upsert)
        message_metadata = extract_message_metadata(messages, self.settings)

        def write_batch(batch_df: DataFrame, batch_id: str) -> None:
            is_document = F.col("doc_id").isNotNull()
            with cached(batch_df):
                self.index.upsert(
                    batch_df.filter(is_document).select(documents.columns), batch_id
                )
                batch_metadata = batch_df.filter(~is_document).select(
                    message_metadata.columns
                )
                self.ledger.record(batch_metadata, batch_id, self.settings)

        # Separate rollup and ledger queries could have different batch boundaries and disagree on
        # which rows are late.
        combined_df = documents.unionByName(message_metadata, allowMissingColumns=True)
        return runner.each_batch("index", combined_df, write_batch)


def run_rollup(
    messages: DataFrame,
    index: Index,
    checkpoint_dir: str,
    window: timedelta = MINUTE,
    lateness: timedelta = LATENESS,
    source: str = "stream",
) -> None:
    """Process a stream's new `messages`, index the windows they close, then stop.

    Raises `CheckpointMismatch`, leaving the checkpoint and index unchanged, if the checkpoint was
    created with different or unknown settings. To change settings, use a new index and checkpoint
    directory; the stream is then reprocessed from the beginning.
    """
    job = RollupJob(index, settings=RollupSettings(window, lateness), source=source)
    await_all(*job.start(messages, StreamRunner(checkpoint_dir)))
