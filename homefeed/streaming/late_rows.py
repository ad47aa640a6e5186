"""Log the number of rows dropped by watermarks, using Spark's query progress events.

This needs no extra pass over the data and works for any stateful query. Spark counts drops at the
stateful operator, so partial aggregation may already have combined rows with the same window and
key. Use `LossLedger` for message-level counts of the rollup.
"""

import json
import logging
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from homefeed import storage
from homefeed.sinks.tables import empty_table

_SCHEMA = "query string, batch bigint, started_at timestamp, input_rows bigint, dropped_rows bigint"
_LAST_REPORT_SECONDS = 30
_LOG = logging.getLogger(__name__)


class LateRowsLog(StreamingQueryListener):
    """Writes a JSON line for each batch that dropped rows, with one file per hour and query run."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        # Maps each run that may still emit events to its current log file and that file's lines.
        self._runs: dict[str, tuple[str | None, list[str]]] = {}
        self._run_ended = threading.Condition()

    def read(self) -> DataFrame:
        if not storage.exists(self._spark, self._path):
            return empty_table(self._spark, _SCHEMA)
        return self._spark.read.schema(_SCHEMA).json(self._path)

    @contextmanager
    def listening(self) -> Iterator[None]:
        """Log the session's queries. Events are asynchronous, so wait for the last ones on exit."""
        self._spark.streams.addListener(self)
        try:
            yield
        finally:
            active = {query.runId for query in self._spark.streams.active}
            with self._run_ended:
                self._run_ended.wait_for(
                    lambda: set(self._runs) <= active, _LAST_REPORT_SECONDS
                )
            self._spark.streams.removeListener(self)

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        self._runs[str(event.runId)] = (None, [])

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        dropped_count = sum(
            op.numRowsDroppedByWatermark for op in progress.stateOperators
        )
        if not dropped_count:
            return
        record = {
            "query": progress.name,
            "batch": progress.batchId,
            "started_at": progress.timestamp,
            "input_rows": progress.numInputRows,
            "dropped_rows": dropped_count,
        }
        _LOG.warning(
            "%(query)s dropped %(dropped_rows)d late rows in batch %(batch)d", record
        )
        run_id = str(progress.runId)
        hour = progress.timestamp.partition(":")[0]
        log_file = f"{self._path}/{hour}-{run_id}.json"
        previous_file, lines = self._runs.get(run_id, (None, []))
        lines = [
            *(lines if log_file == previous_file else []),
            f"{json.dumps(record)}\n",
        ]
        self._runs[run_id] = (log_file, lines)
        storage.write_text(self._spark, log_file, "".join(lines))

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        with self._run_ended:
            self._runs.pop(str(event.runId), None)
            self._run_ended.notify_all()
