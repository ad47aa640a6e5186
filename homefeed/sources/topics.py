"""Message topics backed by Kafka or by a folder.

Both backends expose messages as `msg_partition`, `msg_offset`, `arrived_at` and `payload`, so
every job can run on either.
"""

import json
import uuid
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from homefeed import storage
from homefeed.schema import MESSAGE_SCHEMA
from homefeed.sinks.lease import Lease, acquire_lease
from homefeed.sources.tables import stream_parquet

# `monotonically_increasing_id` stores the row index within a task in its lower 33 bits.
_ROW_IN_TASK_MASK = (1 << 33) - 1
# The Kafka connector's sentinel value for a partition's earliest offset.
_EARLIEST = -2
_MAX_BINS = 2**31 - 1
_END_OFFSETS_FILE = "_ends.json"


class Topic(Protocol):
    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream existing and future messages, starting at the earliest retained offset."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the messages currently in the topic as a batch."""

    def publish(self, messages: DataFrame, batch_id: str | None = None) -> None:
        """Publish each row's `payload` as a message without a key."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the spark-sql-kafka connector on the classpath.

    `extra_options` are passed to the connector: `maxOffsetsPerTrigger` limits the batch size,
    `minPartitions` splits a hot partition, and `failOnDataLoss=true` fails on lost offsets instead
    of skipping them.
    """

    brokers: str
    name: str
    extra_options: Mapping[str, str] = field(default_factory=dict)

    def read_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            **self.extra_options,
        }

    def write_options(self) -> dict[str, str]:
        client_options = {
            k: v for k, v in self.extra_options.items() if k.startswith("kafka.")
        }
        return {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            **client_options,
        }

    def starting_at(self, offsets: DataFrame, num_partitions: int) -> "KafkaTopic":
        """Return a copy that starts at each partition's `next_offset` and fetches nothing earlier.

        The connector requires a starting offset for all `num_partitions` partitions. Those missing
        from `offsets` start at their earliest offset.
        """
        is_valid = F.col("msg_partition").between(0, num_partitions - 1) & (
            F.col("next_offset") >= 0
        )
        next_offsets = dict(
            offsets.filter(is_valid).select("msg_partition", "next_offset").collect()
        )
        start_offsets = {
            self.name: {
                p: next_offsets.get(p, _EARLIEST) for p in range(num_partitions)
            }
        }
        options = {**self.extra_options, "startingOffsets": json.dumps(start_offsets)}
        return replace(self, extra_options=options)

    def stream(self, spark: SparkSession) -> DataFrame:
        return as_messages(
            spark.readStream.format("kafka").options(**self.read_options()).load()
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return as_messages(
            spark.read.format("kafka").options(**self.read_options()).load()
        )

    def publish(self, messages: DataFrame, batch_id: str | None = None) -> None:
        records = messages.select(F.col("payload").alias("value"))
        records.write.format("kafka").options(**self.write_options()).save()


def as_messages(records: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the message schema used by the jobs."""
    return records.select(
        F.col("partition").cast("bigint").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("arrived_at"),
        F.col("value").alias("payload"),
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, for backfills and for running without Kafka brokers.

    Each write task maps to one topic partition. Published rows may include their own `arrived_at`
    and any extra columns declared in `headers`. `extra_options` are passed to the file stream, e.g.
    `maxBytesPerTrigger` to limit the batch size. A lease serializes concurrent publish calls. Each
    partition's end offset is kept in a small metadata file, so publishing takes a single pass and
    does not read messages back.
    """

    path: str
    headers: str | None = None
    extra_options: Mapping[str, str] = field(default_factory=dict)

    @property
    def _schema(self) -> str:
        return f"{MESSAGE_SCHEMA}, {self.headers}" if self.headers else MESSAGE_SCHEMA

    def _create(self, spark: SparkSession) -> None:
        if not storage.exists(spark, self.path):
            storage.make_folder(spark, self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        self._create(spark)
        options = {"recursiveFileLookup": "true", **self.extra_options}
        return stream_parquet(spark, self.path, self._schema, options)

    def read(self, spark: SparkSession) -> DataFrame:
        self._create(spark)
        return spark.read.schema(self._schema).parquet(
            self.path, recursiveFileLookup=True
        )

    def publish(self, messages: DataFrame, batch_id: str | None = None) -> None:
        """Publish the messages atomically, skipping a `batch_id` that was already published."""
        spark = messages.sparkSession
        target = f"{self.path}/{batch_id or uuid.uuid4().hex}"
        with acquire_lease(spark, f"{self.path}/_lease", "publisher") as lease:
            if not storage.exists(spark, target):
                self._send(messages, target, lease)

    def _send(self, messages: DataFrame, target: str, lease: Lease) -> None:
        spark = messages.sparkSession
        if "arrived_at" not in messages.columns:
            messages = messages.withColumn("arrived_at", F.current_timestamp())
        end_offsets = self._end_offsets(spark)
        metrics = Observation()
        # With effectively unlimited bins, the histogram gives exact per-partition counts. Spark
        # collects it from one attempt per task, so retries are not double-counted.
        counts = F.histogram_numeric("msg_partition", F.lit(_MAX_BINS)).alias("counts")
        output_df = _assign_offsets(messages, end_offsets).select(
            StructType.fromDDL(self._schema).names
        )
        staging_path = f"{self.path}/_pending/{uuid.uuid4().hex}"
        output_df.observe(metrics, counts).write.parquet(staging_path)
        end_offsets.update(
            {str(p): int(count) for p, count in metrics.get.get("counts") or ()}
        )
        lease.confirm()
        # Commit the end offsets first, so a crash here leaves a gap but never duplicate offsets.
        storage.write_record(spark, f"{self.path}/{_END_OFFSETS_FILE}", end_offsets)
        storage.move_folder(spark, staging_path, target)

    def _end_offsets(self, spark: SparkSession) -> Counter:
        """Return each partition's next offset, scanning messages only if the metadata is lost."""
        end_offsets = storage.read_record(spark, f"{self.path}/{_END_OFFSETS_FILE}")
        if end_offsets is None and storage.has_files(spark, self.path):
            max_offsets = (
                self.read(spark).groupBy("msg_partition").max("msg_offset").collect()
            )
            end_offsets = {str(p): max_offset + 1 for p, max_offset in max_offsets}
        return Counter(end_offsets)


def _assign_offsets(messages: DataFrame, end_offsets: Mapping[str, int]) -> DataFrame:
    """Assign each message a partition and the next available offset in that partition."""
    offsets = [
        end_offsets.get(str(p), 0)
        for p in range(max(map(int, end_offsets), default=0) + 1)
    ]
    base_offset = F.get(
        F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), F.spark_partition_id()
    )
    row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_IN_TASK_MASK)
    return messages.withColumns(
        {
            "msg_partition": F.spark_partition_id().cast("bigint"),
            "msg_offset": F.zeroifnull(base_offset) + row_index,
        }
    )


def open_topic(uri: str) -> KafkaTopic | FolderTopic:
    """Open `kafka://host:port[,host:port]/topic` as a Kafka topic, or any other URI as a folder.

    Either form accepts a `?option=value&...` query string, which is parsed into `extra_options`.
    """
    parts = urlsplit(uri)
    options = dict(parse_qsl(parts.query))
    if parts.scheme != "kafka":
        return FolderTopic(uri.partition("?")[0], extra_options=options)
    if not parts.netloc or not parts.path.strip("/"):
        raise ValueError(f"expected kafka://host:port/topic, not {uri!r}")
    return KafkaTopic(parts.netloc, parts.path.strip("/"), options)
