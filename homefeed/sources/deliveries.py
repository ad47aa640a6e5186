"""Replay stored rows as a file stream, one delivery (input batch) at a time."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homefeed import storage
from homefeed.functions.times import utc_week
from homefeed.sources.tables import stream_parquet


class Deliveries:
    """Partitions rows by an integer delivery ID in one pass and streams the partitions in order.

    Which rows a stateful job drops or buffers depends on its batch boundaries. Replaying with the
    original feed's boundaries reproduces what the job did, or would have done, at the time.

    Resuming the stream in a later application requires a persistent `input_dir`. Deliveries that
    already exist there are skipped.
    """

    def __init__(self, rows: DataFrame, id_col: Column, input_dir: str | None = None):
        self._spark = rows.sparkSession
        self._schema = rows.schema
        # Deliveries are published by rename, so stage them on the same file system as `input_dir`.
        staging_parent = input_dir and input_dir.rpartition("/")[0]
        folder = storage.create_scratch_folder(
            self._spark, "deliveries", staging_parent
        )
        self._waiting = f"{folder}/waiting"
        self._inbox = input_dir or f"{folder}/inbox"
        rows.withColumn("delivery", id_col).write.partitionBy("delivery").parquet(
            self._waiting
        )
        storage.make_folder(self._spark, self._inbox)
        self.numbers = sorted(
            map(
                int,
                storage.list_partition_values(self._spark, self._waiting, "delivery"),
            )
        )

    @classmethod
    def weekly(cls, rows: DataFrame, input_dir: str | None = None) -> "Deliveries":
        """Create one delivery per UTC week of `arrived_at`."""
        return cls(rows, F.unix_date(utc_week("arrived_at")), input_dir)

    def stream(self) -> DataFrame:
        options = {"recursiveFileLookup": "true"}
        return stream_parquet(self._spark, self._inbox, self._schema, options)

    def deliver(self, delivery_id: int) -> None:
        """Atomically publish a delivery to the stream. The delivery may be empty."""
        source = f"{self._waiting}/delivery={delivery_id}"
        target = f"{self._inbox}/{delivery_id}"
        if delivery_id in self.numbers and not storage.exists(self._spark, target):
            storage.move_folder(self._spark, source, target)

    def __iter__(self) -> Iterator[int]:
        for delivery_id in self.numbers:
            self.deliver(delivery_id)
            yield delivery_id
