"""The raw message archive and the archiver's offset commit log."""

import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from homefeed import storage
from homefeed.functions.json_text import is_json_value, to_single_line
from homefeed.functions.times import date_parts, utc_day
from homefeed.operators.archive import payload_digest, is_from_broker
from homefeed.operators.joins import join_null_safe
from homefeed.operators.messages import classify_messages
from homefeed.operators.repeats import (
    DIGEST_COLUMNS,
    count_line_copies,
    find_lines_to_remove,
)
from homefeed.schema import TABLE_SCHEMAS
from homefeed.sinks.journal import RewriteJournal, PartitionReplacement
from homefeed.sinks.lease import LEASE_DURATION, Lease
from homefeed.sinks.tables import (
    append_batch,
    empty_table,
    in_few_files,
    partition_folder,
    partition_writer,
    list_partitions,
    read_table_or_empty,
)

DATE_PARTITION_COLUMNS = ("year", "month", "day")
_DATE_SCHEMA = "year int, month int, day int"
COMPACTION_SCHEMA = f"{_DATE_SCHEMA}, repeated_lines bigint, broken_lines bigint"

_DIGEST_SCHEMA = f"sent_day bigint, digest binary, {_DATE_SCHEMA}"
_REJECT_SCHEMA = (
    "msg_partition bigint, msg_offset bigint, verdict string, payload binary"
)
# Marker file present in a day partition while the stored digests match its sibling files.
_COMPACTION_MARKER = "_compacted"


def read_partitioned_lines(
    spark: SparkSession, path: str, partitions: Sequence[str] | None = None
) -> DataFrame:
    """Read JSON lines partitioned by `year`, `month` and `day`. Filters on these prune files.

    If `partitions` is given (e.g. 'year=2024/month=1/day=2'), no other directories are listed.
    """
    if partitions is None:
        partitions = [
            f"year={year}"
            for year in storage.list_partition_values(spark, path, "year")
        ]
    if not partitions:
        return empty_table(spark, f"{_DATE_SCHEMA}, line string")

    # Compacted files are directly in the day directory and new ones are a level deeper, but Spark's
    # partition discovery requires a uniform depth.
    def parse_partition_value(name: str) -> Column:
        path_suffix = F.substring_index("_metadata.file_path", f"/{name}=", -1)
        return F.substring_index(path_suffix, "/", 1).try_cast("int").alias(name)

    partition_paths = [f"{path}/{partition}" for partition in partitions]
    return spark.read.text(
        partition_paths, lineSep="\n", recursiveFileLookup=True
    ).select(
        *map(parse_partition_value, DATE_PARTITION_COLUMNS),
        F.col("value").alias("line"),
    )


def to_partitioned_lines(lines: DataFrame) -> DataFrame:
    """Prepare each `line` for writing, with partition columns derived from its `date`.

    Line feeds would split a record, so they become carriage returns, which JSON treats the same.
    """
    line = F.replace("line", F.lit("\n"), F.lit("\r")).alias("line")
    return lines.select(
        line, *(part.alias(name) for name, part in date_parts("date").items())
    )


class RawArchive:
    """JSON-lines files under `kind=<lines|rejects>/year=/month=/day=/batch=`, by UTC arrival date.

    A well-formed message is stored as one line, unchanged except for line breaks. A malformed one
    is stored as a reject with its partition, offset and payload. A single write stores both kinds,
    so the topic is read once. Writes are idempotent: a replayed batch overwrites its own partitions.

    A lease allows one writer at a time, and expires `lease_duration` after that writer dies.
    Partition rewrites are journaled, and every writer first completes any interrupted rewrite.

    `compression` applies to all new files, including rewrites. Reads support any mix of codecs.
    """

    journal_type = RewriteJournal

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        compression: str = "none",
        lease_duration: timedelta = LEASE_DURATION,
    ):
        self._spark = spark
        self._path = path
        self._lines = f"{path}/kind=lines"
        self._rejects = f"{path}/kind=rejects"
        self._digests = f"{path}/_index/digests"
        self._options = {"compression": compression}
        self._lease_term = lease_duration
        self._own = storage.OwnedFolderRegistry(spark)
        self._own_batches: set[str] = set()

    def hold(self, role: str) -> Lease:
        """Acquire the exclusive writer lease, or raise `LeaseError` before changing anything."""
        with ExitStack() as on_failure:
            lease = on_failure.enter_context(self._lease(role))
            self._journal(lease).recover()
            on_failure.pop_all()
        return lease

    @contextmanager
    def rewriting(self, role: str) -> Iterator[RewriteJournal]:
        """Acquire the lease and yield the journal used to replace day partitions."""
        with self.hold(role) as lease:
            yield self._journal(lease)

    def recover(self) -> bool:
        """Complete an interrupted rewrite and return whether there was one."""
        with self._lease("recovery") as lease:
            return self._journal(lease).recover()

    def write(self, messages: DataFrame, batch_id: str) -> None:
        """Write a batch of messages. The caller must first acquire the lease with `hold`."""
        is_well_formed = F.col("is_well_formed")
        reject = F.to_json(
            F.struct("msg_partition", "msg_offset", "verdict", "payload")
        )
        partition_columns = {
            "kind": F.when(is_well_formed, "lines").otherwise("rejects"),
            **date_parts(utc_day("arrived_at")),
            "batch": F.lit(self._claim(batch_id)),
        }
        line = F.when(
            is_well_formed, to_single_line(F.col("payload").cast("string"))
        ).otherwise(reject)
        records = classify_messages(messages).select(
            line.alias("line"),
            *(value.alias(name) for name, value in partition_columns.items()),
        )
        partition_writer(records, list(partition_columns)).text(
            self._path, **self._options
        )

    def take_in(self, lines: DataFrame, batch_id: str) -> None:
        """Import each `line` into its `date` partition, e.g. when migrating a legacy archive."""
        partitioned_df = in_few_files(
            to_partitioned_lines(lines), *DATE_PARTITION_COLUMNS
        )
        with self.hold("takeover"):
            batch_df = partitioned_df.withColumn("batch", F.lit(self._claim(batch_id)))
            partition_writer(batch_df, [*DATE_PARTITION_COLUMNS, "batch"]).text(
                self._lines, **self._options
            )

    def exists(self) -> bool:
        return storage.exists(self._spark, self._lines)

    def days(self) -> dict[str, set[str]]:
        """Map each day partition's path to the names of its immediate children."""
        entries_by_partition = defaultdict(set)
        for entry in storage.listing(
            self._spark, self._lines, "year=*/month=*/day=*/*"
        ):
            partition, _, name = entry.name.rpartition("/")
            entries_by_partition[partition].add(name)
        return dict(entries_by_partition)

    def lines(self) -> DataFrame:
        """Read all lines with their dates, treating an interrupted rewrite as completed."""
        stored_df = read_partitioned_lines(self._spark, self._lines)
        return RewriteJournal(self._spark, self._path).as_finished(
            self._lines, stored_df
        )

    def lines_of(self, partitions: Sequence[str]) -> DataFrame:
        """Read the lines in the given day partitions. Intended for the lease holder."""
        return read_partitioned_lines(self._spark, self._lines, partitions)

    def rejects(self) -> DataFrame:
        stored_df = read_partitioned_lines(self._spark, self._rejects)
        records = stored_df.select(
            *DATE_PARTITION_COLUMNS, F.from_json("line", _REJECT_SCHEMA).alias("reject")
        )
        return records.select(*DATE_PARTITION_COLUMNS, "reject.*")

    def retract(self, broker: str | None) -> list[str]:
        """Delete lines that exactly match `broker` and return the rewritten day partitions."""
        with self.rewriting("retraction") as journal:
            broker_lines = self.lines().filter(is_from_broker(F.col("line"), broker))
            partitions = list_partitions(broker_lines, *DATE_PARTITION_COLUMNS)
            journal.rewrite(self.without_broker(broker, partitions))
        return partitions

    def without_broker(
        self, broker: str | None, partitions: Sequence[str]
    ) -> PartitionReplacement:
        remaining_df = self.lines_of(partitions).filter(
            ~is_from_broker(F.col("line"), broker)
        )
        return PartitionReplacement(
            self._lines, partitions, remaining_df, "text", options=self._options
        )

    def compact(self) -> DataFrame:
        """Deduplicate lines and compact each day partition into a few files.

        Each distinct line is kept under its earliest day (nulls last). Lines that are not a single
        JSON value become rejects. Text is read only from partitions that changed since the last
        compaction, and from those with a duplicate superseded by a changed partition; the rest are
        compared by their stored digests. Returns the removal counts for each rewritten day.
        """
        with self.rewriting("compaction") as journal:
            entries_by_partition = self.days()
            compacted_partitions = [
                partition
                for partition, names in entries_by_partition.items()
                if _is_compacted(names)
            ]
            changed_partitions = sorted(
                entries_by_partition.keys() - compacted_partitions
            )
            if not changed_partitions:
                return empty_table(self._spark, COMPACTION_SCHEMA)
            line_counts, row_count, dates = _materialize_line_counts(
                self.lines_of(changed_partitions)
            )
            existing_digests = (
                self._stored_digests(compacted_partitions)
                if compacted_partitions
                else None
            )
            removals = storage.ScratchTable(
                find_lines_to_remove(line_counts.rows, existing_digests, row_count),
                "surplus",
            )
            removal_counts = storage.materialize(
                _removals_by_day(dates, removals.rows), "removals"
            )
            stale_partitions = sorted(
                set(compacted_partitions).intersection(
                    list_partitions(removal_counts, *DATE_PARTITION_COLUMNS)
                )
            )

            partitions = changed_partitions + stale_partitions
            excluded_df = removals.rows.filter(~F.col("keeps_one"))
            digests = line_counts.rows.select(DIGEST_COLUMNS).union(
                self._stored_digests(stale_partitions)
            )
            lines = self.lines_of(partitions).withColumn(
                "digest", payload_digest("line")
            )
            deduplicated_df = _deduplicate_excluding_digests(lines, excluded_df).drop(
                "digest"
            )
            journal.rewrite(
                self._broken_as_rejects(removal_counts),
                PartitionReplacement(
                    self._digests,
                    partitions,
                    _exclude_digests(digests, excluded_df),
                    order=["sent_day"],
                ),
                PartitionReplacement(
                    self._lines,
                    partitions,
                    deduplicated_df,
                    "text",
                    _COMPACTION_MARKER,
                    options=self._options,
                ),
            )
            line_counts.release()
            removals.release()
        return removal_counts

    def discard(self, partitions: Sequence[str]) -> list[str]:
        """Delete the given day partitions that contain only batches written by this run.

        Partitions with data from an earlier run are never deleted here. Their paths are returned.
        """
        entries_by_partition = self.days()
        skipped_paths = []
        for partition in partitions:
            partition_path = f"{self._lines}/{partition}"
            if (
                self._own.owns(partition_path)
                and entries_by_partition[partition] <= self._own_batches
            ):
                self._own.release(partition_path)
            else:
                skipped_paths.append(partition_path)
        return skipped_paths

    def _lease(self, role: str) -> Lease:
        return Lease(self._spark, f"{self._path}/_lease", role, self._lease_term)

    def _journal(self, lease: Lease) -> RewriteJournal:
        return self.journal_type(self._spark, self._path, lease.confirm)

    def _claim(self, batch_id: str) -> str:
        self._own.claim(self._lines)
        self._own_batches.add(f"batch={batch_id}")
        return batch_id

    def _stored_digests(self, partitions: Sequence[str]) -> DataFrame:
        stored_df = read_table_or_empty(self._spark, self._digests, _DIGEST_SCHEMA)
        return stored_df.filter(
            partition_folder(*DATE_PARTITION_COLUMNS).isin(partitions)
        )

    def _broken_as_rejects(self, removal_counts: DataFrame) -> PartitionReplacement:
        partitions = list_partitions(
            removal_counts.filter(F.col("broken_lines") > 0), *DATE_PARTITION_COLUMNS
        )
        batch_id = f"compaction-{uuid.uuid4().hex}"
        line = F.col("line")
        reject = F.struct(
            F.lit("not_json").alias("verdict"), line.cast("binary").alias("payload")
        )
        malformed_df = self.lines_of(partitions).filter(~is_json_value(line))
        rejects_df = malformed_df.withColumns(
            {"line": F.to_json(reject), "batch": F.lit(batch_id)}
        )
        batch_partitions = [f"{partition}/batch={batch_id}" for partition in partitions]
        return PartitionReplacement(
            self._rejects, batch_partitions, rejects_df, "text", options=self._options
        )


def _is_compacted(entry_names: set[str]) -> bool:
    return _COMPACTION_MARKER in entry_names and not any(
        name.startswith("batch=") for name in entry_names
    )


def _materialize_line_counts(
    lines: DataFrame,
) -> tuple[storage.ScratchTable, int, list[Row]]:
    """Materialize `count_line_copies`; return the table, row count and dates observed on write."""
    observation = Observation()
    dates = F.collect_set(F.struct(*DATE_PARTITION_COLUMNS)).alias("dates")
    observed_df = count_line_copies(lines).observe(
        observation, F.count("*").alias("count"), dates
    )
    line_counts = storage.ScratchTable(observed_df, "copies")
    return line_counts, observation.get["count"], observation.get["dates"]


def _removals_by_day(dates: Sequence[Row], removals_df: DataFrame) -> DataFrame:
    date_array = F.array(*(F.struct(*map(F.lit, date)) for date in dates))
    dates_df = removals_df.sparkSession.range(1, numPartitions=1).select(
        F.inline(date_array.cast(f"array<struct<{_DATE_SCHEMA}>>"))
    )
    combined_df = dates_df.unionByName(removals_df, allowMissingColumns=True)
    counts = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("repeated_lines", "broken_lines")
    )
    return combined_df.groupBy(*DATE_PARTITION_COLUMNS).agg(*counts)


def _exclude_digests(df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the rows whose (digest, date) key is not in `excluded_df`."""
    return join_null_safe(
        df, excluded_df, ["digest", *DATE_PARTITION_COLUMNS], "left_anti"
    )


def _deduplicate_excluding_digests(df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Deduplicate by (digest, date) and drop the keys found in `excluded_df`."""
    key = F.struct("digest", *DATE_PARTITION_COLUMNS).alias("key")
    deduplicated_df = df.select("*", key).dropDuplicates(["key"])
    return deduplicated_df.join(excluded_df.select(key), "key", "left_anti").drop("key")


class CommitLog:
    """Log of a consumer group's committed offsets, with the number of `messages` per commit."""

    def __init__(self, spark: SparkSession, path: str, group: str):
        self._spark = spark
        self._path = path
        self.group = group

    def record(self, messages: DataFrame, batch_id: str) -> None:
        commits = messages.groupBy("msg_partition").agg(
            (F.max("msg_offset") + 1).alias("next_offset"),
            F.count("*").alias("messages"),
        )
        metadata_columns = {
            "group_name": F.lit(self.group),
            "committed_at": F.current_timestamp(),
        }
        append_batch(commits.withColumns(metadata_columns), self._path, batch_id)

    def read(self) -> DataFrame:
        schema = f"{TABLE_SCHEMAS['offset_commits']}, messages bigint"
        return read_table_or_empty(self._spark, self._path, schema)
