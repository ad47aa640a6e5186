"""Tests for topics and indexes.

Kafka and Elasticsearch tests only check what is passed to the connectors; no servers are contacted.
"""

from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from homefeed.sinks.index import FolderIndex, open_index
from homefeed.sources.topics import FolderTopic, as_messages, open_topic
from tests.compare import assert_rows
from tests.tables import utc_time, naive_time


def test_folder_topic_assigns_sequential_offsets_and_skips_replayed_batch(
    spark, folder
):
    topic = FolderTopic(f"{folder}/topic")
    for batch_id, payloads in [("one", [b"a", b"b"]), ("two", [b"c"]), ("two", [b"c"])]:
        messages = spark.createDataFrame([(p,) for p in payloads], "payload binary")
        topic.publish(messages.coalesce(1), batch_id)
    assert_rows(
        topic.read(spark).drop("arrived_at"), [(0, 0, b"a"), (0, 1, b"b"), (0, 2, b"c")]
    )


def test_kafka_topic_reads_from_earliest_and_tolerates_data_loss():
    topic = open_topic(
        "kafka://a:9092,b:9092/listings?minPartitions=64&kafka.client.id=feed"
    )
    connection = {"kafka.bootstrap.servers": "a:9092,b:9092", "kafka.client.id": "feed"}
    assert topic.read_options() == {
        **connection,
        "subscribe": "listings",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "minPartitions": "64",
    }
    assert topic.write_options() == {**connection, "topic": "listings"}


def test_kafka_topic_uses_given_starting_offsets(spark):
    rows = [(0, 17), (2, 0), (3, None), (9, 5), (None, 1)]
    offsets_df = spark.createDataFrame(rows, "msg_partition bigint, next_offset bigint")
    topic = open_topic("kafka://a:9092/listings?minPartitions=64").starting_at(
        offsets_df, 4
    )
    options = topic.read_options()
    assert (
        options["startingOffsets"]
        == '{"listings": {"0": 17, "1": -2, "2": 0, "3": -2}}'
    )
    assert options["minPartitions"] == "64"


def test_kafka_records_are_converted_to_messages(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    records = spark.createDataFrame([(None, b"{}", 3, 17, utc_time(5))], schema)
    assert_rows(as_messages(records), [(3, 17, naive_time(5), b"{}")])


def test_elasticsearch_options_enable_auto_create_and_id_mapping(spark):
    options = open_index(spark, "es://search:9200/rollups").options()
    assert options["es.nodes"] == "search:9200"
    assert options["es.resource"] == "rollups"
    assert options["es.index.auto.create"] == "true"
    assert options["es.mapping.id"] == "doc_id"


def test_index_uri_options_are_passed_to_connector(spark):
    uri = "es://search:9200/rollups?es.net.ssl=true&es.nodes.wan.only=false"
    options = open_index(spark, uri).options()
    assert (options["es.net.ssl"], options["es.nodes.wan.only"]) == ("true", "false")
    assert options["es.resource"] == "rollups"


def test_other_uris_fall_back_to_folder_storage(spark, folder):
    topic = open_topic("hdfs://files/topic?maxFilesPerTrigger=9")
    assert topic == FolderTopic(
        "hdfs://files/topic", extra_options={"maxFilesPerTrigger": "9"}
    )
    assert isinstance(open_index(spark, folder), FolderIndex)


def test_uri_without_topic_or_index_name_is_rejected(spark):
    with pytest.raises(ValueError, match="kafka://"):
        open_topic("kafka://a:9092")
    with pytest.raises(ValueError, match="es://"):
        open_index(spark, "es://search:9200/")


def test_publish_does_not_read_earlier_messages(spark, folder):
    topic = FolderTopic(folder)
    message = spark.range(1, numPartitions=1).select(F.lit(b"{}").alias("payload"))
    topic.publish(message, "first")
    for file in Path(folder, "first").glob("*.parquet"):
        file.write_bytes(b"made unreadable for this test")
    topic.publish(message, "second")
    assert_rows(
        spark.read.parquet(f"{folder}/second").select("msg_partition", "msg_offset"),
        [(0, 1)],
    )


def test_publish_runs_one_job_and_counts_retried_task_once(spark, folder):
    def fail_first_attempt(batches):
        yield from batches
        task = TaskContext.get()
        if (task.partitionId(), task.attemptNumber()) == (1, 0):
            raise ConnectionError("made to fail for this test")

    topic = FolderTopic(folder)
    messages = spark.range(90_000, numPartitions=3).select(
        F.lit(b"{}").alias("payload")
    )
    topic.publish(messages.coalesce(1), "first")
    spark.sparkContext.setJobGroup(folder, "the second send")
    topic.publish(messages.mapInArrow(fail_first_attempt, messages.schema), "second")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(folder)) == 1
    topic.publish(messages.limit(0), "empty")
    topic.publish(messages, "third")

    offset_aggs = (
        F.count("*"),
        F.count_distinct("msg_offset"),
        F.max("msg_offset") + 1,
    )
    partition_sizes = enumerate([150_000, 60_000, 60_000])
    assert_rows(
        topic.read(spark).groupBy("msg_partition").agg(*offset_aggs),
        [(partition, size, size, size) for partition, size in partition_sizes],
    )


def test_end_offsets_are_recovered_when_metadata_file_is_missing(spark, folder):
    topic = FolderTopic(folder)
    message = spark.range(1, numPartitions=1).select(F.lit(b"{}").alias("payload"))
    topic.publish(message)
    Path(folder, "_ends.json").unlink()
    topic.publish(message)
    assert_rows(topic.read(spark).select("msg_offset"), [(0,), (1,)])
