"""Jobs that deduplicate and update the search index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homefeed.operators import documents
from homefeed.operators.messages import decode_listings
from homefeed.operators.rollups import MEASURES, ROLLUP_INPUTS, window_rollup
from homefeed.sinks.index import FolderIndex
from homefeed.sinks.tables import write_table
from homefeed.sources.tables import read_table, stream_table
from homefeed.storage import resolve_output_folder, create_scratch_folder
from homefeed.streaming.rollups import aggregate_with_watermark, start_indexer
from homefeed.streaming.runner import StreamRunner, await_all


def index_documents_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Index all closed windows, then replay them. Deterministic IDs make the replay idempotent.

    Returns the index contents: one document per closed minute window and city.
    """
    index = FolderIndex(spark, f"{resolve_output_folder(spark, out_dir)}/index")
    rollup = aggregate_with_watermark(
        stream_table(spark, data_dir, "listing_events"), window_rollup
    )
    for run_name in ("first-run", "replay"):
        await_all(
            start_indexer(
                rollup, index, StreamRunner(create_scratch_folder(spark, run_name))
            )
        )
    indexed_docs = documents.flatten_documents(index.read())
    return indexed_docs.select(
        "doc_id", "window_start", "window_end", "city", *MEASURES
    )


def index_deduplicate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Keep the latest document per window and city, and write the duplicates' IDs for deletion.

    Returns the retained documents, each with its number of `copies` and distinct `versions`.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    indexed_docs = read_table(spark, data_dir, "index_docs")
    latest_docs = write_table(
        documents.deduplicate_documents(indexed_docs),
        f"{output_dir}/index_docs.parquet",
    )
    doc_ids = documents.filter_dated_documents(indexed_docs).select("doc_id")
    write_table(
        doc_ids.join(latest_docs, "doc_id", "left_anti"), f"{output_dir}/ids_to_delete"
    )
    return latest_docs.select(
        "window_start", "city", "doc_id", *MEASURES, "copies", "versions"
    )


def index_upsert_recomputed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Migrate the legacy index to deterministic IDs and upsert the recomputed topic rollup.

    Returns the merged index. `action` indicates whether a document was kept, updated or inserted.
    """
    index = FolderIndex(spark, f"{resolve_output_folder(spark, out_dir)}/index")
    legacy_docs = documents.get_latest_documents(
        read_table(spark, data_dir, "index_docs")
    )
    index.upsert(documents.to_documents(legacy_docs, "history"))
    events = decode_listings(
        read_table(spark, data_dir, "topic_messages"), ROLLUP_INPUTS
    )
    index.upsert(documents.rollup_to_documents(window_rollup(events), "recomputed"))
    action = (
        F.when(F.col("source") == "history", "kept")
        .when(F.col("revision") > 1, "updated")
        .otherwise("inserted")
    )
    indexed_docs = documents.flatten_documents(index.read())
    return indexed_docs.select(
        "window_start", "city", action.alias("action"), *MEASURES
    )


def index_dashboard_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the index's deduplicated minute documents into weekly metrics per city."""
    return documents.weekly_dashboard(read_table(spark, data_dir, "index_docs"))
