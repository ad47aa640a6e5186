"""Queries that run each operator on a full table in `<data_dir>` with the standard settings."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homefeed.llm.bpe import encode_documents
from homefeed.llm.embedding_duplicates import find_embedding_duplicates
from homefeed.llm.exact_duplicates import find_exact_duplicates
from homefeed.llm.language_id import fit_language_model, identify_languages
from homefeed.llm.licences import known_licences, scan_licences
from homefeed.llm.mixing import Mix, mix_sources
from homefeed.llm.near_duplicates import find_near_duplicates
from homefeed.llm.quality import evaluate_quality
from homefeed.llm.sharding import assign_hilbert_shards
from homefeed.llm.text import is_held_out
from homefeed.llm.warc_reader import read_archives, resolve_revisits
from homefeed.llm.warc_writer import write_archives
from homefeed.storage import materialize, resolve_output_folder


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def default_tokenizer() -> str:
    """Return the path of the end-of-word BPE tokenizer file in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def standard_mix(docs: DataFrame) -> Mix:
    """Build a mix of 1.5x the corpus, cycling source weights 5, 2, 1, with at most two epochs."""
    return mix_sources(docs, weights=(5, 2, 1), volume=1.5, max_epochs=2)


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write `pages` to WARC files, read them back, and summarise each page's record."""
    path = f"{resolve_output_folder(spark, out_dir)}/warc"
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    payload_size = F.octet_length("payload").cast("bigint")
    summary_cols = {"payload_bytes": payload_size, "payload_digest": F.sha1("payload")}
    records_df = read_archives(spark, path, summary_cols)
    page_records_df = records_df.filter(~F.col("record_type").eqNullSafe("warcinfo"))
    materialized_df = materialize(page_records_df, "records")
    return resolve_revisits(materialized_df, list(summary_cols)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "problem",
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect common licences and licence notices in each document."""
    return scan_licences(read_documents(spark, data_dir), known_licences(spark)).drop(
        "text_hash"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight equal-count shards, clustered by language, source and size."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    metadata_df = read_documents(spark, data_dir).select(
        "doc_id",
        "lang",
        "source",
        (F.octet_length(text_bytes).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    sharded_df = assign_hilbert_shards(
        metadata_df, ("lang", "source", "size"), 8, ties=("text_crc32", "doc_id")
    )
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using three-word shingles at 85% similarity."""
    groups_df = find_near_duplicates(
        read_documents(spark, data_dir), shingle_words=3, percent=85
    )
    return groups_df.drop("text_hash")


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    encoded_df = encode_documents(
        read_documents(spark, data_dir),
        tokenizer_file or default_tokenizer(),
        decode=True,
    )
    decimal_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encoded_df.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(decimal_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the held-out third."""
    docs = read_documents(spark, data_dir)
    held_out = is_held_out(F.col("doc_id"))
    model = fit_language_model(docs.filter(~held_out))
    return identify_languages(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.size("spans").alias("n_spans"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its canonical copy, matching exactly after whitespace normalisation."""
    return find_exact_duplicates(read_documents(spark, data_dir)).drop("text_hash")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the training quality filter."""
    return evaluate_quality(read_documents(spark, data_dir)).drop("text_hash")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and slots in the standard mix."""
    return standard_mix(read_documents(spark, data_dir)).documents.drop(
        "text_hash", "readings"
    )


def embedding_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's direct matches and duplicate group at cosine similarity >= 0.95."""
    return find_embedding_duplicates(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"), 0.95
    )
