"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes `(spark, docs, sf_dir)`. All but the last return the `documents` schema and drop
any other input columns; texts are never modified or truncated. Empty input produces empty
output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homefeed.llm import decisions
from homefeed.llm.bpe import encode_documents
from homefeed.llm.exact_duplicates import find_exact_duplicates
from homefeed.llm.mixing import with_storage_order, mix_whole_documents
from homefeed.llm.near_duplicates import find_near_duplicates
from homefeed.llm.quality import evaluate_quality
from homefeed.llm.queries import default_tokenizer, read_documents, standard_mix
from homefeed.storage import ScratchTable

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short, repetitive and outlier texts. Duplicate rows get the same decision."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return decisions.apply(docs, evaluate_quality(docs), F.col("kept"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping one row with the lowest id."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return decisions.apply(docs, find_exact_duplicates(docs), F.col("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts at 80% five-word shingle similarity and keep one lowest-id row per cluster.

    Texts with no words and rows with a null id never match and are always kept.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    clusters = find_near_duplicates(docs, shingle_words=5, percent=80)
    return decisions.apply(docs, clusters, F.col("kept"), over_repeats=F.max)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the standard mix. Each appears 0, 1 or 2 times under the same id.

    Rows follow the schedule order, so any contiguous range preserves the source proportions.
    The document that crosses a source's target is included whole if at least half of it fits.
    Texts with no words are excluded. Duplicate rows and rows with a null id count individually.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return mix_whole_documents(docs, standard_mix(docs))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids (empty for null text) and the SHA-256 of the decoded text.

    `slot` numbers the rows in the order of the stored mix. Sort by it for training.
    """
    keys = ("doc_id", "lang", "source", "slot")
    encoded = encode_documents(
        with_storage_order(docs), default_tokenizer(), keys, decode=True
    )
    return encoded.select(
        *keys,
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each output as Parquet in shared storage."""
    docs = read_documents(spark, sf_dir)
    current_table = None
    for name, stage in STAGES:
        previous_table = current_table
        current_table = ScratchTable(stage(spark, docs, sf_dir), name)
        docs = current_table.rows
        if previous_table:
            previous_table.release()
    return docs
