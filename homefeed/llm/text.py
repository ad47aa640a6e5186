"""Column expressions for document text. Null text is treated as empty via `sanitise_text`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Matches any run of whitespace other than a single space.
_IRREGULAR_WHITESPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def sanitise_text(column: str = "text") -> Column:
    """Convert null to an empty string and replace invalid UTF-8 sequences."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def text_hash() -> Column:
    """Hash the text to distinguish rows with a duplicate or null `doc_id`."""
    return F.xxhash64("text").alias("text_hash")


def words(text: Column) -> Column:
    """Split text into words, using a single-character delimiter for Java's non-regex fast path."""
    for whitespace_char in "\t\n\v\f\r":
        text = F.replace(text, F.lit(whitespace_char), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("bigint")


def single_spaced(text: Column) -> Column:
    return F.regexp_replace(text, _IRREGULAR_WHITESPACE, " ")


def is_held_out(row_id: Column) -> Column:
    """Flag a deterministic third of ids to exclude from training. Null ids are never held out."""
    return F.coalesce(
        F.crc32(row_id.cast("string").cast("binary")) % 3 == 1, F.lit(False)
    )
