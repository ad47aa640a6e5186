"""Licence detection by matching digests of canonical text.

Normalisation removes the differences that the SPDX matching guidelines ignore: case, whitespace,
punctuation, list markers, copyright statements and spelling variants. The result is hashed and
joined against the known digests. Matching is exact, so a licence with even one modified word never
matches the original. Everything runs in the JVM.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homefeed.functions.json_text import prevent_filter_pushdown
from homefeed.llm.licence_digests import LONG_TEXTS
from homefeed.llm.licence_texts import common_licences
from homefeed.llm.text import text_hash, sanitise_text
from homefeed.operators.joins import broadcast_if_small, join_lookup
from homefeed.storage import materialize

# "Copyright" also appears in licence terms, so it only starts a copyright statement when followed
# by a copyright symbol, year, placeholder or name.
_STATEMENT_START = (
    r"(?:(?i:copyright):? *(?=\([cC]\)|[©\d\[<{])|©|\([cC]\) *(?=\d{4})"
    r"|Copyright +(?!(?i:notice|holder|owner|licen|law|act|treaty|and\b|or\b))(?=\p{Lu}))"
)
# Keywords that end the copyright holder's name and start the terms, even without a period.
_TERMS_WORDS = (
    "permission|permitted|licen[cs]e[ds]?|released|distributed|available|redistribution|everyone"
    "|this|you|use|commercial|noncommercial|only|not|no|is|are|may|must|shall|forbidden|prohibited"
    "|all rights|spdx"
)
# A period ends the statement unless it follows an initial or title, or the name continues after it.
_MID_SENTENCE_PERIOD = r"(?<=\b\p{Lu}|\b[DJS]r)\.|\.(?=[^\s\p{Lu}])|\.(?= +(?:[<(&\d]|and\b|or\b|Ltd|Inc|\S+@))"
_TERMS_START = rf"(?<![\w@./-])(?i:{_TERMS_WORDS})(?![\w@]|[.-]\w)"
_HOLDER = rf"(?:(?!{_TERMS_START})[^.;\n]|{_MID_SENTENCE_PERIOD})*+"
_COPYRIGHT = rf"(?=[cC©(aA])(?:{_STATEMENT_START}{_HOLDER}|(?i:all rights reserved))"
# Applied to lowercased text. Line wrapping is arbitrary, so a marker can appear mid-line.
_LIST_MARKER = (
    r"(?<!\S)(?=\(?\w{1,4}[.)](?!\S))(?<!version\W{1,9})\(?(?:\d\d?|[a-z]|[ivx]+)[.)]"
)
_NON_ALPHANUMERIC = r"[^\p{L}\p{N}\n]+"
_PREFIX_CHARS = 12
_FINGERPRINT_SCHEMA = "licence string, opening string, length int, digest string"

# Spelling variants mapped to their canonical form. Stems cover all inflections of a word.
_EQUIVALENTS = {
    "licenc": "licens",
    "https": "http",
    "copyrightowner": "copyrightholder",
    "acknowledgement": "acknowledgment",
    "judgement": "judgment",
    "analogue": "analog",
    "catalogue": "catalog",
    "analys": "analyz",
    "authoris": "authoriz",
    "organis": "organiz",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "artefact": "artifact",
    "centre": "center",
    "favour": "favor",
    "labour": "labor",
    "fulfill": "fulfil",
    "offence": "offense",
    "practis": "practic",
    "programme": "program",
    "whilst": "while",
    "wilful": "willful",
}


def known_licences(spark: SparkSession) -> DataFrame:
    """Return the built-in (`licence`, `text`) pairs. Append rows to detect custom licences."""
    return spark.createDataFrame(common_licences(), "licence string, text string")


def canonical_text(text: Column) -> Column:
    """Normalise licence text to lowercase letters and digits with canonical spellings."""
    return _remove_line_breaks(_canonical_lines(text))


def compute_fingerprints(licence_texts: DataFrame) -> DataFrame:
    """Return each `licence` with its canonical text's prefix (`opening`), `length` and `digest`."""
    normalised = licence_texts.select(
        "licence",
        prevent_filter_pushdown(canonical_text(sanitise_text())).alias("text"),
    )
    return normalised.filter(F.col("text") != "").select(
        "licence",
        F.left("text", F.lit(_PREFIX_CHARS)).alias("opening"),
        F.length("text").alias("length"),
        F.sha2("text", 256).alias("digest"),
    )


def scan_licences(
    docs: DataFrame,
    licence_texts: DataFrame,
    extra_fingerprints: Sequence[tuple] = LONG_TEXTS,
) -> DataFrame:
    """Detect licences that match an entire document or a contiguous range of its lines.

    `licence_texts` holds the texts to match, and `extra_fingerprints` holds precomputed
    `compute_fingerprints` rows for additional ones. Returns `doc_id`, `canonical_sha256`, `licence`
    (the whole-document match, or null), `licences` (all matches, sorted) and `text_hash`. Only
    `licence` guarantees that no terms were added. `licences` also includes notices quoted within a
    licence, such as the GPL's "or later" header.

    If licences share a canonical text, the name that sorts first is used. Canonical texts under
    twelve characters only match whole documents. Documents that are null or empty after
    normalisation match nothing, and long ones are never truncated. Rows are deduplicated, null ids
    are kept, and empty input gives empty output. A document is rescanned only if one of its lines
    starts with a known prefix.
    """
    precomputed = docs.sparkSession.createDataFrame(
        list(extra_fingerprints), _FINGERPRINT_SCHEMA
    )
    catalogue = materialize(
        compute_fingerprints(licence_texts).union(precomputed).dropna(), "licences"
    )
    licence_lookup = catalogue.groupBy("digest").agg(F.min("licence").alias("licence"))
    prefix_lookup = catalogue.groupBy("opening").agg(
        F.collect_set("length").alias("lengths")
    )

    keyed_docs = docs.select(
        F.struct("doc_id", text_hash()).alias("key"), sanitise_text().alias("text")
    )
    doc_digests = materialize(
        _digests_and_prefix_matches(keyed_docs, prefix_lookup), "digests"
    )
    prefix_matches = doc_digests.filter(F.size("leads") > 0).select("key", "leads")
    candidates = _substring_digests(
        keyed_docs.join(broadcast_if_small(prefix_matches), "key")
    )
    matches_by_doc = join_lookup(candidates, licence_lookup, ["digest"], "key").groupBy(
        "key"
    )
    embedded_licences = materialize(
        matches_by_doc.agg(F.collect_set("licence").alias("held")), "held"
    )
    all_licences = F.array_append(F.coalesce("held", F.array()), F.col("licence"))
    return (
        join_lookup(doc_digests, licence_lookup, ["digest"], "key", "left")
        .join(broadcast_if_small(embedded_licences), "key", "left")
        .select(
            "key.doc_id",
            F.col("digest").alias("canonical_sha256"),
            "licence",
            F.sort_array(F.array_distinct(F.array_compact(all_licences))).alias(
                "licences"
            ),
            "key.text_hash",
        )
    )


def _digests_and_prefix_matches(
    keyed_docs: DataFrame, prefix_lookup: DataFrame
) -> DataFrame:
    """Return each document's `digest` and the known prefixes found at its line starts (`leads`)."""
    lines = F.col("lines")
    prefix_pattern = rf"(?m)^(?=((?:.\n*+){{{_PREFIX_CHARS}}}))"
    line_prefixes = F.transform(
        F.regexp_extract_all(lines, F.lit(prefix_pattern)), _remove_line_breaks
    )
    doc_prefixes = (
        keyed_docs.select(
            "key",
            prevent_filter_pushdown(_canonical_lines(F.col("text"))).alias("lines"),
        )
        .withColumn(
            "digest", prevent_filter_pushdown(F.sha2(_remove_line_breaks(lines), 256))
        )
        .select(
            "key",
            "digest",
            F.explode_outer(F.array_distinct(line_prefixes)).alias("opening"),
        )
    )
    prefix_match = F.when(F.col("lengths").isNotNull(), F.struct("opening", "lengths"))
    joined = join_lookup(doc_prefixes, prefix_lookup, ["opening"], "key", "left")
    return joined.groupBy("key", "digest").agg(
        F.collect_set(prefix_match).alias("leads")
    )


def _substring_digests(candidate_docs: DataFrame) -> DataFrame:
    """Return the `digest` of each line range whose prefix and length match a known licence."""
    # `break_mask` has "|" at index n if a line break follows the first n canonical characters.
    lines = F.col("lines")
    break_mask = F.regexp_replace(
        F.concat(F.lit("-\n"), lines, F.lit("\n")), r".\n+", "|"
    )
    encoded = F.struct(
        _encode_fixed_width(_remove_line_breaks(lines)).alias("wording"),
        _encode_fixed_width(break_mask).alias("breaks"),
    )
    # Bind to a lambda variable, which is read in place; a binary column is copied on every access.
    digests = F.transform(
        F.array(encoded), lambda doc: _candidate_digests(doc["wording"], doc["breaks"])
    )
    canonical = prevent_filter_pushdown(_canonical_lines(F.col("text"))).alias("lines")
    digest_col = F.explode(digests[0]).alias("digest")
    return candidate_docs.select("key", "leads", canonical).select("key", digest_col)


def _candidate_digests(encoded_text: Column, break_mask: Column) -> Column:
    def slice_chars(text: Column, start: Column, length: Column | int) -> Column:
        return F.substring(text, 4 * start + 1, 4 * length)

    def is_line_boundary(offset: Column) -> Column:
        return slice_chars(break_mask, offset, 1) == _encode_fixed_width(F.lit("|"))

    def hash_candidates_at(start: Column) -> Column:
        def decode_substring(length: Column | int) -> Column:
            return F.decode(slice_chars(encoded_text, start, length), "UTF-32")

        prefix_matches = F.filter(
            "leads", lambda entry: entry["opening"] == decode_substring(_PREFIX_CHARS)
        )
        lengths = F.filter(
            F.flatten(prefix_matches["lengths"]),
            lambda length: is_line_boundary(start + length),
        )
        return F.transform(
            lengths, lambda length: F.sha2(decode_substring(length), 256)
        )

    offsets = F.sequence(F.lit(0), (F.octet_length(encoded_text) / 4).cast("int"))
    return F.array_distinct(
        F.flatten(F.transform(F.filter(offsets, is_line_boundary), hash_candidates_at))
    )


def _encode_fixed_width(text: Column) -> Column:
    """Encode as UTF-32 (four bytes per character) so that slicing needs no scan from the start."""
    return F.encode(text, "UTF-32")


def _canonical_lines(text: Column) -> Column:
    """Return the canonical text with line breaks preserved."""
    lines = F.regexp_replace(
        F.lower(F.regexp_replace(text, _COPYRIGHT, "")), _LIST_MARKER, ""
    )
    lines = F.regexp_replace(
        F.replace(lines, F.lit(" & "), F.lit("and")), _NON_ALPHANUMERIC, ""
    )
    lines = F.replace(lines, F.lit("copyright\nowner"), F.lit("copyright\nholder"))
    for variant, canonical in _EQUIVALENTS.items():
        lines = F.replace(lines, F.lit(variant), F.lit(canonical))
    return lines


def _remove_line_breaks(lines: Column) -> Column:
    return F.replace(lines, F.lit("\n"), F.lit(""))
