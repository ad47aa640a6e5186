"""Document quality filtering: fixed base rules, then robust outlier detection per cohort.

Text statistics vary by language and source, so outlier detection uses no per-feature thresholds.
Each document is scored against an estimate fitted to the most concentrated majority of its cohort,
which low-quality documents cannot skew. Everything here runs in the JVM.
"""

from string import ascii_letters

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homefeed.llm import robust_distance
from homefeed.llm.text import WORD_PATTERN, text_hash, sanitise_text, words
from homefeed.operators.joins import join_lookup
from homefeed.storage import materialize

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# (SQL expression, standard deviation floor) per feature, transformed to be approximately normal.
# Document length is excluded because an unusually long text is not necessarily low quality.
_FEATURES = (
    ("ln(word_chars / n_words)", 0.05),
    ("sqrt(n_symbols / n_words)", 0.07),
    ("asin(sqrt(n_non_letters / word_chars))", 0.07),
    ("n_dup_lines / (n_lines + 4)", 0.08),
    ("n_repeat_words / n_words", 0.12),
)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Compute counts over each document's full text. All counts are 0 for null or empty text.

    `word_chars` and `n_non_letters` count code points within words. `n_dup_lines` counts non-blank
    lines that duplicate an earlier line. `n_repeat_words` counts the words covered by any trigram
    that occurs more than once.
    """
    text = F.col("text")
    tokens = F.col("words")
    lines = F.col("lines")
    key_cols = ("doc_id", "lang", "source", "text_hash")
    split_df = docs.select(
        "doc_id", "lang", "source", text_hash(), sanitise_text().alias("text")
    ).select(
        *key_cols,
        _non_letters(text).alias("non_letters"),
        words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    counts_df = split_df.select(
        *key_cols,
        F.size(tokens).alias("n_words"),
        F.length(F.array_join(tokens, "")).alias("word_chars"),
        F.regexp_count("non_letters", F.lit("[#*$%&|<>]")).alias("n_symbols"),
        F.length("non_letters").alias("n_non_letters"),
        F.size(lines).alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
        _sorted_trigrams(tokens).alias("windows"),
    )
    counts_df = counts_df.withColumn(
        "n_repeat_words", _count_repeated_words(F.col("windows"))
    )
    count_cols = (*COUNTS, "n_lines", "n_non_letters")
    return counts_df.select(
        *key_cols, *(F.col(name).cast("bigint") for name in count_cols)
    )


def _non_letters(text: Column) -> Column:
    """Remove letters and whitespace from the text.

    Java matches explicitly listed characters with a single lookup, so ASCII letters are removed
    first to minimise the input to the slower Unicode character classes.
    """
    remaining = F.regexp_replace(text, f"[{ascii_letters} ]+", "")
    return F.regexp_replace(remaining, r"[\p{L}\p{M}\x09-\x0D]+", "")


def _sorted_trigrams(tokens: Column) -> Column:
    """Return word trigrams with their start positions, sorted so that duplicates are adjacent."""
    n_tokens = F.size(tokens)
    trigrams = F.arrays_zip(
        tokens.alias("first"),
        F.slice(tokens, 2, n_tokens).alias("second"),
        F.slice(tokens, 3, n_tokens).alias("third"),
        F.sequence(F.lit(1), n_tokens).alias("place"),
    )
    return F.sort_array(trigrams)


def _count_repeated_words(trigrams: Column) -> Column:
    def positions_if_equal(left: Column, right: Column) -> Column:
        is_equal = (
            (left["third"] == right["third"])
            & (left["second"] == right["second"])
            & (left["first"] == right["first"])
        )
        positions = (
            trigram["place"] + offset
            for trigram in (left, right)
            for offset in range(3)
        )
        return F.when(is_equal, F.array(*positions)).otherwise(
            F.array().cast("array<int>")
        )

    matches = F.zip_with(
        trigrams, F.slice(trigrams, 2, F.size(trigrams)), positions_if_equal
    )
    return F.size(F.array_distinct(F.flatten(matches)))


def evaluate_quality(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    support: float = 0.75,
    false_positive_rate: float = 0.001,
    shrinkage_midpoint: float = 5,
) -> DataFrame:
    """Return `doc_id`, the `COUNTS`, `base_failed`, `kept`, `distance` and `text_hash` per row.

    A document fails the base rules if it has fewer than `min_words` words (including null and empty
    text) or more than `max_repeat_percent` of its words are in repeated trigrams. The rest are kept
    unless their squared Mahalanobis `distance` exceeds the chi-square quantile at
    `1 - false_positive_rate`.

    A cohort is a (language, source) pair, with null treated as a regular value. The fit tolerates
    an outlier fraction of up to `1 - support`. Estimates from small cohorts are unreliable, so each
    is shrunk toward its language's pooled estimate: by half at `shrinkage_midpoint` documents, and
    less as the cohort grows. The only document in a language is never an outlier.

    Long texts are not truncated. Duplicate rows are each counted and get the same result. Empty
    input produces empty output.
    """
    base_failed = (F.col("n_words") < max(1, min_words)) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    passes_base = ~F.col("base_failed")
    stats_df = materialize(text_statistics(docs), "statistics").withColumn(
        "base_failed", base_failed
    )
    cohort = F.struct("lang", "source", F.lit(False).alias("is_pooled"))
    keyed_df = stats_df.withColumns(
        {"cohort": cohort, "spread_by": F.xxhash64("doc_id", "text_hash")}
    )
    features_df = keyed_df.withColumns(
        {
            f"x{i}": F.when(passes_base, F.expr(formula))
            for i, (formula, _) in enumerate(_FEATURES)
        }
    )
    # Documents that pass the base rules contribute to both their cohort and language estimates.
    both_cohorts = F.explode(F.array("cohort", _pooled_language_cohort()))
    training_df = features_df.filter(passes_base).withColumn("cohort", both_cohorts)
    fitted_df = robust_distance.fit(
        training_df, [floor for _, floor in _FEATURES], support
    )
    estimates_df = materialize(
        _shrink_to_language_estimate(fitted_df, shrinkage_midpoint), "estimates"
    )

    threshold = robust_distance.chi_square_quantile(
        1 - false_positive_rate, len(_FEATURES)
    )
    is_kept = passes_base & ~F.coalesce(F.col("distance") > threshold, F.lit(False))
    return robust_distance.with_distance(
        features_df, estimates_df, len(_FEATURES), "left"
    ).select(
        "doc_id", *COUNTS, "base_failed", is_kept.alias("kept"), "distance", "text_hash"
    )


def _shrink_to_language_estimate(
    estimates_df: DataFrame, shrinkage_midpoint: float
) -> DataFrame:
    keyed_df = estimates_df.withColumn("language", F.struct("cohort.lang"))
    is_pooled = F.col("cohort.is_pooled")
    pooled_df = keyed_df.filter(is_pooled).select(
        "language", F.struct("centre", "precision").alias("pool")
    )
    weight = F.col("n") ** 2 / (F.col("n") ** 2 + shrinkage_midpoint**2)

    def shrink(cohort_values: Column, pooled_values: Column) -> Column:
        return F.zip_with(
            cohort_values, pooled_values, lambda a, b: weight * a + (1 - weight) * b
        )

    return join_lookup(
        keyed_df.filter(~is_pooled), pooled_df, ["language"], "cohort"
    ).select(
        "cohort",
        shrink(F.col("centre"), F.col("pool.centre")).alias("centre"),
        F.zip_with("precision", "pool.precision", shrink).alias("precision"),
    )


def _pooled_language_cohort() -> Column:
    null_source = F.when(F.lit(False), F.col("source")).alias("source")
    return F.struct("lang", null_source, F.lit(True).alias("is_pooled"))
