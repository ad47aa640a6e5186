import unicodedata
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from homefeed.llm import queries, robust_distance
from homefeed.llm.quality import COUNTS, evaluate_quality, text_statistics
from tests.compare import assert_rows
from tests.llm.corpus import documents, generate_text, split_words


def compute_expected_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_handles_edge_cases(spark):
    texts = [
        *[
            None,
            "",
            " \n\t",
            "a",
            "a a",
            "a a a",
            "a a a a",
            "a b c x a b c",
            "a b c A b c",
        ],
        *[
            "x\n\nx\n x\nx\r\n \n ",
            "😀 #1 <b>é  </b> a|b",
            "a b a b a b a",
            "z" * 200_000,
        ],
        generate_text(0, 3_000) * 20,
    ]
    assert_rows(
        text_statistics(documents(spark, list(enumerate(texts)))).select(
            "doc_id", *COUNTS
        ),
        [(i, *compute_expected_counts(text)) for i, text in enumerate(texts)],
    )


def test_non_letters_are_counted_in_any_script(spark):
    texts = [
        "a\vb\fc\rd\te\nf 1",
        "Zoe\u0308 öl, 東京。",
        "𝒜𝒷 😀😀 a\u00a0b\x1c",
        "Да? \\$0",
        "",
    ]
    assert_rows(
        text_statistics(documents(spark, list(enumerate(texts)))).select(
            *COUNTS, "n_non_letters"
        ),
        [
            (
                *compute_expected_counts(text),
                sum(unicodedata.category(c)[0] not in "LM" for c in characters),
            )
            for text in texts
            for characters in ["".join(split_words(text))]
        ],
    )


def test_document_quality_keeps_clean_and_rejects_low_quality_texts(
    spark, small_tables
):
    docs_df = queries.read_documents(spark, small_tables)
    labels_df = spark.read.parquet(f"{small_tables}/labels.parquet")
    rows = queries.document_quality(spark, small_tables).join(docs_df, "doc_id")
    rows = rows.join(labels_df, "doc_id", "left").collect()
    assert len(rows) == docs_df.count()
    for row in rows:
        assert tuple(row[name] for name in COUNTS) == compute_expected_counts(row.text)
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.kept and row.base_failed)
    assert (
        np.mean([row.kept for row in rows if row.quality == 1 and not row.base_failed])
        >= 0.99
    )
    assert (
        np.mean([row.kept for row in rows if row.quality == 0 and not row.base_failed])
        <= 0.02
    )


def test_quality_is_evaluated_per_cohort(spark):
    def make_table_text(seed: int) -> str:
        return generate_text(seed).replace(" ", " | ")

    clean_rows = [
        *((i, generate_text(i), "en", "news") for i in range(60)),
        *((100 + i, make_table_text(i), "en", None) for i in range(40)),
        *[
            (200, generate_text(200, 40_000), "en", "news"),
            (None, generate_text(201), "en", "news"),
        ],
        *[(202, make_table_text(202), None, None), (0, generate_text(0), "en", "news")],
        *(
            (210 + i, generate_text(210 + i, letters="äöüß"), "de", f"site{i}")
            for i in range(20)
        ),
    ]
    low_quality_rows = [
        *((300 + i, make_table_text(300 + i), "en", "news") for i in range(14)),
        *[
            (400, generate_text(400), "en", None),
            (401, make_table_text(401), "de", "tiny"),
        ],
        *[(402, None, "en", "news"), (403, generate_text(403, 49), "en", "news")],
        (404, generate_text(404, 60) * 2, "en", "news"),
    ]
    assert_rows(
        evaluate_quality(documents(spark, clean_rows + low_quality_rows)).select(
            "doc_id", "kept"
        ),
        [(row[0], row in clean_rows) for row in clean_rows + low_quality_rows],
    )


def test_robust_fit_tolerates_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1.0, 0.8], [0.8, 2.0]])
    inliers = rng.multivariate_normal([3, -1], covariance, 4000)
    outliers = rng.multivariate_normal([9, -8], np.eye(2) / 10, 1000)
    rows = [
        (1, i, *point)
        for i, point in enumerate(np.vstack([inliers, outliers]).tolist())
    ]
    points_df = spark.createDataFrame(
        rows, "cohort int, spread_by int, x0 double, x1 double"
    )
    estimate = robust_distance.fit(points_df, [0.01, 0.01], support=0.75).first()
    assert np.allclose(estimate.centre, [3, -1], atol=0.1)
    assert np.allclose(np.linalg.inv(estimate.precision), covariance, rtol=0.15)
    assert estimate.log_determinant == pytest.approx(
        -np.linalg.slogdet(estimate.precision)[1]
    )


def test_outlier_distance_decreases_with_source_size(spark, no_broadcasts):
    sizes = (1, 2, 4, 8, 16, 29, 30, 31)
    table_text = generate_text(0).replace(" ", " | ")
    rows = [(n, generate_text(n), "en", "news") for n in range(600)]
    rows += [
        (1000 + size, table_text, "en", f"tables-{size}")
        for size in sizes
        for _ in range(size)
    ]
    quality_df = (
        evaluate_quality(documents(spark, rows)).filter("doc_id > 1000").distinct()
    )
    _, kept_flags, distances = zip(
        *sorted(quality_df.select("doc_id", "kept", "distance").collect())
    )
    assert list(distances) == sorted(set(distances), reverse=True)
    assert kept_flags[:2] == (False, False) and kept_flags[-4:] == (True,) * 4


@pytest.mark.parametrize("seed", range(3))
def test_robust_fit_matches_brute_force_minimum_covariance_determinant(spark, seed):
    rng = np.random.default_rng(seed)
    std_floors = [0.3, 0.3]
    samples = np.vstack([rng.normal(0, 1, (9, 2)), rng.normal([6, -9], 3, (3, 2))])

    def estimate_centre_and_scatter(
        points: np.ndarray, support: float
    ) -> tuple[np.ndarray, np.ndarray]:
        cutoff = robust_distance.chi_square_quantile(support, 2)
        consistency_factor = support / robust_distance.chi_square_cdf(cutoff, 4)
        return (
            points.mean(axis=0),
            consistency_factor * np.cov(points.T, bias=True) + np.diag(std_floors) ** 2,
        )

    candidates = (
        estimate_centre_and_scatter(np.array(subset), 0.75)
        for subset in combinations(samples, 9)
    )
    centre, scatter = min(candidates, key=lambda candidate: np.linalg.det(candidate[1]))
    distances = ((samples - centre) @ np.linalg.inv(scatter) * (samples - centre)).sum(
        axis=1
    )
    is_inlier = distances <= robust_distance.chi_square_quantile(0.975, 2)
    centre, scatter = estimate_centre_and_scatter(samples[is_inlier], 0.975)

    rows = [(1, i, *point) for i, point in enumerate(samples.tolist())]
    points_df = spark.createDataFrame(
        rows, "cohort int, spread_by int, x0 double, x1 double"
    )
    fitted = robust_distance.fit(points_df, std_floors, support=0.75).first()
    assert np.allclose(fitted.centre, centre)
    assert np.allclose(np.linalg.inv(fitted.precision), scatter)


def test_chi_square_quantiles():
    assert robust_distance.chi_square_quantile(0.95, 2) == pytest.approx(
        5.9915, abs=1e-4
    )
    assert robust_distance.chi_square_quantile(0.999, 5) == pytest.approx(
        20.515, abs=1e-3
    )


def test_handles_empty_and_fully_rejected_input(spark):
    assert evaluate_quality(documents(spark, [])).isEmpty()
    assert (
        evaluate_quality(documents(spark, [(1, "short")]))
        .filter(~F.col("kept"))
        .count()
        == 1
    )
