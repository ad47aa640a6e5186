import random
from collections.abc import Callable
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from homefeed.llm import minhash, queries
from homefeed.llm import near_duplicates as search
from tests.compare import assert_rows
from tests.llm.corpus import documents, generate_text, split_words

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force_groups(
    rows: list[tuple], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
        shingles[doc_id] = {
            b" ".join(words[start : start + shingle_size]) for start in starts
        }
    labels = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            low, high = sorted((labels[left], labels[right]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in labels.items()
    ]


def edited(text: str, n_edits: int, seed: int) -> str:
    rng = random.Random(seed)
    words = split_words(text)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def test_query_matches_brute_force(spark, small_tables):
    rows = (
        queries.read_documents(spark, small_tables).select("doc_id", "text").collect()
    )
    assert_rows(
        queries.near_duplicate_groups(spark, small_tables),
        brute_force_groups(rows, 3, 85),
    )


@pytest.mark.parametrize("block_shingles", [2_000, 200_000])
def test_finds_pairs_missed_by_pivot_comparison(spark, block_shingles):
    """Variants of one text share LSH buckets, but each matches only its own near-duplicate."""
    base = generate_text(0, 150)
    variants = [edited(base, 4, seed) for seed in range(60)]
    duplicates = [edited(text, 3, 100 + seed) for seed, text in enumerate(variants)]
    chain = [generate_text(1, 150)]
    for seed in range(25):
        chain.append(edited(chain[-1], 3, 200 + seed))
    random.Random(0).shuffle(chain)
    dense_cluster = [
        edited(generate_text(2, 150), seed % 3, seed) for seed in range(120)
    ]
    rows = list(enumerate(variants + duplicates + chain + dense_cluster))
    result_df = search.find_near_duplicates(
        documents(spark, rows), 3, 85, block_shingles=block_shingles
    )
    assert_rows(result_df.select(*RESULT_COLUMNS), brute_force_groups(rows, 3, 85))


def make_templated_docs(count: int, suffix_length: Callable[[int], int]) -> list[tuple]:
    """Build documents that share a long template, each with a short unique suffix."""
    template = generate_text(0, 150)
    suffixes = (
        " ".join(f"own{n}-{k}" for k in range(suffix_length(n))) for n in range(count)
    )
    return [(n, f"{template} {suffix}") for n, suffix in enumerate(suffixes)]


def test_comparisons_scale_linearly_on_boilerplate(spark, monkeypatch):
    pair_counts = []
    original_links_within = search._links_within

    def links_within_spy(tiles, *args):
        pairs_df = tiles.groupBy("tile").agg(
            (F.count_if("left") * F.count_if("right")).alias("pairs")
        )
        pair_counts[-1] += pairs_df.agg(F.zeroifnull(F.sum("pairs"))).first()[0]
        return original_links_within(tiles, *args)

    monkeypatch.setattr(search, "_links_within", links_within_spy)
    for count in (10_000, 20_000):
        rows = make_templated_docs(count, lambda _: 25)
        duplicates = [(count + n, edited(text, 2, n)) for n, text in rows[::100]]
        pair_counts.append(0)
        result_df = search.find_near_duplicates(
            documents(spark, rows + duplicates), 3, 85
        )
        dropped_df = result_df.filter(~F.col("kept")).select("doc_id", "component_id")
        assert_rows(dropped_df, [(doc_id, doc_id - count) for doc_id, _ in duplicates])
    assert pair_counts[1] < 2.2 * pair_counts[0] and pair_counts[1] < 10 * count


def test_finds_duplicates_among_boilerplate_documents(spark, no_broadcasts):
    """Texts with short suffixes match on the template alone, but the lowest IDs have long ones."""
    rows = make_templated_docs(300, lambda n: 40 - n // 8)
    rng = random.Random(1)
    passages = [generate_text(10 + n, 18) for n in range(12)]
    rows += [
        (300 + n, " ".join([generate_text(1, 90), *rng.sample(passages, 4)]))
        for n in range(300)
    ]
    result_df = search.find_near_duplicates(documents(spark, rows), 3, 85)
    assert_rows(result_df.select(*RESULT_COLUMNS), brute_force_groups(rows, 3, 85))


def test_edge_case_rows(spark):
    words = [f"w{i}" for i in range(14)]
    long_text = generate_text(3, 60_000)
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, " \n"),
            (4, "Two words"),
            (5, "two\tWORDS "),
            (6, "two words more"),
        ],
        *[(7, "É"), (8, "é"), (9, long_text), (10, edited(long_text, 50, 0))],
        # Sharing 8 of 10 shingles exactly meets the Jaccard threshold; 7 of 10 falls below it.
        *[
            (11, " ".join(words)),
            (12, " ".join(words[:12])),
            (-13, " ".join(words[3:])),
        ],
    ]
    duplicate_rows = [rows[4], (None, "two words")]
    assert_rows(
        search.find_near_duplicates(documents(spark, rows + duplicate_rows)).select(
            *RESULT_COLUMNS
        ),
        [*brute_force_groups(rows, 5, 80), (5, 1, 4, False), (None, 1, None, True)],
    )


def test_empty_input(spark):
    assert search.find_near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("percent", [80, 85])
def test_lsh_bands_meet_target_false_negative_rate(percent):
    config = minhash.build_minhash_config(5, percent, 1e-6)
    assert (1 - (percent / 100) ** config.band_rows) ** config.bands <= 1e-6
    assert 0.5 < config.min_agreeing / config.hashes < percent / 100
