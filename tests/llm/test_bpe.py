import hashlib
import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from homefeed.llm import bpe, queries
from homefeed.llm.bpe import decode_documents, encode_documents
from homefeed.llm.merge_tree import Merges, merge_words
from homefeed.llm.vocabulary import Vocabulary
from tests.compare import assert_rows
from tests.llm.corpus import documents, generate_text

EDGE_CASE_TEXTS = [
    *[
        None,
        "",
        " ",
        "a ",
        " a",
        "  a  b \n\n c\t",
        "It's we'RE 'll ''s",
        "12.5% ½ ²",
        "a" * 5_000,
    ],
    *["ΟΔΟΣ Σ İstanbul ǅ ẞ ß", "é é ́ 한글 한", "日本語のテキスト。😀👍🏽"],
    *[
        "x<|endoftext|>y  <|startoftext|> <|ENDOFTEXT|> <|endoftext",
        "\0 \x1c\x1f\x85\xa0   b᠎",
    ],
    *["࢘ạ ࢏\U00011f04", "".join(map(chr, range(0x300))), generate_text(0, 30_000)],
]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")


def random_texts() -> list[str]:
    rng = random.Random(0)
    fragments = [*"abeST'  \n\t.,1é́\xa0　中", "the", "'s", "<|endoftext|>", "ing"]
    return ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)]


@pytest.mark.parametrize("name", ["word_bpe_49k", "byte_bpe_50k"])
def test_encode_and_decode_match_reference_tokenizer(spark, name):
    reference = Tokenizer.from_file(tokenizer_file(name))
    rows = [*enumerate(EDGE_CASE_TEXTS + random_texts()), (None, "no id"), (1, "")]
    expected_ids = [
        reference.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]
    expected_texts = [
        reference.decode(ids, skip_special_tokens=False) for ids in expected_ids
    ]
    doc_ids = [doc_id for doc_id, _ in rows]
    encoded_df = encode_documents(
        documents(spark, rows), tokenizer_file(name), decode=True
    )
    assert_rows(encoded_df, zip(doc_ids, expected_ids, expected_texts))
    assert_rows(
        decode_documents(encoded_df, tokenizer_file(name)), zip(doc_ids, expected_texts)
    )


@pytest.mark.parametrize("name", ["word_bpe_49k", "byte_bpe_50k"])
@pytest.mark.parametrize("specials", [[], ["eos", "\n", "a.b"]])
def test_token_ids_do_not_depend_on_earlier_batches(
    name, specials, tmp_path, monkeypatch
):
    monkeypatch.setattr(bpe, "_CACHED_CHUNKS", 2_000)
    reference = Tokenizer.from_file(tokenizer_file(name))
    reference.add_special_tokens(specials)
    reference.save(str(tmp_path / "tokenizer.json"))
    encoder = bpe._Encoder(Vocabulary.load(str(tmp_path / "tokenizer.json")))

    rng = random.Random(1)
    fragments = [
        *"abZsÀßÿ×İ'' \n\r\t\x0b\x0c\x1c\x85.<|=7\u0338",
        "eos",
        "'re",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(6_000)]
    fixed_batches = [["", ""], ["word"], ["word"], ["."], [" "]]
    for batch in [*fixed_batches, *(texts[offset::20] for offset in range(20))]:
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert encoder.encode(pa.array(batch)).to_pylist() == expected


def test_query_matches_reference_tokenizer(spark, small_tables):
    reference = Tokenizer.from_file(queries.default_tokenizer())
    expected = []
    for row in queries.read_documents(spark, small_tables).collect():
        ids = reference.encode(row.text, add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        expected.append((row.doc_id, len(ids), *digests))
    assert_rows(queries.token_digests(spark, small_tables), expected)


def test_merge_tree_matches_naive_leftmost_lowest_rank_scan():
    rules = [
        (0, 0, 3),
        (1, 2, 4),
        (3, 0, 5),
        (0, 4, 6),
        (3, 3, 7),
        (2, 1, 8),
        (4, 4, 9),
    ]
    rng = random.Random(0)
    # Cover both a batch of same-length words and words that are merged individually.
    words = [
        rng.choices([0, 0, 1, 2], k=length) for length in [*range(70), *[40] * 50, 1000]
    ]
    tokens, counts = merge_words(
        np.array(sum(words, [])),
        np.array([len(word) for word in words]),
        Merges.of(rules),
    )
    for word, merged in zip(words, np.split(tokens, np.cumsum(counts))):
        while candidates := [
            (rank, position)
            for position in range(len(word) - 1)
            for rank, rule in enumerate(rules)
            if rule[:2] == (word[position], word[position + 1])
        ]:
            rank, position = min(candidates)
            word[position : position + 2] = [rules[rank][2]]
        assert merged.tolist() == word


def test_very_long_word_matches_reference_tokenizer(spark):
    word = "".join(random.Random(0).choices("etaoinshr", k=300_000))
    reference = Tokenizer.from_file(queries.default_tokenizer())
    encoded_df = encode_documents(
        documents(spark, [(1, word)]), queries.default_tokenizer()
    )
    assert (
        encoded_df.first().token_ids
        == reference.encode(word, add_special_tokens=False).ids
    )


def test_decode_handles_null_and_invalid_token_ids(spark):
    rows = [(1, None), (2, [64, None, -1, 10**6, 65]), (3, [127])]
    ids_df = spark.createDataFrame(rows, "doc_id int, token_ids array<int>")
    assert_rows(
        decode_documents(ids_df, tokenizer_file("byte_bpe_50k")),
        [(1, ""), (2, "ab"), (3, "�")],
    )


def test_empty_input(spark):
    assert encode_documents(documents(spark, []), queries.default_tokenizer()).isEmpty()


def test_rejects_unsupported_tokenizer(tmp_path):
    spec = json.loads(Path(tokenizer_file("byte_bpe_50k")).read_text(encoding="utf-8"))
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(ValueError, match="supported"):
        Vocabulary.load(str(tmp_path / "other.json"))
