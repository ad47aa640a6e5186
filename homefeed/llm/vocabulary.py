"""A byte-level BPE tokenizer loaded from a Hugging Face `tokenizers` JSON file."""

import json
import re
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from homefeed.llm.merge_tree import Merges

# Split pattern used by the ByteLevel pre-tokenizer when `use_regex` is enabled.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Split pattern used by word-level tokenizers. Drops whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOWERCASE_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_NON_LATIN_PATTERN = re.compile("[^\x00-˿]")
_LATIN_1_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"


def _build_byte_alphabet() -> list[str]:
    """Map printable non-space bytes to themselves and the rest to code points from U+0100."""
    fallback_chars = map(chr, range(0x100, 0x200))
    is_printable = [chr(byte).isprintable() and byte != 0x20 for byte in range(256)]
    return [
        chr(byte) if is_printable[byte] else next(fallback_chars) for byte in range(256)
    ]


_BYTE_ALPHABET = _build_byte_alphabet()
_UNICODE_TO_BYTES = {ord(char): byte for byte, char in enumerate(_BYTE_ALPHABET)}


def _as_bytes(token: str) -> bytes:
    return token.translate(_UNICODE_TO_BYTES).encode("latin-1")


class Vocabulary(NamedTuple):
    """The token tables and merge rules of a BPE tokenizer.

    Attributes:
        byte_ids: Token ID of each byte within a word (row 0) and at the end of a word (row 1).
        spellings: Decoded bytes for each token ID.
        joiner: Separator inserted between decoded tokens.
    """

    byte_ids: np.ndarray
    merges: Merges
    special_ids: dict[str, int]
    spellings: list[bytes]
    joiner: bytes
    is_word_level: bool
    splitting: str

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a plain byte-level tokenizer, or a lowercasing one with an end-of-word suffix."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        is_word_level = _is_word_level(spec)
        ids = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}

        decodes_bytes = spec["decoder"] is not None
        token_bytes = [b""] * (max(*ids.values(), *special_ids.values()) + 1)
        for token, token_id in ids.items():
            token_bytes[token_id] = (
                _as_bytes(token) if decodes_bytes else token.encode()
            )
        for token, token_id in special_ids.items():
            token_bytes[token_id] = token.encode()
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        return cls(
            np.array(
                [[ids[char + end] for char in _BYTE_ALPHABET] for end in ("", suffix)]
            ),
            Merges.of(
                [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
            ),
            special_ids,
            token_bytes,
            b"" if decodes_bytes else b" ",
            is_word_level,
            json.dumps({**spec, "model": empty_model, "added_tokens": []}),
        )

    def lone_words(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return a mask of the `texts` that are a single Latin-1 word, and the normalised words."""
        prefix = r"\s" if self.is_word_level else " "
        is_single_word = pc.match_substring_regex(
            texts, f"^{prefix}?[{_LATIN_1_LETTERS}]+$"
        )
        for token in self.special_ids:
            if re.fullmatch(rf"[\s{_LATIN_1_LETTERS}]+", token):
                is_single_word = pc.and_not(
                    is_single_word, pc.match_substring(texts, token)
                )
        words = texts.filter(is_single_word)
        if self.is_word_level:
            words = pc.utf8_lower(pc.ascii_ltrim_whitespace(words))
        return is_single_word.to_numpy(zero_copy_only=False), words

    def word_splitter(self) -> Callable[[str], list[bytes]]:
        """Return a function that normalises and pre-tokenizes text containing no special tokens.

        Latin text is consistent across Unicode versions, so it takes a regex fast path. Other
        scripts rely on `tokenizers` for character classes and composition, at five times the cost.
        """
        tokenizer = Tokenizer.from_str(self.splitting)
        normalizer = tokenizer.normalizer
        pre_tokenizer = tokenizer.pre_tokenizer
        find = regex.compile(
            _WORD_PATTERN if self.is_word_level else _BYTE_LEVEL_PATTERN
        ).findall

        def split(text: str) -> list[bytes]:
            if text.isascii() or not _NON_LATIN_PATTERN.search(text):
                return [
                    word.encode()
                    for word in find(text.lower() if self.is_word_level else text)
                ]
            normalized = normalizer.normalize_str(text) if normalizer else text
            return [
                _as_bytes(word)
                for word, _ in pre_tokenizer.pre_tokenize_str(normalized)
            ]

        return split


def _is_word_level(spec: dict) -> bool:
    """Return whether the tokenizer is word-level. Raise ValueError if it is unsupported."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    *splits, byte_level = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    normalizers = spec["normalizer"] and spec["normalizer"].get("normalizers", [{}])
    word_split = {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    pipeline = (normalizers, splits, byte_level.get("use_regex"))
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    is_supported = (
        pipeline in [(_LOWERCASE_NORMALISERS, [word_split], False), (None, [], True)]
        and model["type"] == "BPE"
        and byte_level["type"] == "ByteLevel"
        and not byte_level["add_prefix_space"]
        and (spec["decoder"] or byte_level)["type"] == "ByteLevel"
        and not any(model.get(option) for option in model_options)
        and not any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
        and not any(" " in token["content"] for token in spec["added_tokens"])
    )
    if not is_supported:
        raise ValueError(
            "only plain byte-level and lower-casing word-end BPE files are supported"
        )
    return bool(splits)
