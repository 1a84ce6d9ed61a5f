"""Count byte-level BPE tokens without materializing the token sequences."""

import json
import re
from collections.abc import Callable
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from wattloom.llm.arrays import to_binary_array, row_sums, unpack_binary
from wattloom.llm.batches import Columns, with_arrow_columns
from wattloom.llm.words import is_whitespace

# Pre-tokenization pattern that byte-level tokenizers apply before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]
_PUNCTUATION = b".,!?"
_MAX_CACHE_ENTRIES = 500_000
_MAX_CACHE_KEY_BYTES = 64
_MERGED_SENTINEL = -1


@dataclass(frozen=True)
class MergeRules:
    """BPE merge rules: ``ranks[left][right]`` is a pair's rank and ``merged[rank]`` is the resulting symbol."""

    byte_symbols: list[int]
    ranks: list[dict[int, int]]
    merged: list[int]
    special_tokens: list[str]

    @classmethod
    def load(cls, path: str) -> "MergeRules":
        """Load a byte-level BPE ``tokenizer.json``, rejecting settings that would change the token counts."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level_bpe(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocabulary = spec["model"]["vocab"]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        ]
        # The extra last entry is for _MERGED_SENTINEL, which has no merges.
        ranks: list[dict[int, int]] = [{} for _ in range(max(vocabulary.values()) + 2)]
        for rank, (left, right) in enumerate(pairs):
            ranks[vocabulary[left]][vocabulary[right]] = rank
        return cls(
            [vocabulary[char] for char in _bytes_to_unicode()],
            ranks,
            [vocabulary[left + right] for left, right in pairs],
            sorted(
                (token["content"] for token in spec["added_tokens"]),
                key=len,
                reverse=True,
            ),
        )

    def count(self, piece: bytes) -> int:
        """Count the tokens in ``piece`` after applying all merges, lowest rank first and leftmost first on ties."""
        ranks, size = self.ranks, len(piece)
        # One sentinel marks both ends: it follows the last symbol and, as index -1, precedes the first.
        symbols = [*map(self.byte_symbols.__getitem__, piece), _MERGED_SENTINEL]
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 2))
        heap = [
            (rank, pos)
            for pos in range(size - 1)
            if (rank := ranks[symbols[pos]].get(symbols[pos + 1])) is not None
        ]
        heapify(heap)
        num_merges = 0
        while heap:
            rank, pos = heappop(heap)
            successor = next_pos[pos]
            if ranks[symbols[pos]].get(symbols[successor]) != rank:
                continue
            num_merges += 1
            symbols[pos] = symbol = self.merged[rank]
            symbols[successor] = _MERGED_SENTINEL
            left, right = prev_pos[pos], next_pos[successor]
            next_pos[pos], prev_pos[right] = right, pos
            if (rank := ranks[symbols[left]].get(symbol)) is not None:
                heappush(heap, (rank, left))
            if (rank := ranks[symbol].get(symbols[right])) is not None:
                heappush(heap, (rank, pos))
        return size - num_merges


def count_tokens(
    docs: DataFrame, rules: MergeRules, text_col: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for the full text of each row, without a shuffle.

    No BOS or EOS token is added, and a special token's string inside a text counts as one token. Null and empty texts
    count as 0. A word of n bytes takes O(n log n) time at any length. Rows are counted independently, including
    duplicates, and empty input returns no rows. Existing ``n_bytes`` and ``n_tokens`` columns are replaced; all other
    columns pass through.
    """
    counter = _CachedTokenCounter(rules)
    return with_arrow_columns(
        docs, counter.count_texts, "n_bytes BIGINT, n_tokens BIGINT", text_col
    )


class _CachedTokenCounter:
    """Token counter that processes each distinct word in a batch once and keeps a bounded per-task cache."""

    def __init__(self, rules: MergeRules):
        self.rules = rules
        # Use the tokenizers library's regex engine, since Unicode versions differ in what counts as a letter.
        self.splitter = Split(Regex(SPLIT_PATTERN), "isolated")
        self.specials = re.compile(
            "|".join(map(re.escape, rules.special_tokens)) or "(?!)"
        )
        self.known: dict[bytes, int] = {}

    def count_texts(self, texts: pa.Array) -> Columns:
        data, offsets = unpack_binary(texts)
        split_offsets = _find_safe_split_offsets(data, offsets)
        words = to_binary_array(data, split_offsets).dictionary_encode()
        get_cached = self.known.get
        counts = [
            get_cached(word) or self._learn(word, self._count_word)
            for word in words.dictionary.to_numpy(False)
        ]
        per_word = np.array(counts, np.int64)[words.indices.to_numpy()]
        return {
            "n_bytes": np.diff(offsets),
            "n_tokens": row_sums(per_word, np.searchsorted(split_offsets, offsets)),
        }

    def _count_word(self, word: bytes) -> int:
        if word.removeprefix(b" ").isalpha():
            return self.rules.count(word)
        segments = self.specials.split(word.decode(errors="replace"))
        num_tokens = len(segments) - 1
        for segment in segments:
            for piece in (
                match.encode() for match, _ in self.splitter.pre_tokenize_str(segment)
            ):
                num_tokens += self.known.get(piece) or self._learn(
                    piece, self.rules.count
                )
        return num_tokens

    def _learn(self, word: bytes, count_fn: Callable[[bytes], int]) -> int:
        num_tokens = count_fn(word)
        if len(word) <= _MAX_CACHE_KEY_BYTES:
            if len(self.known) >= _MAX_CACHE_ENTRIES:
                self.known.clear()
            self.known[word] = num_tokens
        return num_tokens


def _find_safe_split_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that no match or lookahead of the split pattern crosses.

    These are the start of each text or whitespace run, and positions between a letter and trailing punctuation.
    """
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (data[:-1] - np.uint8(ord("a")) < 26) & np.any(
        [data[1:] == mark for mark in _PUNCTUATION], axis=0
    )
    is_space = is_whitespace(data)
    space_starts = np.flatnonzero(is_space[2:] > is_space[1:-1]) + 2
    preceding_bytes = (
        data[space_starts - 2].astype(np.int64) << 8 | data[space_starts - 1]
    )
    is_split[space_starts] = ~np.isin(
        preceding_bytes, _UNICODE_SPACE_SUFFIXES, kind="table"
    )
    is_split[offsets] = True
    return np.flatnonzero(is_split)


def _bytes_to_unicode() -> list[str]:
    """Return each byte's vocabulary character: printable bytes map to themselves, the rest to U+0100 and up."""
    unprintable = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return [
        chr(256 + unprintable.index(byte)) if byte in unprintable else chr(byte)
        for byte in range(256)
    ]


def _is_plain_byte_level_bpe(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "ignore_merges",
                "continuing_subword_prefix",
                "end_of_word_suffix",
            ),
        ),
        *(
            token[flag]
            for token in spec["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
        *(
            re.search(rf"[\s{_PUNCTUATION.decode()}]", token["content"])
            for token in spec["added_tokens"]
        ),
    ]
    return (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )
