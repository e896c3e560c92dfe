"""Load a BPE vocabulary in the ``tokenizers`` JSON format and apply its pre-tokenization and merge rules."""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Callable, Iterable, Sequence
from itertools import chain, pairwise, repeat
from pathlib import Path
from typing import Generic, TypeVar

import regex
from pyspark.sql import SparkSession
from tokenizers import Regex, normalizers, pre_tokenizers

from martwright.llm.tasks import get_or_build
from martwright.storage import files

DEFAULT_FILE = "word_bpe_49k.json"

# Sentinel that separates pieces in a token list. It is never merged.
BOUNDARY = -1

# Pieces up to this length are worth caching, and merge faster with a linear scan than with a heap.
SHORT_PIECE_LENGTH = 48

# The two published pre-tokenizer patterns: one drops whitespace and isolates each digit, the other keeps every byte.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# Latin, Cyrillic, common punctuation and Han are already NFC and have the same categories in every Unicode version, so
# they can be split in Python, which is several times faster. Any other text falls back to the ``tokenizers`` library.
_UNSAFE_CHAR_PATTERN = re.compile(
    r"[^\x00-\x1b\x20-\u024f\u0400-\u045f\u2010-\u2027\u20ac\u4e00-\u9fa5]"
)

_NO_MERGE = 2**30 - 1

Tool = TypeVar("Tool")


def _build_byte_alphabet() -> list[str]:
    """Build the byte-to-character table. Visible bytes map to themselves, the rest to code points from U+0100 on."""
    substitutes = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != ord(" ") else next(substitutes)
        for byte in range(256)
    ]


BYTE_ALPHABET = _build_byte_alphabet()


class Vocabulary:
    """A BPE tokenizer, either word-level (NFC-normalised, lowercased, whitespace dropped) or plain byte-level."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        model = spec["model"]
        self.is_word_level = _is_word_level(spec)
        self.has_decoder = spec["decoder"] is not None
        self.ids: dict[str, int] = model["vocab"]
        self.word_end: str = model.get("end_of_word_suffix") or ""
        self.special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }

        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        pattern = _WORD_PATTERN if self.is_word_level else _BYTE_PATTERN
        self._quick_split = regex.compile(pattern).findall
        self._split = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        self._normalizer = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )

        self._inner = [self.ids[character] for character in BYTE_ALPHABET]
        self._final = [
            self.ids[character + self.word_end] for character in BYTE_ALPHABET
        ]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._ranks = {
            (self.ids[left], self.ids[right]): rank
            for rank, (left, right) in enumerate(pairs)
        }
        self._products = [self.ids[left + right] for left, right in pairs]
        base_tokens = [BOUNDARY, *self._inner, *self._final, *self.special_ids.values()]
        self._symbols = {token: (token,) for token in base_tokens}
        for (left, right), rank in self._ranks.items():
            self._symbols[self._products[rank]] = (
                self._symbols[left] + self._symbols[right]
            )

    def sections(self, text: str) -> Iterable[tuple[str, str]]:
        """Split text into (ordinary text, following special token) pairs. The last pair's special token is empty."""
        parts = [*self._special.split(text), ""]
        return zip(parts[::2], parts[1::2])

    def normalise(self, text: str) -> str:
        """Normalise ordinary text for pre-tokenization. Whitespace is unchanged, as the word-level split drops it."""
        if not self.is_word_level:
            return text
        return (
            self._normalizer.normalize_str(text)
            if _UNSAFE_CHAR_PATTERN.search(text)
            else text.lower()
        )

    def pieces(self, normalised: str) -> list[str]:
        """Pre-tokenize text into words, digits and punctuation runs. Merges never cross piece boundaries."""
        if _UNSAFE_CHAR_PATTERN.search(normalised):
            return [piece for piece, _ in self._split.pre_tokenize_str(normalised)]
        return self._quick_split(normalised)

    def spell(self, data: bytes, ends_piece: bool = True) -> list[int]:
        """Return one token per byte, without applying merges."""
        symbols = list(map(self._inner.__getitem__, data))
        if ends_piece and data:
            symbols[-1] = self._final[data[-1]]
        return symbols

    def unmerge(self, tokens: Iterable[int]) -> list[int]:
        """Expand tokens into the single-byte tokens they were merged from."""
        return list(chain.from_iterable(map(self._symbols.__getitem__, tokens)))

    def merge(self, symbols: Sequence[int]) -> list[int]:
        """Apply BPE merges in rank order, leftmost first on ties, until no pair can be merged."""
        if len(symbols) > SHORT_PIECE_LENGTH:
            return self._merge_by_heap(symbols)
        tokens, get_rank = list(symbols), self._ranks.get
        ranks = [*map(get_rank, pairwise(tokens), repeat(_NO_MERGE)), _NO_MERGE]
        while (min_rank := min(ranks)) != _NO_MERGE:
            pos = ranks.index(min_rank)
            del tokens[pos], ranks[pos]
            merged_token = tokens[pos] = self._products[min_rank]
            if pos:
                ranks[pos - 1] = get_rank((tokens[pos - 1], merged_token), _NO_MERGE)
            if pos + 1 < len(tokens):
                ranks[pos] = get_rank((merged_token, tokens[pos + 1]), _NO_MERGE)
        return tokens

    def _merge_by_heap(self, symbols: Sequence[int]) -> list[int]:
        """Merge using a min-heap and a circular linked list with a ``BOUNDARY`` sentinel, skipping stale entries."""
        tokens = [*symbols, BOUNDARY]
        get_rank = self._ranks.get
        prev_pos = list(range(-1, len(symbols)))
        next_pos = [*range(1, len(tokens)), 0]
        heap = sorted(
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, pairwise(tokens)))
            if rank is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank((tokens[pos], tokens[next_pos[pos]])) == rank:
                tokens[pos], tokens[next_pos[pos]] = self._products[rank], None
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for left in (prev_pos[pos], pos):
                    if (
                        rank := get_rank((tokens[left], tokens[next_pos[left]]))
                    ) is not None:
                        heapq.heappush(heap, (rank, left))
        return [token for token in tokens[:-1] if token is not None]


def _is_word_level(spec: dict) -> bool:
    """Return True for a word-level tokenizer and False for a byte-level one.

    Raises ``ValueError`` for any other kind, as it would be encoded incorrectly.
    """
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    *splits, last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    is_word_level = (
        [(split.get("pattern"), split.get("behavior")) for split in splits]
        == [({"Regex": _WORD_PATTERN}, "Removed")]
        and (spec["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and not last_step.get("use_regex")
    )
    is_byte_level = (
        not splits and not spec["normalizer"] and last_step.get("use_regex", True)
    )
    unsupported_options = [
        last_step.get("add_prefix_space"),
        *(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ),
        *(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
        *(token["normalized"] and is_word_level for token in spec["added_tokens"]),
    ]
    types = (
        model.get("type"),
        last_step.get("type"),
        (spec["decoder"] or last_step).get("type"),
    )
    if (
        types != ("BPE", "ByteLevel", "ByteLevel")
        or any(unsupported_options)
        or not (is_word_level or is_byte_level)
    ):
        raise ValueError(
            "only plain byte-level and word-level BPE tokenizers are supported"
        )
    return is_word_level


class SharedTokenizer(Generic[Tool]):
    """Broadcasts a tokenizer file and lazily builds a ``tool`` from it on each worker.

    The file defaults to ``DEFAULT_FILE`` in ``TOKENIZER_DIR`` and may be a local path or a URI such as ``s3a://...``.
    Executors need no local copy. Each worker reuses the tool and its caches until it switches to a different workload.
    """

    def __init__(
        self, spark: SparkSession, path: str | None, build: Callable[[Vocabulary], Tool]
    ) -> None:
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("name a tokenizer file, or set TOKENIZER_DIR")
        path = str(path or files.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
        definition = (
            files.read_bytes(spark, path) if "://" in path else Path(path).read_bytes()
        ).decode()
        _is_word_level(json.loads(definition))
        self._definition = spark.sparkContext.broadcast(definition)
        self._build = build

    @property
    def tool(self) -> Tool:
        """The worker's cached tool, built on first use. Access it from inside a task."""
        return get_or_build(_build_tool, self._build, self._definition.value)


def _build_tool(build: Callable[[Vocabulary], Tool], definition: str) -> Tool:
    return build(Vocabulary(definition))
