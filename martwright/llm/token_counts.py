"""The exact token count of every prefix of a text, by dynamic programming (van Antwerpen and Neubeck, 2024).

Cutting a text can change how its last word is merged, so a prefix's count cannot be read off the whole text's tokens.
But dropping the last token of an encoding leaves an encoding. Of the tokens that end at a position, exactly one can
follow the last token before its own start, and the count there is one more than the count at that start.

Once the counts are stored, truncation and budget questions are lookups.
"""

from __future__ import annotations

import unicodedata
from array import array
from collections.abc import Sequence
from itertools import accumulate
from operator import sub

import ahocorasick
import numpy as np
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    get,
    greatest,
    least,
    lit,
    reverse,
    transform,
    when,
)

from martwright.llm.tasks import MemoCache, map_texts
from martwright.llm.vocabulary import (
    BOUNDARY,
    BYTE_ALPHABET,
    SHORT_PIECE_LENGTH,
    SharedTokenizer,
    Vocabulary,
)

_PIECE_CACHE_SIZE = 400_000
_PAIR_CACHE_SIZE = 600_000

# The only pieces that split differently when they are cut: without its last letter, none is a contraction.
_LONG_CONTRACTIONS = ("'re", "'ve", "'ll")

_WHITE_SPACE_RUN = regex.compile(r"\p{White_Space}{2,}")
# By code point, up to the first one after the last white space.
_IS_WHITE_SPACE = np.array(
    [bool(_WHITE_SPACE_RUN.match(2 * chr(code))) for code in range(0x3002)]
)
_GRAPHEME = regex.compile(r"\X")


class PrefixCounter:
    """The work of one task."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._steps = MemoCache(self._piece_steps, _PIECE_CACHE_SIZE)
        self._can_follow = MemoCache(self._is_stable_pair, _PAIR_CACHE_SIZE)
        as_latin_1 = {
            ord(character): byte for byte, character in enumerate(BYTE_ALPHABET)
        }
        ids = {
            name: token
            for name, token in vocabulary.ids.items()
            if name not in vocabulary.special_ids
        }
        self._matcher = ahocorasick.Automaton()
        for name in {name.removesuffix(vocabulary.word_end) for name in ids}:
            forms = len(name), ids.get(name), ids.get(name + vocabulary.word_end)
            self._matcher.add_word(name.translate(as_latin_1), forms)
        self._matcher.make_automaton()

    def counts(self, text: str) -> np.ndarray:
        """At index i, the number of tokens of ``text[:i]``."""
        parts, total = [], 0
        for ordinary, special in self._vocabulary.sections(text):
            # Until its last character arrives, a special token is ordinary text.
            parts.append(total + self._ordinary_counts(ordinary + special[:-1]))
            total = parts[-1][len(ordinary)] + 1
        return np.concatenate(parts, dtype=np.int32)

    def _ordinary_counts(self, text: str) -> np.ndarray:
        normalised = self._vocabulary.normalise(text)
        pieces = self._vocabulary.pieces(normalised)
        steps_of = (
            self._steps.__getitem__
            if max(map(len, pieces), default=0) <= SHORT_PIECE_LENGTH
            else self._any_steps
        )
        piece_steps = np.frombuffer(b"".join(map(steps_of, pieces)), np.int16)
        if not self._vocabulary.is_word_level:
            return self._with_trailing_space(np.append(0, piece_steps.cumsum()), text)
        steps = np.zeros(len(normalised) + 1, np.int16)
        codes = np.frombuffer(normalised.encode("utf-32-le"), "<u4")
        steps[1:][~_IS_WHITE_SPACE.take(codes, mode="clip")] = piece_steps
        counts = steps.cumsum(dtype=np.int32)
        is_aligned = len(normalised) == len(text) and unicodedata.is_normalized(
            "NFC", text
        )
        return counts if is_aligned else counts[self._normalised_lengths(text)]

    def _with_trailing_space(self, counts: np.ndarray, text: str) -> np.ndarray:
        """A run of white space lends its last character to the next word, but is one piece if the text ends there."""
        for run in _WHITE_SPACE_RUN.finditer(text):
            counts[run.end()] = (
                counts[run.start()] + self._piece_counts(run[0].encode())[-1]
            )
        return counts

    def _normalised_lengths(self, text: str) -> list[int]:
        """For each prefix the length of its normal form. A cut inside a decomposed character is put after it."""
        lengths = [0]
        for grapheme in _GRAPHEME.findall(text):
            if unicodedata.is_normalized("NFC", grapheme):
                for character in grapheme:
                    lengths.append(
                        lengths[-1] + len(self._vocabulary.normalise(character))
                    )
            else:
                lengths += [
                    lengths[-1] + len(self._vocabulary.normalise(grapheme))
                ] * len(grapheme)
        return lengths

    def _any_steps(self, piece: str) -> bytes:
        """Only short pieces are memoised, which bounds the memo in bytes."""
        return (
            self._steps[piece]
            if len(piece) <= SHORT_PIECE_LENGTH
            else self._piece_steps(piece)
        )

    def _piece_steps(self, piece: str) -> bytes:
        """By how much each character of a piece changes the count."""
        data = piece.encode()
        counts = self._piece_counts(data)
        if len(data) > len(piece):
            counts = [
                counts[end]
                for end in accumulate(map(len, map(str.encode, piece)), initial=0)
            ]
        elif piece in _LONG_CONTRACTIONS:
            counts[2] = 2
        return array("h", list(map(sub, counts[1:], counts))).tobytes()

    def _piece_counts(self, data: bytes) -> list[int]:
        """The count of each prefix as a finished piece. ``last`` and ``so_far`` describe it as an unfinished one."""
        can_follow, size = self._can_follow, len(data) + 1
        last = [BOUNDARY] * size
        so_far = [0] * size
        finished = [0] * size
        for end, (length, inner, final) in self._matcher.iter(data.decode("latin-1")):
            end += 1
            start = end - length
            if not so_far[end] and inner is not None and can_follow[last[start], inner]:
                last[end], so_far[end] = inner, so_far[start] + 1
            if (
                not finished[end]
                and final is not None
                and can_follow[last[start], final]
            ):
                finished[end] = so_far[start] + 1
        return finished

    def _is_stable_pair(self, pair: tuple[int, int]) -> bool:
        return self._vocabulary.merge(self._vocabulary.unmerge(pair)) == list(pair)


def prefix_token_counts(
    docs: DataFrame, tokenizer: str | None = None, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """For every row its ``keep`` columns, the ``n_tokens`` of its whole text, and its ``prefix_tokens``.

    That array holds at index i the count of the first i code points, encoded by themselves. Only a cut inside a
    character that normalisation would compose counts as a cut after it. ``tokenizer`` is the path of a JSON file, as in
    ``Shared``. A special token's string counts as one token, and none is added.

    Null and empty texts have the counts [0], and a text of any length is counted whole, without a shuffle. Repeated
    rows are repeated, an empty table gives no rows, and the results replace kept columns of the same name.
    """
    shared = SharedTokenizer(docs.sparkSession, tokenizer, PrefixCounter)

    def count(text: str) -> tuple[int, np.ndarray]:
        counts = shared.tool.counts(text)
        return int(counts[-1]), counts

    return map_texts(
        docs, "text", count, "n_tokens long, prefix_tokens array<int>", keep
    )


def tokens_in_prefix(chars: Column | int, counts: str = "prefix_tokens") -> Column:
    """The tokens of a text's first ``chars`` code points, or of all if it has fewer."""
    return get(
        counts, greatest(least(lit(chars), F.size(counts) - 1), lit(0)).cast("int")
    )


def longest_prefix_within(
    budget: Column | int, counts: str = "prefix_tokens"
) -> Column:
    """The most code points that a text can keep within a token budget; null if that is negative.

    A longer prefix can have fewer tokens, so this is the last position within the budget, not the first one over it.
    """
    whole = F.size(counts) - 1
    from_the_end = array_position(
        reverse(transform(counts, lambda count: count <= budget)), True
    )
    return when(get(counts, whole) <= budget, whole).when(
        lit(budget) >= 0, whole + 1 - from_the_end
    )
