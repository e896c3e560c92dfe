"""Score text toxicity using fuzzy lexicon matching and context rules.

A word's strength is the weight of its matched term, reduced if it is misspelt and boosted if it targets the reader.
Distinct words that are *used* are combined with a noisy-OR. Words that are only *mentioned* (quoted, reported or
negated) are heavily discounted, and only the strongest one counts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame

from martwright.llm.lexicon import Lexicon
from martwright.llm.tasks import MemoCache, map_texts

TOXICITY_THRESHOLD = 0.3

# Common English insults that are rarely benign. Training reweights these and adds terms in any language.
COMMON_INSULTS = tuple(
    """asshole bastard cretin dimwit dumbass halfwit idiot imbecile jackass loser lowlife moron nitwit scum scumbag
    stupid""".split()
)
INSULT_WEIGHT = 0.8
FUZZY_MATCH_FACTOR = 0.75

_MIN_WEIGHT = 0.01
_MENTION_FACTOR = 0.15
_TARGETED_EXPONENT = 1.5
_WINDOW_CHARS = 200
_CUE_WORDS = 3
_WORD_CACHE_SIZE = 400_000

# Runs of up to 40 letters and digits. Embedded symbols, as in "a$$hole", are part of the word.
_WORD = re.compile(r"\w{1,40}(?:[@$*]{1,2}\w{1,40}){0,2}")
# Maps leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_TABLE = str.maketrans("013457@$", "oieastas")

# Cues that the following words are reported or negated, and cues that a word targets the reader.
_MENTION_CUES = frozenset(
    "aren't called isn't never not quote quoted said says slur term word words wrote".split()
)
_SECOND_PERSON_CUES = frozenset("u ur you you're your youre yourself".split())

_OPEN_QUOTE = re.compile(
    r"""(?:(?<!\w)["'](?=\w)|[“„«‘])(?:[^"'“”„«»‘’\n]|(?<=\w)['’](?=\w))*\Z"""
)
_CLOSE_QUOTE = re.compile(r"""[^\n]*?(?:(?<!\s)["'’“](?!\w)|[”»])""")
_QUOTED_LINE = re.compile(r"\n *>[^\n]*\Z")
_CLAUSE_END = re.compile(r"[.,!?;\n]")
_CUE = re.compile(r"[\w']+")

_SCORE_SCHEMA = "score double, hits array<struct<word: string, term: string, edits: int, used: boolean, strength: double>>"


class Hit(NamedTuple):
    """The highest-scoring occurrence of a word that matched a lexicon term."""

    word: str
    term: str
    edits: int
    used: bool
    strength: float


def distinct_words(text: str) -> set[str]:
    """Return the distinct words in a text, lowercased."""
    return set(_WORD.findall(text.lower()))


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon-based toxicity model with per-term ``weights`` and log-odds calibration.

    ``trust`` maps fuzzy matches that have benign uses to the confidence that they are misspelt terms. All others
    default to ``FUZZY_MATCH_FACTOR``. ``budgets`` holds the maximum edit distance for words expanded from a stem.
    """

    weights: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(COMMON_INSULTS, INSULT_WEIGHT)
    )
    trust: Mapping[str, float] = field(default_factory=dict)
    slope: float = 1.0
    intercept: float = 0.0
    budgets: Mapping[str, int] = field(default_factory=dict)

    def assess(self, text: str) -> tuple[float, list[Hit]]:
        """Return a text's toxicity score, from 0 to 1, and the hits that contributed to it."""
        hits = self._hits(text)
        p_clean = math.prod(1 - hit.strength for hit in hits if hit.used)
        p_clean *= 1 - max((hit.strength for hit in hits if not hit.used), default=0)
        unnormalised_score = math.exp(self.intercept) * (1 - p_clean) ** self.slope
        return unnormalised_score / (unnormalised_score + p_clean**self.slope), hits

    def _hits(self, text: str) -> list[Hit]:
        matched_words = set(
            filter(self._best_matches.__getitem__, distinct_words(text))
        )
        if not matched_words:
            return []
        text, best_hits = f"\n{text.lower()}", {}
        for match in (
            match for match in _WORD.finditer(text) if match[0] in matched_words
        ):
            word, (start, end) = match[0], match.span()
            weight, term, edits = self._best_matches[word]
            before = text[max(start - _WINDOW_CHARS, 0) : start]
            after = text[end : end + _WINDOW_CHARS]
            hit = Hit(word, term, edits, *apply_context_rules(weight, before, after))
            if word not in best_hits or hit.strength > best_hits[word].strength:
                best_hits[word] = hit
        return list(best_hits.values())

    @cached_property
    def _best_matches(self) -> MemoCache:
        lexicon = Lexicon(self.weights, self.budgets)

        def find_best_match(word: str) -> tuple[float, str, int] | None:
            normalised = (
                word
                if word.isalpha() or word.isdigit()
                else word.translate(_LEETSPEAK_TABLE)
            )
            matches = lexicon.matches(normalised)
            if not matches:
                return None
            confidence = self.trust.get(normalised, FUZZY_MATCH_FACTOR)
            best_match = max(
                (self.weights[term] * confidence**edits, term, edits)
                for term, edits in matches
            )
            return best_match if best_match[0] >= _MIN_WEIGHT else None

        return MemoCache(find_best_match, _WORD_CACHE_SIZE)


def apply_context_rules(weight: float, before: str, after: str) -> tuple[bool, float]:
    """Return whether a word is used rather than mentioned, and its adjusted strength, given the surrounding text."""
    leading = _CUE.findall(_CLAUSE_END.split(before.replace("’", "'"))[-1])[
        -_CUE_WORDS:
    ]
    trailing = _CUE.findall(_CLAUSE_END.split(after.replace("’", "'"))[0])[:_CUE_WORDS]
    is_quoted = (
        _QUOTED_LINE.search(before)
        or _OPEN_QUOTE.search(before)
        and _CLOSE_QUOTE.match(after)
    )
    if is_quoted or _MENTION_CUES.intersection(leading):
        return False, weight * _MENTION_FACTOR
    return True, (
        1 - (1 - weight) ** _TARGETED_EXPONENT
        if _SECOND_PERSON_CUES.intersection(leading + trailing)
        else weight
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel | None = None,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns, the ``score`` of its full text, and its ``hits``, without a shuffle.

    Without a ``model`` from ``train_toxicity_model``, only ``COMMON_INSULTS`` are matched. Texts that are null, empty
    or have no hits score 0. Ties between terms go to the one that sorts last. Duplicate rows are preserved, empty
    input returns no rows, and result columns overwrite ``keep`` columns of the same name.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        replace(model or ToxicityModel())
    )
    return map_texts(
        docs,
        "text",
        lambda text: broadcast_model.value.assess(text),
        _SCORE_SCHEMA,
        keep,
    )
