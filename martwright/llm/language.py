"""Identify languages by the rank order of character n-grams (Cavnar and Trenkle, 1994)."""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    percentile,
    sort_array,
    struct,
)

from martwright.llm.tasks import filter_texts, map_batches, map_texts, decode_strings
from martwright.operators.ranking import top_per_group

UNDETERMINED = "und"
PROFILE_SIZE = 1000
DOCUMENT_PROFILE_SIZE = 300

# Together with the profile size, this limits the size of the broadcast model.
MAX_LANGUAGES = 1000

# The code points of an n-gram (up to three characters) are bit-packed into one integer and zero-padded.
_CODE_BITS = 21
_SEPARATOR_CODE_POINT = ord(" ")

# The tolerance below the median score is the larger of a fraction of the median and a multiple of the interquartile
# range. Names, addresses and foreign-language lines can substantially lower the score of valid text.
_MIN_THRESHOLD_MARGIN = 0.5
_OUTLIER_CUTOFF = 3.5
_MIN_TEXTS = 5
# Spark strings are always shorter than 2**31 characters.
_LENGTH_CLASSES = range(32)

Thresholds = Mapping[tuple[str, int], float]


@cache
def _build_code_point_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build two code point lookups: one maps all but letters and marks to the separator, the other flags letters."""
    codes = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = codes.tobytes().decode("utf-32-le", "surrogatepass")
    is_letter, is_mark = np.zeros((2, len(codes)), bool)
    for mask, pattern in ((is_letter, r"\p{L}+"), (is_mark, r"\p{M}+")):
        for match in regex.finditer(pattern, all_chars):
            mask[match.start() : match.end()] = True
    return np.where(is_letter | is_mark, codes, _SEPARATOR_CODE_POINT), is_letter


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the 1-, 2- and 3-grams of the lowercased words and their counts; empty if the text has no letters."""
    normalisation_table, is_letter = _build_code_point_tables()
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    if not is_letter.take(codes).any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    codes = normalisation_table.take(codes)
    codes = np.append(
        codes[
            np.append(
                True,
                (codes[1:] != _SEPARATOR_CODE_POINT)
                | (codes[:-1] != _SEPARATOR_CODE_POINT),
            )
        ],
        0,
    ).astype(np.int64)
    ngrams = np.sort(
        codes[:-2] << 2 * _CODE_BITS | codes[1:-1] << _CODE_BITS | codes[2:]
    )
    run_ends = np.arange(1, len(ngrams) + 1)
    results = []
    # Sorted 3-grams are also sorted by their one- and two-character prefixes.
    for shift in (0, _CODE_BITS, 2 * _CODE_BITS):
        ngrams = ngrams >> shift << shift
        is_run_end = np.append(ngrams[1:] != ngrams[:-1], True)
        ngrams = ngrams[is_run_end]
        run_ends = run_ends[is_run_end]
        is_valid = ((ngrams >> shift) % 2**_CODE_BITS != 0) & (
            ngrams != _SEPARATOR_CODE_POINT << 2 * _CODE_BITS
        )
        results.append(
            (ngrams[is_valid], (run_ends - np.append(0, run_ends[:-1]))[is_valid])
        )
    all_ngrams, counts = zip(*results)
    return np.concatenate(all_ngrams), np.concatenate(counts)


class LanguageProfiles:
    """Top n-grams per language, most frequent first. ``ranked`` can be saved as JSON to rebuild the profiles."""

    def __init__(self, ranked: Mapping[str, Sequence[int]]) -> None:
        self.ranked = {language: list(ranked[language]) for language in sorted(ranked)}
        self.languages = list(self.ranked)
        self._penalty = max([PROFILE_SIZE, *map(len, self.ranked.values())])
        entries = (
            (ngram, language_index, rank)
            for language_index, profile in enumerate(self.ranked.values())
            for rank, ngram in enumerate(profile)
        )
        self._grams, self._owners, self._ranks = (
            np.array(sorted(entries), np.int64).reshape(-1, 3).T.copy()
        )

    def nearest(self, text: str) -> tuple[str, float, float]:
        """Return the nearest language by out-of-place distance, its 0-1 score, and its margin over the second best."""
        ngrams, counts = gram_counts(text)
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0, 0.0
        profile = ngrams[
            np.argsort(counts, kind="stable")[::-1][:DOCUMENT_PROFILE_SIZE]
        ]
        match_starts = self._grams.searchsorted(profile)
        match_counts = self._grams.searchsorted(profile, "right") - match_starts
        doc_ranks = np.repeat(np.arange(len(profile)), match_counts)
        indices = (
            np.arange(len(doc_ranks))
            + (match_starts + match_counts - match_counts.cumsum())[doc_ranks]
        )
        # N-grams missing from a language's profile incur the full penalty, so only matches need to be scored.
        weights = self._penalty - np.abs(self._ranks[indices] - doc_ranks)
        scores = np.bincount(
            self._owners[indices], weights, len(self.languages) + 1
        ) / (self._penalty * len(profile))
        best, second = np.argsort(-scores, kind="stable")[:2]
        return (
            self.languages[best],
            float(scores[best]),
            float(scores[best] - scores[second]),
        )


def learn_profiles(
    docs: DataFrame, profile_size: int = PROFILE_SIZE
) -> LanguageProfiles:
    """Build a profile of the ``profile_size`` most frequent n-grams for each ``lang``.

    Rows with a null language or no letters are ignored, duplicate rows are each counted, and frequency ties are broken
    by code point. Counts are pre-aggregated within each task, so a dominant language does not cause skew.
    """
    labelled = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), "text"
    )
    partial_counts = map_batches(
        labelled, _count_ngrams_by_language, "lang string, gram long, count long"
    )
    counts = partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    top_ngrams = top_per_group(
        counts, ["lang"], [desc("count"), "gram"], profile_size, "rank"
    )
    profiles = top_ngrams.groupBy("lang").agg(
        sort_array(collect_list(struct("rank", "gram")))["gram"]
    )
    ranked = dict(profiles.limit(MAX_LANGUAGES + 1).collect())
    if len(ranked) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    return LanguageProfiles(ranked)


def _count_ngrams_by_language(batch: pa.RecordBatch) -> Iterator[tuple]:
    texts_by_language = defaultdict(list)
    for lang, text in zip(batch["lang"].to_pylist(), decode_strings(batch["text"])):
        texts_by_language[lang].append(text)
    for lang, texts in texts_by_language.items():
        ngrams, counts = map(np.concatenate, zip(*map(gram_counts, texts)))
        encoded = pa.array(ngrams).dictionary_encode()
        yield [lang] * len(encoded.dictionary), encoded.dictionary, np.bincount(
            encoded.indices, counts
        ).astype(np.int64)


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and the ``lang_pred``, ``score`` and ``margin`` for each row's full text.

    The prediction is ``und`` with score 0 if the text is null or has no letters, or if the profiles are empty. Ties
    are broken by language name. Duplicate rows are preserved, empty input returns no rows, and the three output
    columns overwrite ``keep`` columns of the same name.
    """
    profiles_bc = docs.sparkSession.sparkContext.broadcast(profiles)
    schema = "lang_pred string, score double, margin double"
    return map_texts(
        docs, "text", lambda text: profiles_bc.value.nearest(text), schema, keep
    )


def learn_thresholds(docs: DataFrame, profiles: LanguageProfiles) -> Thresholds:
    """Learn the minimum acceptable score for each ``lang`` and ``length_class``.

    Thresholds are set well below the median, with more tolerance for widely spread scores. Quartiles are robust to a
    small amount of label noise. A length class with too few texts falls back to the next shorter class with enough,
    or otherwise to the shortest such class with a wider tolerance. Only texts whose prediction matches their ``lang``
    are used, and a language with too few gets no thresholds.
    """
    profiles_bc = docs.sparkSession.sparkContext.broadcast(profiles)
    labelled = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), "text"
    )
    schema = "length int, lang_pred string, score double, margin double"
    scored = map_texts(
        labelled,
        "text",
        lambda text: (length_class(text), *profiles_bc.value.nearest(text)),
        schema,
        ["lang"],
    )
    # Rounding leaves at most 101 distinct scores, so exact quartiles use little memory regardless of row count.
    quartiles = percentile(F.round("score", 2), [0.25, 0.5, 0.75])
    group_stats = (
        scored.filter("lang = lang_pred")
        .groupBy("lang", "length")
        .agg(count("*"), quartiles)
    )
    lang_stats = defaultdict(dict)
    for language, length, text_count, (q1, median, q3) in group_stats.collect():
        if text_count >= _MIN_TEXTS:
            lang_stats[language][length] = median, max(
                _MIN_THRESHOLD_MARGIN * median, _OUTLIER_CUTOFF * (q3 - q1)
            )

    def get_threshold(stats: Mapping[int, tuple[float, float]], length: int) -> float:
        reference_length = max(
            (known_length for known_length in stats if known_length <= length),
            default=min(stats),
        )
        median, tolerance = stats[reference_length]
        # The score is a mean over n-grams, so halving the text length doubles its variance.
        return median - tolerance * 2 ** (max(reference_length - length, 0) / 2)

    return {
        (lang, length): get_threshold(stats, length)
        for lang, stats in lang_stats.items()
        for length in _LENGTH_CLASSES
    }


def length_class(text: str) -> int:
    """Return the text's log2 length bucket. Repeated words count once because they add no new n-grams."""
    return sum(map(len, set(text.split()))).bit_length()


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    languages: Collection[str] | None = None,
    min_score: float = 0.1,
    thresholds: Thresholds | None = None,
) -> DataFrame:
    """Keep rows identified as one of ``languages`` (default: any learned language), with all columns unchanged.

    Texts are dropped if they have no letters or score below ``min_score``, meaning they match no profile (e.g. an
    unknown script). Pass ``thresholds`` from ``learn_thresholds`` to also drop gibberish and other languages in a known
    script. If the profiles are empty and ``languages`` is None, every text containing a letter is kept.
    """
    if not profiles.languages and languages is None:
        return docs.filter(col("text").rlike(r"\p{L}"))
    profiles_bc = docs.sparkSession.sparkContext.broadcast(profiles)
    thresholds_bc = docs.sparkSession.sparkContext.broadcast(thresholds or {})
    allowed_langs = set(profiles.languages if languages is None else languages) - {
        UNDETERMINED
    }

    def is_allowed_language(text: str) -> bool:
        lang, score, _ = profiles_bc.value.nearest(text)
        return lang in allowed_langs and score >= max(
            min_score, thresholds_bc.value.get((lang, length_class(text)), 0)
        )

    return filter_texts(docs, "text", is_allowed_language)
