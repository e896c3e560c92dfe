"""Train a toxicity lexicon from document-level labels."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    rtrim,
    when,
    xxhash64,
)

from martwright.llm.lexicon import WILDCARD, Lexicon, allowed_stem_edits
from martwright.llm.tasks import map_batches, map_texts, decode_strings
from martwright.llm.toxicity import (
    COMMON_INSULTS,
    INSULT_WEIGHT,
    FUZZY_MATCH_FACTOR,
    ToxicityModel,
    distinct_words,
    score_toxicity,
)
from martwright.storage.scratch import staged

MAX_TRAINING_ROWS = 20_000
MAX_TERMS = 1000

_STEM_LENGTHS = range(4, 10)
_MIN_TOXIC_DOCUMENTS = 2
_MIN_LOG_LIKELIHOOD = 6.0
_MIN_WEIGHT = 0.1
_EM_ITERATIONS = 60
_MAX_PROBABILITY = 1 - 1e-6


class _Candidate(NamedTuple):
    term: str
    toxic: int
    clean: int


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Sequence[str] = COMMON_INSULTS,
    max_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityModel:
    """Fit a model on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    At most ``max_rows`` labels are sampled by id hash, and at most ``MAX_TERMS`` terms are learned in addition to
    ``known_terms``. Null ids and labels are dropped. Texts are deduplicated, and conflicting labels resolve to toxic.
    Unless both classes are present, the model contains only the known terms.

    Stems require an exact match, so the full words they were learned from are also added to allow fuzzy matching.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic") > 0).alias("toxic")
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    with staged(
        labelled_docs.groupBy("text").agg(F.max("toxic").alias("toxic"))
    ) as sample:
        batch_counts = map_batches(
            sample, _count_words, "word string, toxic long, clean long"
        )
        with staged(_summed(batch_counts, "word")) as word_counts:
            toxic_total, clean_total = word_counts.agg(
                F.sum("toxic"), F.sum("clean")
            ).first()
            if not toxic_total or not clean_total:
                return ToxicityModel(dict.fromkeys(known_terms, INSULT_WEIGHT))
            base_rate = toxic_total / (toxic_total + clean_total)
            weights = _fit_weights(sample, _select_candidates(word_counts, base_rate))
            weights |= _reweight_known_terms(word_counts, known_terms)
            stems = _map_words_to_stems(word_counts, weights, base_rate)
            weights |= {word: weights[stem] for word, stem in stems.items()}
            model = ToxicityModel(
                weights,
                budgets={
                    word: allowed_stem_edits(word, stem) for word, stem in stems.items()
                },
            )
            return _calibrate_model(
                sample,
                replace(
                    model,
                    trust=_estimate_misspelling_confidence(
                        word_counts, model, base_rate
                    ),
                ),
            )


def _count_words(batch: pa.RecordBatch) -> Iterator[tuple]:
    doc_freq, toxic_doc_freq = Counter(), Counter()
    for text, is_toxic in zip(
        decode_strings(batch["text"]), batch["toxic"].to_pylist()
    ):
        words = list(filter(str.isalpha, distinct_words(text)))
        doc_freq.update(words)
        toxic_doc_freq.update(words if is_toxic else ())
    toxic_counts = np.fromiter(
        (toxic_doc_freq.get(word, 0) for word in doc_freq), np.int64
    )
    yield list(doc_freq), toxic_counts, np.fromiter(
        doc_freq.values(), np.int64
    ) - toxic_counts


def _summed(counts: DataFrame, key: str) -> DataFrame:
    return counts.groupBy(key).agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _select_candidates(word_counts: DataFrame, base_rate: float) -> list[_Candidate]:
    """Select the words and stems most associated with toxic documents, ranked by G-test score, then specificity."""
    word = col("word")
    toxic = col("toxic")
    clean = col("clean")
    stems = (
        when(length(word) >= size, concat(word.substr(1, size), lit(WILDCARD)))
        for size in _STEM_LENGTHS
    )
    terms = _summed(
        word_counts.select(
            explode(array(word, *stems)).alias("term"), toxic, clean
        ).dropna(),
        "term",
    )
    toxic_rate = toxic / (toxic + clean)
    clean_log_likelihood = when(
        clean > 0, clean * log((1 - toxic_rate) / (1 - base_rate))
    ).otherwise(0)
    log_likelihood = toxic * log(toxic_rate / base_rate) + clean_log_likelihood
    toxic_terms = terms.filter(
        (toxic_rate > (1 + base_rate) / 2) & (log_likelihood >= _MIN_LOG_LIKELIHOOD)
    )
    ranked = toxic_terms.orderBy(
        log_likelihood.desc(), col("term").endswith(WILDCARD), -length("term"), "term"
    )
    return [_Candidate(*row) for row in ranked.limit(MAX_TERMS).collect()]


def _fit_weights(
    sample: DataFrame, candidates: Sequence[_Candidate]
) -> dict[str, float]:
    """Fit a noisy-OR by expectation maximisation. Terms that merely co-occur with toxic terms lose their weight."""
    term_to_id = {
        candidate.term: term_id for term_id, candidate in enumerate(candidates)
    }

    def count_term_matches(text: str) -> tuple[list[int], list[int]]:
        """Return matched term ids and their word counts, assigning each word to its top-ranked candidate."""
        word_forms = (
            [word, *(word[:size] + WILDCARD for size in _STEM_LENGTHS)]
            for word in distinct_words(text)
        )
        matched_ids = (
            [term_to_id[form] for form in forms if form in term_to_id]
            for forms in word_forms
        )
        term_counts = Counter(min(ids) for ids in matched_ids if ids)
        return list(term_counts), list(term_counts.values())

    matches = map_texts(
        sample.filter("toxic"),
        "text",
        count_term_matches,
        "terms array<short>, words array<int>",
        (),
    ).toArrow()
    doc_terms = matches["terms"].combine_chunks()
    term_ids = doc_terms.flatten().to_numpy()
    doc_indices = doc_terms.value_parent_indices().to_numpy()
    counts = matches["words"].combine_chunks().flatten().to_numpy()
    n_terms = len(candidates)
    occurrences = (
        np.bincount(term_ids, counts, n_terms)
        + np.array([candidate.clean for candidate in candidates])
        + 1
    )
    weights, p_leak = np.full(n_terms, 0.5), 0.01
    for _ in range(_EM_ITERATIONS):
        p_clean = (1 - p_leak) * np.exp(
            np.bincount(
                doc_indices, counts * np.log1p(-weights[term_ids]), len(doc_terms)
            )
        )
        weights = (
            np.bincount(
                term_ids,
                counts * weights[term_ids] / (1 - p_clean[doc_indices]),
                n_terms,
            )
            / occurrences
        )
    is_selected = (weights >= _MIN_WEIGHT) & (
        np.bincount(term_ids, minlength=n_terms) >= _MIN_TOXIC_DOCUMENTS
    )
    return {
        candidates[term_id].term: round(float(weights[term_id]), 6)
        for term_id in np.flatnonzero(is_selected)
    }


def _map_words_to_stems(
    word_counts: DataFrame, weights: Mapping[str, float], base_rate: float
) -> dict[str, str]:
    """Map words overrepresented in toxic documents to their highest-weighted stem, if any. Skip existing terms."""
    stems = sorted(
        (term for term in weights if term.endswith(WILDCARD)),
        key=weights.__getitem__,
        reverse=True,
    )
    word = col("word")
    toxic = col("toxic")
    clean = col("clean")
    matches = F.filter(
        lit(stems).cast("array<string>"),
        lambda stem: word.startswith(rtrim(stem, lit(WILDCARD))),
    )
    word_stems = (
        word_counts.filter(toxic > base_rate * (toxic + clean))
        .select(word, get(matches, 0).alias("stem"))
        .dropna()
    )
    return {
        form: stem for form, stem in sorted(word_stems.collect()) if form not in weights
    }


def _reweight_known_terms(
    word_counts: DataFrame, known_terms: Sequence[str]
) -> dict[str, float]:
    """Return each known term's toxic document rate, smoothed towards ``INSULT_WEIGHT`` with a pseudocount of two."""
    seen = {
        word: (toxic, clean)
        for word, toxic, clean in word_counts.filter(
            col("word").isin(*known_terms)
        ).collect()
    }
    counts = {term: seen.get(term, (0, 0)) for term in known_terms}
    return {
        term: (toxic + 2 * INSULT_WEIGHT) / (toxic + clean + 2)
        for term, (toxic, clean) in counts.items()
    }


def _estimate_misspelling_confidence(
    word_counts: DataFrame, model: ToxicityModel, base_rate: float
) -> dict[str, float]:
    """Discount each fuzzy match found in clean documents, such as ``closer``, by its rate of benign use.

    Occurrences in toxic documents count as evidence only beyond the number expected by chance for a benign word.
    """

    def filter_fuzzy_matches(batch: pa.RecordBatch) -> Iterator[list]:
        lexicon = Lexicon(model.weights, model.budgets)
        is_fuzzy_match = [
            any(edits for _, edits in lexicon.matches(word))
            for word in batch["word"].to_pylist()
        ]
        yield batch.filter(is_fuzzy_match).columns

    toxic, clean = col("toxic"), col("clean")
    excess_toxic = greatest(toxic - clean * base_rate / (1 - base_rate), lit(0))
    confidence = FUZZY_MATCH_FACTOR * ((1 + excess_toxic) / (1 + toxic + clean)) ** 2
    return dict(
        map_batches(
            word_counts.filter(clean > 0), filter_fuzzy_matches, word_counts.schema
        )
        .select("word", confidence)
        .collect()
    )


def _calibrate_model(sample: DataFrame, model: ToxicityModel) -> ToxicityModel:
    """Fit Platt scaling on documents with hits using Newton's method, regularised towards the identity mapping."""
    score = least("score", lit(_MAX_PROBABILITY))
    scored = score_toxicity(sample, model, ["toxic"]).filter(col("score") > 0)
    bins = (
        scored.groupBy(F.round(log(score / (1 - score)), 1), "toxic").count().collect()
    )
    log_odds, labels, counts = (
        np.array(sorted(map(tuple, bins)), float).reshape(-1, 3).T
    )
    features = np.column_stack([log_odds, np.ones_like(log_odds)])
    prior = np.array([1.0, 0.0])
    params = prior
    for _ in range(_EM_ITERATIONS):
        predicted = (1 + np.tanh(features @ params / 2)) / 2
        gradient = features.T @ (counts * (predicted - labels)) + params - prior
        hessian = features.T * (
            counts * predicted * (1 - predicted)
        ) @ features + np.eye(2)
        params = params - np.clip(np.linalg.solve(hessian, gradient), -0.5, 0.5)
    return replace(
        model,
        slope=max(round(float(params[0]), 6), 0.1),
        intercept=round(float(params[1]), 6),
    )
