"""Tests for Lempel-Ziv phrase fingerprints."""

import pytest

from martwright.llm.phrase_fingerprints import (
    compare_fingerprints,
    fingerprint_texts,
    extract_lz78_phrases,
    signature,
    similarity,
)
from martwright.operators.frames import create_small_df
from tests.llm.support import (
    documents,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)


def jaccard(left, right):
    return len(extract_lz78_phrases(left) & extract_lz78_phrases(right)) / len(
        extract_lz78_phrases(left) | extract_lz78_phrases(right)
    )


def test_lz78_phrases_match_known_values():
    assert extract_lz78_phrases("abababaab") == {"a", "b", "ab", "aba"}
    assert extract_lz78_phrases("") == set()


def test_similarity_is_exact_for_few_phrases_and_approximate_for_many():
    assert (
        similarity(signature("abababaab"), signature("aabb"))
        == jaccard("abababaab", "aabb")
        == 0.75
    )
    text = generate_text(1, 3000)
    for other in (
        text,
        text[:15_000] + generate_text(2, 800),
        generate_text(3, 3000),
        generate_text(4, 30),
        "zz",
    ):
        assert similarity(signature(text), signature(other)) == pytest.approx(
            jaccard(text, other), abs=0.1
        )


def test_edge_case_rows(spark):
    long_text = generate_text(5, 100_000)
    rows = [
        (1, None, ""),
        (2, "", "x"),
        (3, "same", "same"),
        (3, "same", "same"),
        (None, long_text, long_text[:300_000]),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    fingerprints = fingerprint_texts(
        docs, against=["lang"], keep=["doc_id", "fingerprint"]
    )
    assert fingerprints.columns == [
        "doc_id",
        "fingerprint",
        "lang_fingerprint",
        "near_lang",
    ]
    assert "Exchange" not in get_executed_plan(fingerprints)
    *short_rows, long_row = fingerprints.collect()
    assert [(row.fingerprint, row.near_lang) for row in short_rows] == [
        ("", 1),
        ("", 0),
        *[(signature("same"), 1)] * 2,
    ]
    assert len(long_row.fingerprint) == 8 * 256 and 0.3 < long_row.near_lang < 0.7
    assert fingerprint_texts(documents(spark, [])).collect() == []


def test_stored_fingerprints_can_be_compared(spark):
    rows = [
        (signature("abababaab"), signature("aabb"), "old"),
        (None, signature("a"), "old"),
        (None, "", "old"),
    ]
    pairs = create_small_df(spark, rows, "one string, other string, similarity string")
    assert [
        row.similarity for row in compare_fingerprints(pairs, "one", "other").collect()
    ] == [0.75, 0, 1]
