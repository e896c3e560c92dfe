"""Tests for exact deduplication and its Golomb-coded fingerprint exchange."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from martwright.llm import golomb
from martwright.llm.exact_dedup import (
    FALSE_POSITIVE_RATE,
    Exchange,
    find_exact_duplicates,
    flag_duplicate_candidates,
)
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
)


@given(st.lists(st.integers(0, 2**62) | st.integers(0, 9)).map(sorted))
def test_golomb_round_trip(values):
    assert golomb.decode(golomb.encode(np.array(values, np.int64))).tolist() == values


def test_golomb_encoded_size_is_near_entropy_bound():
    values = np.sort(np.random.default_rng(0).integers(0, 10_000 * 2**10, 10_000))
    assert 8 * len(golomb.encode(values)) / len(values) < 11.7


def test_hot_key_fingerprint_is_sent_only_twice():
    ((_, _, row_count, encoded),) = Exchange(1, 2**30, bytes.lower).ask(
        0, [(n, b"same") for n in range(1000)]
    )
    assert (row_count, len(golomb.decode(encoded))) == (1000, 2)


def test_flags_only_duplicates_as_candidates(spark):
    texts = [f"text {n}" for n in range(500)] + ["TEXT 3", "text 499"]
    result = flag_duplicate_candidates(
        documents(spark, texts).repartition(9, "doc_id"), false_rate=2**-30
    ).collect()
    assert len(result) == 502
    assert sorted(row.doc_id for row in result if row.suspect is not None) == [
        3,
        499,
        500,
        501,
    ]


@pytest.mark.parametrize(
    "false_rate", [FALSE_POSITIVE_RATE, 1000], ids=["usual", "all fingerprints collide"]
)
def test_edge_case_rows(spark, false_rate):
    long_text = generate_text(1, 100_000)
    rows = [
        (1, "Abc"),
        (7, "aBC"),
        (None, "abc"),
        (2, None),
        (3, ""),
        (4, "É"),
        (5, "é"),
        (6, "x"),
        (6, "x"),
    ]
    rows += [
        (8, long_text),
        (9, long_text.upper()),
        (10, long_text + "."),
        (None, "nameless"),
    ]
    result = find_exact_duplicates(
        with_conflicting_columns(documents(spark, rows)), false_rate=false_rate
    ).collect()
    dropped = [(1, 7, 3), (None, 7, 3), (2, 3, 2), (8, 9, 2)]
    retained = [
        (7, 3),
        (3, 2),
        (4, 1),
        (5, 1),
        (6, 2),
        (6, 2),
        (9, 2),
        (10, 1),
        (None, 1),
    ]
    expected = [(*row, False) for row in dropped] + [
        (doc_id, doc_id, size, True) for doc_id, size in retained
    ]
    assert Counter(tuple(row)[:4] for row in result) == Counter(expected)
    assert {row.text_sha256 for row in result if row.keep_id == 7} == {
        hashlib.sha256(b"abc").hexdigest()
    }


def test_custom_normalisation_and_empty_partitions(spark):
    result = collect_by_doc_id(
        find_exact_duplicates(
            documents(spark, [" a", "a ", "A"]).repartition(8, "doc_id"), bytes.strip
        )
    )
    assert [result[doc_id].keep_id for doc_id in range(3)] == [1, 1, 2]


def test_empty_table(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
