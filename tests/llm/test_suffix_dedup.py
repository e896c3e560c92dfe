"""Tests for substring deduplication, checked against a brute-force search."""

import random

import numpy as np
import pytest

from martwright.llm import suffix_index
from martwright.llm.suffix_dedup import remove_new_repeats, remove_repeats
from martwright.llm.suffix_index import (
    SuffixIndex,
    select_minimizers,
    merge_scan,
    sort_prefix_length,
)
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)


def brute_force(texts, length):
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            duplicate_mask[start : start + length] |= (
                data[start : start + length] in seen
            )
            seen.add(data[start : start + length])
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        results[doc_id] = (
            list(zip(boundaries[::2], boundaries[1::2])),
            np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes(),
        )
    return results


def outcome(df):
    return {
        doc_id: (list(map(tuple, row.spans)), bytes(row.kept))
        for doc_id, row in collect_by_doc_id(df).items()
    }


def generate_overlapping_texts(count):
    """Build texts from overlapping slices of one base text, so that matches of every length occur."""
    rng = random.Random(1)
    base_text = generate_text(0, 150, ("é", "ab", "中", "ba", "\0", "c"))
    offsets_per_text = (
        [rng.randrange(len(base_text)) for _ in range(4)] for _ in range(count)
    )
    return [
        "".join(base_text[offset : offset + rng.randint(5, 130)] for offset in offsets)
        for offsets in offsets_per_text
    ]


def test_edge_case_texts_match_brute_force(spark):
    passage = generate_text(1, 40)
    long_text = generate_text(2, 30_000)
    texts = [
        passage,
        None,
        "",
        f"<{passage[:99]}>",
        f"<{passage[20:120]}>",
        passage,
        passage[:60],
        passage[60:120],
    ]
    texts += [
        "a" * 100,
        "a" * 5000,
        "ab" * 51,
        long_text,
        long_text[150_000:] + long_text[:70_000],
        *generate_overlapping_texts(30),
    ]
    actual = outcome(remove_repeats(with_conflicting_columns(documents(spark, texts))))
    assert actual == brute_force(dict(enumerate(texts)), 100)
    assert [actual[doc_id][0] for doc_id in (0, 3, 4, 6, 7, 10)] == [
        [],
        [],
        [(1, 101)],
        [],
        [],
        [(2, 102)],
    ]


def test_skewed_prefixes_match_brute_force(spark):
    rows = [
        (-i, f"{text} a line that every text holds {text[:9]}")
        for i, text in enumerate(generate_overlapping_texts(60))
    ]
    assert outcome(
        remove_repeats(documents(spark, rows), 40, batches=1, crowd=5)
    ) == brute_force(dict(rows), 40)


def test_handles_duplicate_and_null_ids(spark):
    text = generate_text(3, 40)
    rows = [(1, text), (1, text), (None, text), (2, "a"), (2, text)]
    assert outcome(remove_repeats(documents(spark, rows), batches=1)) == brute_force(
        {1: text, 2: text}, 100
    )


def test_empty_table(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_index_merges_equal_size_levels_and_recovers_from_interrupted_write(
    spark, tmp_path, monkeypatch, stop_before_commit
):
    plans = []

    def merge_scan_spy(new, level):
        plans.append(get_executed_plan(merge_scan(new, level)))
        return merge_scan(new, level)

    monkeypatch.setattr(suffix_index, "merge_scan", merge_scan_spy)
    rows = list(enumerate(generate_overlapping_texts(25)))
    index_dir = str(tmp_path / "index")
    level_sizes = []
    with stop_before_commit("index"):
        SuffixIndex(spark, index_dir, 50).add(documents(spark, rows[5:10]))
    for batch_start in range(0, 25, 5):
        index = SuffixIndex(spark, index_dir, 50)
        index.add(documents(spark, rows[batch_start : batch_start + 5]))
        level_sizes.append([len(level) for level in index.levels])
    assert level_sizes == [[1], [1, 1], [2, 1], [2, 1, 1], [4, 1]]
    assert all(
        "SortMergeJoin" in plan and "Exchange" not in plan and "Sort " not in plan
        for plan in plans
    )

    expected = {
        doc_id: result
        for doc_id, result in brute_force(dict(rows), 50).items()
        if doc_id >= 20
    }
    assert (
        outcome(
            remove_new_repeats(
                index, documents(spark, rows[20:]), documents(spark, rows)
            )
        )
        == expected
    )


@pytest.mark.parametrize("length", [8, 30, 100])
def test_every_window_contains_an_indexed_prefix(length):
    data = np.frombuffer(generate_text(4, 20_000).encode(), np.uint8)
    positions, first_windows = select_minimizers(data, length)
    window_starts = np.arange(len(data) - length + 1)
    offsets = (
        positions[first_windows.searchsorted(window_starts, "right") - 1]
        - window_starts
    )
    assert 0 <= offsets.min() and offsets.max() <= length - sort_prefix_length(length)
    assert set(select_minimizers(data[777:], length)[0] + 777) <= set(positions)
