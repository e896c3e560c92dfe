"""Tests for mixing sources to target weights."""

from collections import Counter, defaultdict
from fractions import Fraction
from math import ceil, floor

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.mixing import allocate_even_quotas, mix_sources, to_integer_weights
from martwright.llm.pfair import (
    Rates,
    earliest_deadline_first,
    compute_chunk_slack,
    build_schedule,
    get_pending_blocks,
)
from tests.llm.support import documents, get_executed_plan, with_conflicting_columns

PARTS = st.lists(st.integers(0, 40), min_size=1, max_size=8).filter(any)


def schedule_one_period(weights):
    return [
        source
        for _, _, source, _, _ in earliest_deadline_first(
            Rates(weights), range(sum(weights))
        )
    ]


def reference_schedule(weights, num_slots):
    """Compute the schedule directly from its definition, yielding (slot, deadline, number, turn, release)."""
    shares = {
        n: Fraction(weight, sum(weights)) for n, weight in enumerate(weights) if weight
    }
    turns = Counter()
    for slot in range(num_slots):
        candidates = (
            (ceil((turns[n] + 1) / w), n, turns[n], floor(turns[n] / w))
            for n, w in shares.items()
        )
        selected = min(candidate for candidate in candidates if candidate[3] <= slot)
        turns[selected[1]] += 1
        yield slot, *selected


def max_deviation(sequence, weights):
    counts, deviation = Counter(), 0
    for num_slots, source in enumerate(sequence, 1):
        counts[source] += 1
        deviation = max(
            deviation,
            *(
                abs(counts[name] - weight * num_slots)
                for name, weight in weights.items()
            ),
        )
    return deviation


def get_source_sequence(rows):
    """Return the source of each slot, asserting that slots are contiguous and within [release, deadline)."""
    slots = sorted({(row.slot, row.source) for row in rows if row.slot is not None})
    assert [slot for slot, _ in slots] == list(range(len(slots)))
    assert all(
        row.release <= row.slot < row.deadline for row in rows if row.slot is not None
    )
    return [source for _, source in slots]


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(
        spark, [(n, "x" * (5 + n % 23), None, "aaaaaabbbc"[n % 10]) for n in range(200)]
    )


@given(PARTS)
def test_every_prefix_is_within_one_block_of_target(weights):
    sequence = schedule_one_period(weights)
    assert (
        max_deviation(
            sequence * 2,
            {n: Fraction(weight, sum(weights)) for n, weight in enumerate(weights)},
        )
        < 1
    )


@settings(max_examples=300, deadline=None)
@given(
    PARTS | st.lists(st.integers(1, 10**20), min_size=1, max_size=8), st.integers(1, 9)
)
def test_chunk_resumes_schedule_from_slack_alone(weights, chunk_size):
    rates, min_slack, schedule = Rates(weights), {}, []
    for start in range(0, 12 * chunk_size, chunk_size):
        chunk_slack = compute_chunk_slack(rates, range(start - chunk_size, start))
        min_slack = {
            (n, turn): min(slack, min_slack.get((n, turn), slack))
            for n, turn, slack in chunk_slack
        }
        pending = get_pending_blocks(
            rates, [(*block, slack) for block, slack in min_slack.items()]
        )
        schedule += earliest_deadline_first(
            rates, range(start, start + chunk_size), pending
        )
    assert schedule == list(reference_schedule(weights, 12 * chunk_size))


@pytest.mark.parametrize(
    "weights", [[700, 1, 0, 3, 290, 2, 2], [2**0.5, 1 / 3, 1e-12, 0.004], [1]]
)
def test_parallel_schedule_matches_sequential_reference(spark, weights):
    int_weights = to_integer_weights(weights)
    assert sorted(
        build_schedule(spark, Rates(int_weights), 1500, stretch_slots=7).collect()
    ) == list(reference_schedule(int_weights, 1500))


def test_fine_grained_weights_do_not_drift_in_long_schedule(spark):
    weights = [1_000_003, 618_034, 7, 141_421]
    source_stats = (
        build_schedule(spark, Rates(weights), sum(weights))
        .groupBy("number")
        .agg({"turn": "max", "*": "count"})
    )
    assert sorted(
        (row.number, row["count(1)"], row["max(turn)"] + 1)
        for row in source_stats.collect()
    ) == [(n, weight, weight) for n, weight in enumerate(weights)]


def test_schedule_is_not_broadcast(corpus):
    assert "SortMergeJoin [number" in get_executed_plan(
        mix_sources(corpus, block_chars=10)
    )


def test_zero_slots_marks_all_segments_as_unused(corpus):
    rows = mix_sources(corpus, {"a": 1}, slots=0).collect()
    assert {row.doc_id for row in rows} == set(range(200)) and {
        (row.slot, row.epoch) for row in rows
    } == {(None, None)}


def test_schedule_and_weights_match_known_values():
    assert schedule_one_period([3, 2, 1]) == [0, 1, 0, 1, 0, 2]
    assert to_integer_weights([0.5, 0.3, 0, 0.2]) == [5, 3, 0, 2]
    assert to_integer_weights([1.5, 1, 1e-12]) == [15 * 10**11, 10**12, 1]
    assert allocate_even_quotas({"large": 100, "tiny": 2, "middle": 30}, 80) == {
        "tiny": 2,
        "middle": 30,
        "large": 48,
    }
    for weights in ([0, 0], [1, -1], [float("nan")]):
        with pytest.raises(ValueError, match="weights"):
            to_integer_weights(weights)


def test_stream_ends_when_a_source_is_exhausted(corpus):
    weights = {"a": 0.2, "b": 0.3, "c": 0.5}
    rows = mix_sources(corpus, weights, block_chars=10).collect()
    assert max_deviation(get_source_sequence(rows), weights) < 1
    assert {(row.source, row.weight) for row in rows} == set(weights.items())
    assert {row.source for row in rows if row.slot is None} == {"a", "b"} and {
        row.epoch for row in rows
    } == {0, None}
    doc_offsets = defaultdict(list)
    block_offsets = defaultdict(list)
    for row in rows:
        doc_offsets[row.doc_id] += range(row.start, row.start + row.length)
        if row.slot is not None and row.source != "c":
            block_offsets[row.slot] += range(
                row.block_offset, row.block_offset + row.length
            )
    assert all(sorted(doc_offsets[n]) == list(range(5 + n % 23)) for n in range(200))
    assert all(sorted(offsets) == list(range(10)) for offsets in block_offsets.values())
    assert Counter(rows) == Counter(
        mix_sources(corpus.repartition(7), weights, block_chars=10).collect()
    )


def test_schedules_every_block_with_equal_weights_by_default(corpus):
    rows = mix_sources(corpus, block_chars=10).collect()
    assert all(row.slot is not None and row.weight == 1 / 3 for row in rows)
    assert (
        max_deviation(get_source_sequence(rows), dict.fromkeys("abc", Fraction(1, 3)))
        < 1
    )
    assert {row.epoch for row in rows if row.source == "a"} == {0}
    scheduled_chars = Counter(
        row.doc_id for row in rows if row.epoch == 0 for _ in range(row.length)
    )
    assert scheduled_chars == {n: 5 + n % 23 for n in range(200)}


def test_long_stream_upsamples_small_sources(corpus):
    rows = mix_sources(corpus, {"a": 1, "c": 3}, slots=101, block_chars=10).collect()
    assert (
        len(get_source_sequence(rows)) == 101
        and max_deviation(get_source_sequence(rows), {"a": 0.25, "b": 0, "c": 0.75}) < 1
    )
    assert {row.epoch for row in rows if row.source == "c"} == {0, 1, 2}
    with pytest.raises(ValueError, match="typo"):
        mix_sources(corpus, {"typo": 1})


def test_edge_case_rows(spark):
    edge_cases = [
        (1, None),
        (2, ""),
        (3, "ab", None, "few"),
        (3, "ab", None, "few"),
        (None, "x" * 500_000, None, "long"),
    ]
    rows = mix_sources(with_conflicting_columns(documents(spark, edge_cases))).collect()
    assert Counter(get_source_sequence(rows)) == {None: 245, "few": 245, "long": 245}
    assert sorted(
        (row.epoch, row.doc_id, row.length) for row in rows if row.source != "long"
    ) == [
        (epoch, *segment)
        for epoch in range(245)
        for segment in [(1, 1), (2, 1), (3, 2), (3, 2)]
    ]
    assert mix_sources(documents(spark, [])).collect() == []
