"""Tests for ordering whole documents by a mix plan."""

import pytest

from martwright.llm.mixing import order_by_mix_plan, mix_sources
from tests.llm.support import documents, get_executed_plan, with_conflicting_columns


def test_orders_by_plan_without_duplicates_in_balanced_partitions(spark):
    rows = [(n, "x" * (10 + n % 7), None, "hot") for n in range(300)]
    rows += [
        (300, None, None, None),
        (301, "y" * 100, None, None),
        (302, "unused", None, "cold"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    plan = mix_sources(docs, {"hot": 0.75, None: 0.25}, slots=80, block_chars=50)
    starts = sorted(
        (row.slot, row.block_offset, row.doc_id)
        for row in plan.filter("start = 0 AND slot >= 0").collect()
    )
    expected = list(dict.fromkeys(doc_id for _, _, doc_id in starts))

    ordered_df = order_by_mix_plan(docs, plan)
    partitions = ordered_df.rdd.glom().collect()
    assert [
        row.doc_id for partition in partitions for row in partition
    ] == expected and len(expected) < len(starts)
    assert {row for partition in partitions for row in partition} < set(
        docs.collect()
    ) and ordered_df.columns == docs.columns
    assert max(map(len, partitions)) < 1.5 * min(map(len, partitions))
    assert "rangepartitioning" not in get_executed_plan(
        ordered_df
    ) and "SortMergeJoin" not in get_executed_plan(ordered_df)


def test_partitions_stay_balanced_when_small_sources_are_oversampled(spark):
    docs = documents(
        spark,
        [
            (n, "x" * 10, None, "hot" if n < 120 else f"small{n % 4}")
            for n in range(160)
        ],
    )
    partition_sizes = (
        order_by_mix_plan(docs, mix_sources(docs, block_chars=10))
        .rdd.glom()
        .map(len)
        .collect()
    )
    assert sum(partition_sizes) == 160 and max(partition_sizes) < 1.5 * min(
        partition_sizes
    )


@pytest.mark.parametrize("texts", [[], ["some text"]], ids=["no documents", "no slots"])
def test_empty_plan_returns_no_rows(spark, texts):
    docs = documents(spark, texts)
    assert order_by_mix_plan(docs, mix_sources(docs, slots=0)).collect() == []
