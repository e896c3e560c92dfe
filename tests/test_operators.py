"""Test the generic operators against brute-force references and on skewed keys."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.errors import ParseException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc
from martwright.operators.dedup import deduplicate_by_key
from martwright.operators.frames import query_tables, create_small_df
from martwright.operators.graph import ConvergenceError, connected_components, page_rank
from martwright.operators.itemsets import Cooccurrence, frequent_itemsets
from martwright.operators.joins import as_of_join, lookup_join, semi_join, anti_join
from martwright.operators.ranking import exact_median, top_per_group, with_running_total
from tests.support import assert_rows, run_timestamp


def count_row_tuples(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("partitions", [1, 17])
def test_deduplicate_by_key_is_independent_of_partitioning(spark, partitions):
    rows = [
        ("a", 1, "z"),
        ("a", 2, None),
        ("a", 2, "b"),
        ("a", 2, "b"),
        (None, None, "x"),
        (None, 0, None),
    ]
    df = create_small_df(spark, rows, "key string, run int, label string").repartition(
        partitions
    )
    deduplicated_df = deduplicate_by_key(df, ["key"], ["run"], copies=F.count("*"))
    assert count_row_tuples(deduplicated_df) == Counter(
        [("a", 2, "b", 4), (None, 0, None, 2)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, how):
    df = create_small_df(
        spark, [("a", 1), ("a", 2), ("b", 3), (None, 4), ("", 5)], "key string, n int"
    )
    lookup_df = create_small_df(
        spark, [("a", "x"), (None, "y"), ("c", "z")], "key string, label string"
    )
    assert count_row_tuples(lookup_join(df, lookup_df, "key", how)) == count_row_tuples(
        df.join(lookup_df, "key", how)
    )


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(
        TypeError, match="id is bigint in the rows but int in the table"
    ):
        lookup_join(spark.range(3), spark.range(3).selectExpr("int(id) AS id"), "id")


def test_query_tables_resolves_placeholders_and_is_read_only(spark):
    tables = {"few": spark.range(3), "many": spark.range(6)}
    query = "SELECT id, '{{' AS brace FROM {many} ANTI JOIN {few} USING (id) ORDER BY id DESC -- the rest"
    assert query_tables(tables, query).collect() == [(5, "{"), (4, "{"), (3, "{")]
    with pytest.raises(ParseException):
        query_tables(tables, "CREATE TABLE copy AS SELECT * FROM {few}")
    with pytest.raises(ValueError, match="braces"):
        query_tables(tables, "SELECT * FROM few")


def test_semi_and_anti_joins_are_null_safe(spark):
    df = create_small_df(spark, [("a", 1), (None, 2), ("", 3)], "key string, n int")
    keys_df = create_small_df(spark, [(None,), ("a",), ("a",)], "key string")
    assert count_row_tuples(semi_join(df, keys_df)) == Counter([("a", 1), (None, 2)])
    assert count_row_tuples(anti_join(df, keys_df)) == Counter([("", 3)])


def test_as_of_join_matches_version_effective_at_event_time(spark):
    rng = random.Random(1)
    starts = {
        key: sorted(rng.sample(range(100), count))
        for key, count in (("a", 1), ("b", 3), ("c", 40))
    }
    versions = [
        (key, run_timestamp(day), day) for key, days in starts.items() for day in days
    ]
    events = [
        (key, day, run_timestamp(day)) for key in starts for day in range(-400, 500)
    ]
    joined_df = as_of_join(
        create_small_df(spark, events, "key string, day int, at timestamp"),
        create_small_df(spark, versions, "key string, starts timestamp, version int"),
        on="key",
        at="at",
        starts="starts",
        period_days=7,
    )
    expected = [
        (key, day, max((s for s in starts[key] if s <= day), default=starts[key][0]))
        for key, day, _ in events
    ]
    assert count_row_tuples(joined_df.select("key", "day", "version")) == Counter(
        expected
    )


def test_top_per_group_limits_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(1000).withColumn("group", col("id") % 2),
        ["group"],
        [desc("id")],
        2,
        "rank",
    )
    assert count_row_tuples(top_df) == Counter(
        [(999, 1, 1), (997, 1, 2), (998, 0, 1), (996, 0, 2)]
    )
    assert (
        "row_number(), 2, Partial"
        in top_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("group", [[], ["group"]])
def test_running_totals_continue_across_range_partitions(spark, group, uncoalesced):
    rng = random.Random(2)
    rows = [
        (rng.choice("aaaabc"), row_id, rng.choice([0, 0, 5, 9]))
        for row_id in range(600)
    ]
    df = create_small_df(spark, rows, "group string, id int, value int")
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (-row[2], row[1])):
        groups[row[0] if group else None].append(row)
    expected = [
        (*row, position, running_total, sum(member[2] for member in members))
        for members in groups.values()
        for position, (row, running_total) in enumerate(
            zip(members, accumulate(row[2] for row in members), strict=True), 1
        )
    ]
    assert count_row_tuples(
        with_running_total(df, group, [desc("value"), "id"], "value")
    ) == Counter(expected)


@pytest.mark.parametrize("bucket_width", [1, 7, 1000])
def test_exact_median(spark, bucket_width):
    rng = random.Random(3)
    groups = {
        size: [rng.randint(-20, 20) for _ in range(size)]
        for size in [*range(1, 30), 500, 501]
    }
    df = create_small_df(
        spark,
        [(size, value) for size, values in groups.items() for value in values],
        "g int, v int",
    )
    expected = [
        (size, size, statistics.median(values)) for size, values in groups.items()
    ]
    assert count_row_tuples(exact_median(df, ["g"], "v", bucket_width)) == Counter(
        expected
    )


def create_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    return create_small_df(spark, rows, "basket int, item int")


@pytest.mark.parametrize(
    ("min_baskets", "block_size"), [(1, 4), (3, 2), (4, 5), (3, 100)]
)
def test_frequent_itemsets_are_exact_for_baskets_of_any_size(
    spark, min_baskets, block_size
):
    rng = random.Random(4)
    baskets = [
        sorted(rng.sample(range(16), rng.choice([1, 2, 3, 4, 6, 9, 14])))
        for _ in range(25)
    ]
    counts = Counter(
        subset
        for items in baskets
        for size in (2, 3, 4)
        for subset in combinations(items, size)
    )
    itemsets = frequent_itemsets(
        create_basket_items_df(spark, baskets), min_baskets, 4, block_size
    ).collect()
    assert sorted((tuple(items), count) for items, count in itemsets) == sorted(
        (subset, count) for subset, count in counts.items() if count >= min_baskets
    )


def test_duplicate_items_count_once_even_when_basket_exceeds_block_size(spark):
    cooccurrence = Cooccurrence(
        create_basket_items_df(spark, [[1, 2] * 20, [1, 2, 2], [1]]),
        min_baskets=2,
        block_size=4,
    )
    assert count_row_tuples(cooccurrence.pairs()) == Counter([(1, 2, 2)])
    assert count_row_tuples(
        cooccurrence.item_counts().withColumn("of", cooccurrence.basket_count())
    ) == Counter([(1, 3, 3), (2, 2, 3)])


def test_large_baskets_are_counted_without_pair_explosion(spark):
    # Generating all item pairs for these two baskets would produce 40 billion rows.
    large_baskets_df = spark.range(400_000).selectExpr(
        "int(-1 - id % 2) AS basket", "int(id div 2) AS item"
    )
    basket_items_df = create_basket_items_df(
        spark, [[1, 2], [2, 3], [2, 3], [5, 900_000]]
    ).unionByName(large_baskets_df)
    assert count_row_tuples(
        Cooccurrence(basket_items_df, min_baskets=3).pairs()
    ) == Counter([(1, 2, 3), (2, 3, 4)])


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain_nodes = random.Random(5).sample(range(100, 300), 200)
    hub_edges = [(50, leaf) for leaf in range(20, 80) if leaf != 50]
    edges = [
        *zip(chain_nodes, chain_nodes[1:], strict=False),
        *hub_edges,
        (1, 2),
        (2, 3),
        (3, 1),
    ]
    components_df = connected_components(
        create_small_df(spark, edges, "source int, target int")
    )
    expected = [
        (node, nodes[0])
        for nodes in (range(100, 300), range(20, 80), range(1, 4))
        for node in nodes
    ]
    assert count_row_tuples(components_df) == Counter(expected)


def reference_page_rank(edges, damping=0.85):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] = weights[
            nodes.index(target), nodes.index(source)
        ] = weight
    transition_matrix = weights / weights.sum(axis=0)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damping * transition_matrix,
        np.full(len(nodes), (1 - damping) / len(nodes)),
    )
    return list(
        zip(
            nodes,
            np.count_nonzero(weights, axis=1).tolist(),
            scores.tolist(),
            strict=True,
        )
    )


def test_page_rank_matches_reference_on_chains_stars_and_disconnected_components(spark):
    chain_edges = [(node, node + 1, node % 3 + 1) for node in range(30)]
    edges = [
        *chain_edges,
        *((100, leaf, leaf) for leaf in range(101, 140)),
        (200, 201, 5),
    ]
    scores_df = page_rank(
        create_small_df(spark, edges, "source int, target int, weight int")
    )
    expected = [
        dict(zip(scores_df.columns, row, strict=True))
        for row in reference_page_rank(edges)
    ]
    assert_rows(scores_df, expected, tolerance=1e-9)


def test_page_rank_raises_when_not_converged(spark):
    edges = [(node, node + 1, node + 1) for node in range(30)]
    with pytest.raises(ConvergenceError):
        page_rank(
            create_small_df(spark, edges, "source int, target int, weight int"),
            max_steps=2,
        )
