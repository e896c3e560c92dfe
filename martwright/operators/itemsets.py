"""Exact co-occurrence counts and frequent itemset mining for baskets of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_union,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    element_at,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from martwright.operators.frames import aggregate_as_scalar, union_by_name
from martwright.operators.joins import lookup_join
from martwright.operators.ranking import top_per_group
from martwright.operators.sieve import split_by_bloom_filter, split_duplicate_candidates
from martwright.storage.scratch import materialize

BLOCK_SIZE = 32
_PAIR_COLUMNS = ("item_a", "item_b")


class Cooccurrence:
    """Finds item pairs (``item_a`` < ``item_b``) that co-occur in at least ``min_baskets`` baskets.

    ``basket_items`` is a materialized table of (``basket``, ``item``) rows and may contain duplicates. Pair generation
    is quadratic in basket size, so only *small* baskets, of up to ``block_size`` rows, are enumerated directly.

    Larger baskets use a prefix filter (Chaudhuri, Ganti and Kaushik, 2006): each item *withholds* its
    ``min_baskets - 1`` largest large baskets from candidate generation. Every frequent pair is still generated, because
    neither item can withhold the smallest basket they share. Withheld baskets are then probed only for candidate pairs.
    A basket containing the whole catalog therefore generates no pairs by itself, and all counts are exact. The remaining
    items of a large basket are paired block by block, distributing the work across tasks.
    """

    def __init__(
        self, basket_items: DataFrame, min_baskets: int, block_size: int = BLOCK_SIZE
    ) -> None:
        if min_baskets < 1:
            raise ValueError(
                f"a pair must share at least one basket, not {min_baskets}"
            )
        self._min_baskets = min_baskets
        self._block_size = block_size
        large_candidates, _ = split_duplicate_candidates(
            basket_items, ["basket"], more_than=block_size
        )
        large_baskets = materialize(
            self._blocks_needed(large_candidates).filter(col("blocks") > 1)
        )
        self._large_count = large_baskets.count()
        blocks = _split_into_blocks(basket_items, large_baskets).withColumn(
            "is_large", col("blocks") > 1
        )
        self._blocks = materialize(
            blocks.select("basket", "items", "is_large"), partition_by=["is_large"]
        )
        self._small = self._blocks.filter(~col("is_large"))
        self._large = self._blocks.filter("is_large").select(
            "basket", explode("items").alias("item")
        )
        self._withheld = (
            materialize(self._largest_per_item()) if self._large_count else None
        )

    def basket_count(self) -> Column:
        """Return the total basket count as a scalar expression usable in any plan."""
        return aggregate_as_scalar(self._small, count("*")) + self._large_count

    def item_counts(self) -> DataFrame:
        """Count the ``baskets`` containing each ``item``."""
        return (
            self._blocks.select(explode("items").alias("item"))
            .groupBy("item")
            .agg(count("*").alias("baskets"))
        )

    def pairs(self) -> DataFrame:
        """Return a materialized table of frequent pairs with their support count in ``baskets``."""
        counts = self._listed().groupBy(*_PAIR_COLUMNS).agg(count("*").alias("baskets"))
        is_frequent = col("baskets") >= self._min_baskets
        if self._large_count:
            counts = materialize(counts)
            # Probes carry their pair's initial count, so the many rare pairs with no extra matches are not reshuffled.
            updated_counts = (
                self._probed(counts)
                .groupBy(*_PAIR_COLUMNS)
                .agg((F.max("baskets") + count("*")).alias("baskets"))
            )
            counts = (
                union_by_name([counts, updated_counts])
                .filter(is_frequent)
                .groupBy(*_PAIR_COLUMNS)
                .agg(F.max("baskets").alias("baskets"))
            )
        return materialize(counts.filter(is_frequent))

    def occurrences(self, pairs: DataFrame) -> DataFrame:
        """Return every ``basket`` containing both items, for each row of ``pairs()``."""
        enumerated = lookup_join(self._listed(), pairs, _PAIR_COLUMNS, "left_semi")
        return (
            enumerated.unionByName(self._probed(pairs).drop("baskets"))
            if self._large_count
            else enumerated
        )

    def _blocks_needed(self, basket_items: DataFrame) -> DataFrame:
        return basket_items.groupBy("basket").agg(
            ceil(count("*") / self._block_size).alias("blocks")
        )

    def _largest_per_item(self) -> DataFrame:
        items_with_basket_size = lookup_join(
            self._large, self._large.groupBy("basket").count(), "basket"
        )
        largest = top_per_group(
            items_with_basket_size,
            ["item"],
            [desc("count"), "basket"],
            self._min_baskets - 1,
            "rank",
        )
        return largest.select("basket", "item")

    def _listed(self) -> DataFrame:
        """Enumerate pair occurrences in baskets that neither item withholds."""
        block_pairs = self._small.select(
            "basket", col("items").alias("left"), col("items").alias("right")
        )
        if self._large_count:
            block_pairs = block_pairs.unionByName(self._large_meetings())
        return (
            block_pairs.select("basket", explode("left").alias("item_a"), "right")
            .select("basket", "item_a", explode("right").alias("item_b"))
            .filter(col("item_a") < col("item_b"))
        )

    def _large_meetings(self) -> DataFrame:
        """Split each large basket's non-withheld items into blocks and generate all block pairs within the basket."""
        remaining_items = lookup_join(
            self._large, self._withheld, ["basket", "item"], "left_anti"
        )
        blocks = _split_into_blocks(
            remaining_items, self._blocks_needed(remaining_items)
        )
        replicas = blocks.select(
            "basket", "block", explode(sequence(lit(0), col("blocks") - 1)), "items"
        )
        left = replicas.toDF("basket", "row", "column", "left")
        right = replicas.toDF("basket", "column", "row", "right")
        return left.join(right.hint("merge"), ["basket", "row", "column"]).select(
            "basket", "left", "right"
        )

    def _probed(self, pairs: DataFrame) -> DataFrame:
        """Find occurrences of ``pairs`` in baskets withheld by either item, keeping each pair's ``baskets`` count."""
        withheld = self._withheld.groupBy("item").agg(collect_list("basket"))
        candidates = lookup_join(pairs, withheld.toDF("item_a", "withheld_a"), "item_a")
        candidates = lookup_join(
            candidates, withheld.toDF("item_b", "withheld_b"), "item_b"
        )
        may_be_frequent = (
            col("baskets") + greatest(F.size("withheld_a"), F.size("withheld_b"))
            >= self._min_baskets
        )
        probe_item = when(
            array_contains("withheld_a", col("basket")), col("item_b")
        ).otherwise(col("item_a"))
        probes = (
            candidates.filter(may_be_frequent)
            .withColumn("basket", explode(array_union("withheld_a", "withheld_b")))
            .select("basket", *_PAIR_COLUMNS, "baskets", probe_item.alias("item"))
        )
        possible_matches, _ = split_by_bloom_filter(probes, self._large)
        return lookup_join(
            possible_matches, self._large, ["basket", "item"], "left_semi"
        ).drop("item")


def _split_into_blocks(basket_items: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Hash-partition each basket's distinct ``items`` into its number of ``blocks``, defaulting to one."""
    return (
        lookup_join(basket_items, block_counts, "basket", "left")
        .fillna(1, ["blocks"])
        .groupBy("basket", "blocks", pmod(xxhash64("item"), "blocks").alias("block"))
        .agg(collect_set("item").alias("items"))
    )


def frequent_itemsets(
    basket_items: DataFrame,
    min_baskets: int,
    max_size: int,
    block_size: int = BLOCK_SIZE,
    total: str | None = None,
) -> DataFrame:
    """Find all sets of 2 to ``max_size`` sorted ``items`` with a support count (``baskets``) of ``min_baskets`` or more.

    An itemset is frequent if and only if its last two items form a frequent pair among the baskets containing its
    prefix. Each size therefore takes one ``Cooccurrence`` pass over the occurrences of the previous size's frequent
    itemsets. ``total`` names an optional column for the total basket count.
    """
    if max_size < 2:
        raise ValueError(f"a set has at least two items, not {max_size}")
    itemset_dfs, total_columns = [], {}
    for size in range(2, max_size + 1):
        cooccurrence = Cooccurrence(basket_items, min_baskets, block_size)
        if total and size == 2:
            total_columns[total] = cooccurrence.basket_count()
        pairs = cooccurrence.pairs()
        itemset = (
            array(*_PAIR_COLUMNS)
            if size == 2
            else array_append("item_a", element_at("item_b", -1))
        )
        itemset_dfs.append(pairs.select(itemset.alias("items"), "baskets"))
        if size == max_size or pairs.isEmpty():
            break
        occurrences = cooccurrence.occurrences(pairs)
        basket_items = materialize(
            occurrences.select(
                struct("basket", "item_a").alias("basket"), itemset.alias("item")
            )
        )
        # Prune baskets with a single itemset, since they cannot produce a pair.
        pairable_items, _ = split_duplicate_candidates(basket_items, ["basket"])
        basket_items = materialize(pairable_items)
    return (
        union_by_name(itemset_dfs).withColumns(total_columns)
        if total_columns
        else union_by_name(itemset_dfs)
    )
