"""Tests for caching objects across batches in a Python worker."""

import weakref

from martwright.llm.tasks import MemoCache, evict_unused_cache_entries, get_or_build


class Multiplier:
    def __init__(self, factor):
        self.factor = factor
        self.products = MemoCache(self.multiply, 10)

    def multiply(self, number):
        return number * self.factor


def test_entry_stays_cached_while_used_in_every_batch():
    cached = get_or_build(Multiplier, 2)
    for _ in range(3):
        evict_unused_cache_entries()
        assert get_or_build(Multiplier, 2) is cached
    assert get_or_build(Multiplier, 3).products[5] == 15


def test_entry_and_its_memo_cache_are_freed_when_unused_for_one_batch():
    multiplier_ref = weakref.ref(get_or_build(Multiplier, 4))
    evict_unused_cache_entries()
    assert multiplier_ref().products[5] == 20
    evict_unused_cache_entries()
    assert multiplier_ref() is None
