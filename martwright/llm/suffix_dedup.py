"""Exact substring deduplication: remove long passages that occur earlier in the corpus (Lee et al., 2022)."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    percentile_approx,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from martwright.llm.documents import deduplicate_by_doc_id
from martwright.llm.suffix_index import (
    MIN_LENGTH,
    SuffixIndex,
    select_minimizers,
    sort_prefix_length,
)
from martwright.llm.tasks import map_batches, map_groups, encode_utf8
from martwright.operators.joins import lookup_join
from martwright.storage.scratch import materialize, temporary_folder

# Maximum number of seeds with the same prefix to compare in one task.
SKEW_THRESHOLD = 50_000

_ROWS_PER_BATCH = 100_000

# A context spans all windows whose minimizer is its seed; ``lead`` is the number of context bytes before the seed.
# A null ``context`` marks a span that is already known to be a duplicate.
_CONTEXT_SCHEMA = (
    "doc_id long, start int, end int, lead int, context binary, is_crowded boolean"
)
_SPAN_SCHEMA = "doc_id long, start int, end int"
_DEDUPLICATED_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<start: int, end: int>>, kept binary"
)


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    batches: int = 4,
    crowd: int = SKEW_THRESHOLD,
) -> DataFrame:
    """Remove every byte covered by a window of ``min_length`` bytes that also occurs earlier in the corpus.

    Corpus order is by document id, then start offset. Windows may overlap, never cross documents, and are matched
    against the original input. The corpus is indexed in ``batches`` id ranges; more batches reduce peak shuffle space
    without affecting the result. ``crowd`` is the skew threshold passed to ``find_repeated_spans``.

    Returns each document's ``n_bytes``, removed ``spans`` (maximal, end-exclusive) and ``kept`` bytes. A span boundary
    can split a character, so ``kept`` may not be valid UTF-8. Null texts are treated as empty, texts are never
    truncated, and empty input returns no rows. Rows with a null or duplicate id are handled by
    ``deduplicate_by_doc_id``. Other columns are ignored.
    """
    docs = deduplicate_by_doc_id(docs.select(col("doc_id").cast("long"), "text"))
    with temporary_folder(docs.sparkSession, "suffixes") as folder:
        index = SuffixIndex(docs.sparkSession, folder, min_length)
        for batch in _split_by_id_range(docs, batches):
            index.add(batch)
        seeds = materialize(index.seeds())
    return remove_spans(docs, find_repeated_spans(docs, seeds, min_length, crowd))


def remove_new_repeats(
    index: SuffixIndex, batch: DataFrame, corpus: DataFrame, crowd: int = SKEW_THRESHOLD
) -> DataFrame:
    """Run ``remove_repeats`` incrementally on the ``batch`` most recently added to the index.

    ``corpus`` holds all indexed documents, including the batch. Only matches that involve the batch are extended.
    Earlier results remain valid as long as ids increase from batch to batch.
    """
    seeds = materialize(index.seeds(since=max(index.batches - 1, 0)))
    return remove_spans(
        batch, find_repeated_spans(corpus, seeds, index.min_length, crowd)
    )


def find_repeated_spans(
    docs: DataFrame,
    seeds: DataFrame,
    min_length: int = MIN_LENGTH,
    crowd: int = SKEW_THRESHOLD,
) -> DataFrame:
    """Extend seeds in the indexed ``docs`` into duplicate (``doc_id``, ``start``, ``end``) spans, which may overlap.

    Contexts are partitioned by seed prefix. To handle skew, contexts whose prefix has more than ``crowd`` seeds are
    split into windows and partitioned by window content instead. Each task also deduplicates map-side, so even a
    passage shared by a third of the corpus is shuffled only once per input slice.
    """
    skewed_prefixes = seeds.groupBy("prefix_hash").count().where(col("count") > crowd)
    seed = struct("offset", col("count").isNotNull().alias("is_crowded"))
    seeds_by_doc = lookup_join(
        seeds, materialize(skewed_prefixes), "prefix_hash", "left"
    ).groupBy("doc_id")
    docs_with_seeds = _prepare_texts(docs).join(
        seeds_by_doc.agg(sort_array(collect_list(seed)).alias("seeds")), "doc_id"
    )
    docs_with_seeds = docs_with_seeds.select(
        "doc_id", "data", "seeds.offset", "seeds.is_crowded"
    )
    contexts = map_batches(
        docs_with_seeds,
        partial(_extract_context_batches, min_length=min_length),
        _CONTEXT_SCHEMA,
    )
    partition_key = (
        when(col("context").isNull(), xxhash64("doc_id", "start"))
        .when(col("is_crowded"), xxhash64("context"))
        .otherwise(
            xxhash64(
                substring("context", col("lead") + 1, sort_prefix_length(min_length))
            )
        )
    )
    extend_matches = partial(_extend_matches, min_length=min_length)
    return map_groups(
        contexts.withColumn("meeting", partition_key).drop("is_crowded"),
        ["meeting"],
        extend_matches,
        _SPAN_SCHEMA,
    )


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the given byte spans from each document. The output schema matches ``remove_repeats``."""
    spans_by_doc = spans.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    docs_with_spans = (
        _prepare_texts(docs)
        .join(spans_by_doc, "doc_id", "left")
        .select("doc_id", "data", "spans.start", "spans.end")
    )
    return map_batches(
        docs_with_spans,
        lambda batch: [zip(*map(_remove_document_spans, *batch.to_pydict().values()))],
        _DEDUPLICATED_SCHEMA,
    )


def _split_by_id_range(docs: DataFrame, num_batches: int) -> Iterator[DataFrame]:
    """Split documents into about ``num_batches`` equal batches. Files sorted by id are read only once overall."""
    if num_batches < 1:
        raise ValueError(f"batches must be at least 1, not {num_batches}")
    doc_id = col("doc_id")
    quantiles = (
        docs.select(
            percentile_approx(doc_id, [i / num_batches for i in range(num_batches)])
        ).first()[0]
        or []
    )
    bound_filters = [doc_id < bound for bound in sorted(set(quantiles[1:]))]
    for before_start, before_end in pairwise([lit(False), *bound_filters, lit(True)]):
        yield docs.where(~before_start & before_end)


def _prepare_texts(docs: DataFrame) -> DataFrame:
    """Select non-null ids and their UTF-8 bytes. Both joins share this plan, so Spark reuses one shuffle exchange."""
    return docs.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), encode_utf8("text").alias("data")
    )


def _extract_context_batches(
    batch: pa.RecordBatch, min_length: int
) -> Iterator[Iterator[tuple]]:
    seen: set[tuple[int, bytes]] = set()
    rows = _extract_contexts(batch, min_length, seen)
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield zip(*chunk)
        seen.clear()


def _extract_contexts(
    batch: pa.RecordBatch, min_length: int, seen: set[tuple[int, bytes]]
) -> Iterator[tuple]:
    """Yield new contexts in corpus order, and merged spans for those already in ``seen``."""
    for doc_id, data, offsets, skew_flags in zip(
        *batch.sort_by("doc_id").to_pydict().values()
    ):
        duplicate_spans = []
        for offset, start, end, is_skewed in _iter_context_bounds(
            data, dict(zip(offsets, skew_flags)), min_length
        ):
            context = offset - start, data[start:end]
            if context in seen:
                duplicate_spans.append((start, end))
            else:
                seen.add(context)
                yield doc_id, start, end, *context, is_skewed
        for start, end in _merge_spans(duplicate_spans):
            yield doc_id, start, end, 0, None, False


def _iter_context_bounds(
    data: bytes, skewed_by_offset: dict[int, bool], min_length: int
) -> Iterator[tuple[int, int, int, bool]]:
    """Yield the bounds of each seed's context or, for a skewed seed, of every window in that context."""
    offsets, starts = select_minimizers(np.frombuffer(data, np.uint8), min_length)
    ends = np.append(starts[1:] + min_length - 1, len(data))
    for offset, start, end in zip(offsets.tolist(), starts.tolist(), ends.tolist()):
        if offset not in skewed_by_offset:
            continue
        if skewed_by_offset[offset]:
            yield from (
                (offset, window_start, window_start + min_length, True)
                for window_start in range(start, end - min_length + 1)
            )
        else:
            yield offset, start, end, False


def _extend_matches(batch: pa.RecordBatch, min_length: int) -> Iterator[list]:
    """For each context, yield the union of its windows found in an earlier context at the same offset from the seed."""
    yield batch.filter(batch["context"].is_null()).select(
        ["doc_id", "start", "end"]
    ).columns
    batch = batch.drop_null()
    if not batch.num_rows:
        return
    doc_ids, starts, ends, leads = (
        batch[name].to_numpy() for name in ("doc_id", "start", "end", "lead")
    )
    lead_limit = min_length - sort_prefix_length(min_length)
    padding = bytes(min_length)
    data = np.frombuffer(
        b"".join([padding, *batch["context"].to_pylist(), padding]), np.uint8
    )
    offsets = starts + leads
    tails = ends - offsets
    seed_positions = min_length + (ends - starts).cumsum() - tails
    windows = sliding_window_view(data, min_length)
    classify_forward = _build_prefix_classifier(windows[seed_positions])
    classify_backward = _build_prefix_classifier(
        windows[seed_positions - min_length, ::-1]
    )

    corpus_order = np.lexsort((offsets, doc_ids))
    min_match_leads = np.full(len(seed_positions), lead_limit)
    max_match_leads = np.full(len(seed_positions), -1)
    for lead in range(lead_limit + 1):
        rows = corpus_order[
            ((leads >= lead) & (tails >= min_length - lead))[corpus_order]
        ]
        classes = classify_backward(lead) * len(seed_positions) + classify_forward(
            min_length - lead
        )
        duplicate_rows = rows[pd.Index(classes[rows]).duplicated()]
        min_match_leads[duplicate_rows], max_match_leads[duplicate_rows] = (
            np.minimum(min_match_leads[duplicate_rows], lead),
            lead,
        )
    yield [
        column[max_match_leads >= 0]
        for column in (
            doc_ids,
            offsets - max_match_leads,
            offsets - min_match_leads + min_length,
        )
    ]


def _build_prefix_classifier(windows: np.ndarray) -> Callable[[int], np.ndarray]:
    """Return a function that assigns the same class id to byte rows that share a prefix of a given length.

    The rows are sorted once, and their longest common prefix (LCP) array is reused for every length.
    """
    windows, width = np.ascontiguousarray(windows), windows.shape[1]
    distinct, ranks = np.unique(windows.view(f"S{width}").ravel(), return_inverse=True)
    distinct = distinct.view(np.uint8).reshape(-1, width)
    lcp = np.append(width, (distinct[1:] != distinct[:-1]).argmax(axis=1))
    return lambda length: (lcp < length).cumsum()[ranks]


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping and adjacent spans."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _remove_document_spans(
    doc_id: int, data: bytes, starts: list[int] | None, ends: list[int] | None
) -> tuple:
    spans = _merge_spans(zip(starts or (), ends or ()))
    gaps = pairwise([(0, 0), *spans, (len(data), len(data))])
    return (
        doc_id,
        len(data),
        spans,
        b"".join(data[start:end] for (_, start), (end, _) in gaps),
    )
