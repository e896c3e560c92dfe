"""Byte-pair encoding (BPE) and decoding that exactly matches the ``tokenizers`` library.

Long texts are encoded by tree concatenation. A text is repeatedly halved into leaf chunks, even mid-word or
mid-character, so splitting does not depend on whitespace. Leaves are encoded in parallel and then merged pairwise.
Each merge re-encodes an expanding window around the chunk boundary until the tokens at both edges are unchanged.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
)

from martwright.llm.tasks import MemoCache, map_batches, map_columns, decode_strings
from martwright.llm.vocabulary import (
    BOUNDARY,
    BYTE_ALPHABET,
    SHORT_PIECE_LENGTH,
    SharedTokenizer,
    Vocabulary,
)

LEAF_BYTES = 2**15

_PIECE_CACHE_SIZE = 500_000
_WINDOW_GROWTH = 4

# A stream holds pre-tokenized pieces as UTF-8. Bytes invalid in UTF-8 delimit pieces and prefix special token ids.
_END, _SPECIAL = b"\xff", b"\xfe"
_END_TEXT, _SPECIAL_TEXT = (
    marker.decode(errors="surrogateescape") for marker in (_END, _SPECIAL)
)


class Codec:
    """Per-task BPE encoder and decoder. Token sequences are ``array``s with a ``BOUNDARY`` after each piece."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._encoded = MemoCache(self._encode_piece, _PIECE_CACHE_SIZE)
        self._separator, self._spellings = _spellings(vocabulary)

    def stream(self, text: str) -> bytes:
        """Normalise and pre-tokenize text into a delimited byte stream that can be split into chunks."""
        vocabulary, pieces = self._vocabulary, []
        for plain_text, special_token in vocabulary.sections(text):
            pieces += vocabulary.pieces(vocabulary.normalise(plain_text))
            pieces.append(
                special_token
                and f"{_SPECIAL_TEXT}{vocabulary.special_ids[special_token]}"
            )
        return _END_TEXT.join(pieces).encode(errors="surrogateescape")

    def encode(self, stream: bytes) -> array:
        """Encode a stream, or one of its ``leaves``, into tokens."""
        *pieces, partial_piece = stream.split(_END)
        encode_fn = (
            self._encoded.__getitem__
            if max(map(len, pieces), default=0) <= SHORT_PIECE_LENGTH
            else self._encode_any
        )
        tokens = array("i", b"".join(map(encode_fn, pieces)))
        tokens.extend(
            self._vocabulary.merge(
                self._vocabulary.spell(partial_piece, ends_piece=False)
            )
        )
        return tokens

    def concatenate(self, left: array, right: array) -> array:
        """Merge the tokens of two adjacent chunks as if they had been encoded together.

        A token sequence is the correct encoding of its bytes if and only if every adjacent pair is. Once re-encoding
        a window leaves its first and last tokens unchanged, all pairs are valid and nothing outside it can change.
        The window only expands on a side whose edge token does not match yet.
        """
        left_size = right_size = 1
        while left and right:
            left_tail = left[-left_size:]
            right_head = right[:right_size]
            window = self._vocabulary.merge(
                self._vocabulary.unmerge(left_tail + right_head)
            )
            left_matches = left_size >= len(left) or window[0] == left_tail[0]
            right_matches = right_size >= len(right) or window[-1] == right_head[-1]
            if left_matches and right_matches:
                return left[:-left_size] + array("i", window) + right[right_size:]
            left_size *= 1 if left_matches else _WINDOW_GROWTH
            right_size *= 1 if right_matches else _WINDOW_GROWTH
        return left + right

    def join(self, chunks: Sequence[array]) -> array:
        """Merge consecutive encoded chunks with ``concatenate``, using a balanced tree reduction."""
        if len(chunks) == 1:
            return chunks[0]
        return self.concatenate(
            self.join(chunks[: len(chunks) // 2]), self.join(chunks[len(chunks) // 2 :])
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text. Null lists are treated as empty; null or unknown ids are skipped."""
        tokens = ids.flatten().fill_null(-1).to_numpy()
        is_known = (tokens >= 0) & (tokens < len(self._spellings))
        raw_offsets = np.append(0, ids.value_lengths().fill_null(0).to_numpy().cumsum())
        offsets = raw_offsets - np.flatnonzero(~is_known).searchsorted(raw_offsets)
        token_bytes = pa.LargeListArray.from_arrays(
            offsets, self._spellings.take(tokens[is_known])
        )
        return decode_strings(
            pc.binary_join(token_bytes, pa.scalar(self._separator, pa.large_binary()))
        )

    def _encode_any(self, piece: bytes) -> bytes:
        """Encode a piece of any length, caching only short pieces to bound memory use."""
        return (
            self._encoded[piece]
            if len(piece) <= SHORT_PIECE_LENGTH
            else self._encode_piece(piece)
        )

    def _encode_piece(self, piece: bytes) -> bytes:
        vocabulary = self._vocabulary
        tokens = (
            [int(piece[1:])]
            if piece.startswith(_SPECIAL)
            else vocabulary.merge(vocabulary.spell(piece))
        )
        return array("i", [*tokens, BOUNDARY]).tobytes()


def leaves(stream: bytes, leaf_bytes: int) -> list[bytes]:
    """Split a stream into chunks of up to about ``leaf_bytes``, never inside a special token or just before a delimiter."""
    num_leaves = 1 << (max(len(stream) - 1, 0) // leaf_bytes).bit_length()
    offsets = [0]
    for index in range(1, num_leaves):
        offset = len(stream) * index // num_leaves
        is_in_special = stream.rfind(_SPECIAL, offsets[-1], offset) > stream.rfind(
            _END, offsets[-1], offset
        )
        if is_in_special or stream.startswith(_END, offset):
            offset = stream.index(_END, offset) + 1
        if offsets[-1] < offset < len(stream):
            offsets.append(offset)
    return [stream[start:end] for start, end in pairwise([*offsets, len(stream)])]


def _spellings(vocabulary: Vocabulary) -> tuple[bytes, pa.Array]:
    """Return the token separator and id-to-bytes lookup table. Without a decoder, raw token strings are used."""
    char_to_byte = {character: byte for byte, character in enumerate(BYTE_ALPHABET)}
    id_to_bytes = {
        token_id: (
            bytes(map(char_to_byte.__getitem__, token))
            if vocabulary.has_decoder
            else token.encode()
        )
        for token, token_id in vocabulary.ids.items()
        if token not in vocabulary.special_ids
    }
    id_to_bytes |= {
        token_id: token.encode() for token, token_id in vocabulary.special_ids.items()
    }
    lookup_table = [
        id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
    ]
    return b"" if vocabulary.has_decoder else b" ", pa.array(
        lookup_table, pa.large_binary()
    )


def encode_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    with_decoded: bool = False,
    leaf_bytes: int = LEAF_BYTES,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return each row's ``doc_id`` and the token ``ids`` of its full text, without adding BOS or EOS tokens.

    ``tokenizer`` is a JSON file path (see ``SharedTokenizer``). Special token strings in the text map to their ids.
    ``with_decoded`` adds the round-tripped text as ``decoded``, avoiding a second pass with ``decode_documents``.

    Texts up to ``leaf_bytes`` are encoded without a shuffle. Longer texts are split across tasks and returned last;
    this does not affect their ids. Null and empty texts produce no ids. Duplicate rows and null ``doc_id`` values are
    preserved, and empty input returns no rows. Other columns are dropped unless in ``carried`` (maps are unsupported).
    """
    if leaf_bytes < 1:
        raise ValueError(f"leaf_bytes must be positive, not {leaf_bytes}")
    shared_tokenizer = SharedTokenizer(docs.sparkSession, tokenizer, Codec)

    def build_output(labels: pa.Array, sequences: Sequence[array]) -> list:
        token_arrays = (np.frombuffer(sequence, np.int32) for sequence in sequences)
        ids = pa.array(
            [tokens[tokens != BOUNDARY] for tokens in token_arrays],
            pa.list_(pa.int32()),
        )
        return (
            [labels, ids, shared_tokenizer.tool.decode(ids)]
            if with_decoded
            else [labels, ids]
        )

    def encode_short_texts(batch: pa.RecordBatch) -> Iterator[list]:
        yield build_output(
            batch["label"],
            [
                shared_tokenizer.tool.encode(shared_tokenizer.tool.stream(text))
                for text in decode_strings(batch["text"])
            ],
        )

    def merge_leaves(batch: pa.RecordBatch) -> Iterator[list]:
        chunks_per_doc = (
            [array("i", leaf) for leaf in doc_leaves]
            for doc_leaves in batch["leaves"].to_pylist()
        )
        yield build_output(
            batch["label"],
            [shared_tokenizer.tool.join(chunks) for chunks in chunks_per_doc],
        )

    texts = docs.select(
        struct(col("doc_id").cast("long").alias("doc_id"), *carried).alias("label"),
        "text",
    )
    is_long = coalesce(octet_length("text"), lit(0)) > leaf_bytes
    schema = f"{_get_label_ddl(texts)}, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    leaves_df = _encode_leaves(texts.filter(is_long), shared_tokenizer, leaf_bytes)
    encoded_df = map_batches(texts.filter(~is_long), encode_short_texts, schema).union(
        map_batches(leaves_df, merge_leaves, schema)
    )
    return encoded_df.select("label.*", *encoded_df.columns[1:])


def _get_label_ddl(texts: DataFrame) -> str:
    return texts.select("label").schema.toNullable().toDDL()


def _encode_leaves(
    texts: DataFrame, shared_tokenizer: SharedTokenizer[Codec], leaf_bytes: int
) -> DataFrame:
    """Split each text into chunks, encode them in parallel and collect the results in order as ``leaves``."""

    def split_texts(batch: pa.RecordBatch) -> Iterator[Iterator[tuple]]:
        rows = []
        for label, digest, text in zip(
            batch["label"].to_pylist(),
            decode_strings(batch["digest"]),
            decode_strings(batch["text"]),
        ):
            chunks = leaves(shared_tokenizer.tool.stream(text), leaf_bytes)
            rows += [
                (label, digest, index, chunk) for index, chunk in enumerate(chunks)
            ]
        yield zip(*rows)

    def encode_chunks(batch: pa.RecordBatch) -> Iterator[list]:
        *metadata_cols, chunks = batch.columns
        yield [
            *metadata_cols,
            [
                shared_tokenizer.tool.encode(chunk).tobytes()
                for chunk in chunks.to_pylist()
            ],
        ]

    # The digest distinguishes texts that share an id. Duplicate rows are counted and encoded only once.
    hashed_df = texts.select("label", sha2("text", 256).alias("digest"), "text")
    key_ddl = f"{_get_label_ddl(texts)}, digest string"
    chunks_df = map_batches(
        hashed_df, split_texts, f"{key_ddl}, number int, leaf binary"
    )
    shuffled_df = (
        chunks_df.groupBy(*chunks_df.columns)
        .count()
        .select("label", "digest", "count", "number", "leaf")
    )
    encoded_df = map_batches(
        shuffled_df, encode_chunks, f"{key_ddl}, copies long, number int, leaf binary"
    )
    sorted_leaves = sort_array(collect_list(struct("number", "leaf")))["leaf"]
    leaves_df = encoded_df.groupBy("label", "digest", "copies").agg(
        sorted_leaves.alias("leaves")
    )
    return leaves_df.withColumn("copy", explode(F.sequence(lit(1), "copies"))).select(
        "label", "leaves"
    )


def decode_documents(
    df: DataFrame, tokenizer: str | None = None, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``keep_cols`` and the text ``decoded`` from its ``ids``, including special tokens.

    Null or empty lists decode to an empty string, and null or unknown ids are skipped. Duplicate rows are preserved,
    and empty input returns no rows. The result overwrites any ``decoded`` column in ``keep_cols``.
    """
    shared_tokenizer = SharedTokenizer(df.sparkSession, tokenizer, Codec)
    return map_columns(
        df,
        ["ids"],
        lambda ids: [shared_tokenizer.tool.decode(ids)],
        "decoded string",
        keep_cols,
    )
