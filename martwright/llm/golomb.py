"""Golomb-Rice coding of sorted integers (Golomb coding with a power-of-two divisor).

The deltas between n sorted random integers below u take about log2(u / n) + 1.5 bits each. All remainders are written
before all unary quotients, which takes no extra space and allows both encoding and decoding to be vectorised.
"""

from __future__ import annotations

import math
import struct

import numpy as np

_HEADER = struct.Struct("<IB")


def encode(values: np.ndarray) -> bytes:
    """Encode non-negative 64-bit integers sorted in ascending order. Duplicates are allowed."""
    deltas = np.diff(values, prepend=0)
    mean_delta = int(values[-1]) / len(values) if len(values) else 0
    remainder_bits = round(math.log2(max(mean_delta * math.log(2), 1)))
    remainders = deltas[:, None] >> np.arange(remainder_bits) & 1
    unary_ends = ((deltas >> remainder_bits) + 1).cumsum()
    quotients = np.bincount(unary_ends - 1)
    return (
        _HEADER.pack(len(values), remainder_bits)
        + np.packbits(np.append(remainders, quotients)).tobytes()
    )


def decode(encoded: bytes) -> np.ndarray:
    """Decode the output of ``encode`` into the original integers."""
    count, remainder_bits = _HEADER.unpack_from(encoded)
    bits = np.unpackbits(np.frombuffer(encoded, np.uint8)[_HEADER.size :])
    remainders = bits[: count * remainder_bits].reshape(count, remainder_bits) @ (
        1 << np.arange(remainder_bits)
    )
    quotients = np.diff(np.flatnonzero(bits[count * remainder_bits :]), prepend=-1) - 1
    return (quotients << remainder_bits | remainders).cumsum()
