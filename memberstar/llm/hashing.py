"""Hashes of words and passages of a text, computed over its bytes at once."""

from __future__ import annotations

import numpy as np

_random = np.random.default_rng(20240229)
BYTE_VALUES = _random.integers(0, 2**64, 256, np.uint64)
# An odd factor has an inverse modulo 2**64, so a passage's hash does not depend on where it stands.
FACTOR = 0x5851F42D4C957F2D
INVERSE = pow(FACTOR, -1, 2**64)

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, *range(9, 14)]] = True
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


class _Powers:
    """Powers of the factor and its inverse, as many as the longest text so far needed."""

    def __init__(self) -> None:
        self.of = self.inverse = np.ones(1, np.uint64)

    def up_to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.of) < n:
            size = 1 << n.bit_length()
            for name, factor in (("of", FACTOR), ("inverse", INVERSE)):
                steps = np.full(size, factor, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.of[:n], self.inverse[:n]


_powers = _Powers()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread a 64-bit number's information over all its bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a text start and end: runs of bytes other than ASCII white space."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~IS_SPACE[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; equal bytes have equal hashes wherever they stand."""
    powers, inverse = _powers.up_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
