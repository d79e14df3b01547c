"""CRC-32C of many byte strings at once, in numpy.

The checksum is linear, so neighbouring words are combined in pairs, then pairs
of pairs, with one table of shifts for each level.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import numpy as np

POLYNOMIAL = 0x82F63B78
MASK_DELTA = 0xA282EAD8


def _apply(tables: np.ndarray, x: np.ndarray) -> np.ndarray:
    return (tables[0][x & 255] ^ tables[1][(x >> 8) & 255] ^ tables[2][(x >> 16) & 255] ^ tables[3][x >> 24])


def _tables(columns: np.ndarray) -> np.ndarray:
    """Images of all bytes at the four places, from the images of the 32 bits."""
    out = np.zeros((4, 256), np.uint32)
    for place in range(4):
        for bit in range(8):
            has = (np.arange(256) >> bit) & 1 == 1
            out[place][has] ^= columns[8 * place + bit]
    return out


@lru_cache(maxsize=64)
def _shift(level: int) -> np.ndarray:
    """Tables that move a checksum past ``2 ** level`` words of zeros."""
    bits = np.uint32(1) << np.arange(32, dtype=np.uint32)
    if level:
        half = _shift(level - 1)
        return _tables(_apply(half, _apply(half, bits)))
    for _ in range(32):
        bits = (bits >> np.uint32(1)) ^ np.where(bits & np.uint32(1), np.uint32(POLYNOMIAL), np.uint32(0))
    return _tables(bits)


def crc32c(parts: Sequence[bytes]) -> np.ndarray:
    """CRC-32C of each byte string, which must have four bytes or more."""
    if not parts:
        return np.zeros(0, np.uint32)
    sizes = np.array([len(p) for p in parts])
    if sizes.min() < 4:
        raise ValueError("checksums are for strings of four bytes or more")
    pads = -sizes % 4                            # zeros in front change nothing
    counts = (sizes + pads) // 4
    flipped = [b"\0" * pad + bytes(255 - b for b in p[:4]) + p[4:] for pad, p in zip(pads, parts)]
    values = np.frombuffer(b"".join(flipped), "<u4")
    level = 0
    while counts.max() > 1:
        pairs = (counts + 1) // 2
        ends, new_ends = np.cumsum(counts), np.cumsum(2 * pairs)
        even = np.zeros(new_ends[-1], np.uint32)
        even[np.arange(len(values)) + np.repeat(new_ends - ends, counts)] = values
        values = _apply(_shift(level), even[0::2]) ^ even[1::2]
        counts, level = pairs, level + 1
    return ~_apply(_shift(0), values)


def masked(crc: np.ndarray) -> np.ndarray:
    """Checksums as record files store them: rotated and moved by a constant."""
    crc = crc.astype(np.uint32)
    return ((crc >> np.uint32(15)) | (crc << np.uint32(17))) + np.uint32(MASK_DELTA)
