"""Words of whole texts as arrays of 64-bit hashes, in numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Hashes depend on the word alone, so they agree
between tasks, machines and runs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

SEPARATORS = b" \t\n\x0b\x0c\r"
# Bytes hashed at once: bounds the working memory of a task.
PIECE_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_IS_SEPARATOR = np.zeros(256, bool)
_IS_SEPARATOR[list(SEPARATORS)] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE_VALUES[_IS_SEPARATOR] = 0
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS = _powers(_BASE, PIECE_BYTES + 1)
_INVERSES = _powers(pow(_BASE, -1, 1 << 64), PIECE_BYTES + 1)


def _hash_piece(data: bytes, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start offset of every word of ``data``, which ends in a separator."""
    n = len(data)
    powers, inverses = _POWERS, _INVERSES
    if n > PIECE_BYTES:                       # one word longer than a piece
        powers, inverses = _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)
    codes = np.frombuffer(data, np.uint8)
    gaps = np.concatenate([[True], _IS_SEPARATOR[codes]])
    edges = np.flatnonzero(gaps[1:] != gaps[:-1])
    starts, ends = edges[0::2], edges[1::2]
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values[codes] * powers[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts]), starts


def _pieces(data: bytes) -> Iterator[tuple[int, bytes]]:
    """Cut ``data`` after separators into pieces of bounded size."""
    at = 0
    while at < len(data):
        end = min(at + PIECE_BYTES, len(data))
        if end < len(data):
            back = max(data.rfind(bytes([s]), at, end) for s in SEPARATORS)
            if back < 0:
                ahead = [p for s in SEPARATORS if (p := data.find(bytes([s]), end)) >= 0]
                back = min(ahead)
            end = back + 1
        yield at, data[at:end]
        at = end


def word_hashes(texts: Sequence[str | None], fold_case: bool = False
                ) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all ``texts`` in order, and where each text's begin.

    Text ``i`` has ``hashes[bounds[i]:bounds[i + 1]]``. NULL and blank texts
    have none. ``fold_case`` treats A-Z as a-z and leaves other letters alone.
    """
    coded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = b"\n".join(coded) + b"\n"
    values = _FOLDED_VALUES if fold_case else _BYTE_VALUES
    hashes, starts = [], []
    for offset, piece in _pieces(data):
        found, at = _hash_piece(piece, values)
        hashes.append(found)
        starts.append(at + offset)
    begins = np.cumsum([0] + [len(c) + 1 for c in coded])
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), begins)


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` words, by its first word."""
    if len(hashes) < width:
        return np.zeros(0, np.uint64)
    last = len(hashes) - width + 1
    out = hashes[:last] + np.uint64(width)
    for k in range(1, width):
        out = mix(out) + hashes[k:last + k]
    return mix(out)


def shingle_set(hashes: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct shingles of one text; a shorter text is one shingle."""
    return np.unique(shingles(hashes, max(1, min(width, len(hashes)))))


def shingle_sets(texts: Sequence[str | None], width: int) -> list[np.ndarray]:
    """The shingle set of each text, with A-Z treated as a-z."""
    hashes, bounds = word_hashes(texts, fold_case=True)
    return [shingle_set(hashes[a:b], width) for a, b in zip(bounds[:-1], bounds[1:])]


def batches_of(texts: Sequence[str | None], limit: int = PIECE_BYTES) -> Iterator[slice]:
    """Slices of ``texts`` with about ``limit`` characters each, one text at least."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= limit:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))
