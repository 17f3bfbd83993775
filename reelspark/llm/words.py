"""Words of whole texts as 64-bit hashes, computed on the bytes of an Arrow column.

A word is a run of characters other than space, tab, newline, vertical tab, form feed and carriage
return; A-Z count as a-z. Nulls and texts of spaces have no words. Distinct words share a hash with
a chance of about 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at once: small enough that the working arrays stay in the processor's caches.
PIECE = 1 << 17

_SPACE = np.zeros(256, bool)
_SPACE[list(b" \t\n\v\f\r")] = True
_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CODES[65:91] = _CODES[97:123]
_BASE = 0x9E3779B97F4A7C15
_tables: list[np.ndarray] = []


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if not _tables or len(_tables[0]) < n:
        made = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(max(n, PIECE), base, np.uint64)
            steps[0] = 1
            made.append(np.cumprod(steps))
        _tables[:] = made
    return _tables[0], _tables[1]


def _hash_piece(raw: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first bytes of the words in ``raw``; a word ends where a row starts."""
    if not len(raw):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    space = _SPACE[raw]
    after_gap, before_gap = np.ones(len(raw), bool), np.ones(len(raw), bool)
    after_gap[1:] = space[:-1]
    before_gap[:-1] = space[1:]
    inner = starts[(starts > 0) & (starts < len(raw))]
    after_gap[inner] = True
    before_gap[inner - 1] = True
    first, last = np.flatnonzero(after_gap & ~space), np.flatnonzero(before_gap & ~space)
    power, inverse = _powers(len(raw))
    total = np.cumsum(_CODES[raw] * power[: len(raw)])
    h = total[last] - np.where(first > 0, total[first - 1], np.uint64(0))
    return mix(h * inverse[first]), first


def _hash_long(raw: np.ndarray) -> np.ndarray:
    """Hashes of one long text, piece by piece, each cut at a space."""
    found, at = [], 0
    while at < len(raw):
        end = at + PIECE
        while end < len(raw):
            gaps = np.flatnonzero(_SPACE[raw[end - PIECE : end]])
            if len(gaps):
                end = end - PIECE + int(gaps[-1]) + 1
                break
            end += PIECE
        found.append(_hash_piece(raw[at:end], np.zeros(1, np.int64))[0])
        at = end
    return np.concatenate(found)


def word_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, hashes, offsets) for successive runs of rows of a string column.

    Row ``first + i`` has the hashes ``offsets[i]:offsets[i + 1]``. Every row comes once, in order.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, ends, data = texts.buffers()
    bounds = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(bounds, bounds[row] + PIECE, "right")) - 1
        if stop <= row:
            h = _hash_long(raw[bounds[row] : bounds[row + 1]])
            yield row, h, np.array([0, len(h)])
            row += 1
            continue
        starts = bounds[row : stop + 1] - bounds[row]
        h, first = _hash_piece(raw[bounds[row] : bounds[stop]], starts[:-1])
        yield row, h, np.searchsorted(first, starts)
        row = stop


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words; a shorter text counts as one run, no words as none."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    h = np.full(n, size, np.uint64)
    for j in range(size):
        h = mix(h * np.uint64(_BASE) + words[j : j + n])
    return h
