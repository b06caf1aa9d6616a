"""Hashes of words and word n-grams, computed on whole Arrow text columns.

Words are runs of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return.  Every hash is a function of the word sequence
alone, so equal sequences get equal hashes in any document and on any machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

STRIDE = 1 << 18  # bytes hashed at once, so that the working arrays stay small
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of the result."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE_VALUE_FOLDED = _BYTE_VALUE.copy()
_BYTE_VALUE_FOLDED[65:91] = _BYTE_VALUE[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


_POWERS = _powers(_BASE, STRIDE)
_INVERSES = _powers(_BASE_INVERSE, STRIDE)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column in a row, and where each text starts
    (one more entry than texts); NULL counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:][:len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, size: int = 8 << 20) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text column into runs of rows of about ``size`` bytes."""
    _, offsets = text_bytes(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        yield row, column.slice(row, end - row)
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray,
                fold_case: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash, first byte, end byte) of every word, and each text's first word.

    The last array has one more entry than texts.  ``fold_case`` hashes A-Z
    like a-z.
    """
    table = _BYTE_VALUE_FOLDED if fold_case else _BYTE_VALUE
    inside = ~_SEPARATOR[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    first = np.flatnonzero(inside & (~before | edge[:-1]))
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    hashes = np.empty(len(first), np.uint64)
    done = 0
    while done < len(first):
        start = first[done]
        until = max(done + 1, int(np.searchsorted(end, start + STRIDE, side="right")))
        part = data[start:end[until - 1]]
        powers, inverses = _POWERS, _INVERSES
        if len(part) > STRIDE:  # one word longer than the stride
            powers, inverses = _powers(_BASE, len(part)), _powers(_BASE_INVERSE, len(part))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(table[part] * powers[:len(part)])))
        a, b = first[done:until] - start, end[done:until] - start
        hashes[done:until] = mix((sums[b] - sums[a]) * inverses[a])
        done = until
    return hashes, first, end, np.searchsorted(first, offsets)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each position on (positions that have them)."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    total, covered, power, width = None, 0, words, 1
    while True:
        if n & width:
            total = power if total is None else _join(total, power[covered:])
            covered += width
        if covered == n:
            return total[:len(words) - n + 1]
        power = _join(power, power[width:])
        width *= 2


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    size = min(len(left), len(right))
    return mix(left[:size] * np.uint64(_BASE) + (right[:size] ^ (right[:size] >> np.uint64(31))))
