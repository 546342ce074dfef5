"""Words of whole texts as 64-bit hashes, computed on Arrow buffers.

Operators that count or compare words need their identity, not their
spelling.  ``hash_tokens`` turns a column of texts into one array of hashes
without making a Python object per word.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

# Bytes hashed at a time: small enough for the processor's cache.
WINDOW = 1 << 18
SEED = 0x9E3779B97F4A7C15
BASE = 0xD1342543DE82EF95  # odd, so that it has an inverse modulo 2**64
MASK = (1 << 64) - 1


def words_only() -> np.ndarray:
    """Byte classes in which a word is anything between ASCII white space."""
    kinds = np.ones(256, np.uint8)
    kinds[[0x20, *range(0x09, 0x0E)]] = 0
    return kinds


def words_and_symbols() -> np.ndarray:
    """Byte classes that part runs of ASCII punctuation from the words beside them."""
    kinds = words_only()
    for byte in range(0x21, 0x7F):
        if not chr(byte).isalnum():
            kinds[byte] = 2
    return kinds


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """A random value for each byte; A-Z share the values of a-z."""
    values = np.random.default_rng(20240601).integers(0, 1 << 64, 256, np.uint64, endpoint=False)
    values[65:91] = values[97:123]
    return values


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def series(base: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps)

    return series(BASE), series(pow(BASE, -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (one to one)."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(SEED)
    values ^= values >> np.uint64(29)
    values *= np.uint64(BASE)
    return values ^ (values >> np.uint64(32))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column, and where each text begins (and the last ends)."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), offsets


def hash_tokens(column: pa.Array, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of a text column, and each text's bounds in them.

    A token is a longest run of bytes of one class above 0 within one text.
    A-Z count as a-z.  NULL and empty texts have no tokens.  Token ``i`` of
    text ``t`` is ``hashes[bounds[t] + i]``.
    """
    data, offsets = text_buffer(column)
    at, end, size = int(offsets[0]), int(offsets[-1]), WINDOW
    hashes, begins = [], []
    letters = _letters()
    while at < end:
        stop = min(at + size, end)
        classes = kinds[data[at:stop]]
        if stop < end:  # end the window behind white space, so that it cuts no word
            gap = len(classes) - int(np.argmin(classes[::-1])) if not classes.all() else 0
            if not gap:
                size *= 2
                continue
            stop = at + gap
            classes = classes[:gap]
        firsts = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, stop)] - at
        changed = np.empty(len(classes) + 1, bool)
        changed[0] = changed[-1] = True
        np.not_equal(classes[1:], classes[:-1], out=changed[1:-1])
        changed[firsts] = True
        edges = np.flatnonzero(changed)
        starts, stops = edges[:-1], edges[1:]
        real = classes[starts] > 0
        starts, stops = starts[real], stops[real]
        up, down = _powers(max(size, WINDOW))
        sums = np.zeros(len(classes) + 1, np.uint64)
        np.cumsum(letters[data[at:stop]] * up[:len(classes)], out=sums[1:])
        hashes.append(mix((sums[stops] - sums[starts]) * down[starts]))
        begins.append(starts + at)
        at, size = stop, WINDOW
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(begins), offsets)


def following(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` neighbouring tokens, by its first token."""
    runs = hashes.copy()
    for step in range(1, width):
        runs = mix(runs[:-1]) + hashes[step:]
    return runs
