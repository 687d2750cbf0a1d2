"""Words of many texts at once, as numpy arrays of 64-bit hashes.

The functions work on Arrow's contiguous UTF-8 buffer of a whole batch, a
window of bytes at a time, so memory stays flat however long one text is and
no Python object is made per word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WINDOW_BYTES = 1 << 16
_POSITIONS = 1024
_rng = np.random.default_rng(20_240_501)
_POWERS = _rng.integers(1, 1 << 63, _POSITIONS, dtype=np.uint64) | np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _table(separators: list[int], fold: bool = False) -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    if fold:
        table[65:91] += 32
    table[separators] = 0
    return table


WHITE_SPACE = [0x20, *range(0x09, 0x0E)]
#: Words are runs of bytes other than space, tab, line feed, vertical tab,
#: form feed and carriage return; case counts.
SPACED = _table([0, *WHITE_SPACE])
#: Words are runs of digits, letters and non-ASCII characters; A-Z folded.
ALPHANUMERIC = _table([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)], fold=True)


@dataclass
class Words:
    """``hashes`` of all words in order; text ``i`` has the words from
    ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def of(self, i: int) -> np.ndarray:
        return self.hashes[self.bounds[i] : self.bounds[i + 1]]


def mixed(h: np.ndarray) -> np.ndarray:
    """Well-scattered 64-bit values from values that may be close together."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(29))) * _MIX
    return h ^ (h >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of ``texts`` end to end and where each text starts
    (with the end added); a null is an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def windows(data: np.ndarray, starts: np.ndarray, table: np.ndarray):
    """Cuts ``data`` into windows that never cut a word."""
    at, n = 0, len(data)
    while at < n:
        end = min(at + WINDOW_BYTES, n)
        while end < n:
            text_start = starts[np.searchsorted(starts, end, "right") - 1]
            gaps = np.flatnonzero(table[data[at:end]] == 0)
            cut = max(text_start, at + gaps[-1] if len(gaps) else 0)
            if cut > at:
                end = cut
                break
            end = min(end + WINDOW_BYTES, n)
        yield at, end
        at = end


def hash_words(texts: pa.Array, table: np.ndarray = SPACED) -> Words:
    """Hashes of all words of ``texts``, split and folded by ``table``."""
    data, starts = text_bytes(texts)
    hashes, places = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for at, end in windows(data, starts, table):
        value = table[data[at:end]]
        inside = value != 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        borders = starts[np.searchsorted(starts, at) : np.searchsorted(starts, end)] - at
        first[borders] = inside[borders]
        word = np.flatnonzero(first)
        if not len(word):
            continue
        lengths = np.diff(word, append=len(value))
        place = np.arange(word[0], len(value)) - np.repeat(word, lengths)
        factors = _POWERS[place & (_POSITIONS - 1)]
        far = place >= _POSITIONS
        if far.any():
            factors[far] *= mixed((place[far] // _POSITIONS).astype(np.uint64)) | np.uint64(1)
        terms = factors * value[word[0] :]
        hashes.append(mixed(np.add.reduceat(terms, word - word[0])))
        places.append(word + at)
    return Words(np.concatenate(hashes), np.searchsorted(np.concatenate(places), starts))


def shingles(words: Words, size: int) -> Words:
    """Hashes of every run of ``size`` consecutive words.  A text with fewer
    words has one shingle of all its words; a text without words has none."""
    h, b = words.hashes, words.bounds
    n = np.diff(b)
    if not len(h):
        return words
    factors = _POWERS[:size]
    run = np.zeros(len(h), np.uint64)
    for j in range(min(size, len(h))):
        run[: len(h) - j] += h[j:] * factors[j]
    count = np.where(n > 0, np.maximum(n - size + 1, 1), 0)
    bounds = np.concatenate([[0], np.cumsum(count)])
    take = np.arange(bounds[-1]) + np.repeat(b[:-1] - bounds[:-1], count)
    out = run[take]
    for i in np.flatnonzero((n > 0) & (n < size)):
        out[bounds[i]] = (words.of(i) * factors[: n[i]]).sum(dtype=np.uint64) ^ np.uint64(n[i])
    return Words(mixed(out), bounds)
