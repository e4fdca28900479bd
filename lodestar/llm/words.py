"""Words and word shingles of many texts at once, as NumPy arrays.

A word is a run of bytes other than space and the control characters 9 to 13
of the text in UTF-8, with A-Z lower-cased. Words and shingles are identified
by 64-bit hashes. All functions work on one Arrow batch of texts, so a task
holds one batch at a time, however many documents it reads.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
SHINGLE_WORDS = 5

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CODES = np.where(_IS_SPACE, 0, _LOWER.astype(np.uint64) + np.uint64(1)).astype(np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offset of each text (n + 1 values).
    A null text has no bytes."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def batches_by_bytes(texts: pa.Array, most: int = 4 << 20):
    """Row ranges (start, end) of about ``most`` bytes each; a longer text has
    a range of its own."""
    ends = np.cumsum(np.diff(text_bytes(texts)[1]))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield start, end
        start = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and the number of the text it stands in."""
    if not len(data):
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    inside = ~_IS_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = offsets[:-1][np.diff(offsets) > 0]
    first[begins] = inside[begins]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    # Each word's bytes are weighted by powers of an odd base that start anew
    # at the word, so equal words hash alike wherever they stand.
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(len(data) - starts[0], dtype=np.int32) - np.repeat((starts - starts[0]).astype(np.int32), lengths)
    powers = np.cumprod(np.full(int(lengths.max()), BASE, dtype=np.uint64))
    weighted = powers[place]
    weighted *= _CODES[data[starts[0]:]]
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets)))
    return mix(np.add.reduceat(weighted, starts - starts[0])), owner


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word shingles of every text: ascending hashes of all
    texts one after another, and the offset of each text's set (n + 1 values).

    A text of fewer than ``size`` words has its whole word sequence as its one
    shingle; a text without words has none."""
    data, offsets = text_bytes(texts)
    words, owner = word_hashes(data, offsets)
    n = len(texts)
    counts = np.bincount(owner, minlength=n)
    firsts = np.concatenate([[0], np.cumsum(counts)])
    if not len(words):
        return words, firsts
    padded = np.concatenate([words, np.zeros(size, dtype=np.uint64)])
    left = firsts[1:][owner] - np.arange(len(words))  # words from here to the end of the text
    hashes = np.zeros(len(words), dtype=np.uint64)
    for i in range(size):
        nxt = padded[i:i + len(words)]
        hashes = hashes * BASE + np.where(left > i, nxt, np.uint64(0))
    starts = (left >= size) | (np.arange(len(words)) == firsts[:-1][owner])
    hashes = mix(hashes[starts])
    firsts = np.concatenate([[0], np.cumsum(np.bincount(owner[starts], minlength=n))])
    for start, end in zip(firsts[:-1], firsts[1:]):
        hashes[start:end].sort()
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[firsts[:-1][np.diff(firsts) > 0]] = True
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[firsts]
