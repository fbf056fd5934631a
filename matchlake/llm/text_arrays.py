"""Word tables of text columns, computed on Arrow buffers without a Python object per word.

A word is a run of bytes other than space and the control characters tab to
carriage return, so UTF-8 text can be cut byte by byte. Words, lines and
shingles are identified by 64-bit hashes: a table of a million million
different strings has about a 3 % chance of holding one collision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Odd 64-bit constants: a golden-ratio step and two mixing multipliers.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)

CHUNK_BYTES = 1 << 17


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_A
    x = (x ^ (x >> np.uint64(27))) * _MIX_B
    return x ^ (x >> np.uint64(31))


def multipliers(n: int, seed: int = 1) -> np.ndarray:
    """``n`` fixed odd 64-bit multipliers."""
    return mix(np.arange(seed, seed + n, dtype=np.uint64) * _STEP) | np.uint64(1)


@dataclass
class Texts:
    """Some consecutive texts of a column as one byte array; text ``i`` is ``data[ends[i]:ends[i + 1]]``."""

    first: int
    data: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.ends) - 1


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of whole texts of about ``chunk_bytes``; NULL reads as empty.

    A text longer than that is a chunk of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + chunk_bytes, "right")) - 1)
        yield Texts(at, raw[ends[at]: ends[to]], ends[at: to + 1] - ends[at])
        at = to


@dataclass
class Words:
    """The words of some texts in order: byte range, text number and hash of each.

    The words of text ``i`` are ``bounds[i]`` up to ``bounds[i + 1]``.
    """

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    bounds: np.ndarray
    key: np.ndarray


def word_spans(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Byte ranges of all words."""
    filled = ~_BLANK[texts.data]
    if not len(filled):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    edge = np.zeros(len(filled) + 1, bool)
    edge[texts.ends] = True
    open_before = np.concatenate(([False], filled[:-1])) & ~edge[:-1]
    open_after = np.concatenate((filled[1:], [False])) & ~edge[1:]
    return np.flatnonzero(filled & ~open_before), np.flatnonzero(filled & ~open_after) + 1


#: Mask that keeps the first 0 to 8 bytes of a little-endian 64-bit integer.
_KEEP = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each non-empty byte range.

    Ranges are read eight bytes at a time, each step taking all ranges that
    are not used up; the few over 64 bytes are hashed one by one.
    """
    size = end - start
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    eight = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    out = mix(size.astype(np.uint64) * _STEP + (eight[start] & _KEEP[np.minimum(size, 8)]))
    rest = np.flatnonzero((size > 8) & (size <= 64))
    done = 8
    while len(rest):
        block = eight[start[rest] + done] & _KEEP[np.minimum(size[rest] - done, 8)]
        out[rest] = mix(out[rest] * _STEP + block)
        done += 8
        rest = rest[size[rest] > done]
    for i in np.flatnonzero(size > 64):
        out[i] = xxhash.xxh3_64_intdigest(data[start[i]: end[i]].tobytes())
    return out


def words_of(texts: Texts, lower: bool = False) -> Words:
    """All words of ``texts``; ``lower`` folds A-Z before hashing."""
    start, end = word_spans(texts)
    text = np.searchsorted(texts.ends, start, "right") - 1
    bounds = np.searchsorted(start, texts.ends)
    data = _LOWER[texts.data] if lower else texts.data
    return Words(start, end, text, bounds, span_hashes(data, start, end))


def windows(keys: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` neighbouring keys, text borders ignored."""
    n = len(keys) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for j, m in enumerate(multipliers(size, seed=101)):
        total += keys[j: j + n] * m
    return mix(total)


def shingle_sets(texts: Texts, size: int = 5) -> list[np.ndarray]:
    """Sorted distinct shingles of ``size`` lower-cased words for each text.

    A text with fewer words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    words = words_of(texts, lower=True)
    all_runs = windows(words.key, size)
    out = []
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if b - a >= size:
            runs = np.sort(all_runs[a: b - size + 1])
            out.append(runs[np.concatenate(([True], runs[1:] != runs[:-1]))])
        elif b > a:
            short = words.key[a:b] * multipliers(b - a, seed=101)
            out.append(mix(short.sum(dtype=np.uint64, keepdims=True) + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
