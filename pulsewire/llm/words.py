"""Words of many texts at once, in numpy: boundaries, hashes and duplicate n-grams.

Texts stay in the UTF-8 buffer in which Arrow delivers them.  A word is a run of
bytes other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at a time; a longer text is handled alone.
SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_BYTE_VALUES = np.random.default_rng(20170523).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_STEP = np.uint64(0xD1342543DE82EF95)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds at most ``limit`` text bytes, or a single row."""
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0), dtype=np.int64)
        ends = np.cumsum(sizes)
        start, before = 0, 0
        while start < len(ends):
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start, before = stop, int(ends[stop - 1])


def text_bytes(column: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its rows; nulls are empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    if pa.types.is_large_string(column.type):
        kind = np.int64
    else:
        column, kind = column.cast(pa.string()), np.int32
    _, offsets, data = column.buffers()
    if offsets is None or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, kind, len(column) + 1, column.offset * np.dtype(kind).itemsize).astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    return (_LOWER[data] if lower else data), offsets - offsets[0]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty byte span; spans are sorted and do not overlap."""
    out = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        stop = max(done + 1, int(np.searchsorted(ends, starts[done] + SLICE_BYTES, "right")))
        lengths = ends[done:stop] - starts[done:stop]
        first = np.cumsum(lengths) - lengths
        place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
        powers = np.full(int(lengths.max()), _BASE)
        powers[0] = 1
        powers = np.cumprod(powers, dtype=np.uint64)
        values = _BYTE_VALUES[data[place + np.repeat(starts[done:stop], lengths)]] * powers[place]
        out[done:stop] = mix(np.add.reduceat(values, first) + lengths.astype(np.uint64))
        done = stop
    return out


@dataclass
class Words:
    """Words of a batch: byte span, row and hash of each, in order."""

    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    hashes: np.ndarray


def is_word_byte(data: np.ndarray) -> np.ndarray:
    return ~_SPACE[data]


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """All words of the rows that ``offsets`` delimits."""
    inside = is_word_byte(data)
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    filled = offsets[1:] > offsets[:-1]
    before[offsets[:-1][filled]] = False
    after[offsets[1:][filled] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return Words(starts, ends, np.searchsorted(offsets, starts, "right") - 1, hash_spans(data, starts, ends))


def ngram_hashes(words: Words, lengths: tuple[int, ...]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length, ascending: the length, the first word of every n-gram and its hash.

    The hashes roll from one length to the next: each step adds one word.
    """
    rolled, have = words.hashes, 1
    for n in sorted(lengths):
        while have < n:
            rolled = rolled[:-1] * _WORD_STEP + words.hashes[have:] if len(rolled) else rolled
            have += 1
        at = np.flatnonzero(words.row[: len(rolled)] == words.row[n - 1 :]) if len(rolled) else np.zeros(0, np.int64)
        yield n, at, mix(rolled[at])


def repeated(keys: np.ndarray, rows: np.ndarray, first: bool) -> np.ndarray:
    """Which keys occur twice or more in their row; the earliest of them only if ``first``."""
    flags = np.zeros(len(keys), bool)
    if len(keys) < 2:
        return flags
    keys = mix(keys ^ (rows.astype(np.uint64) * _BASE))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    flags[order[1:][same]] = True
    flags[order[:-1][same]] = True
    if not first:
        joined = np.concatenate([[False], same])
        groups = np.flatnonzero(~joined)
        flags[np.minimum.reduceat(order, groups)] = False
    return flags


def covered(at: np.ndarray, n: int, total: int) -> np.ndarray:
    """Which of ``total`` words lie in an n-gram that starts at one of ``at``."""
    edges = np.bincount(at, minlength=total + n)[: total + n] - np.bincount(at + n, minlength=total + n)[: total + n]
    return np.cumsum(edges)[:total] > 0


def per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of ``flags`` (one for each byte) over every row."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]
