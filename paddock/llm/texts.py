"""Whole columns of text as flat NumPy arrays: byte buffers, word boundaries and word hashes.

A batch of texts is one UTF-8 buffer plus the offsets at which its texts begin, exactly as Arrow
stores it, so splitting into words and hashing them are array operations over the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at a time inside a task; one longer text makes a chunk of its own.
CHUNK_BYTES = 2 << 20

_MULTIPLIERS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)


def chunks(batches: Iterator[pa.RecordBatch], text: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of the text column, and never less than a row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        total, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < len(sizes):
            before = total[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(total, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column (null: empty) and the offsets of its texts, one more than texts."""
    return flat_bytes(pc.fill_null(column.cast(pa.large_string()), ""))


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The same for a column without nulls, text or binary."""
    texts = column if pa.types.is_large_string(column.type) else column.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Words of a batch: byte range of each, and per text the range of its words (``bounds``)."""

    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


def in_words(data: np.ndarray) -> np.ndarray:
    """Which bytes are neither space nor 0x09-0x0D."""
    return ~_SPACE[data]


def words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Maximal runs of bytes other than space and 0x09-0x0D; a word never crosses into the next text."""
    inside = in_words(data)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Words(start, end, np.searchsorted(start, offsets))


def eights(data: np.ndarray) -> np.ndarray:
    """At every position the next eight bytes as one number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))


def mix(value: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over the whole number."""
    value = (value ^ (value >> np.uint64(32))) * _MULTIPLIERS[0]
    value = (value ^ (value >> np.uint64(29))) * _MULTIPLIERS[1]
    return value ^ (value >> np.uint64(32))


def word_hashes(data: np.ndarray, found: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same in every batch."""
    lengths, at = found.end - found.start, eights(data)
    out = mix(lengths.astype(np.uint64))
    todo, done = np.arange(len(lengths)), 0
    while len(todo):
        left = lengths[todo] - done
        part = at[found.start[todo] + done] & _KEEP[np.minimum(left, 8)]
        out[todo] = mix(out[todo] ^ part)
        done += 8
        todo = todo[left > 8]
    return out


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    out, span = values, 1
    while span * 2 <= width:
        out = np.minimum(out[:-span], out[span:])
        span *= 2
    rest = width - span
    return np.minimum(out[: len(out) - rest], out[rest:]) if rest else out


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` bytes from each position; those that run past the end mean nothing."""
    at, out = eights(np.concatenate([data, np.zeros(width, np.uint8)])), np.zeros(len(data), np.uint64)
    for done in range(0, width, 8):
        part = at[done : done + len(data)]
        out = (out ^ (part & _KEEP[width - done] if width - done < 8 else part)) * _MULTIPLIERS[done // 8 % 2]
        out ^= out >> np.uint64(31)
    return out
