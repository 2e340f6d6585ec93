"""Removal of repeated byte passages by the maximal repeats of an enhanced suffix array.

Stretches of text that share an anchor (see ``repeats``) are searched with suffix arrays: suffixes
in order, with the length of the prefix that each shares with the one before. Neighbouring
suffixes with long common prefixes form intervals, nested like a tree, which a scan with a stack
finds bottom up. An interval whose occurrences have different bytes before them is a maximal
repeat; it is reported with all of its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paddock.llm import texts
from paddock.llm.frames import tasks, whole_groups
from paddock.llm.repeats import Windows, covered, repeated_spans, with_spans

def shared_prefixes(data: np.ndarray, at: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Length of the prefix that each suffix ``data[at:stop]`` shares with the one before it; 0 for the first."""
    out = np.zeros(len(at), np.int64)
    words, todo, done = texts.eights(data), np.arange(1, len(at)), 0
    most = np.minimum(stop[1:] - at[1:], stop[:-1] - at[:-1])
    while len(todo):
        left = most[todo - 1] - done
        todo, left = todo[left > 0], left[left > 0]
        differ = words[at[todo] + done] ^ words[at[todo - 1] + done]
        low = differ & (~differ + np.uint64(1))
        equal = np.where(differ == 0, 8, np.bitwise_count(low - np.uint64(1)) // 8)
        out[todo] = done + np.minimum(equal, left)
        todo, done = todo[(differ == 0) & (left > 8)], done + 8
    return out


def prefix_intervals(shared: np.ndarray, before: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Maximal repeats as ``(length, first, last)`` in the suffix order, from the shared prefixes.

    ``before`` has the byte before each suffix, -1 where its stretch begins, which differs from all.
    """
    stack: list[list[int]] = []  # length, first suffix, and the byte before all of them or -1
    lengths, lefts = [*shared.tolist(), 0], before.tolist()
    for i in range(1, len(lengths)):
        first, left = i - 1, lefts[i - 1]
        while stack and stack[-1][0] > lengths[i]:
            length, first, own = stack.pop()
            left = own if own == left else -1
            if left == -1:
                yield length, first, i - 1
        if lengths[i] >= least:
            if stack and stack[-1][0] == lengths[i]:
                stack[-1][2] = left if stack[-1][2] == left else -1
            else:
                stack.append([lengths[i], first, left])


@dataclass
class SuffixArray:
    """The suffixes of some pieces that can begin a maximal repeat, in order, and the repeats among them.

    ``row`` and ``offset`` say where in which piece a suffix begins; ``repeats`` has the length and
    the first and last suffix of each repeat.
    """

    row: np.ndarray
    offset: np.ndarray
    repeats: list[tuple[int, int, int]]

    @classmethod
    def of(cls, column: pa.Array, lists: np.ndarray, width: int) -> SuffixArray:
        """Search pieces of at least ``width`` bytes for repeats within each list."""
        data, offsets = texts.flat_bytes(column)
        sizes = np.diff(offsets) - width + 1
        owner = np.repeat(np.arange(len(sizes)), sizes)
        at = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + offsets[owner]
        # Suffixes meet in an interval only if their first bytes are equal, so they are put
        # together by a hash of these, and sorted only where a maximal repeat can begin.
        key = texts.window_hashes(data, width)[at] + texts.mix(lists.view(np.uint64))[owner]
        order = np.argsort(key)
        key, at, owner = key[order], at[order], owner[order]
        before = np.where(at > offsets[owner], data[at - 1].astype(np.int64), -1)
        edge = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        count = np.diff(np.append(edge, len(key)))
        low, high = np.minimum.reduceat(before, edge), np.maximum.reduceat(before, edge)
        pick = np.repeat((count > 1) & ((low != high) | (low == -1)), count)
        at, owner, before, group = at[pick], owner[pick], before[pick], key[pick]
        plain, groups = data.tobytes(), group.tolist()
        suffixes = [plain[a:b] for a, b in zip(at.tolist(), offsets[owner + 1].tolist(), strict=True)]
        order = np.array(sorted(range(len(at)), key=lambda i: (groups[i], suffixes[i])), np.int64)
        at, owner, before, group = at[order], owner[order], before[order], group[order]
        shared = shared_prefixes(data, at, offsets[owner + 1])
        shared[1:][group[1:] != group[:-1]] = 0
        return cls(owner, at - offsets[owner], list(prefix_intervals(shared, before, width)))


def maximal_repeats(pieces: DataFrame, width: int) -> DataFrame:
    """``length, docs, starts``: repeats of at least ``width`` bytes among the pieces of each list.

    ``pieces`` has ``list, doc_id, start, piece``; every repeat comes with all its occurrences. A
    repeat is maximal within its pieces: a longer one shows up once for each of its anchors.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, starts, found in _arrays(batches, width):
            for length, first, last in found.repeats:
                place = slice(first, last + 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([length], pa.int32()),
                        pa.array([docs[place]], pa.list_(pa.int64())),
                        pa.array([starts[place]], pa.list_(pa.int32())),
                    ],
                    ["length", "docs", "starts"],
                )

    return _by_list(pieces).mapInArrow(run, "length int, docs array<long>, starts array<int>")


def _by_list(pieces: DataFrame) -> DataFrame:
    return pieces.repartition(tasks(pieces.sparkSession), "list").sortWithinPartitions("list")


def _arrays(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, SuffixArray]]:
    """Suffix arrays of a partition's lists, with the document and start of each suffix."""
    for batch in whole_groups(batches, "list", 20_000):
        found = SuffixArray.of(batch.column("piece"), batch.column("list").to_numpy(), width)
        starts = batch.column("start").to_numpy()[found.row] + found.offset
        yield batch.column("doc_id").to_numpy()[found.row], starts.astype(np.int32), found


def later_occurrences(pieces: DataFrame, width: int) -> DataFrame:
    """``doc_id, start, end``: what all occurrences of maximal repeats but the first ones cover, per piece."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, starts, found in _arrays(batches, width):
            order = np.lexsort((starts, docs))
            new = np.append(True, (np.diff(docs[order]) != 0) | (np.diff(starts[order]) != 0))[: len(order)]
            rank, reach = np.empty(len(order), np.int64), np.zeros(len(order), np.int64)
            rank[order] = np.cumsum(new)
            for length, first, last in found.repeats:
                own = rank[first : last + 1]
                part = reach[first : last + 1]
                np.maximum(part, np.where(own > own.min(), length, 0), out=part)
            # Ranges of a piece that touch become one.
            pick = np.flatnonzero(reach)
            pick = pick[np.lexsort((found.offset[pick], found.row[pick]))]
            if not len(pick):
                continue
            row, begin = found.row[pick], found.offset[pick]
            far = np.maximum.accumulate(begin + reach[pick] + (row << 32)) - (row << 32)
            first = np.append(True, (row[1:] != row[:-1]) | (begin[1:] > far[:-1]))
            last = np.append(first[1:], True)
            ends = starts[pick][first] + (far[last] - begin[first])
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs[pick][first]), pa.array(starts[pick][first]), pa.array(ends.astype(np.int32))],
                ["doc_id", "start", "end"],
            )

    return _by_list(pieces).mapInArrow(run, "doc_id long, start int, end int")


def remove_repeats(docs: DataFrame, width: int = 100) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every document.

    A byte is removed if a string of ``width`` bytes around it also starts earlier: in a document
    with a smaller ``doc_id``, or before in the same one. ``kept`` holds the remaining bytes, which
    may cut a character in two. Null texts count as empty; ``doc_id`` must name one text, and
    repeated rows of it give the same result; further columns are ignored.
    """
    windows = Windows(width, 24, words=False, within=True)
    spans = repeated_spans(docs, windows, lambda pieces: later_occurrences(pieces, width))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.chunks(batches, "text"):
            data, offsets = texts.flat(batch.column("text"))
            removed = covered(batch, offsets)
            rows = []
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                gone = removed[a:b]
                runs = int(gone[:1].sum()) + int((gone[1:] & ~gone[:-1]).sum())
                rows.append((b - a, int(gone.sum()), runs, data[a:b][~gone].tobytes()))
            columns = zip(*rows, strict=True)
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return with_spans(docs.select("doc_id", "text"), spans).mapInArrow(run, schema)
