"""Benchmark decontamination by q-gram counts in diagonal bands and banded alignment.

A benchmark item counts as leaked where a document holds it whole with few edits: at most
``rate`` times its length. By the q-gram lemma such a copy shares at least
``m - q + 1 - q * edits`` grams of ``q`` characters with the item of ``m`` characters, all on
diagonals (document position less item position) no further apart than the edits allow. Shared
grams are therefore counted in overlapping bands of diagonals, bands that reach the bound become
candidate regions, and each region is verified by an alignment limited to its band.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm import texts
from paddock.llm.frames import pack, unpack

#: Characters of a gram, at most eight: each is folded to a byte, so a gram is one 64-bit number.
GRAM = 8
#: Share of an item's characters that may be edited.
RATE = 0.1
#: Characters of benchmark text that go out to the tasks at a time; more items make more blocks.
BLOCK_CHARS = 4 << 20
#: Pairs of equal grams counted, and regions aligned, at a time.
PAIRS, ALIGNED = 1 << 21, 1 << 12
_SCALE = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 22
#: Added to diagonals, so that they are never negative.
_ORIGIN = 1 << 32
#: A number that is no character.
_NOTHING = 0xFFFFFFFF
_LEAKS = "doc_id long, item_id long, start int, end int, edits int"


def code_points(rows: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, A-Z in lower case and white space as a space, and the texts' offsets."""
    data = np.frombuffer("".join(rows).encode("utf-32-le", "surrogatepass"), np.uint32).copy()
    data[(data >= 65) & (data <= 90)] += 32
    data[(data >= 9) & (data <= 13)] = 32
    return data, np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int64)


def _grams(data: np.ndarray) -> np.ndarray:
    """The gram that starts at each position; the last ones run into zeros."""
    folded = (data * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8)
    return texts.eights(folded)[: len(data)] & np.uint64((1 << 8 * GRAM) - 1)


def align(items: list[np.ndarray], windows: list[np.ndarray], most: np.ndarray) -> dict[int, tuple[int, int]]:
    """Fewest edits that turn each item into a stretch of its window, and where that stretch ends.

    Items that need more than ``most`` edits are left out. All alignments run side by side, one
    character of the items at a time. Cell ``d`` of a row stands for the window position
    ``row + d - most``, so cells further off than the edits allow are not kept, and an alignment
    that has used up its edits everywhere is dropped. Cells beyond the window match nothing, which
    costs as much as leaving out the item's characters there.
    """
    sizes, lengths = np.array([len(x) for x in items]), np.array([len(x) for x in windows])
    width, longest = int((lengths - sizes + 2 * most).max()) + 1, int(sizes.max())
    item = np.zeros((len(items), longest), np.uint32)
    window = np.full((len(items), longest + width + int(most.max())), _NOTHING, np.uint32)
    for i, (x, y) in enumerate(zip(items, windows, strict=True)):
        item[i, : len(x)] = x
        window[i, most[i] : most[i] + len(y)] = y
    steps, alive, found = np.arange(width, dtype=np.int32), np.arange(len(items)), {}
    cost = np.zeros((len(items), width), np.int32)
    for row in range(longest):
        best = cost + (window[:, row : row + width] != item[:, row, None])
        np.minimum(best[:, :-1], cost[:, 1:] + 1, out=best[:, :-1])  # the window lacks the item's character
        best -= steps  # and a running minimum for characters that only the window has
        cost = np.minimum.accumulate(best, 1) + steps
        lowest = cost.min(1)
        good = lowest <= most[alive]
        for i in np.flatnonzero(good & (sizes[alive] == row + 1)):
            end = int(cost[i].argmin()) + row + 1 - int(most[alive[i]])
            found[int(alive[i])] = int(lowest[i]), min(max(end, 0), int(lengths[alive[i]]))
        stay = good & (sizes[alive] > row + 1)
        if not stay.all():
            alive, cost, item, window = alive[stay], cost[stay], item[stay], window[stay]
            if not len(alive):
                break
    return found


@dataclass
class Benchmark:
    """An index of the grams of some benchmark items."""

    ids: list[int]
    items: list[np.ndarray]
    most: np.ndarray
    least: np.ndarray
    grams: np.ndarray
    owner: np.ndarray
    place: np.ndarray
    seen: np.ndarray

    @classmethod
    def of(cls, ids: list[int], rows: list[str], rate: float) -> Benchmark:
        """Index items; an item of ``m`` characters may have ``rate * m`` edits, fewer if it is very short."""
        items = [code_points([row])[0] for row in rows]
        sizes = np.array([len(x) for x in items])
        # The bound must stay at one shared gram or more, else it would say nothing.
        most = np.minimum((rate * sizes).astype(int), (sizes - GRAM) // GRAM)
        counts = sizes - GRAM + 1
        grams = np.concatenate([_grams(x)[:n] for x, n in zip(items, counts, strict=True)])
        owner = np.repeat(np.arange(len(items)), counts)
        place = np.concatenate([np.arange(n) for n in counts])
        order = np.argsort(grams, kind="stable")
        seen = np.zeros(1 << _FILTER_BITS, bool)
        seen[(grams * _SCALE) >> np.uint64(64 - _FILTER_BITS)] = True
        return cls(ids, items, most, counts - GRAM * most, grams[order], owner[order], place[order], seen)

    def regions(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Candidate regions in the text of a batch: item number and first and last diagonal."""
        found = _grams(data)
        at = np.flatnonzero(self.seen[(found * _SCALE) >> np.uint64(64 - _FILTER_BITS)])
        first = np.searchsorted(self.grams, found[at])
        count = np.searchsorted(self.grams, found[at], "right") - first
        # Bands are twice as wide as the diagonals of one copy and start at every half of that.
        total, keys, counts = np.cumsum(count), np.zeros(0, np.int64), np.zeros(0, np.int64)
        cuts = np.searchsorted(total, np.arange(0, total[-1] if len(total) else 0, PAIRS), "right")
        for start, stop in pairwise([*cuts, len(at)]):
            size = count[start:stop]
            entry = np.arange(size.sum()) + np.repeat(first[start:stop] - np.cumsum(size) + size, size)
            item, diagonal = self.owner[entry], np.repeat(at[start:stop], size) - self.place[entry]
            band = (diagonal + _ORIGIN) // (self.most[item] + 1)
            more, times = np.unique((item.astype(np.int64) << 40) | band, return_counts=True)
            keys, place = np.unique(np.concatenate([keys, more]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, times]), len(keys)).astype(np.int64)
        behind = np.searchsorted(keys, keys + 1)
        beside = np.zeros(len(keys), np.int64)
        match = behind < len(keys)
        match[match] = keys[behind[match]] == keys[match] + 1
        beside[match] = counts[behind[match]]
        keys = keys[counts + beside >= self.least[keys >> 40]]
        item, half = keys >> 40, self.most[keys >> 40] + 1
        low = (keys & ((1 << 40) - 1)) * half - _ORIGIN
        return item, low, low + 2 * half - 1

    def matches(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Verified copies: text number, item number, start and end in the text, and edits."""
        spots, windows = [], []
        item, low, high = self.regions(data)
        for i, a, b in zip(item.tolist(), low.tolist(), high.tolist(), strict=True):
            size, most = len(self.items[i]), int(self.most[i])
            # Where texts are short, a region can touch several.
            first = int(np.searchsorted(offsets, max(a - most, 0), "right")) - 1
            last = int(np.searchsorted(offsets, min(b + size + most, len(data)), "left"))
            for row in range(first, last):
                start = max(a - most, int(offsets[row]))
                stop = min(b + size + most, int(offsets[row + 1]))
                if stop - start >= size - most:
                    spots.append((row, i, start - int(offsets[row])))
                    windows.append(data[start:stop])
        if not spots:
            return
        found = []
        for at in range(0, len(spots), ALIGNED):
            found += self._verified(spots[at : at + ALIGNED], windows[at : at + ALIGNED])
        # Neighbouring bands can show the same copy.
        before = (-1, -1, 0, 0, 0)
        for match in sorted(found):
            if match[:2] != before[:2] or match[2] >= before[3]:
                yield match
                before = match

    def _verified(self, spots: list[tuple[int, int, int]], windows: list[np.ndarray]) -> list[tuple[int, int, int, int, int]]:
        chosen, found = np.array([i for _, i, _ in spots]), []
        ends = align([self.items[i] for i in chosen], windows, self.most[chosen])
        # Read backwards from its end, a copy ends where it starts.
        numbers = list(ends)
        back = [windows[at][: ends[at][1]][::-1] for at in numbers]
        starts = align([self.items[chosen[at]][::-1] for at in numbers], back, self.most[chosen[numbers]]) if ends else {}
        for k, (_, length) in starts.items():
            row, i, base = spots[numbers[k]]
            edits, end = ends[numbers[k]]
            found.append((row, i, base + end - length, base + end, edits))
        return found


def _indexes(benchmark: DataFrame, rate: float) -> Iterator[Broadcast[Benchmark]]:
    """The benchmark's index, sent to all tasks in blocks of bounded size."""
    spark = benchmark.sparkSession
    items = benchmark.where(F.length("text") >= GRAM).select("item_id", "text")
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        if rows:
            yield spark.sparkContext.broadcast(Benchmark.of([r[0] for r in rows], [r[1] for r in rows], rate))


def _matches(batch: pa.RecordBatch, index: Benchmark) -> list[tuple[int, int, int, int, int]]:
    return list(index.matches(*code_points([text or "" for text in batch.column("text").to_pylist()])))


def leaks(docs: DataFrame, benchmark: DataFrame, rate: float = RATE) -> DataFrame:
    """``doc_id, item_id, start, end, edits``: every copy of a benchmark item in a document.

    Positions count characters of the text. Items shorter than a gram prove nothing and are left
    out, as are null ones. Null and empty texts hold no copies; repeated items and repeated
    documents each give their own rows. The benchmark goes out to all tasks in blocks of bounded
    size, one after another, so it may be of any length; documents are never shuffled.
    """
    found = None
    for shared in _indexes(benchmark, rate):
        part = _search(docs, shared)
        found = part if found is None else found.unionByName(part)
    return docs.sparkSession.createDataFrame([], _LEAKS) if found is None else found


def _search(docs: DataFrame, shared: Broadcast[Benchmark]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.chunks(batches, "text", 1 << 20):
            rows = _matches(batch, shared.value)
            if rows:
                row, item, start, end, edited = (np.array(x) for x in zip(*rows, strict=True))
                ids = [shared.value.ids[i] for i in item]
                columns = [batch.column("doc_id").take(pa.array(row)), pa.array(ids, pa.int64())]
                columns += [pa.array(x, pa.int32()) for x in (start, end, edited)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "start", "end", "edits"])

    return docs.select("doc_id", "text").mapInArrow(run, _LEAKS)


def keep_clean(docs: DataFrame, benchmark: DataFrame, rate: float = RATE) -> DataFrame:
    """The documents that hold no copy of a benchmark item, all columns as they were.

    Each row is judged by its own text, so rows without ``doc_id`` or with a repeated one need no care.
    """
    def clean(shared: Broadcast[Benchmark]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in texts.chunks(batches, "text", 1 << 20):
                keep = np.ones(len(batch), bool)
                keep[[match[0] for match in _matches(batch, shared.value)]] = False
                yield batch.filter(pa.array(keep))
        return run

    kept = pack(docs, "text")
    for shared in _indexes(benchmark, rate):
        kept = kept.mapInArrow(clean(shared), kept.schema)
    return unpack(kept, docs, "text")
