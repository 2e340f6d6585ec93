"""Finding text windows that also start earlier, in any document, without comparing all windows.

A window is a fixed number of neighbouring symbols, bytes or words. Every window has an anchor:
the gram inside it whose hash is lowest. Equal windows have equal anchors, and neighbouring
windows mostly share theirs, so the run of windows around one anchor, a *stretch*, is handled as
one piece:

1. Tasks cut their texts into stretches, keep the first of equal ones and send the rest of the
   first ones on, dealt by the hash of the anchor. What is equal to an earlier stretch is a repeat
   as a whole.
2. Anchors that still have different stretches may share single windows. Only there are the texts
   of the stretches fetched and compared, by the method that the caller brings.
3. An anchor with more than ``MOST`` different stretches would not fit one task; its windows are
   compared one by one with a grouped minimum, which is exact and combines before the exchange.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm import texts
from paddock.llm.frames import stored, tasks, whole_groups

#: Different stretches of one anchor that are compared in one task.
MOST = 4096
_BLOCK = 1 << 16
#: Text whose equal stretches are merged before the exchange.
_DEALT_BYTES = 4 << 20
_FACTORS = texts.mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


@dataclass(frozen=True)
class Windows:
    """What counts as a window and as earlier: ``within`` admits an earlier start in the same document."""

    width: int
    gram: int
    words: bool
    within: bool

    def symbols(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The symbols of a batch, bytes or word hashes, and the range of each text."""
        data, offsets = texts.flat(column)
        if not self.words:
            return data, offsets
        found = texts.words(data, offsets)
        return texts.word_hashes(data, found), found.bounds

    def _gram_hashes(self, symbols: np.ndarray, size: int) -> np.ndarray:
        """Hash of the gram at each of the first ``size`` positions; the high bits are well mixed."""
        out = np.zeros(size, np.uint64)
        step, source = (1, symbols) if self.words else (8, texts.eights(symbols))
        for k in range(0, self.gram, step):
            out += source[k : k + size] * _FACTORS[k]
        return out ^ (out >> np.uint64(29))

    def stretches(self, symbols: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Stretches of a batch: first window, number of windows and anchor hash."""
        total = len(symbols) - self.width + 1
        if total <= 0:
            return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
        place, low = np.uint64((1 << 20) - 1), self.width - self.gram + 1
        anchor, value = np.empty(total, np.int64), np.empty(total, np.uint64)
        for start in range(0, total, _BLOCK):
            size = min(_BLOCK, total - start)
            grams = self._gram_hashes(symbols[start : start + size + self.width + 7], size + low - 1)
            grams *= _FACTORS[0]
            best = texts.lowest((grams & ~place) | np.arange(len(grams), dtype=np.uint64), low)
            at = (best & place).astype(np.int64)
            anchor[start : start + size], value[start : start + size] = at + start, grams[at]
        inside = np.zeros(len(symbols) + 2, np.int8)
        full = np.diff(bounds) >= self.width
        inside[bounds[:-1][full]] += 1
        inside[bounds[1:][full] - self.width + 1] -= 1
        inside = np.cumsum(inside[:total], dtype=np.int8).astype(bool)
        cut = np.ones(total + 1, bool)
        cut[1:-1] = (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1])
        edges = np.flatnonzero(cut)
        good = inside[edges[:-1]]
        return edges[:-1][good], np.diff(edges)[good], value[edges[:-1][good]]


def _not_first(same: np.ndarray, docs: np.ndarray, starts: np.ndarray, within: bool) -> np.ndarray:
    """Which rows, sorted by class, document and start, come later than the first row of their class."""
    first = np.flatnonzero(~same)
    of = first[np.cumsum(~same) - 1]
    return (docs != docs[of]) | (within & (starts != starts[of]))


def _same(*columns: np.ndarray) -> np.ndarray:
    """Which rows equal the row before in all columns."""
    out = np.zeros(len(columns[0]), bool)
    out[1:] = np.logical_and.reduce([c[1:] == c[:-1] for c in columns]) if len(out) else True
    return out


_DEALT = "bucket int, anchors array<long>, digests array<long>, docs array<long>, starts array<int>, counts array<int>"


def _lists(names: list[str], heads: list[pa.Array], cuts: np.ndarray, columns: list[np.ndarray]) -> pa.RecordBatch:
    ends = pa.array(cuts.astype(np.int32))
    return pa.RecordBatch.from_arrays(heads + [pa.ListArray.from_arrays(ends, pa.array(c)) for c in columns], names)


def _deal(batches: Iterator[pa.RecordBatch], windows: Windows, buckets: int) -> Iterator[pa.RecordBatch]:
    """Stretches by bucket. Those equal to an earlier one of the same chunk go without anchor: they are decided."""
    names = ["bucket", "anchors", "digests", "docs", "starts", "counts"]
    digest = xxhash.xxh3_64_intdigest
    for batch in texts.chunks(batches, "text", _DEALT_BYTES):
        symbols, bounds = windows.symbols(batch.column("text"))
        start, count, anchor = windows.stretches(symbols, bounds)
        if not len(start):
            continue
        plain, size = memoryview(np.ascontiguousarray(symbols)).cast("B"), symbols.itemsize
        ends = (start + count + windows.width - 1) * size
        digests = np.array(
            [digest(plain[a:b]) for a, b in zip((start * size).tolist(), ends.tolist(), strict=True)], np.uint64
        )
        text = np.searchsorted(bounds, start, "right") - 1
        docs, start = batch.column("doc_id").to_numpy()[text], (start - bounds[text]).astype(np.int32)
        # Texts of a chunk may come in any order; within a text, stretches are in order.
        order = np.argsort(docs, kind="stable")
        order = order[np.argsort(digests[order], kind="stable")]
        docs, start, count, digests, anchor = (x[order] for x in (docs, start, count, digests, anchor))
        later = _not_first(_same(digests, anchor), docs, start, windows.within)
        bucket = np.where(later, digests % np.uint64(buckets), (anchor >> np.uint64(20)) % np.uint64(buckets))
        key = 2 * bucket.astype(np.int64) + later
        order = np.argsort(key, kind="stable")
        cuts = np.flatnonzero(np.append(True, np.diff(key[order]) != 0))
        heads = key[order][cuts]
        cuts = np.append(cuts, len(order))
        columns = [anchor[order].view(np.int64), digests[order].view(np.int64)]
        columns += [docs[order], start[order], count[order].astype(np.int32)]
        for decided in (False, True):
            rows = np.flatnonzero(heads % 2 == decided)
            if len(rows):
                pick = np.concatenate([np.arange(cuts[r], cuts[r + 1]) for r in rows])
                ends = np.concatenate([[0], np.cumsum(cuts[rows + 1] - cuts[rows])])
                kept = [c[pick] for c in columns]
                batch_out = _lists(names, [pa.array((heads[rows] // 2).astype(np.int32))], ends, kept)
                if decided:
                    empty = pa.ListArray.from_arrays(pa.array(np.zeros(len(rows) + 1, np.int32)), pa.array([], pa.int64()))
                    batch_out = batch_out.set_column(1, "anchors", empty).set_column(2, "digests", empty)
                yield batch_out


_DECIDED = "repeated boolean, crowded boolean, anchors array<long>, docs array<long>, starts array<int>, counts array<int>"


def _decide(batches: Iterator[pa.RecordBatch], windows: Windows) -> Iterator[pa.RecordBatch]:
    """Per bucket the stretches that are repeats as a whole, and those whose windows must be compared."""
    names = ["repeated", "crowded", "anchors", "docs", "starts", "counts"]
    for batch in whole_groups(batches, "bucket", 1):
        known = np.diff(batch.column("anchors").offsets.to_numpy()) > 0
        done, open_ = batch.filter(pa.array(~known)), batch.filter(pa.array(known))
        parts = []
        if len(done):
            docs, starts, counts = (done.column(c).flatten().to_numpy() for c in ("docs", "starts", "counts"))
            parts.append((True, False, np.zeros(len(docs), np.int64), docs, starts, counts))
        if len(open_):
            anchor, digest, docs, starts, counts = (
                open_.column(c).flatten().to_numpy() for c in ("anchors", "digests", "docs", "starts", "counts")
            )
            order = np.lexsort((starts, docs, digest, anchor))
            anchor, digest, docs, starts, counts = (x[order] for x in (anchor, digest, docs, starts, counts))
            same = _same(anchor, digest)
            later = _not_first(same, docs, starts, windows.within)
            parts.append((True, False, *(x[later] for x in (anchor, docs, starts, counts))))
            # Anchors with more than one kind of stretch, and how many of their stretches are left.
            number = np.cumsum(~_same(anchor)) - 1
            kinds, left = np.bincount(number, ~same), np.bincount(number, ~later)
            mixed = ~later & (kinds[number] > 1)
            crowded = left[number] > MOST
            for flag in (False, True):
                pick = mixed & (crowded == flag)
                parts.append((False, flag, *(x[pick] for x in (anchor, docs, starts, counts))))
        for repeated, crowded, *columns in parts:
            if len(columns[0]):
                heads = [pa.array([repeated]), pa.array([crowded])]
                yield _lists(names, heads, np.array([0, len(columns[0])]), columns)


_CUT = "list long, crowded boolean, doc_id long, start int, piece binary"


def _cut(batches: Iterator[pa.RecordBatch], windows: Windows) -> Iterator[pa.RecordBatch]:
    """The symbols of the stretches asked for; of crowded anchors each window, as its hash."""
    for batch in texts.chunks(batches, "text"):
        symbols, bounds = windows.symbols(batch.column("text"))
        plain, size = memoryview(np.ascontiguousarray(symbols)).cast("B"), symbols.itemsize
        rows = []
        for doc, base, asked in zip(batch.column("doc_id").to_pylist(), bounds.tolist(), batch.column("asked"), strict=False):
            for anchor, crowded, start, count in zip(*(asked.values.field(k).to_pylist() for k in range(4)), strict=True):
                at, width = (base + start) * size, windows.width * size
                if crowded:
                    for k in range(count):
                        window = plain[at + k * size : at + k * size + width]
                        rows.append((xxhash.xxh3_64_intdigest(window) - (1 << 63), True, doc, start + k, None))
                else:
                    rows.append((anchor, False, doc, start, bytes(plain[at : at + width + (count - 1) * size])))
        if rows:
            lists, crowded, docs, starts, pieces = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(lists, pa.int64()), pa.array(crowded), pa.array(docs, pa.int64())]
                + [pa.array(starts, pa.int32()), pa.array(pieces, pa.binary())],
                ["list", "crowded", "doc_id", "start", "piece"],
            )


def repeated_spans(
    docs: DataFrame,
    windows: Windows,
    compare: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """``doc_id, start, end``: symbol ranges made of windows that also start earlier. Ranges may overlap.

    ``compare`` gets stretches ``(list, doc_id, start, piece)`` that must be compared with the
    others of their ``list``, and returns ranges of the same form as this function.
    """
    spark = docs.sparkSession
    source = docs.select("doc_id", "text").where(F.length("text") > 0)
    count = 8 * tasks(spark)
    decided = stored(
        source.mapInArrow(lambda b: _deal(b, windows, count), _DEALT)
        .repartition(tasks(spark), "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(lambda b: _decide(b, windows), _DECIDED),
        "stretches",
    )
    one = F.explode(F.arrays_zip("anchors", "docs", "starts", "counts")).alias("x")
    flat = decided.select("repeated", "crowded", one).select("repeated", "crowded", "x.*")
    end = (F.col("starts") + F.col("counts") + F.lit(windows.width - 1)).alias("end")
    whole = flat.where("repeated").select(F.col("docs").alias("doc_id"), F.col("starts").alias("start"), end)
    asked = (
        flat.where("not repeated")
        .groupBy(F.col("docs").alias("doc_id"))
        .agg(F.collect_list(F.struct("anchors", "crowded", "starts", "counts")).alias("asked"))
    )
    pieces = stored(
        source.join(asked, "doc_id").mapInArrow(lambda b: _cut(b, windows), _CUT),
        "pieces",
    )
    single = pieces.where("crowded").select("list", "doc_id", "start")
    first = single.groupBy("list").agg(F.min(F.struct("doc_id", "start")).alias("first"))
    later = F.col("doc_id") != F.col("first.doc_id")
    if windows.within:
        later = later | (F.col("start") != F.col("first.start"))
    crowded = (
        single.join(first, "list").where(later).select("doc_id", "start", (F.col("start") + windows.width).alias("end"))
    )
    return whole.unionByName(compare(pieces.where("not crowded").drop("crowded"))).unionByName(crowded)


def covered(batch: pa.RecordBatch, bounds: np.ndarray) -> np.ndarray:
    """Which symbols of a batch lie in at least one of the ranges that ``with_spans`` gave its rows."""
    change = np.zeros(bounds[-1] + 1, np.int64)
    for name, step in (("starts", 1), ("ends", -1)):
        lists = batch.column(name)
        counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
        np.add.at(change, np.repeat(bounds[:-1], counts) + lists.flatten().to_numpy(), step)
    return np.cumsum(change[:-1]) > 0


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` with its ranges as ``starts`` and ``ends`` lists, null where it has none."""
    lists = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return docs.join(lists, "doc_id", "left").select(
        *docs.columns, F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends")
    )
