"""Ranked search turned round: the queries are indexed, and every document is run past them.

For many queries over one corpus an index of the documents would be as large as the corpus. Here the
items' terms form a small inverted index that is sent to every task. Each document's term counts are
looked up in it as the document streams by, which scores it for all items at once, and each item keeps
a heap of its best documents. Only the heaps leave a task, and they are merged at the end.

Scores are whole numbers, so they don't depend on how documents are dealt to tasks.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm import texts

#: Pairs of item and term in the index that is sent to tasks, about 100 bytes each; more items go in further passes.
INDEX_PAIRS = 500_000
#: Text handled at a time, and scores worked out at a time.
TEXT_BYTES, SCORES = 2 << 20, 1 << 21

# Letters, digits and every byte beyond ASCII belong to terms; A-Z become a-z, all else becomes a space.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order: runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def _item_terms(items: DataFrame, item: str, text: str) -> DataFrame:
    """``item, term``: each item's terms, once each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.chunks(batches, "text", TEXT_BYTES):
            found = [list(set(terms(t))) for t in batch.column("text").to_pylist()]
            rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column("item").take(pa.array(rows)), pa.array([t for f in found for t in f], pa.binary())], ["item", "term"]
            )

    kind = items.schema[item].dataType.simpleString()
    chosen = items.select(F.col(f"`{item}`").alias("item"), F.col(f"`{text}`").alias("text"))
    return chosen.mapInArrow(run, f"item {kind}, term binary").distinct()


class _Index:
    """The terms of a block of items, numbered, with the numbers of the items that have each."""

    def __init__(self, pairs: list[tuple[int, bytes]]) -> None:
        self.terms = {term: i for i, term in enumerate(sorted({term for _, term in pairs}))}
        number = np.array([self.terms[term] for _, term in pairs], np.int64)
        order = np.argsort(number, kind="stable")
        self.items = np.array([item for item, _ in pairs], np.int64)[order]
        self.starts = np.searchsorted(number[order], np.arange(len(self.terms) + 1))


def _counted(docs: DataFrame, index) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all terms with repeats, and per indexed term the documents that hold it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = index.value.terms
        total, length, held = 0, 0, Counter()
        for batch in texts.chunks(batches, "text", TEXT_BYTES):
            for text in batch.column("text").to_pylist():
                found = terms(text)
                total += bool(found)
                length += len(found)
                held.update(known.keys() & set(found))
        rows = [(-2, total), (-1, length), *((known[term], n) for term, n in held.items())]
        yield pa.RecordBatch.from_pylist([{"term": t, "n": n} for t, n in rows])

    sums = docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n"))
    found = dict(map(tuple, sums.collect()))
    holding = np.array([found.get(i, 0) for i in range(len(index.value.terms))], np.int64)
    return found.get(-2, 0), found.get(-1, 0), holding


def _scores(index: _Index, weights: np.ndarray, mean: tuple[int, int], lengths: np.ndarray, rows: np.ndarray,
            found: np.ndarray, counts: np.ndarray, items: int) -> np.ndarray:
    """Scores of some documents for all items: term ``found[i]`` occurs ``counts[i]`` times in document ``rows[i]``."""
    total, length = mean
    slack = 10 + (90 * lengths * total) // length
    gains = weights[found] * ((1_000_000_000 * counts) // (1000 * counts + 8 * slack[rows]))
    sizes = index.starts[found + 1] - index.starts[found]
    places = np.arange(sizes.sum()) + np.repeat(index.starts[found] - np.cumsum(sizes) + sizes, sizes)
    cells = np.repeat(rows * items, sizes) + index.items[places]
    # Sums stay below 2**53, where doubles hold whole numbers exactly.
    return np.bincount(cells, np.repeat(gains, sizes), len(lengths) * items).reshape(-1, items)


def _best(docs: DataFrame, index, items: int, weights: np.ndarray, mean: tuple[int, int], most: int) -> DataFrame:
    """``item, doc_id, score``: the best ``most`` documents that each task saw for each item."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = index.value
        known = own.terms
        heaps: list[list[tuple]] = [[] for _ in range(items)]
        least = np.zeros(items)

        def flush(ids: list, lengths: list[int], rows: list[int], found: list[int], counts: list[int]) -> None:
            scores = _scores(own, weights, mean, *(np.array(x, np.int64) for x in (lengths, rows, found, counts)), items)
            for row, item in np.argwhere((scores >= least) & (scores > 0)).tolist():
                # Of equal scores the smaller id is better, and one without id is worst.
                entry = (int(scores[row, item]), ids[row] is not None, -(ids[row] or 0))
                heap = heaps[item]
                if len(heap) < most:
                    heapq.heappush(heap, entry)
                elif entry > heap[0]:
                    heapq.heapreplace(heap, entry)
                if len(heap) == most:
                    least[item] = heap[0][0]

        for batch in texts.chunks(batches, "text", TEXT_BYTES):
            waiting: tuple[list, ...] = ([], [], [], [], [])
            cells = 0
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                all_terms = terms(text)
                counted = Counter(all_terms)
                hits = known.keys() & counted.keys()
                if not hits:
                    continue
                ids, lengths, rows, found, counts = waiting
                rows += [len(ids)] * len(hits)
                found += [known[t] for t in hits]
                counts += [counted[t] for t in hits]
                ids.append(doc)
                lengths.append(len(all_terms))
                cells += items + sum(int(own.starts[known[t] + 1] - own.starts[known[t]]) for t in hits)
                if cells > SCORES:
                    flush(*waiting)
                    waiting, cells = ([], [], [], [], []), 0
            if waiting[0]:
                flush(*waiting)
        kept = [(i, -e[2] if e[1] else None, e[0]) for i, heap in enumerate(heaps) for e in heap]
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[n] for k in kept], pa.int64()) for n in range(3)], ["item", "doc_id", "score"]
        )

    return docs.select("doc_id", "text").mapInArrow(run, "item long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: each item's ``most`` best documents with a score above 0.

    ``docs`` has the columns ``doc_id`` (a whole number) and ``text``, ``items`` has ``item_id`` and ``text``; others are
    ignored. A term's weight falls with the number of documents that hold it, and its gain in a document
    grows with its share of that document, ever more slowly. Equal scores rank by ascending ``doc_id``,
    null last; repeated rows of a document each take a rank. Rows with the same ``item_id`` are one item with the terms
    of all. Null and empty texts have no terms and are never found.
    """
    spark = docs.sparkSession
    pairs = _item_terms(items, "item_id", "text").persist()
    blocks = max(1, math.ceil(pairs.count() / INDEX_PAIRS))
    found = []
    for block in range(blocks):
        chosen = pairs.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()
        names = list(dict.fromkeys(r["item"] for r in chosen))
        numbers = {name: i for i, name in enumerate(names)}
        index = spark.sparkContext.broadcast(_Index([(numbers[r["item"]], bytes(r["term"])) for r in chosen]))
        total, length, holding = _counted(docs, index)
        weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
        best = _best(docs, index, len(names), weights, (total, max(length, 1)), most)
        named = spark.createDataFrame(list(enumerate(names)), f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
        found.append(best.join(named, "item"))
    pairs.unpersist()
    merged = found[0]
    for more in found[1:]:
        merged = merged.unionByName(more)
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    ranked = merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("item_id", "rank", "doc_id", "score")
