"""Removal of repeated word passages by relative Lempel-Ziv factors.

Documents are parsed against reference blocks, one for each anchor (see ``repeats``), that hold
the texts around it from documents with smaller ids. The parse is greedy: the longest match with
the block becomes a factor, and the next one begins behind it. A factor of at least ``width``
words is a repeat. Windows that lie across the end of a factor belong to no single factor, so they
are looked up in the block by themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm import texts
from paddock.llm.frames import pack, tasks, unpack, whole_groups
from paddock.llm.repeats import Windows, covered, repeated_spans, with_spans

_WORD = 8  # bytes of a word's hash


class ReferenceBlock:
    """Word sequences with an index of all their windows."""

    def __init__(self, width: int) -> None:
        self.width, self.rows, self.places = width * _WORD, [], {}

    def add(self, row: bytes) -> None:
        """Make a sequence part of the reference."""
        number = len(self.rows)
        self.rows.append(row)
        for at in range(0, len(row) - self.width + 1, _WORD):
            self.places.setdefault(row[at : at + self.width], (number, at))

    def factors(self, row: bytes) -> Iterator[tuple[int, int]]:
        """Word ranges of ``row`` covered by factors of at least the window's width."""
        at, last = 0, len(row) - self.width
        while at <= last:
            found = self.places.get(row[at : at + self.width])
            if found is None:
                at += _WORD
                continue
            source, place = self.rows[found[0]], found[1]
            size = self.width
            while (
                at + size < len(row)
                and row[at + size : at + size + _WORD] == source[place + size : place + size + _WORD]
            ):
                size += _WORD
            yield at // _WORD, (at + size) // _WORD
            # The next window that is not inside the factor lies across its end.
            at += size - self.width + _WORD


def _parse(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in whole_groups(batches, "list", 20_000):
        lists, docs, starts = (batch.column(c).to_numpy() for c in ("list", "doc_id", "start"))
        pieces, out = batch.column("piece").to_pylist(), []
        order = np.lexsort((starts, docs, lists))
        cuts = np.flatnonzero(np.append(True, (np.diff(lists[order]) != 0) | (np.diff(docs[order]) != 0)))
        current, block = None, ReferenceBlock(width)
        for rows in np.split(order, cuts[1:]):
            if lists[rows[0]] != current:
                current, block = lists[rows[0]], ReferenceBlock(width)
            for i in rows:
                out += [(docs[i], starts[i] + a, starts[i] + b) for a, b in block.factors(pieces[i])]
            for i in rows:
                block.add(pieces[i])
        if out:
            columns = zip(*out, strict=True)
            kinds = (pa.int64(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "start", "end"]
            )


def factor_spans(pieces: DataFrame, width: int) -> DataFrame:
    """``doc_id, start, end``: long factors of the pieces against pieces of their list from smaller ids."""
    return (
        pieces.repartition(tasks(pieces.sparkSession), "list")
        .sortWithinPartitions("list")
        .mapInArrow(lambda batches: _parse(batches, width), "doc_id long, start int, end int")
    )


def _marked(docs: DataFrame, width: int) -> DataFrame:
    windows = Windows(width, 4, words=True, within=False)
    return with_spans(docs, repeated_spans(docs, windows, lambda pieces: factor_spans(pieces, width)))


def cut_repeats(docs: DataFrame, width: int = 13) -> DataFrame:
    """The documents without the words that ``remove_repeats`` removes; all columns stay as they were.

    What stays on either side of a cut is joined by one space, and nothing else of the text
    changes. Documents of which no word is left go; a column ``n_chars`` is set anew. Rows without
    ``doc_id`` come neither before nor after others, so they stay whole and nothing is cut for them.
    """
    packed = pack(docs.where(F.col("doc_id").isNotNull()), "doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.chunks(batches, "text"):
            data, offsets = texts.flat(batch.column("text"))
            found = texts.words(data, offsets)
            gone, plain, out = covered(batch, found.bounds), data.tobytes(), batch.column("text").to_pylist()
            for i, (a, b) in enumerate(zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist(), strict=True)):
                if gone[a:b].any():
                    left = np.flatnonzero(~gone[a:b]) + a
                    runs = np.split(left, np.flatnonzero(np.diff(left) > 1) + 1) if len(left) else []
                    out[i] = b" ".join([plain[found.start[r[0]] : found.end[r[-1]]] for r in runs]).decode()
            keep = pa.array([not gone[a:b].all() or a == b for a, b in zip(found.bounds[:-1], found.bounds[1:], strict=True)])
            columns = [batch.column("doc_id"), pa.array(out, pa.string()), batch.column("rest")]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "rest"]).filter(keep)

    cut = unpack(_marked(packed, width).mapInArrow(run, packed.schema), docs, "doc_id", "text")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.union(docs.where(F.col("doc_id").isNull()))


def remove_repeats(docs: DataFrame, width: int = 13) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every document.

    A word is removed if ``width`` words around it also stand in a document with a smaller
    ``doc_id``. ``kept`` joins the remaining words with one space. Null texts count as empty;
    ``doc_id`` must name one text, and repeated rows of it give the same result; further columns
    are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.chunks(batches, "text"):
            data, offsets = texts.flat(batch.column("text"))
            found = texts.words(data, offsets)
            gone, plain, kept = covered(batch, found.bounds), data.tobytes(), []
            for a, b in zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist(), strict=True):
                left = np.flatnonzero(~gone[a:b]) + a
                spans = zip(found.start[left].tolist(), found.end[left].tolist(), strict=True)
                kept.append(b" ".join([plain[x:y] for x, y in spans]))
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[found.bounds])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(found.bounds)), pa.array(removed), pa.array(kept, pa.binary())],
                ["doc_id", "n_words", "n_removed", "kept"],
            )

    schema = "doc_id long, n_words long, n_removed long, kept binary"
    return _marked(docs.select("doc_id", "text"), width).mapInArrow(run, schema)
