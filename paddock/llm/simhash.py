"""Near-duplicate texts by SimHash fingerprints, matched through an index of their bytes.

A fingerprint has eight bytes. If two fingerprints differ in at most ``distance`` bits, at least
``8 - distance`` of their bytes are equal at their positions. A list of all fingerprints that
hold one byte value at one position would hold a 256th of the corpus, so the index is keyed by
the values at several positions at once: enough position sets are used that any
``8 - distance`` equal bytes contain a whole set. Fingerprints that meet in a list have their
equal positional bytes counted, and those that reach the guaranteed number are verified bit by
bit. Equal fingerprints are merged first; a list longer than ``BLOCK`` is dealt out as pairs of
blocks; and a task returns a spanning forest of the links it found, not the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from paddock.llm import texts
from paddock.llm.components import components, spanning_links
from paddock.llm.frames import pack, stored, tasks, unpack, whole_groups

SEED = 42
#: Fingerprints of one index list that a task compares with one another.
BLOCK = 2048
_EACH_BYTE = np.uint64(0x0101010101010101)
_LOW_BITS = np.uint64(0x7F7F7F7F7F7F7F7F)


def batch_fingerprints(column: pa.Array, shingle: int) -> np.ndarray:
    """One unsigned 64-bit fingerprint per text; zero for a text without words."""
    data, offsets = texts.flat(column)
    data = texts.lower_ascii(data)
    found = texts.words(data, offsets)
    out = np.zeros(len(offsets) - 1, np.uint64)
    if not len(found.start):
        return out
    # Leave one space after each word, so that a shingle is one slice.
    keep = texts.in_words(data)
    gaps = found.end[found.end < len(data)]
    gaps = gaps[~keep[gaps]]
    keep[gaps] = True
    data[gaps] = 32
    place = np.concatenate([[0], np.cumsum(keep)])
    start, end, plain = place[found.start], place[found.end], data[keep].tobytes()

    first, last = found.bounds[:-1], found.bounds[1:]
    count = np.where(last > first, np.maximum(last - first - shingle + 1, 1), 0)
    full = np.flatnonzero(count)
    begins = np.concatenate([[0], np.cumsum(count[full])])
    word = np.arange(begins[-1]) + np.repeat(first[full] - begins[:-1], count[full])
    upto = np.minimum(word + shingle, np.repeat(last[full], count[full])) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(plain[a:b], SEED) for a, b in zip(start[word].tolist(), end[upto].tolist(), strict=True)], np.uint64
    )
    # Bit counts: eight counters of a byte each fit in one number for up to 255 hashes.
    runs = -(-count[full] // 255)
    run_begins = np.concatenate([[0], np.cumsum(runs)])
    cuts = np.repeat(begins[:-1] - 255 * run_begins[:-1], runs) + 255 * np.arange(run_begins[-1])
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & _EACH_BYTE, cuts).view(np.uint8).reshape(-1, 8)
        ones = np.add.reduceat(sums, run_begins[:-1], axis=0, dtype=np.int64)
        bits = (2 * ones > count[full][:, None]).astype(np.uint64) << np.arange(bit, 64, 8, dtype=np.uint64)
        out[full] |= np.bitwise_or.reduce(bits, axis=1)
    return out


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id, fp``: each text's fingerprint as a signed long. A null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.chunks(batches, "text"):
            found = batch_fingerprints(batch.column("text"), shingle).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "fp"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fp long")


def position_sets(distance: int) -> list[tuple[int, ...]]:
    """Sets of byte positions such that any ``8 - distance`` positions contain one of them whole."""
    least = 8 - distance
    if least < 1:
        raise ValueError("fingerprints that differ in eight or more bits need not share a byte")
    sets = list(combinations(range(8), max(1, least - 1)))
    uncovered = [set(x) for x in combinations(range(8), least)]
    kept: list[tuple[int, ...]] = []
    while uncovered:
        best = max(sets, key=lambda g: sum(set(g) <= x for x in uncovered))
        kept.append(best)
        uncovered = [x for x in uncovered if not set(best) <= x]
    return kept


def _compare(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    for batch in whole_groups(batches, "list"):
        group, fp, node = (batch.column(c).to_numpy() for c in ("list", "fp", "node"))
        fp = fp.view(np.uint64)
        links: list[tuple[np.ndarray, np.ndarray]] = []
        waiting, step = 0, 1
        at = np.flatnonzero(group[1:] == group[:-1])
        while len(at):
            differ = fp[at] ^ fp[at + step]
            unequal = np.bitwise_count((((differ & _LOW_BITS) + _LOW_BITS) | differ) & ~_LOW_BITS)
            met = unequal <= distance  # that is, at least 8 - distance equal positional bytes
            near = at[met][np.bitwise_count(differ[met]) <= distance]
            if len(near):
                links.append((node[near], node[near + step]))
                waiting += len(near)
            if waiting > 1_000_000:
                links = [spanning_links(*(np.concatenate(x) for x in zip(*links, strict=True)))]
                waiting = 0
            step += 1
            at = at[at + step < len(group)]
            at = at[group[at] == group[at + step]]
        if links:
            src, dst = spanning_links(*(np.concatenate(x) for x in zip(*links, strict=True)))
            yield pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst)], ["src", "dst"])


def links(classes: DataFrame, distance: int = 4) -> DataFrame:
    """``src, dst``: enough links between fingerprints at most ``distance`` bits apart to join them.

    ``classes`` has one row per distinct fingerprint: ``fp`` and a number ``node`` for it.
    """
    spark = classes.sparkSession
    byte = [F.shiftrightunsigned("fp", 8 * p).bitwiseAND(F.lit(255)) for p in range(8)]
    keys = []
    for number, positions in enumerate(position_sets(distance)):
        key = F.lit(number).cast("long")
        for p in positions:
            key = key * 256 + byte[p]
        keys.append(key)
    index = classes.select(F.explode(F.array(*keys)).alias("key"), "fp", "node")
    long_lists = index.groupBy("key").count().where(F.col("count") > BLOCK)
    blocks = F.coalesce(F.ceil(F.col("count") / BLOCK), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("fp"), blocks).cast("int")
    dealt = (
        index.join(long_lists, "key", "left")
        .select("key", "fp", "node", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("list"), "fp", "node")
    )
    return (
        dealt.repartition(tasks(spark), "list")
        .sortWithinPartitions("list")
        .mapInArrow(lambda batches: _compare(batches, distance), "src long, dst long")
    )


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    ``component_id`` is the smallest ``doc_id`` reachable over links between fingerprints at most
    ``distance`` bits apart. Empty and null texts have fingerprint zero and are linked like any
    other; repeated rows stay repeated; further columns are ignored; an empty table gives no rows.
    Fingerprints that only documents without a ``doc_id`` have link with nothing.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    classes = prints.groupBy("fp").agg(F.min("doc_id").alias("node"))
    found = components(links(classes.where(F.col("node").isNotNull()), distance))
    named = classes.join(found, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_first(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """The documents without near duplicates: of each component the one with the smallest ``doc_id`` stays.

    Of several rows with that ``doc_id`` one stays. Rows without a ``doc_id`` all stay, and nothing
    counts as a copy of them.
    """
    named = pack(docs.where(F.col("doc_id").isNotNull()), "doc_id", "text")
    first = F.when(F.col("doc_id") == F.col("component_id"), F.conv("fingerprint", 16, -10).cast("long"))
    ids = near_duplicates(named, shingle, distance).groupBy("doc_id").agg(F.count("*").alias("rows"), F.min(first).alias("fp"))
    kept = ids.where(F.col("fp").isNotNull())
    single = named.join(kept.where("rows = 1").select("doc_id"), "doc_id", "left_semi")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.chunks(batches, "text"):
            yield batch.append_column("fp", pa.array(batch_fingerprints(batch.column("text"), shingle).view(np.int64)))

    # Rows of one doc_id may differ in their text; the one that stays must be no copy of another document.
    repeated = kept.where("rows > 1").select("doc_id", "fp")
    marked = named.join(repeated.select("doc_id"), "doc_id", "left_semi")
    marked = marked.mapInArrow(run, StructType([*marked.schema.fields, StructField("fp", LongType())]))
    several = marked.join(repeated, ["doc_id", "fp"], "left_semi").dropDuplicates(["doc_id"]).drop("fp")
    return unpack(single.union(several), docs, "doc_id", "text").union(docs.where(F.col("doc_id").isNull()))
