"""Near-duplicate vectors by NN-descent: a neighbour graph refined through neighbours of neighbours.

Equal vectors are merged first. Every round then lays the vectors out in fresh random orderings, in
which close vectors tend to stand side by side, and compares the neighbours of each vector with one
another, because neighbours of neighbours are often neighbours. Pairs at or above the threshold join
vectors into components. A component's own vectors then leave each other's neighbour lists, and in
an ordering only the ends of a run of them stay, so that a large tight group never hides the links
to a group beside it. Rounds go on until one joins nothing more.

Within a component links are counted in full, block against block, so that very large groups need
no longer lists and no pair leaves a task. At last a fixed sample of vectors is compared with all
others to audit the recall; if it is too low, more rounds follow.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.components import components
from paddock.llm.frames import stored, tasks, whole_groups

#: Neighbours kept for a vector.
NEIGHBOURS = 10
#: Planes whose sides order the vectors, and how far a vector looks ahead in an ordering.
PLANES, AHEAD = 62, 6
#: Vectors of one component that a task compares with as many others.
BLOCK = 1024
#: Vectors whose links are counted against all others for the audit, and the share that must be found.
AUDITED, RECALL = 1000, 0.99
#: Cosines in single precision this close to the threshold are computed again.
MARGIN = 1e-5
_PAIRS = "src long, dst long, near float"


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _pairs(src: np.ndarray, dst: np.ndarray, near: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(src), pa.array(dst), pa.array(near.astype(np.float32))], ["src", "dst", "near"]
    )


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, v, high, low``: components in double precision and two hashes of them, null where unusable.

    Null and zero vectors, those with null or non-finite components, and those whose number of
    components is not the most frequent one, are unusable.
    """
    v = F.col("v")
    good = (
        F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    )
    doubles = vectors.select("vec_id", F.transform("embedding", lambda x: x.cast("double")).alias("v"))
    doubles = doubles.select("vec_id", F.when(good, v).alias("v"))
    size = doubles.where(v.isNotNull()).groupBy(F.size(v).alias("size")).count().orderBy(F.desc("count"), "size").first()
    same = doubles.select("vec_id", F.when(F.size(v) == (size[0] if size else 0), v).alias("v"))
    hashes = (F.when(v.isNotNull(), F.xxhash64(*c)).alias(n) for c, n in (((v,), "high"), ((F.lit(1), v), "low")))
    return same.select("vec_id", "v", *hashes)


def unit_vectors(prepared: DataFrame) -> DataFrame:
    """``node, copies, high, low, unit``: distinct usable vectors, named by their smallest id and of length 1."""
    # The largest component is taken out first, so that squares neither overflow nor vanish.
    top = F.array_max(F.transform("v", F.abs))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    classes = prepared.where(F.col("v").isNotNull()).groupBy("high", "low")
    return (
        classes.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.any_value("v").alias("v"))
        .withColumn("top", top)
        .withColumn("v", F.transform("v", lambda x: x / F.col("top")))
        .withColumn("length", length)
        .select("node", "copies", "high", "low", F.transform("v", lambda x: x / F.col("length")).alias("unit"))
    )


def linked(pairs: DataFrame, units: DataFrame, threshold: float) -> DataFrame:
    """``src, dst`` of the pairs that are links. Close calls in single precision are computed again in double."""
    close = pairs.where(F.abs(F.col("near") - threshold) < MARGIN).select("src", "dst")
    left = units.select(F.col("node").alias("src"), F.col("unit").alias("a"))
    right = units.select(F.col("node").alias("dst"), F.col("unit").alias("b"))
    cosine = F.aggregate(F.zip_with("a", "b", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    again = close.join(left, "src").join(right, "dst").where(cosine >= threshold).select("src", "dst")
    return pairs.where(F.col("near") >= threshold + MARGIN).select("src", "dst").unionByName(again)


def orderings(count: int, threshold: float) -> int:
    """How many orderings of ``count`` vectors a round needs to find about 95% of the pairs at the threshold.

    Two vectors stand close together if the first planes, as many as it takes to tell ``AHEAD``
    vectors from all others, leave both on the same side.
    """
    same_side = 1 - math.acos(threshold) / math.pi
    return math.ceil(3 / same_side ** math.log2(max(count / AHEAD, 1)))


def _places(batches: Iterator[pa.RecordBatch], count: int, seed: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = _matrix(batch.column("unit"))
        random = np.random.default_rng(seed)
        for number in range(count):
            sides = vectors @ random.normal(size=(vectors.shape[1], PLANES)) > 0
            columns = [pa.array(np.full(len(batch), number, np.int32)), pa.array(sides @ (1 << np.arange(PLANES)[::-1]))]
            yield pa.RecordBatch.from_arrays(
                [*columns, *(batch.column(c) for c in ("node", "component_id")), batch.column("unit").cast(pa.list_(pa.float32()))],
                ["ordering", "place", "node", "component_id", "unit"],
            )


def _beside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of vectors of different components that stand close to each other, in both directions.

    Of neighbouring vectors of one component only the first and the last stay in the ordering.
    """
    tail = None
    for batch in filter(len, batches):
        change = np.diff(batch.column("component_id").to_numpy()) != 0
        batch = batch.filter(pa.array(np.append(True, change) | np.append(change, True)))
        merged = pa.concat_batches([tail, batch]) if tail is not None else batch
        old = len(merged) - len(batch)
        nodes, groups = merged.column("node").to_numpy(), merged.column("component_id").to_numpy()
        vectors = _matrix(merged.column("unit"))
        for step in range(1, AHEAD + 1):
            second = np.arange(max(step, old), len(merged))
            a, b = nodes[second - step], nodes[second]
            near = np.einsum("ij,ij->i", vectors[second - step], vectors[second])
            apart = groups[second - step] != groups[second]
            yield _pairs(np.append(a[apart], b[apart]), np.append(b[apart], a[apart]), np.tile(near[apart], 2))
        tail = merged.slice(max(0, len(merged) - AHEAD))


def side_by_side(placed: DataFrame, count: int, seed: int) -> DataFrame:
    """``src, dst, near`` of vectors of different components that are close in one of ``count`` random orderings."""
    return (
        placed.select("node", "component_id", "unit")
        .mapInArrow(
            lambda batches: _places(batches, count, seed),
            "ordering int, place long, node long, component_id long, unit array<float>",
        )
        .repartitionByRange(tasks(placed.sparkSession), "ordering", "place", "node")
        .sortWithinPartitions("ordering", "place", "node")
        .mapInArrow(_beside, _PAIRS)
        .distinct()
    )


def _best(pairs: DataFrame) -> DataFrame:
    """The nearest neighbours of each vector."""
    ranked = F.row_number().over(Window.partitionBy("src").orderBy(F.desc("near"), "dst"))
    return pairs.distinct().withColumn("rank", ranked).where(F.col("rank") <= NEIGHBOURS).drop("rank")


def _apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs whose ends are not in the same component; vectors without links are in none."""
    own = groups.select(F.col("node").alias("src"), F.col("component_id").alias("own"))
    other = groups.select(F.col("node").alias("dst"), F.col("component_id").alias("other"))
    both = pairs.join(own, "src", "left").join(other, "dst", "left")
    return both.where(F.coalesce(F.col("own") != F.col("other"), F.lit(True))).select("src", "dst", "near")


def _introduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the neighbours of each vector with one another; only those better than a known one count."""
    for batch in whole_groups(batches, "centre", 20_000):
        centre, nodes, groups, worst = (
            batch.column(c).to_numpy() for c in ("centre", "node", "component_id", "worst")
        )
        vectors = _matrix(batch.column("unit"))
        cuts = np.flatnonzero(np.append(True, np.append(centre[1:] != centre[:-1], True)))
        found = []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            near = vectors[a:b] @ vectors[a:b].T
            better = near > worst[a:b, None]
            better &= groups[a:b, None] != groups[None, a:b]
            x, y = np.nonzero(better)
            if len(x):
                found.append((nodes[a:b][x], nodes[a:b][y], near[x, y]))
        if found:
            yield _pairs(*(np.concatenate(c) for c in zip(*found, strict=True)))


def refine(graph: DataFrame, placed: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """One round of NN-descent; returns the better graph and all pairs that the round proposed."""
    spark = graph.sparkSession
    # A vector that very many others name as neighbour meets as many of them as it has neighbours itself.
    sample = F.row_number().over(Window.partitionBy("dst").orderBy(F.xxhash64("src", "dst")))
    named = graph.withColumn("rank", sample).where(F.col("rank") <= NEIGHBOURS)
    members = (
        graph.select(F.col("src").alias("centre"), F.col("dst").alias("node"))
        .unionByName(named.select(F.col("dst").alias("centre"), F.col("src").alias("node")))
        .distinct()
    )
    worst = graph.groupBy(F.col("src").alias("node")).agg(F.min("near").alias("worst"))
    # To a vector whose list is empty, as all its neighbours are in its component, only links matter.
    known = (
        placed.select("node", "component_id", F.col("unit").cast("array<float>").alias("unit"))
        .join(worst, "node", "left")
        .withColumn("worst", F.coalesce("worst", F.lit(threshold - 2 * MARGIN).cast("float")))
    )
    proposed = stored(
        members.join(known, "node")
        .select("centre", "node", "component_id", "worst", "unit")
        .repartition(tasks(spark), "centre")
        .sortWithinPartitions("centre")
        .mapInArrow(_introduce, _PAIRS)
        .distinct(),
        "neighbours",
    )
    return stored(_best(graph.unionByName(proposed)), "graph"), proposed


def _count(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in whole_groups(batches, "unit_id", 4 * BLOCK):
        unit, side, nodes, copies = (batch.column(c).to_numpy() for c in ("unit_id", "side", "node", "copies"))
        vectors, links = _matrix(batch.column("unit")), np.zeros(len(batch), np.int64)
        cuts = np.flatnonzero(np.append(True, np.append(unit[1:] != unit[:-1], True)))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            first, second = a + np.flatnonzero(side[a:b] <= 0), a + np.flatnonzero(side[a:b] >= 0)
            if side[a] == 0:  # a block with itself
                near = vectors[a:b] @ vectors[a:b].T >= threshold
                np.fill_diagonal(near, False)
                links[a:b] = near @ copies[a:b]
            elif len(first) and len(second):
                near = vectors[first] @ vectors[second].T >= threshold
                links[first], links[second] = near @ copies[second], near.T @ copies[first]
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(links)], ["node", "links"])


def count_links(groups: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """``node, links``: how many vectors of the same component each one is linked with, copies included.

    Components are cut into blocks, and each pair of blocks is one piece of work for a task.
    """
    sizes = groups.groupBy("component_id").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own, other = F.col("own"), F.col("other")
    dealt = (
        groups.join(sizes, "component_id")
        .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "node",
            F.xxhash64("component_id", F.least(own, other), F.greatest(own, other)).alias("unit_id"),
            F.signum(own - other).cast("int").alias("side"),
        )
    )
    return (
        dealt.join(vectors.select("node", "copies", F.col("unit")), "node")
        .select("unit_id", "side", "node", "copies", "unit")
        .repartition(tasks(groups.sparkSession), "unit_id")
        .sortWithinPartitions("unit_id")
        .mapInArrow(lambda batches: _count(batches, threshold), "node long, links long")
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )


def audit(vectors: DataFrame, links: DataFrame, threshold: float) -> float:
    """Share of its true links that ``links (node, links)`` has for a vector: the mean over a fixed sample.

    Every sampled vector that has links counts the same, however large its group is.
    """
    sample = vectors.orderBy(F.xxhash64("node")).limit(AUDITED).join(links, "node", "left").select("node", "links", "unit")
    rows = sample.toArrow().combine_chunks().to_batches()
    if not rows:
        return 1.0
    nodes, matrix = rows[0].column("node").to_numpy(), _matrix(rows[0].column("unit"))
    shared = vectors.sparkSession.sparkContext.broadcast((nodes, matrix))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, matrix = shared.value
        total = np.zeros(len(nodes), np.int64)
        for batch in batches:
            # Rounding may tip a pair that lies on the threshold itself.
            near = _matrix(batch.column("unit")) @ matrix.T >= threshold + 1e-12
            near &= batch.column("node").to_numpy()[:, None] != nodes
            total += batch.column("copies").to_numpy() @ near
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(total)], ["node", "total"])

    counted = vectors.mapInArrow(run, "node long, total long").groupBy("node").agg(F.sum("total").alias("total"))
    true = {row.node: row.total for row in counted.where("total > 0").collect()}
    found = dict(zip(nodes.tolist(), rows[0].column("links").to_pylist(), strict=True))
    return sum(min(1.0, (found[node] or 0) / total) for node, total in true.items()) / len(true) if true else 1.0


def near_duplicates(vectors: DataFrame, threshold: float = 0.95, rounds: int = 2, most_rounds: int = 20) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors (vec_id, embedding)``.

    Vectors are linked when their cosine is at least ``threshold``. ``component_id`` is the
    smallest ``vec_id`` reachable over links, and ``kept`` marks that vector. Vectors that
    ``unit_vectors`` leaves out link with nothing. Repeated rows count as vectors of their own;
    further columns are ignored. An empty table gives no rows. If the audit still finds too few links
    after ``most_rounds``, an error is raised instead of returning a result with gaps.
    """
    prepared = usable(vectors)
    units = stored(unit_vectors(prepared), "unit-vectors")
    spark, count = vectors.sparkSession, orderings(units.count(), threshold)
    graph, groups = spark.createDataFrame([], _PAIRS), spark.createDataFrame([], "node long, component_id long")
    done = 0
    while True:
        done += 1
        placed = units.join(groups, "node", "left").withColumn("component_id", F.coalesce("component_id", "node"))
        pairs = stored(side_by_side(placed, count, done), "neighbours")
        graph, proposed = refine(stored(_best(graph.unionByName(pairs)), "graph"), placed, threshold)
        joining = stored(linked(pairs.unionByName(proposed), units, threshold), "joining-links")
        settled = joining.isEmpty()
        if not settled:
            known = groups.select(F.col("node").alias("src"), F.col("component_id").alias("dst"))
            joined = components(joining.unionByName(known))
            groups = stored(joined.withColumnRenamed("component", "component_id"), "components")
            graph = _apart(graph, groups)
        if done < rounds or not settled and done < most_rounds:
            continue
        links = stored(count_links(groups, units, threshold), "link-counts")
        recall = audit(units, links, threshold)
        if recall >= RECALL:
            break
        if done >= most_rounds:
            raise RuntimeError(f"only {recall:.1%} of the links were found in {done} rounds")
    classes = units.select("node", "copies", "high", "low").join(groups, "node", "left").join(links, "node", "left")
    component = F.coalesce("component_id", "node", "vec_id")
    return (
        prepared.select("vec_id", "high", "low")
        .join(classes, ["high", "low"], "left")
        .select(
            "vec_id",
            (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
            component.alias("component_id"),
            (F.col("vec_id") == component).alias("kept"),
        )
    )
