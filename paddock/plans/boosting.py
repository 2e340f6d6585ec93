"""Ensembles of regression trees that read their rows in blocks of binned features.

`fit` takes a `GBTRegressor` or a `RandomForestRegressor` for its settings and grows the same kind of ensemble. Every
tree of a booster is fitted to the residuals of those before it, and the first one counts in full; the trees of a forest
are fitted to rows drawn with replacement, several trees at once. Each feature is cut into bins once. From then on a
tree level is one Spark job, in which every partition adds up its residuals per node, feature and bin; only these sums
reach the Spark driver, which picks the splits. Rows stay in the executors, as arrays, and are never read one by one.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 65_536
#: Rows that a task goes through, block by block. Starting a Python task takes as long as adding up a million rows.
TASK_ROWS = 2_000_000
#: Residuals are stored anew after so many trees; until then each job applies the newer trees itself.
STORED_EVERY = 4
#: `monotonically_increasing_id` of the first row of partition 1.
FIRST_PLACE = 1 << 33
#: Quantiles taken of each block of rows to find where features are cut.
PROBES = 256
#: Bytes of sums that a task returns at most for the forest's trees that grow together, if one tree doesn't need more.
SUMS_BYTES = 8_000_000
#: Batches of a forest's trees that grow side by side.
BATCHES = 8
#: In levels with more nodes, each row looks up its node's split; in others, each split is applied to all rows.
FEW_NODES = 32

#: Binned features (one line each), residuals and weights of some rows, and the partition and place that they came from.
Block = tuple[np.ndarray, np.ndarray, np.ndarray, tuple[int, int]]
#: Per node of a tree level the feature and the last bin that goes left; None where nothing is split.
Level = list[tuple[int, int] | None]


@dataclass(frozen=True)
class Tree:
    levels: list[Level]
    values: np.ndarray
    #: What the splits on each feature take off the weighted squared error.
    gains: np.ndarray

    def predict(self, bins: np.ndarray) -> np.ndarray:
        return self.values.take(_nodes(bins, self.levels))


def _nodes(bins: np.ndarray, levels: Sequence[Level]) -> np.ndarray:
    """The node that each row reaches below the given levels."""
    node = np.zeros(bins.shape[1], np.uint8 if len(levels) <= 8 else np.uint32)
    for level in levels:
        if len(level) > FEW_NODES:
            feature, last = np.array([split or (0, 255) for split in level]).T
            right = bins[feature[node], np.arange(len(node))] > last.astype(np.uint8)[node]
            node = (node << 1) | right
            continue
        right = np.zeros(len(node), bool)
        for number, split in enumerate(level):
            if split is not None:
                right |= (bins[split[0]] > split[1]) & (node == number)
        node = (node << 1) | right
    return node


def _matrix(features: pa.Array, n_features: int) -> np.ndarray:
    return features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), n_features)


def _binned(features: pa.Array, cuts: Sequence[np.ndarray]) -> np.ndarray:
    columns = _matrix(features, len(cuts)).T
    return np.stack([np.searchsorted(c, x).astype(np.uint8) for c, x in zip(cuts, columns)])


def _gathered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The same rows in pieces of about BLOCK_ROWS."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= BLOCK_ROWS:
            yield pa.Table.from_batches(held).combine_chunks()
            held = []
    if any(b.num_rows for b in held):
        yield pa.Table.from_batches(held).combine_chunks()


def _cuts(rows: DataFrame, n_features: int, most_bins: int) -> list[np.ndarray]:
    """Values between which each feature is cut: between all its values if they are few, else between quantiles."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _gathered(batches):
            for i, column in enumerate(_matrix(table["features"].chunk(0), n_features).T):
                values, counts = np.unique(column, return_counts=True)
                if len(values) > PROBES:
                    at = ((np.arange(PROBES) + 0.5) * len(column) / PROBES).astype(int)
                    values, counts = np.unique(np.sort(column)[at], return_counts=True)
                    counts = counts * (len(column) / PROBES)
                lists = [pa.array([x.astype(float)], pa.list_(pa.float64())) for x in (values, counts)]
                yield pa.RecordBatch.from_arrays([pa.array([i]), *lists], ["feature", "found", "counts"])

    found: list[list] = [[] for _ in range(n_features)]
    for row in rows.select("features").mapInArrow(run, "feature long, found array<double>, counts array<double>").collect():
        found[row["feature"]].append((row["found"], row["counts"]))
    cuts = []
    for parts in found:
        values, at = np.unique(np.concatenate([v for v, _ in parts]), return_inverse=True)
        last = np.arange(len(values) - 1)
        if len(values) > most_bins:
            rank = np.bincount(at, np.concatenate([c for _, c in parts])).cumsum()
            last = np.unique(np.searchsorted(rank, rank[-1] * np.arange(1, most_bins) / most_bins))
            last = last[last < len(values) - 1]
        cuts.append((values[last] + values[last + 1]) / 2)
    return cuts


def _blocks(rows: DataFrame, cuts: Sequence[np.ndarray]) -> RDD:
    """The rows as blocks, in partitions of about TASK_ROWS rows."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _gathered(batches):
            parts = [_binned(table["features"].chunk(0), cuts), table["label"].to_numpy(), table["weight"].to_numpy()]
            yield pa.RecordBatch.from_arrays([pa.array([p.tobytes()], pa.binary()) for p in parts], ["bins", "label", "weight"])

    def arrays(row) -> Block:
        bins = np.frombuffer(row[0], np.uint8).reshape(len(cuts), -1)
        return bins, np.frombuffer(row[1]), np.frombuffer(row[2]), divmod(row[3], FIRST_PLACE)

    parts = math.ceil(rows.count() / TASK_ROWS)
    blocks = rows.mapInArrow(run, "bins binary, label binary, weight binary").withColumn("place", F.monotonically_increasing_id())
    came_from = F.floor(F.col("place") / FIRST_PLACE).cast("int")
    return blocks.repartitionById(parts, came_from % parts).sortWithinPartitions("place").rdd.map(arrays)


def _without(blocks: RDD, trees: Sequence[Tree]) -> RDD:
    """The blocks with what the trees predict taken off their residuals."""
    return blocks.map(lambda b: (b[0], b[1] - sum(t.predict(b[0]) for t in trees), *b[2:]))


@dataclass(frozen=True)
class _Growth:
    """Settings that decide how one tree grows."""

    depth: int
    bins: int
    subsample: float
    features: int
    min_rows: int
    seed: int
    replace: bool = False

    def _block_sums(self, block: Block, number: int, levels: Sequence[Level]) -> np.ndarray:
        bins, residual, weight, place = block
        rows = None
        if self.replace:
            rows = np.random.default_rng([self.seed, number, *place]).poisson(self.subsample, len(weight)).astype(float)
            weight = weight * rows
        elif self.subsample < 1:
            drawn = np.random.default_rng([self.seed, number, *place]).random(len(weight)) < self.subsample
            bins, residual, weight = bins[:, drawn], residual[drawn], weight[drawn]
        nodes = 1 << len(levels)
        start = _nodes(bins, levels).astype(np.intp) * self.bins
        stats = [residual * weight, weight, rows][: 3 if self.min_rows > 1 else 2]
        found = np.empty((len(stats), nodes, len(bins), self.bins))
        for i, line in enumerate(bins):
            key = start + line
            for j, values in enumerate(stats):
                found[j, :, i] = np.bincount(key, values, nodes * self.bins).reshape(nodes, self.bins)
        return found

    def sums(self, blocks: RDD, newer: Sequence[Tree], growing: dict[int, list[Level]]) -> Sequence[np.ndarray]:
        """For each growing tree, per node, feature and bin: sums of weighted residuals and of weights, and rows where a
        least number is asked."""

        def run(blocks: Iterable[Block]) -> Iterator[np.ndarray]:
            total = None
            for bins, residual, weight, place in blocks:
                for tree in newer:
                    residual = residual - tree.predict(bins)
                found = np.stack([self._block_sums((bins, residual, weight, place), *tree) for tree in growing.items()])
                total = found if total is None else total + found
            if total is not None:
                yield total

        return sum(blocks.mapPartitions(run).collect())

    def level(self, sums: np.ndarray, number: int) -> tuple[Level, np.ndarray, np.ndarray]:
        """The best split of every node, the mean residuals on its two sides, and what the splits gain per feature."""
        left = sums.cumsum(-1)[..., :-1]
        right = sums[..., ::-1].cumsum(-1)[..., ::-1][..., 1:]
        whole = sums[:, :, 0].sum(-1)
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = left[0] ** 2 / left[1] + right[0] ** 2 / right[1] - (whole[0] ** 2 / whole[1])[:, None, None]
        gain[~((left[1] > 0) & (right[1] > 0))] = 0
        if self.min_rows > 1:
            gain[(left[2] < self.min_rows) | (right[2] < self.min_rows)] = 0
        n_nodes, n_features, _ = gain.shape
        if self.features < n_features:
            order = np.random.default_rng([self.seed, number, n_nodes]).random((n_nodes, n_features)).argsort(1)
            gain[order >= self.features] = 0
        splits, means, gains = [], np.zeros((n_nodes, 2)), np.zeros(n_features)
        for node in range(n_nodes):
            feature, cut = np.unravel_index(gain[node].argmax(), gain[node].shape)
            if gain[node, feature, cut] > 1e-12 * whole[1, node]:
                splits.append((int(feature), int(cut)))
                gains[feature] += gain[node, feature, cut]
                means[node] = [side[0, node, feature, cut] / side[1, node, feature, cut] for side in (left, right)]
            else:
                splits.append(None)
                means[node] = whole[0, node] / whole[1, node] if whole[1, node] > 0 else 0
        return splits, means.ravel(), gains

    def trees(self, blocks: RDD, newer: Sequence[Tree], numbers: Iterable[int], rate: float) -> list[Tree]:
        """Trees that don't depend on each other, grown level by level together."""
        growing: dict[int, list[Level]] = {number: [] for number in numbers}
        gains, values = dict.fromkeys(growing, 0.0), {}
        for _ in range(self.depth):
            for number, sums in zip(growing, self.sums(blocks, newer, growing)):
                splits, values[number], gained = self.level(sums, number)
                growing[number].append(splits)
                gains[number] = gains[number] + gained
        return [Tree(levels, values[number] * rate, gains[number]) for number, levels in growing.items()]

    def forest(self, blocks: RDD, n_trees: int, n_features: int) -> list[Tree]:
        """Trees whose mean is the prediction, each with its share of it as values."""
        tree_bytes = 3 * 8 * n_features * self.bins << (self.depth - 1)
        at_once = max(1, SUMS_BYTES // tree_bytes)
        batches = [range(i, min(i + at_once, n_trees)) for i in range(0, n_trees, at_once)]
        with ThreadPoolExecutor(max_workers=BATCHES) as pool:
            grown = pool.map(lambda numbers: self.trees(blocks, [], numbers, 1 / n_trees), batches)
            return [tree for batch in grown for tree in batch]


@dataclass(frozen=True)
class FittedTrees:
    """A fitted ensemble, used as Spark ML's own models are."""

    cuts: list[np.ndarray]
    trees: list[Tree]
    settings: GBTRegressor | RandomForestRegressor

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's share of what the splits gain, all trees counting alike."""
        shares = sum(t.gains / (t.gains.sum() or 1.0) for t in self.trees)
        return DenseVector(shares / (shares.sum() or 1.0))

    def transform(self, df: DataFrame) -> DataFrame:
        cuts, trees = self.cuts, self.trees

        @F.arrow_udf("double")
        def predict(features: pa.Array) -> pa.Array:
            bins = _binned(features, cuts)
            return pa.array(sum((t.predict(bins) for t in trees), np.zeros(len(features))))

        return df.withColumn(self.settings.getPredictionCol(), predict(vector_to_array(self.settings.getFeaturesCol())))

    def evaluateEachIteration(self, df: DataFrame, loss: str) -> list[float]:
        """Weighted mean loss, "squared" or "absolute", of the first tree, the first two, and so on."""
        cuts, trees, of = self.cuts, self.trees, {"squared": np.square, "absolute": np.abs}[loss]

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(len(trees) + 1)
            for batch in batches:
                bins, weight = _binned(batch["features"], cuts), batch["weight"].to_numpy()
                residual = batch["label"].to_numpy()
                sums[0] += weight.sum()
                for number, tree in enumerate(trees, 1):
                    residual = residual - tree.predict(bins)
                    sums[number] += (of(residual) * weight).sum()
            yield pa.RecordBatch.from_arrays([pa.array([sums], pa.list_(pa.float64()))], ["sums"])

        # Added up in the order of the partitions, so that a second call gives the same digits.
        found = [row["sums"] for row in _rows(df, self.settings).mapInArrow(run, "sums array<double>").collect()]
        weight, *losses = np.sum(found, axis=0).tolist()
        return [total / weight if weight else 0.0 for total in losses]


def _rows(df: DataFrame, settings: GBTRegressor | RandomForestRegressor) -> DataFrame:
    weight = F.col(settings.getWeightCol()) if settings.isSet("weightCol") else F.lit(1.0)
    return df.select(
        vector_to_array(settings.getFeaturesCol()).alias("features"),
        F.col(settings.getLabelCol()).cast("double").alias("label"),
        weight.cast("double").alias("weight"),
    )


def _boosted(growth: _Growth, blocks: RDD, rounds: int, rate: float) -> list[Tree]:
    """Trees that are each fitted to what those before it leave over."""
    stored: list[RDD] = [blocks]
    trees: list[Tree] = []
    newer: list[Tree] = []
    try:
        for number in range(rounds):
            if len(newer) == STORED_EVERY:
                stored.append(_without(stored[-1], newer).persist(StorageLevel.MEMORY_AND_DISK))
                newer = []
            newer += growth.trees(stored[-1], newer, [number], rate if number else 1.0)
            trees.append(newer[-1])
            for old in stored[:-1]:
                old.unpersist()
            stored = stored[-1:]
    finally:
        for kept in stored:
            kept.unpersist()
    return trees


def fit(settings: GBTRegressor | RandomForestRegressor, train: DataFrame) -> FittedTrees:
    """Grow trees on the rows of ``train``; the same rows in the same partitions give the same trees."""
    rows = _rows(train, settings)
    first = rows.select(F.size("features")).first()
    if first is None:
        raise ValueError("there are no rows to fit trees on")
    strategy = settings.getFeatureSubsetStrategy()
    used = first[0] if strategy in ("auto", "all") else int(np.ceil(float(strategy) * first[0]))
    is_forest = isinstance(settings, RandomForestRegressor)
    growth = _Growth(
        settings.getMaxDepth(), settings.getMaxBins(), settings.getSubsamplingRate(), used,
        settings.getMinInstancesPerNode(), settings.getSeed(), is_forest and settings.getBootstrap(),
    )
    cuts = _cuts(rows, first[0], growth.bins)
    blocks = _blocks(rows, cuts).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if is_forest:
            trees = growth.forest(blocks, settings.getNumTrees(), first[0])
        else:
            # A step is a share of the gradient, which is twice the residual.
            trees = _boosted(growth, blocks, settings.getMaxIter(), 2 * settings.getStepSize())
    finally:
        blocks.unpersist()
    return FittedTrees(cuts, trees, settings)
