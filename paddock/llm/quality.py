"""Text quality by a linear classifier on n-gram indicators scaled with naive Bayes log-count ratios.

Every text becomes a set of indicators: its words, the shapes of its words and pairs of shapes
(letters folded to ``A`` and ``a``, runs cut to one), and, for each shape, how large a share of
the text it makes up. An indicator's value is the log ratio of its smoothed frequencies in the two
classes. A hinge-loss linear model on these values is fitted by dual coordinate descent, and its
margin is turned into a probability on labelled rows that the fit did not see.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm import texts
from paddock.llm.frames import pack, unpack

#: Indicators are hashed into this many columns.
WIDTH = 1 << 18
#: Most labelled rows that a fit uses; beyond it the rows with the smallest hashes are taken.
SAMPLE = 12_000

_SHAPE = bytes(
    65 if 65 <= b <= 90 else 97 if 97 <= b <= 122 or b >= 128 else 48 if 48 <= b <= 57 else 32 if 9 <= b <= 13 else b
    for b in range(256)
)
_RUNS = np.isin(np.arange(256), [48, 65, 97])


def indicators(column: pa.Array) -> list[np.ndarray]:
    """Sorted distinct column numbers of each text's indicators; none for an empty or null text."""
    data, offsets = texts.flat(column)
    shape = np.frombuffer(_SHAPE, np.uint8)[data]
    keep = np.ones(len(shape) + 1, bool)
    keep[1:-1] = (shape[1:] != shape[:-1]) | ~_RUNS[shape[1:]]
    keep[offsets] = True
    place = np.concatenate([[0], np.cumsum(keep[:-1])])[offsets]
    plain, shapes = data.tobytes(), shape[keep[:-1]].tobytes()
    out = []
    for i in range(len(offsets) - 1):
        words = plain[offsets[i] : offsets[i + 1]].lower().split()
        forms = shapes[place[i] : place[i + 1]].split()
        counts = Counter(forms)
        counts[b"repeated"] = sum(map(eq, words, words[1:]))
        found = [crc32(w) for w in set(words)]
        found += [crc32(b"%b %b" % pair) for pair in set(zip(forms, forms[1:], strict=False))]
        for form, count in counts.items():
            # 0 for at least half of the words, 1 for a quarter, and so on
            level = (len(words) // count).bit_length() - 1 if count else 8
            found += [crc32(b"%b\0%d" % (form, at)) for at in range(min(level, 7), 8)]
        out.append(np.unique(np.array(found, np.int64) % WIDTH))
    return out


@dataclass(frozen=True)
class QualityModel:
    """Column ratios and weights, and the line that maps a margin to a log-odds."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    intercept: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """Probability of class 1 for each text."""
        margins = np.array([self.margin(x) for x in indicators(column)], np.float64)
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.intercept, -30, 30)))

    def margin(self, columns: np.ndarray) -> float:
        """Signed distance of one text; 0 when it has no known indicator."""
        ratios = self.ratios[columns]
        size = np.sqrt(ratios @ ratios)
        return float(ratios @ self.weights[columns] / size) if size else 0.0


def log_count_ratios(rows: list[np.ndarray], labels: np.ndarray, smooth: float = 1.0) -> np.ndarray:
    """Log ratio of each column's smoothed share of texts in class 1 to that in class 0."""
    shares = []
    for label in (1, 0):
        own = [r for r, y in zip(rows, labels, strict=True) if y == label]
        counts = np.bincount(np.concatenate(own), minlength=WIDTH) if own else np.zeros(WIDTH)
        shares.append((counts + smooth) / (len(own) + 2 * smooth))
    seen = np.bincount(np.concatenate(rows), minlength=WIDTH) > 2
    return np.where(seen, np.log(shares[0] / shares[1]), 0.0)


def dual_coordinate_descent(
    rows: list[np.ndarray], values: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, rounds: int = 12
) -> np.ndarray:
    """Weights of the L2-regularised hinge-loss model; each class has the same total cost."""
    weights, signs = np.zeros(WIDTH), np.where(labels == 1, 1.0, -1.0)
    share = np.where(labels == 1, (labels == 1).mean(), (labels == 0).mean())
    upper, alpha = cost / (2 * share), np.zeros(len(rows))
    norms, order = np.array([v @ v for v in values]), np.random.default_rng(7)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            if norms[i]:
                gradient = signs[i] * (values[i] @ weights[rows[i]]) - 1
                new = min(max(alpha[i] - gradient / norms[i], 0.0), upper[i])
                if new != alpha[i]:
                    weights[rows[i]] += (new - alpha[i]) * signs[i] * values[i]
                    alpha[i] = new
    return weights


def _log_odds_line(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the label on the margin by Newton steps, with smoothed targets."""
    good, bad = (labels == 1).sum(), (labels == 0).sum()
    target = np.where(labels == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    design, line = np.stack([margins, np.ones(len(margins))], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ line, -30, 30)))
        slope = (design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        line = line - np.linalg.solve(slope, design.T @ (p - target) + 1e-3 * line)
    return float(line[0]), float(line[1])


def fit_rows(rows: list[np.ndarray], labels: np.ndarray) -> QualityModel:
    """Fit on four fifths of the rows and calibrate on the rest. One class alone gives a constant score."""
    zero = np.zeros(WIDTH, np.float32)
    if len(set(labels.tolist())) < 2 or len(rows) < 10:
        share = (labels.sum() + 1) / (len(labels) + 2)
        return QualityModel(zero, zero, 0.0, float(np.log(share / (1 - share))))
    held = np.arange(len(rows)) % 5 == 0
    fit = [r for r, h in zip(rows, held, strict=True) if not h]
    ratios = log_count_ratios(fit, labels[~held])
    values = [ratios[r] / max(np.sqrt(ratios[r] @ ratios[r]), 1e-12) for r in fit]
    weights = dual_coordinate_descent(fit, values, labels[~held])
    model = QualityModel(ratios.astype(np.float32), weights.astype(np.float32), 1.0, 0.0)
    line = _log_odds_line(np.array([model.margin(r) for r, h in zip(rows, held, strict=True) if h]), labels[held])
    return QualityModel(model.ratios, model.weights, *line)


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Fit on ``docs (doc_id, text)`` that ``labels (doc_id, label)`` marks 0 or 1.

    At most ``sample`` labelled documents are used, those with the smallest hashes of their id, so
    what reaches the Spark driver is bounded. Null labels are left out; of several labels for one
    document the lowest counts.
    """
    chosen = (
        labels.where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.chunks(batches, "text"):
            found = pa.array([x.astype(np.int32) for x in indicators(batch.column("text"))], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), found], ["doc_id", "label", "found"]
            )

    # The sample's size is bounded, so it is sent to the documents rather than the reverse.
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "label", "text")
        .mapInArrow(run, "doc_id long, label int, found array<int>")
        .toArrow()
        .combine_chunks()
        .sort_by("doc_id")
    )
    if not len(rows):
        return fit_rows([], np.zeros(0, int))
    lists = rows.column("found").combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    found = np.split(lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())[:-1])
    return fit_rows(found, rows.column("label").to_numpy())


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` for every document: how likely label 1 is. Null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.chunks(batches, "text"):
            found = shared.value.scores(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, model: QualityModel, least: float) -> DataFrame:
    """The rows whose text scores at least ``least``, all columns as they were."""
    shared, packed = docs.sparkSession.sparkContext.broadcast(model), pack(docs, "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.chunks(batches, "text"):
            yield batch.filter(pa.array(shared.value.scores(batch.column("text")) >= least))

    return unpack(packed.mapInArrow(run, packed.schema), docs, "text")
