"""Text scores from a log-bilinear language model over word classes, trained with noise contrast.

The most frequent words have a class each; all others share classes by their last two bytes, and
the end of a text has its own. The number of classes grows with the vocabulary. The model predicts a
class from each of the three before it: the score of a pair is the product of two learned vectors plus a
bias. It is trained in NumPy by noise-contrastive estimation on the pair counts of the whole training
corpus, which Spark gathers, and a softmax over all classes gives normalised probabilities as one matrix
for each distance. The three are mixed by how well each explains the training texts. Within a class a
word has its share of the class's tokens, less the share kept for words never seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm import texts
from paddock.llm.frames import stored

#: Words of context, and what each counts for before the mixture is fitted.
PRIOR = np.array([0.6, 0.25, 0.15])
#: Words whose counts go out to all tasks; the counts of others are joined.
SENT = 400_000
_SLOTS = 20
_CHUNK = 8 << 20


@dataclass(frozen=True)
class Classes:
    """Frequent words (their sorted hashes) have the first classes, then come ``endings`` classes, then the end of a text."""

    frequent: np.ndarray
    endings: int

    @property
    def end(self) -> int:
        return len(self.frequent) + self.endings

    def of(self, words: np.ndarray, endings: np.ndarray) -> np.ndarray:
        """The class of each word."""
        shared = len(self.frequent) + endings % self.endings
        if not len(self.frequent):
            return shared
        at = np.minimum(np.searchsorted(self.frequent, words), len(self.frequent) - 1)
        return np.where(self.frequent[at] == words, at, shared)


def class_count(kinds: int) -> int:
    """How many classes a vocabulary gets: their pairs, three matrices of counts, must fit into a task."""
    return 256 + int(4 * np.cbrt(kinds))


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes and endings of a batch, A-Z in lower case, and the range of each text's words."""
    data, offsets = texts.flat(column)
    data = texts.lower_ascii(data)
    found = texts.words(data, offsets)
    last = data[found.end - 1].astype(np.int64)
    before = np.where(found.end - found.start > 1, data[found.end - 2], 0)
    return texts.word_hashes(data, found).view(np.int64), last * 31 + before, found.bounds


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, ending, n``: how often each word hash occurs in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.chunks(batches, "text", _CHUNK):
            words, endings, _ = tokens(batch.column("text"))
            found, first, counts = np.unique(words, return_index=True, return_counts=True)
            columns = [pa.array(found), pa.array(endings[first].astype(np.int32)), pa.array(counts)]
            yield pa.RecordBatch.from_arrays(columns, ["word", "ending", "n"])

    found = docs.select("text").mapInArrow(run, "word long, ending int, n long")
    return found.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


def _sequences(classes: np.ndarray, bounds: np.ndarray, end: int) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Every token's class, the classes one, two and three before it (the end class before a text), and its text's number."""
    sizes = np.diff(bounds) + 1
    owner, ends = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes) - 1
    now = np.full(len(owner), end)
    inside = np.ones(len(owner), bool)
    inside[ends] = False
    now[inside] = classes
    place = np.arange(len(now)) - (ends - sizes + 1)[owner]
    before = [np.where(place >= k, np.roll(now, k), end) for k in range(1, len(PRIOR) + 1)]
    return now, before, owner


def pair_counts(docs: DataFrame, classes: Classes) -> np.ndarray:
    """How often each class follows each other class at each distance, summed over all texts."""
    size = classes.end + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(PRIOR), size * size), np.int32)
        for batch in texts.chunks(batches, "text"):
            words, endings, bounds = tokens(batch.column("text"))
            now, before, _ = _sequences(classes.of(words, endings), bounds, classes.end)
            for counts, context in zip(total, before):
                pairs, n = np.unique(context * size + now, return_counts=True)
                counts[pairs] += n.astype(np.int32)
        at = np.flatnonzero(total)
        for start in range(0, len(at), 1 << 18):
            part = at[start : start + (1 << 18)]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(total.ravel()[part].astype(np.int64))], ["pair", "n"])

    found = docs.select("text").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(len(PRIOR) * size * size)
    out[found["pair"].to_numpy()] = found["n"].to_numpy()
    return out.reshape(len(PRIOR), size, size)


def mixture(docs: DataFrame, classes: Classes, tables: np.ndarray) -> np.ndarray:
    """The weight of each distance: its share in the probability of all training texts under `PRIOR`."""
    shared = docs.sparkSession.sparkContext.broadcast(tables)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(PRIOR))
        for batch in texts.chunks(batches, "text"):
            words, endings, bounds = tokens(batch.column("text"))
            now, before, _ = _sequences(classes.of(words, endings), bounds, classes.end)
            each = np.stack([w * table[context, now] for w, table, context in zip(PRIOR, shared.value, before)])
            total += (each / each.sum(0)).sum(1)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(PRIOR))), pa.array(total)], ["distance", "share"])

    found = docs.select("text").mapInArrow(run, "distance long, share double").groupBy("distance").agg(F.sum("share")).collect()
    shares = np.array([share for _, share in sorted(found)])
    return shares / shares.sum() if len(shares) and shares.sum() else PRIOR


def train(pairs: np.ndarray, size: int = 32, noise: float = 10.0, steps: int = 150, rate: float = 0.05) -> np.ndarray:
    """Probability of each class after each other class, from their counts.

    The model learns to tell the corpus's pairs from ``noise`` times as many drawn by the classes'
    own frequency. All noise draws count with their expected number, so training has no sampling
    error and gives the same result every time.
    """
    share = (pairs.sum(0) + 1) / (pairs.sum() + len(pairs))
    drawn = noise * pairs.sum(1, keepdims=True) * share
    random = np.random.default_rng(5)
    values = [*random.normal(0, 0.1, (2, len(pairs), size)), np.log(share)[None]]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1 if pairs.any() else 1):
        context, target, bias = values
        real = 1 / (1 + np.exp(np.clip(np.log(noise * share) - context @ target.T - bias, -50, 50)))
        pull = (pairs * (1 - real) - drawn * real) / np.maximum(pairs.sum(), 1) * len(pairs)
        for k, slope in enumerate((pull @ target, pull.T @ context, pull.sum(0, keepdims=True))):
            means[k] += 0.1 * (slope - means[k])
            squares[k] += 0.01 * (slope**2 - squares[k])
            change = means[k] / (1 - 0.9**step) / (np.sqrt(squares[k] / (1 - 0.99**step)) + 1e-8)
            values[k] = values[k] + rate * (1 - step / (steps + 1)) * change
    context, target, bias = values
    raw = context @ target.T + bias
    raw = np.exp(raw - raw.max(1, keepdims=True))
    return raw / raw.sum(1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """Class probabilities by distance and their weights, the counts sent to all tasks in hash slots, and per shared class its tokens and unseen share."""

    classes: Classes
    tables: np.ndarray
    weights: np.ndarray
    slot_words: np.ndarray
    slot_counts: np.ndarray
    tokens: int
    kinds: int
    texts: int
    class_tokens: np.ndarray
    unseen: np.ndarray

    def base(self, counts: np.ndarray) -> np.ndarray:
        """Log10 of the add-one estimate for tokens with these counts."""
        return np.log10((counts + 1) / (self.tokens + self.kinds + 1))

    def class_scores(self, now: np.ndarray, before: list[np.ndarray]) -> np.ndarray:
        """Log10 probability of each token's class after those before it."""
        return np.log10(sum(w * table[context, now] for w, table, context in zip(self.weights, self.tables, before)))


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The ``most`` rows of ``counts (word, n)`` with the highest ``n``, ties by word.

    Words are first counted by the magnitude of their ``n``, so that only those near or above the
    last one wanted are sorted, however many words there are.
    """
    magnitude = F.floor(F.log2("n") * 8)
    left, least = most, None
    for size, words in sorted(counts.groupBy(magnitude.alias("size")).count().collect(), reverse=True):
        left, least = left - words, size
        if left <= 0:
            break
    near = counts if least is None else counts.where(magnitude >= least)
    return near.orderBy(F.desc("n"), "word").limit(most)


def fit(docs: DataFrame) -> tuple[LanguageModel, DataFrame]:
    """Train on all texts; returns the model and the stored table of word counts."""
    counts = stored(word_counts(docs), "word-counts")
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ends = docs.count()
    top = most_frequent(counts, SENT).toArrow()
    words, n = top["word"].to_numpy(), top["n"].to_numpy()
    order = np.lexsort((words, -n))
    words, n = words[order], n[order]
    size = class_count(int(totals[1]))
    classes = Classes(np.sort(words[: size * 5 // 6]), size // 6)
    frequent = docs.sparkSession.createDataFrame(pa.table({"word": classes.frequent}))
    slots = words.view(np.uint64) >> np.uint64(64 - _SLOTS)
    slot_words, slot_counts = np.zeros(1 << _SLOTS, np.int64), np.zeros(1 << _SLOTS, np.int64)
    slot_words[slots[::-1]], slot_counts[slots[::-1]] = words[::-1], n[::-1]  # the more frequent word stays
    rare = counts.join(F.broadcast(frequent), "word", "left_anti").groupBy((F.col("ending") % classes.endings).alias("at"))
    class_tokens, once = np.zeros(classes.endings), np.zeros(classes.endings)
    for ending, total, single in rare.agg(F.sum("n"), F.count_if(F.col("n") == 1)).collect():
        class_tokens[ending], once[ending] = total, single
    # Words seen once stand for the share of words that are still to come.
    unseen = np.where(class_tokens > 0, (once + 0.5) / (class_tokens + 1), 1.0)
    tables = np.stack([train(pairs) for pairs in pair_counts(docs, classes)]).astype(np.float32)
    model = LanguageModel(
        classes, tables, mixture(docs, classes, tables), slot_words, slot_counts,
        int(totals[0]) + ends, int(totals[1]) + (ends > 0), ends, class_tokens, unseen,
    )
    return model, counts


_PARTS = "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base double, score double, words array<long>, times array<int>, endings array<int>"


def _score_known(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per text what the sent counts decide, and the words whose counts must be looked up."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        inner = np.log10((1 - m.unseen) / np.maximum(m.class_tokens, 1) + 1e-300)
        for batch in texts.chunks(batches, "text"):
            words, endings, bounds = tokens(batch.column("text"))
            classes = m.classes.of(words, endings)
            now, before, owner = _sequences(classes, bounds, m.classes.end)
            endings %= m.classes.endings
            size = len(batch)
            score = np.bincount(owner, m.class_scores(now, before), size)
            slot = words.view(np.uint64) >> np.uint64(64 - _SLOTS)
            count = np.where(m.slot_words[slot] == words, m.slot_counts[slot], 0)
            text, sent = np.repeat(np.arange(size), np.diff(bounds)), count > 0
            base = np.bincount(text[sent], m.base(count[sent]), size) + m.base(np.array(m.texts))
            shared_class = sent & (classes >= len(m.classes.frequent))
            own = np.log10(count[shared_class]) + inner[endings[shared_class]]
            score += np.bincount(text[shared_class], own, size)
            known = np.bincount(text[sent], minlength=size) + (m.texts > 0)
            # The rest, each word of a text once.
            left = np.flatnonzero(~sent)
            left = left[np.lexsort((words[left], text[left]))]
            new = np.ones(len(left), bool)
            new[1:] = (words[left[1:]] != words[left[:-1]]) | (text[left[1:]] != text[left[:-1]])
            at = np.flatnonzero(new)
            times, first = np.diff(np.append(at, len(left))), left[at]
            ends = pa.array(np.searchsorted(text[first], np.arange(size + 1)).astype(np.int32))
            lists = [words[first], times.astype(np.int32), endings[first].astype(np.int32)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(np.diff(bounds) + 1), pa.array(known), pa.array(base), pa.array(score)]
                + [pa.ListArray.from_arrays(ends, pa.array(x)) for x in lists],
                ["row", "doc_id", "held_out", "n_tokens", "n_known", "base", "score", "words", "times", "endings"],
            )

    return docs.mapInArrow(run, _PARTS)


def score(docs: DataFrame, training: Column) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every document.

    Only rows where ``training`` holds are learned from. Scores are log10 probabilities of whole
    texts, their end included: ``base_score`` by add-one word frequencies, ``score`` by the model.
    Null texts count as empty; repeated rows stay repeated; without training rows every word is
    unseen.
    """
    model, counts = fit(docs.where(training).select("text"))
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", (~training).alias("held_out"), "text")
    parts = stored(_score_known(numbered, model), "text-scores")
    looked_up = parts.select("row", F.explode(F.arrays_zip("words", "times", "endings")).alias("w")).select(
        "row", F.col("w.words").alias("word"), F.col("w.times").alias("times"), F.col("w.endings").alias("at")
    )
    shares = F.array(*[F.lit(float(x)) for x in np.log10((1 - model.unseen) / np.maximum(model.class_tokens, 1) + 1e-300)])
    unseen = F.array(*[F.lit(float(x)) for x in np.log10(model.unseen)])
    n, all_tokens = F.col("n"), float(model.tokens + model.kinds + 1)
    rest = (
        looked_up.join(counts.select("word", "n"), "word", "left")
        .groupBy("row")
        .agg(
            F.sum(F.col("times") * F.log10((F.coalesce(n, F.lit(0)) + 1) / all_tokens)).alias("more_base"),
            F.sum(F.when(n.isNotNull(), F.col("times")).otherwise(0)).alias("more_known"),
            F.sum(
                F.col("times") * F.coalesce(F.log10(n) + F.get(shares, F.col("at")), F.get(unseen, F.col("at")))
            ).alias("more_score"),
        )
    )
    return (
        parts.drop("words", "times", "endings")
        .join(rest, "row", "left")
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
            F.lit(model.tokens).cast("long").alias("train_tokens"),
            (F.col("base") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
            (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"),
        )
    )
