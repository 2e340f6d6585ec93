"""URL filtering: host and path rules first, then a ratio of two character language models.

The rules are an allow and block list over hosts and path prefixes. URLs that a rule decides are
the training text of two character models, one for accepted and one for rejected URLs. A URL that
no rule decides is judged by the difference of its log-likelihoods under the two models, divided
by its length, against a threshold calibrated on decided URLs that the models did not see.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from paddock.llm import texts

#: Characters are folded to 40 symbols, so the count tables have a fixed size whatever the input:
#: 0 start of the URL, 1-26 letters, 27 digits, 28-38 common punctuation, 39 all others.
SYMBOLS = 40
ORDER = 4
_PUNCTUATION = b"./:-_?=&#%+"


@dataclass(frozen=True)
class Rule:
    """A verdict (``allow`` or ``block``) for a host with its subdomains and paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule as written in lists, such as ``example.net/en/``."""
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for null or where ``://`` is missing."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url)))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, capitals, capitals.lower()), F.lit("")), F.coalesce(path, F.lit(""))


def model_text(url: Column) -> Column:
    """What the models read: the URL without the last two labels of its host.

    Rules speak about those labels. With them the models would only learn the rules' hosts again.
    """
    return F.regexp_replace(url, r"^([^:/?#]*://)((?:[^/?#.]+\.)*?)[^/?#.]+\.[^/?#.]+(?=[/?#]|$)", "$1$2")


def _matching(rules: Sequence[Rule]) -> Column:
    """The longest rule that fits ``host`` and ``path``; of equally long ones the first given."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules[::-1], key=lambda r: len(r.name)):
        own = (F.col("host") == rule.host) | F.col("host").endswith(f".{rule.host}")
        fits = own & F.col("path").startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(
            found
        )
    return found


def _symbol_table() -> np.ndarray:
    table = np.full(256, 39, np.uint8)
    for first in (65, 97):
        table[first : first + 26] = np.arange(1, 27)
    table[48:58] = 27
    table[np.frombuffer(_PUNCTUATION, np.uint8)] = np.arange(28, 28 + len(_PUNCTUATION))
    return table


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For every character of a batch its gram of ``ORDER`` symbols as one number, and its text's number."""
    data, offsets = texts.flat(column)
    sizes = np.diff(offsets)
    padded = np.zeros(len(data) + (ORDER - 1) * len(sizes), np.int64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(data)) + (ORDER - 1) * (owner + 1)
    padded[at] = _symbol_table()[data]
    grams = np.zeros(len(data), np.int64)
    for back in range(ORDER - 1, -1, -1):
        grams = grams * SYMBOLS + padded[at - back]
    return grams, owner


def gram_counts(urls: DataFrame) -> DataFrame:
    """``accepted, gram, n``: how often each gram occurs in the accepted and the rejected URLs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.chunks(batches, "url"):
            grams, owner = _grams(batch.column("url"))
            side = batch.column("accepted").to_numpy(zero_copy_only=False)[owner].astype(np.int64)
            keys, counts = np.unique(grams * 2 + side, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys % 2 == 1), pa.array(keys // 2), pa.array(counts)], ["accepted", "gram", "n"]
            )

    found = urls.select("url", "accepted").mapInArrow(run, "accepted boolean, gram long, n long")
    return found.groupBy("accepted", "gram").agg(F.sum("n").alias("n"))


def log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Log probability of each gram's last symbol after the others, from counts by gram.

    Each order is smoothed with the next shorter one, which weighs as much as the number of
    different symbols seen after the context; the shortest is smoothed with equal shares.
    """
    below = np.full(SYMBOLS, 1 / SYMBOLS)
    for order in range(1, ORDER + 1):
        own = counts.reshape(-1, SYMBOLS**order).sum(0).reshape(-1, SYMBOLS)
        kinds = np.maximum((own > 0).sum(1, keepdims=True), 1)
        shorter = np.tile(below.reshape(-1, SYMBOLS), (len(own) // max(1, len(below) // SYMBOLS), 1))
        below = ((own + kinds * shorter) / (own.sum(1, keepdims=True) + kinds)).reshape(-1)
    return np.log(below)


def scored(urls: DataFrame, ratio: np.ndarray) -> DataFrame:
    """``urls`` with ``score``: mean log-likelihood difference per character, 0 for an empty or null URL."""
    shared = urls.sparkSession.sparkContext.broadcast(ratio.astype(np.float32))
    schema = StructType([*urls.schema, StructField("score", DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.chunks(batches, "url"):
            grams, owner = _grams(batch.column("url"))
            sums = np.bincount(owner, shared.value[grams], minlength=len(batch))
            sizes = np.maximum(np.bincount(owner, minlength=len(batch)), 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sums / sizes)], [*batch.schema.names, "score"])

    return urls.mapInArrow(run, schema)


def threshold(decided: DataFrame) -> float:
    """The score that best separates accepted from rejected URLs, each side weighing the same.

    Scores are counted in 2,001 bins from -10 to 10, so only those counts are gathered.
    """
    place = F.greatest(F.lit(-1000), F.least(F.lit(1000), F.round(F.col("score") * 100))).cast("int")
    rows = decided.groupBy(place.alias("place"), "accepted").count().collect()
    sides = np.zeros((2, 2001))
    for place_, accepted, n in rows:
        sides[int(accepted), place_ + 1000] += n
    if not sides.sum(1).all():
        return 0.0
    # Accepted at or above a bin, and rejected below it.
    right = sides[1][::-1].cumsum()[::-1] / sides[1].sum() + (sides[0].cumsum() - sides[0]) / sides[0].sum()
    best = np.flatnonzero(right >= right.max() - 1e-12)
    return float((best[len(best) // 2] - 1000.5) / 100)


def judge(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every row of ``pages (page_id, url)``.

    The rule is null where none fits; the verdict is then ``allow`` if the score reaches the
    threshold. Null and empty URLs score 0; without decided URLs of both kinds the models say
    nothing and the threshold is 0, so such URLs are allowed. Repeated rows stay repeated.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", model_text(F.col("url")).alias("url"), host.alias("host"), path.alias("path"))
    matched = parts.withColumn("match", _matching(rules)).select(
        "page_id", "url", "host", "path", F.col("match.rule").alias("rule"), F.col("match.verdict").alias("verdict")
    )
    decided = matched.where(F.col("verdict").isNotNull() & F.col("url").isNotNull()).select(
        "url", (F.col("verdict") == "allow").alias("accepted")
    )
    held = F.pmod(F.crc32(F.col("url").cast("binary")), F.lit(5)) == 0
    counts = np.zeros((2, SYMBOLS**ORDER))
    found = gram_counts(decided.where(~held)).toArrow()
    counts[found["accepted"].to_numpy().astype(int), found["gram"].to_numpy()] = found["n"].to_numpy()
    ratio = log_probabilities(counts[1]) - log_probabilities(counts[0])
    if not counts.sum(1).all():
        ratio = np.zeros_like(ratio)
    least = threshold(scored(decided.where(held), ratio))
    verdict = F.coalesce("verdict", F.when(F.col("score") >= least, "allow").otherwise("block"))
    return scored(matched, ratio).select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")
