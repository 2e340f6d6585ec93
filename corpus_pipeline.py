"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a corpus.

Each stage takes all documents that the one before it kept and returns those that it keeps, with
the same columns; the last one returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import decontamination, lz_dedup, quality, simhash, tokenization
from paddock.llm.frames import stored
from paddock.llm.queries import LEAST_QUALITY, fold, table, tokenizer_model


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, all columns unchanged."""
    labels = table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return quality.keep_good(docs, quality.fit(docs, labels.where(fold(5) != 0)), LEAST_QUALITY)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose four-word SimHash fingerprints differ in at most four bits."""
    return simhash.keep_first(docs, shingle=4, distance=4)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 13 or more words that an earlier document has."""
    return lz_dedup.cut_repeats(docs, width=13)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.keep_clean(docs, table(spark, sf_dir, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document."""
    return tokenization.tokenize(docs, tokenizer_model())


STAGES = [
    ("quality classifier", good_quality),
    ("SimHash near-dedup", without_near_copies),
    ("substring dedup", without_repeats),
    ("benchmark decontamination", without_benchmarks),
    ("SentencePiece encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is written once and read by the next."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
