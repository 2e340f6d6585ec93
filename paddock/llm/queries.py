"""Ready-to-run jobs over a folder of tables: each operator with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import (
    bpe_stream,
    decontamination,
    embedding_dedup,
    html_text,
    language_model,
    lz_dedup,
    quality,
    reversed_search,
    simhash,
    suffix_dedup,
    tokenization,
    url_filter,
)
from paddock.llm.url_filter import Rule

#: Texts that score less are taken for low quality.
LEAST_QUALITY = 0.3
URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def fold(count: int) -> Column:
    """The fold of a document, 0 to ``count - 1``, by its id alone."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(count))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Which embeddings are near copies of one another, and which one of each group to keep."""
    return embedding_dedup.near_duplicates(table(spark, root, "embeddings"), threshold=0.95)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every place where a document holds a benchmark item, with the number of edits."""
    return decontamination.leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose fingerprints of four-word shingles differ in at most four bits."""
    return simhash.near_duplicates(table(spark, root, "documents"), shingle=4, distance=4)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract(table(spark, root, "pages"))


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Per document how much a removal of repeated 100-byte strings takes, and a digest of what is left."""
    found = suffix_dedup.remove_repeats(table(spark, root, "documents"), width=100)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token ids, and whether they decode to its text."""
    return tokenization.tokenize(table(spark, root, "documents"), tokenizer_model())


def tokenizer_model() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def repeated_words(spark: SparkSession, root: str) -> DataFrame:
    """Per document how much a removal of passages of 13 words seen in earlier documents takes."""
    found = lz_dedup.remove_repeats(table(spark, root, "documents"), width=13)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is under a language model of the others; one fold in seven is held out."""
    return language_model.score(table(spark, root, "documents"), fold(7) != 2)


def quality_model(spark: SparkSession, root: str) -> quality.QualityModel:
    """A classifier of the labelled documents; one fold in five is held out."""
    labels = table(spark, root, "labels").select("doc_id", F.col("quality").alias("label"))
    return quality.fit(table(spark, root, "documents"), labels.where(fold(5) != 0))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is of good quality, and whether that is enough to keep it."""
    scored = quality.score(table(spark, root, "documents"), quality_model(spark, root))
    predicted = (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted")
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", predicted)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages to allow by their URL, and the rule that says so if there is one."""
    return url_filter.judge(table(spark, root, "pages"), URL_RULES)


def word_token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's ids under a tokenizer with word ends, and of the text they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = bpe_stream.tokenize(table(spark, root, "documents"), path)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return found.select("doc_id", "n_tokens", F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def item_rankings(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that say most about each benchmark item."""
    return reversed_search.search(table(spark, root, "documents"), table(spark, root, "benchmark"), most=10)
