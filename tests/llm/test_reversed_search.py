"""Ranked search against scoring every document for every item."""

import math
import random
import re

import pytest

from paddock.llm import reversed_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def plain_terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, most):
    split = [(doc, plain_terms(text)) for doc, text in docs]
    total, length = sum(bool(t) for _, t in split), sum(len(t) for _, t in split)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(plain_terms(text))
    holding = {t: sum(t in found for _, found in split) for t in set().union(*wanted.values())}
    out = set()
    for item, own in wanted.items():
        scored = []
        for doc, found in split:
            slack = 100 - 90 + 90 * len(found) * total // length if length else 0
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1))) * (10**9 * found.count(t) // (1000 * found.count(t) + 8 * slack))
                for t in own if t in found
            )
            if score:
                scored.append((-score, doc is None, doc or 0, doc))
        out |= {(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scored)[:most], 1)}
    return out


@pytest.fixture(scope="module")
def tables():
    """Made-up documents and items, with ties, repeated rows and odd texts."""
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdé9", k=rng.randint(1, 3))) for _ in range(60)]
    text = lambda most: rng.choice([" ", "-", "\n"]).join(rng.choice([str.upper, str])(w) for w in rng.choices(words, k=rng.randint(0, most)))
    docs = [(i, text(40)) for i in range(300)] + [(7, "abc abc"), (400, None), (401, ""), (402, "?!"), (403, "É é\xa0x"), (None, words[0])]
    docs += [(i, "same words in all of these") for i in range(500, 530)] + [(600, " ".join(words) * 50)]
    items = [(i, text(12)) for i in range(25)] + [(3, "SAME word"), (30, "same these"), (31, None), (32, "nowhere"), (33, words[0]), (34, "é É\xa0x")]
    return docs, items


@pytest.mark.parametrize("pairs", [reversed_search.INDEX_PAIRS, 40])
def test_same_ranks_as_scoring_everything(spark, tables, monkeypatch, pairs):
    monkeypatch.setattr(reversed_search, "INDEX_PAIRS", pairs)
    docs, items = tables
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(5)
    found = reversed_search.search(frame, spark.createDataFrame(items, "item_id long, text string"), most=10)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, plain_search(docs, items, 10)))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert reversed_search.search(docs.limit(0), items).count() == 0
    assert reversed_search.search(docs, items.limit(0)).count() == 0
    assert [tuple(r) for r in reversed_search.search(docs, items).collect()] == sorted(plain_search([(1, "a b")], [(1, "a")], 10))
