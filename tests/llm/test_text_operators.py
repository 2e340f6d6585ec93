"""Extraction, classification, filtering, scoring, decontamination and tokenizing on small made-up tables."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from paddock.llm import decontamination, html_text, language_model, quality, queries, tokenization, url_filter


def test_main_text_of_made_up_pages():
    page = """<!doctype html><html><head><title>T</title><script>if (a < b) x("</p>")</script></head><body>
    <nav><a href=/>Home</a><a href=/b>More</a></nav><div class="cookie-notice">We use cookies</div>
    <div id=content><h1>A &amp; B</h1><p>First <b>bold</b>ly said,<br>then more text of the article here.
    <p>Second paragraph &#8212; long enough to be text.</p><div class="ad">Buy this now</div>
    <form><input value=x>Sign up</form></div><div class="comments"><p>Great post! I liked it a lot, thanks.</p></div>
    <footer>&copy; 2024</footer>"""
    want = "A & B First boldly said, then more text of the article here. Second paragraph — long enough to be text."
    assert html_text.main_text(page) == want
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p></p><!-- x") == ""
    assert html_text.main_text("just text &lt;3") == "just text <3"
    assert html_text.main_text("<div>" * 3000 + "deep text" + "</div>" * 10) == "deep text"


def test_density_decides_whatever_the_tags_say(data_dir):
    # Made up: the story shares its marked element with teasers that no class or tag tells apart.
    story = "".join(f"<p>Paragraph {i} of the story, with enough words in it to be read as running text.</p>" for i in range(6))
    teasers = "".join(f"<li><a href=/{i}>Another story {i}</a></li>" for i in range(8))
    page = f"<body><main><div>{story}</div><div><ul>{teasers}</ul></div></main></body>"
    want = html_text.text_of(html_text.tree(story))
    assert html_text.main_text(page) == html_text.main_text(page.replace("main>", "div>")) == want
    for page in pq.read_table(f"{data_dir}/sf0.001/pages.parquet")["html"].to_pylist():
        article = page[page.index("<article>") : page.index("</article>")]
        want = html_text.text_of(html_text.tree(article))
        assert html_text.main_text(re.sub("<(/?)article>", r"<\1div>", page)) == html_text.main_text(page) == want


@pytest.mark.parametrize("wrapper", ["content-sidebar-wrap", "site has-sidebar", "page comments-open", "layout-with-nav"])
def test_wrappers_named_after_what_they_also_hold(wrapper):
    # Made up: the story, with a caption and a formula, in an element whose name speaks of something else.
    story = "".join(f"<p>Paragraph {i} of the story, with enough words in it to be read as running text.</p>" for i in range(6))
    story += "<figure><img src=x><figcaption>What the picture shows.</figcaption></figure><p>So <math><mi>a</mi><mo>=</mo><mn>1</mn></math> holds.</p>"
    aside = '<div class="sidebar"><p>Short notes on other things.</p></div><div class="comments-wrapper"><p>Nice one, thank you!</p></div>'
    page = f'<body><div class="site-title">Daily</div><div class="{wrapper}"><div>{story}</div>{aside}</div></body>'
    found = html_text.main_text(page)
    assert found == html_text.text_of(html_text.tree(story))
    assert "What the picture shows." in found and "a=1 holds" in found.replace(" = ", "=")


def test_closing_tags_without_an_opening_one():
    assert html_text.main_text("<div>" * 2000 + "text" + "</b></i></section>" * 50_000 + " goes on") == "text goes on"


def test_extraction_keeps_every_row(spark):
    rows = [(1, "u", None), (2, None, "<p>a  b</p>"), (2, None, "<p>a  b</p>")]
    found = html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.text, r.n_chars) for r in found) == [(1, "", 0), (2, "a b", 3), (2, "a b", 3)]


def test_quality_on_held_out_rows(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    labels = queries.table(spark, root, "labels")
    found = queries.quality_scores(spark, root).join(labels, "doc_id").where("held_out").toPandas()
    assert (found.predicted == found.quality).mean() > 0.95
    model = quality.fit_rows([np.array([1, 2])] * 3, np.array([1, 1, 1]))
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a b")], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in quality.score(docs, model).collect())


def test_url_rules_and_parts(spark):
    urls = ["http://a.example.net/en/1", "https://EXAMPLE.net/x?q", "http://example.com/de/", "ftp://x.org/fr/a#b",
            "http://notexample.com/de/", "http://badnet/", "http://net", None, "no-scheme/net/", "http://b.example.org/en/"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r.page_id: r for r in url_filter.judge(pages, queries.URL_RULES).collect()}
    rules = ["example.net/en/", "net/", "example.com/de/", "org/fr/"] + [None] * 6
    assert [found[i].rule for i in range(10)] == rules
    assert [found[i].verdict for i in range(4)] == ["allow", "block", "block", "allow"]
    assert (found[1].host, found[1].path) == ("example.net", "/x")
    assert (found[6].host, found[6].path) == ("net", "") and (found[7].host, found[8].path) == ("", "")
    assert {r.verdict for r in found.values()} <= {"allow", "block"}


def test_gram_probabilities_sum_to_one():
    counts = np.random.default_rng(1).integers(0, 3, url_filter.SYMBOLS**url_filter.ORDER).astype(float)
    sums = np.exp(url_filter.log_probabilities(counts)).reshape(-1, url_filter.SYMBOLS).sum(1)
    assert np.allclose(sums, 1)


def test_language_model_beats_word_frequencies(spark, data_dir):
    docs = queries.table(spark, f"{data_dir}/sf0.01", "documents")
    docs = docs.unionByName(spark.createDataFrame([(10**6, None, None, None, 0)], docs.schema))
    found = {r.doc_id: r for r in language_model.score(docs, queries.fold(7) != 2).collect()}
    texts = {r.doc_id: (r.text or "").encode().lower().split() + [None] for r in docs.collect()}
    counts = Counter(w for i, words in texts.items() if not found[i].held_out for w in words)
    total = sum(counts.values())
    for i, words in texts.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert abs(found[i].base_score - base) < 1e-6 and found[i].n_tokens == len(words)
        assert found[i].n_known == sum(counts[w] > 0 for w in words) and found[i].train_tokens == total
    held = [r for r in found.values() if r.held_out]
    assert sum(r.score for r in held) > 0.9 * sum(r.base_score for r in held)


def test_most_frequent_words_with_ties(spark):
    rows = [(i, 1 + 5000 // (i // 7 + 1)) for i in range(3000)]
    counts = spark.createDataFrame(rows, "word long, n long")
    for most in (1, 10, 1000, 5000):
        want = sorted(rows, key=lambda r: (-r[1], r[0]))[:most]
        assert [tuple(r) for r in language_model.most_frequent(counts, most).collect()] == want
    assert language_model.most_frequent(counts.limit(0), 5).count() == 0


def test_class_probabilities_are_normalised():
    table = language_model.train(np.random.default_rng(2).integers(0, 5, (300, 300)), steps=5)
    assert np.allclose(table.sum(1), 1)


def test_classes_grow_with_the_vocabulary():
    counts = [language_model.class_count(10**n) for n in range(3, 10)]
    assert counts == sorted(set(counts)) and counts[-1] > 4000


def test_contexts_stay_inside_a_text():
    now, before, owner = language_model._sequences(np.array([4, 5, 6, 7]), np.array([0, 3, 3, 4]), 9)
    assert now.tolist() == [4, 5, 6, 9, 9, 7, 9] and owner.tolist() == [0, 0, 0, 0, 1, 2, 2]
    assert [b.tolist() for b in before] == [[9, 4, 5, 6, 9, 9, 7], [9, 9, 4, 5, 9, 9, 9], [9, 9, 9, 4, 9, 9, 9]]


def fewest_edits(item, text):
    before = [0] * (len(text) + 1)
    for i, x in enumerate(item, 1):
        now = [i] + [0] * len(text)
        for j, y in enumerate(text, 1):
            now[j] = min(before[j - 1] + (x != y), before[j] + 1, now[j - 1] + 1)
        before = now
    return min(before)


def test_alignment_matches_the_full_table():
    rng = random.Random(5)
    for _ in range(100):
        item, most = "".join(rng.choice("abcd") for _ in range(40)), rng.randint(0, 8)
        text = list(item)
        for _ in range(rng.randint(0, 9)):
            at = rng.randrange(len(text))
            text[at : at + 1] = rng.choice([[], ["x"], [text[at], "y"]])
        text = "".join(rng.choice("abcd") for _ in range(rng.randint(0, most))) + "".join(text)
        if len(text) >= len(item) - most:
            found = decontamination.align(
                [decontamination.code_points([item])[0]], [decontamination.code_points([text])[0]], np.array([most])
            )
            want = fewest_edits(item, text)
            assert found.get(0, (None,))[0] == (want if want <= most else None)


def test_leaks_with_edits_are_found_and_clean_texts_left_alone(spark):
    rng = random.Random(6)
    def words(n):
        return " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(n))
    items = [(k, words(25)) for k in range(5)] + [(5, None), (6, "tiny"), (7, words(2))]
    changed = items[1][1][:50] + "XYZ" + items[1][1][52:120] + items[1][1][123:]
    rows = [(0, items[0][1]), (1, words(30) + " " + changed + " " + words(9)), (2, words(200)), (3, None), (4, ""),
            (5, items[2][1][:60] + words(20)), (6, "ä " + items[3][1].upper() + "\n" + items[7][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.leaks(docs, benchmark).collect()}
    assert set(found) == {(0, 0), (1, 1), (6, 3), (6, 7)}
    assert found[0, 0].edits == 0 and 0 < found[1, 1].edits <= 7
    hit = found[6, 3]
    assert rows[6][1][hit.start : hit.end] == items[3][1].upper()
    assert {r.doc_id for r in decontamination.keep_clean(docs, benchmark).collect()} == {2, 3, 4, 5}
    assert decontamination.leaks(docs, benchmark.limit(0)).count() == 0


def test_runs_of_one_character_are_counted_in_slices(monkeypatch):
    # Made up: items and a text with long runs of dashes share a great many equal grams.
    texts = [f"Heading {i} " + "-" * 200 + f" end {i} of this item" for i in range(20)]
    text = "words before " + "-" * 4_000 + " words after " + texts[7] + " more"
    index = decontamination.Benchmark.of(list(range(20)), texts, decontamination.RATE)
    whole = list(index.matches(*decontamination.code_points([text])))
    assert (0, 7) in {match[:2] for match in whole}
    monkeypatch.setattr(decontamination, "PAIRS", 50_000)
    monkeypatch.setattr(decontamination, "ALIGNED", 100)
    assert list(index.matches(*decontamination.code_points([text]))) == whole


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a SentencePiece model")
def test_pipeline_takes_odd_rows_and_names(spark, data_dir):
    """Rows without id, repeated ids and clashing column names go through all stages; an item without id is removed."""
    root = f"{data_dir}/sf0.001"
    docs = queries.table(spark, root, "documents")
    item = queries.table(spark, root, "benchmark").first().text
    plain = docs.where("doc_id < 40")
    text = docs.join(queries.table(spark, root, "labels").where("quality = 1"), "doc_id").orderBy("doc_id").first().text
    given = [(None, text + " It has no id."), (None, text + " " + item), (10**7, text), (10**7, text), (10**7 + 1, None)]
    odd = spark.createDataFrame(given, "doc_id long, text string")
    for name, kind in plain.dtypes:
        odd = odd if name in odd.columns else odd.withColumn(name, F.lit(None).cast(kind))
    names = ["_", "_fp", "fp", "rest", "a.b", "score", "start"]
    kept = plain.union(odd.select(plain.columns)).select("*", *[F.lit(i).alias(name) for i, name in enumerate(names)])
    columns = kept.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, root)
        assert kept.columns == columns
        kept = kept.persist()
    nameless = [r.text for r in kept.where("doc_id is null").collect()]
    assert nameless == [text + " It has no id."]
    assert all(kept.select(*[f"`{n}`" for n in names]).distinct().first()[i] == i for i in range(len(names)))
    assert corpus_pipeline.STAGES[-1][1](spark, kept, root).count() == kept.count()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a SentencePiece model")
def test_tokens_round_trip_and_match_the_library(spark, data_dir):
    docs = queries.table(spark, f"{data_dir}/sf0.001", "documents").select("doc_id", "text")
    odd = [(10**6, None), (10**6 + 1, ""), (10**6 + 2, "  a  b "), (10**6 + 3, "\U0001f600 日本\0<s>\n\n"), (10**6 + 4, "x ")]
    docs = docs.unionByName(spark.createDataFrame(odd, docs.schema))
    found = tokenization.tokenize(docs, queries.tokenizer_model())
    assert found.where("round_trip and parity").count() == docs.count()
    assert found.where(F.col("n_tokens") != F.size("token_ids")).count() == 0
    assert found.count() == docs.count()
