"""Deduplication operators against brute force on small tables made up for the tests."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash

from paddock.llm import embedding_dedup, lz_dedup, repeats, simhash, suffix_dedup
from paddock.llm.components import components

DOCS = "doc_id long, text string, note string"


def made_up_texts(seed=3, count=60):
    """Random words with shared passages, exact copies, small changes, and odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 9))) for _ in range(300)]
    passage = [" ".join(rng.choice(words) for _ in range(40)) for _ in range(4)]
    out = []
    for _ in range(count):
        parts = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 60))) for _ in range(2)]
        out.append(rng.choice([" ", "\n", "\t "]).join([parts[0], rng.choice(passage), parts[1]]))
    out += [out[5], out[5] + " end", out[7].upper(), None, "", "  \n", "one", "aa " * 400, "aa " * 400, "é" * 150 + "x" + "é" * 150]
    return list(enumerate(out))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "n") for i, t in rows], DOCS).repartition(3)


def root_of(links, node):
    seen, todo = {node}, [node]
    while todo:
        for other in links.get(todo.pop(), ()):
            if other not in seen:
                seen.add(other)
                todo.append(other)
    return min(seen)


def test_components_of_chains_stars_and_pairs(spark):
    rng = random.Random(1)
    pairs = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(1, 1), (5, 4), (4, 5)]
    rng.shuffle(pairs)
    found = dict(map(tuple, components(spark.createDataFrame(pairs, "src long, dst long")).collect()))
    links = {}
    for a, b in pairs:
        if a != b:
            links.setdefault(a, []).append(b)
            links.setdefault(b, []).append(a)
    assert found == {n: root_of(links, n) for n in links}
    assert components(spark.createDataFrame([], "src long, dst long")).count() == 0


def plain_fingerprint(text, shingle=4):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = [b" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 3)  # so that lists are dealt out in blocks
    rows = made_up_texts()
    found = {r.doc_id: r for r in simhash.near_duplicates(frame(spark, rows)).collect()}
    prints = {i: plain_fingerprint(t) for i, t in rows}
    links = {i: [j for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4] for i in prints}
    assert {i: (r.fingerprint, r.component_id) for i, r in found.items()} == {
        i: (f"{prints[i]:016x}", root_of(links, i)) for i in prints
    }
    kept = simhash.keep_first(frame(spark, rows))
    assert kept.columns == ["doc_id", "text", "note"]
    assert {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if r.component_id == i}


def test_rows_without_or_with_the_same_id(spark):
    a, b, c = ("".join(f"{word}{i} " for i in range(50)) for word in ("red", "green", "blue"))
    rows = [(None, a), (None, a), (None, c), (5, a), (5, a), (7, b), (7, a), (8, b), (9, None), (9, None)]
    kept = simhash.keep_first(frame(spark, rows))
    assert kept.columns == ["doc_id", "text", "note"]
    found = Counter((r.doc_id, r.text) for r in kept.collect())
    assert found == {(None, a): 2, (None, c): 1, (5, a): 1, (7, b): 1, (9, None): 1}
    assert simhash.near_duplicates(frame(spark, rows)).count() == len(rows)


def test_position_sets_cover_every_choice_of_equal_bytes():
    from itertools import combinations

    for distance in range(1, 8):
        sets = simhash.position_sets(distance)
        assert all(any(set(s) <= set(c) for s in sets) for c in combinations(range(8), 8 - distance))


def brute_bytes(rows, width):
    seen, out = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - width + 1):
            if data[k : k + width] in seen:
                gone[k : k + width] = b"\1" * width
            seen.add(data[k : k + width])
        kept = bytes(c for c, g in zip(data, gone) if not g)
        out[i] = (len(data), sum(gone), len([r for r in bytes(gone).split(b"\0") if r]), kept)
    return out


def test_suffix_arrays_remove_what_brute_force_removes(spark, monkeypatch):
    rows = made_up_texts()
    for most in (repeats.MOST, 2):  # with 2, anchors count as crowded and windows are compared singly
        monkeypatch.setattr(repeats, "MOST", most)
        found = suffix_dedup.remove_repeats(frame(spark, rows), width=100).collect()
        got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found}
        assert got == brute_bytes(rows, 100)


def test_maximal_repeats_come_with_all_occurrences(spark):
    core = b"0123456789" * 3
    pieces = [(1, 10, 0, b"a" + core + b"x"), (1, 11, 5, b"b" + core + b"y"), (1, 12, 0, b"c" + core + b"y")]
    table = spark.createDataFrame(pieces, "list long, doc_id long, start int, piece binary")
    found = {(r.length, tuple(sorted(zip(r.docs, r.starts)))) for r in suffix_dedup.maximal_repeats(table, 25).collect()}
    assert (30, ((10, 1), (11, 6), (12, 1))) in found
    assert (31, ((11, 6), (12, 1))) in found


def brute_words(rows, width):
    seen, out = set(), {}
    for i, text in sorted(rows):
        words = (text or "").encode().split()
        gone, new = bytearray(len(words)), []
        for k in range(len(words) - width + 1):
            window = tuple(words[k : k + width])
            new.append(window)
            if window in seen:
                gone[k : k + width] = b"\1" * width
        seen.update(new)
        out[i] = (len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g))
    return out


def test_factors_remove_what_brute_force_removes(spark, monkeypatch):
    rows = made_up_texts(seed=8)
    want = brute_words(rows, 13)
    for most in (repeats.MOST, 2):
        monkeypatch.setattr(repeats, "MOST", most)
        found = lz_dedup.remove_repeats(frame(spark, rows), width=13).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, bytes(r.kept)) for r in found} == want
    cut = lz_dedup.cut_repeats(frame(spark, rows).withColumnRenamed("note", "starts"), width=13)
    assert cut.columns == ["doc_id", "text", "starts"]
    texts = {r.doc_id: r.text for r in cut.collect()}
    assert set(texts) == {i for i, (n, gone, _) in want.items() if n == 0 or gone < n}
    assert all((t or "").encode().split() == want[i][2].split() for i, t in texts.items())
    assert all(texts[i] == t for i, t in rows if not want[i][1])


def test_vectors_link_as_in_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(60, 16))
    # Made up: a dense group, pairs, scaled and exact copies, and vectors that must not link.
    vectors = [*base, *(base[0] + rng.normal(0, 0.08, (150, 16))), base[3] * 5, base[3], base[9] + 0.01]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v]) for i, v in enumerate([*vectors, *odd])]
    found = {r.vec_id: r for r in embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    links = {i: [j for j in range(len(unit)) if near[i, j] and i != j] for i in range(len(unit))}
    want = {i: (len(links.get(i, [])), root_of(links, i)) for i, _ in rows}
    assert {i: (r.n_links, r.component_id) for i, r in found.items()} == want
    assert all(r.kept == (i == r.component_id) for i, r in found.items())


def test_pairs_and_neighbouring_groups_are_found_beside_a_large_group(spark):
    rng = np.random.default_rng(6)

    def directions(count):
        drawn = rng.normal(size=(count, 64))
        return drawn / np.linalg.norm(drawn, axis=1)[:, None]

    def beside(centres, cosine=0.962):
        other = directions(len(centres))
        other -= (other * centres).sum(1)[:, None] * centres
        return cosine * centres + np.sqrt(1 - cosine**2) * other / np.linalg.norm(other, axis=1)[:, None]

    # Made up: a large group, pairs, pairs of tight groups of 30 vectors, and vectors without links.
    large = np.repeat(directions(1), 1500, 0) + rng.normal(0, 0.01, (1500, 64))
    singles, centres = directions(3000), directions(100)
    tight = np.repeat(np.stack([centres, beside(centres)], 1).reshape(-1, 64), 30, 0) + rng.normal(0, 0.001, (6000, 64))
    pairs = np.stack([singles, beside(singles)], 1).reshape(-1, 64)
    vectors = np.concatenate([large, tight, pairs, directions(8000)])
    want = np.concatenate([np.zeros(1500), 1500 + np.arange(6000) // 60 * 60, 7500 + np.arange(6000) // 2 * 2, 13500 + np.arange(8000)])
    rows = spark.createDataFrame(pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)}))
    found = embedding_dedup.near_duplicates(rows).toPandas().sort_values("vec_id")
    wrong = found.component_id.to_numpy() != want
    assert not wrong[:7500].any()
    assert wrong[7500:].mean() < 0.001
    assert (found.n_links.to_numpy()[1500:7500] == 59).all()


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    for f in (simhash.near_duplicates, simhash.keep_first, suffix_dedup.remove_repeats, lz_dedup.remove_repeats, lz_dedup.cut_repeats):
        assert f(none).count() == 0
    assert embedding_dedup.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_digest_of_kept_bytes(spark, data_dir):
    from paddock.llm import queries

    found = queries.repeated_bytes(spark, f"{data_dir}/sf0.001").filter("n_removed = 0").limit(3).collect()
    texts = {r.doc_id: r.text for r in queries.table(spark, f"{data_dir}/sf0.001", "documents").collect()}
    assert all(r.kept_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest() for r in found)
