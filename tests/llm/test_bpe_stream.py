"""Stream encoding and decoding against the tokenizers library."""

import os
import random
from functools import lru_cache

import pytest
from tokenizers import Tokenizer

from paddock.llm import bpe_stream

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@lru_cache
def both():
    with open(PATH, encoding="utf-8") as file:
        content = file.read()
    return Tokenizer.from_str(content), *bpe_stream.codec(content)


def made_up_texts():
    rng = random.Random(5)
    odd = ["", " ", "  \n", "a", "Hello World's it'LL 123", "<|endoftext|>", "x<|startoftext|><|endoftext|> y <|ENDOFTEXT|>", "ΑΣ Σ İa é é ́",
           "a\x1cb\x1f c\x85d​e f", "日本語のテキスト 🤗🤗", "aa" * 3000, "ab" * 999 + "c", "!" * 700 + "?" * 5, "the" * 500, "\x00�"]
    letters = ["thequickbrownfoxaeiou", "aab", "ingthander", "éèßñaeiou"]
    longer = ["".join(rng.choice(rng.choice(letters)) for _ in range(rng.randint(1, 900))) for _ in range(300)]
    mixed = ["".join(rng.choice("abc DE\n\t'.,!09é日<|>") for _ in range(rng.randint(0, 200))) for _ in range(500)]
    return odd + longer + mixed


def test_same_ids_and_texts_as_the_library():
    library, encoder, decoder = both()
    for text in made_up_texts():
        expected = library.encode(text, add_special_tokens=False).ids
        ids = encoder.encode(text)
        assert ids.tolist() == expected, text[:80]
        assert decoder.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_stream_holds_a_bounded_part_of_a_word(monkeypatch):
    _, encoder, _ = both()
    sizes = []
    plain = encoder.merge
    monkeypatch.setattr(encoder, "merge", lambda tokens: (sizes.append(len(tokens)), plain(tokens))[1])
    word = "".join(random.Random(1).choices("theanding", k=20_000))
    stream = iter(encoder.word(word))
    next(stream)
    assert sizes == [sizes[0]], "the first token leaves before the rest is read"
    list(stream)
    assert max(sizes) <= 3 * encoder.lookahead + 1


def test_lookahead_of_a_small_list():
    # Made up: whether "b" joins "c" decides whether "a" joins "b".
    assert bpe_stream.lookahead([("b", "c"), ("a", "b")]) == 2
    assert bpe_stream.lookahead([("a", "b"), ("b", "c")]) == 1


def test_rows_without_text_or_id(spark):
    rows = [(1, None, "n"), (1, "Same id", "n"), (None, "a b", "n"), (2, "", "n")]
    found = bpe_stream.tokenize(spark.createDataFrame(rows, "doc_id long, text string, decoded string"), PATH)
    assert {(r.doc_id, r.n_tokens, r.decoded) for r in found.collect()} == {
        (1, 0, ""), (1, 2, "same</w> id</w>"), (None, 2, "a</w> b</w>"), (2, 0, "")
    }
    assert bpe_stream.tokenize(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0


def test_other_kinds_of_tokenizer_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file, pytest.raises(ValueError):
        bpe_stream.Encoder(file.read())
