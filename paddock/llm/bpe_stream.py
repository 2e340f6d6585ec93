"""Byte-pair encoding as a stream: tokens leave as soon as no later character can change them.

Merges apply in the order of their ranks. What follows a piece of text can therefore change its tokens
only through a chain of merges of rising rank, each of which begins where the one before it took its left
part. The longest such chain in a merge list bounds how far back any change reaches: its *lookahead*.
Tokens that end further than that before the end of what was read are final and leave the encoder, so a
word of any length is encoded in constant memory.

The files are those of the ``tokenizers`` library, which also does their normalising and splitting. Only
models with word ends and without white space in tokens are read; texts are then encoded piece by piece
between white space, and frequent pieces are remembered.
"""

from __future__ import annotations

import codecs
import json
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from paddock.llm import texts

#: Texts handled at a time; their ids and decoded texts are held in memory together.
TEXT_BYTES = 2 << 20
#: Distinct pieces of text between white space that a process remembers with their ids, about 200 bytes each.
REMEMBERED = 500_000
#: Ids decoded at a time.
DECODED = 1 << 16
#: Characters that `str.split` takes for white space and the tokenizer doesn't.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_SPACE = re.compile("[^\\S\x1c-\x1f]+")


def lookahead(merges: list[tuple[str, str]]) -> int:
    """How many symbols before the end of the read text a token must end to be final.

    A merge of ``left`` and ``right`` carries a change from the boundary between them to the start of
    ``left``. The next merge of the chain has a higher rank, and its right part is ``left`` or was made
    from it by merges to the right.
    """
    first_part = {left + right: left for left, right in merges}
    furthest: dict[str, int] = {}
    longest = 0
    for left, right in reversed(merges):
        reach = len(left) + furthest.get(left, 0)
        longest = max(longest, reach)
        part: str | None = right
        while part:
            furthest[part] = max(furthest.get(part, 0), reach)
            part = first_part.get(part)
    return max(longest, 1)


def _ascii_words(spec: dict) -> regex.Pattern | None:
    """The pattern that splits printable ASCII text in lower case into words, if that is all the file does to such text."""
    steps = [step["type"] for step in (spec["normalizer"] or {}).get("normalizers", [])]
    split, *rest = (spec["pre_tokenizer"] or {}).get("pretokenizers") or [{}]
    own = split.get("type") == "Split" and split["behavior"] == "Removed" and split["invert"] and "Regex" in split["pattern"]
    if steps != ["NFC", "Replace", "Lowercase"] or not own or [step["type"] for step in rest] != ["ByteLevel"]:
        return None
    white = spec["normalizer"]["normalizers"][1]["pattern"] == {"Regex": r"\s+"}
    bare = not rest[0]["add_prefix_space"] and not rest[0]["use_regex"]
    return regex.compile(split["pattern"]["Regex"]) if white and bare else None


class Encoder:
    """Turns texts into ids as the ``tokenizers`` library does with the same file."""

    def __init__(self, content: str) -> None:
        spec = json.loads(content)
        model = spec["model"]
        self.end = model.get("end_of_word_suffix")
        if model["type"] != "BPE" or not self.end or model.get("continuing_subword_prefix") or model.get("dropout"):
            raise ValueError("only BPE models with word ends can be encoded as a stream")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.ids: dict[str, int] = model["vocab"]
        if len({a + b for a, b in merges}) != len(merges):
            raise ValueError("two merges make the same token")
        self.ranks = {(self.ids[a], self.ids[b]): rank for rank, (a, b) in enumerate(merges)}
        self.made = [self.ids[a + b] for a, b in merges]
        self.widths = {number: len(token.removesuffix(self.end)) for token, number in self.ids.items()}
        self.lookahead = lookahead(merges)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.any_special = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")
        library = Tokenizer.from_str(content)
        self.normalize = library.normalizer.normalize_str if library.normalizer else str
        self.split = library.pre_tokenizer.pre_tokenize_str
        self.fast = _ascii_words(spec)
        self.known: dict[str, bytes] = {}

    def merge(self, tokens: list[int]) -> list[int]:
        """Apply all merges to a list of tokens, in place: always the lowest rank, leftmost first."""
        never = len(self.made)
        rank = self.ranks.get
        ranks = [rank(pair, never) for pair in zip(tokens, tokens[1:])]
        while ranks and (lowest := min(ranks)) < never:
            at = ranks.index(lowest)
            tokens[at : at + 2] = [self.made[lowest]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank((tokens[at - 1], tokens[at]), never)
            if at < len(ranks):
                ranks[at] = rank((tokens[at], tokens[at + 1]), never)
        return tokens

    def word(self, symbols: str) -> Iterable[int]:
        """The ids of one word; a symbol that has no id is left out."""
        if len(symbols) > self.lookahead:
            return self.stream(symbols)
        ids = self.ids
        last = symbols[-1:] + self.end
        found = [ids[s] for s in symbols[:-1] if s in ids]
        return self.merge([*found, ids[last]] if last in ids else found)

    def stream(self, symbols: str) -> Iterator[int]:
        """The ids of a long word, which leave while it is being read."""
        held: list[int] = []
        for start in range(0, len(symbols) - 1, self.lookahead):
            part = symbols[start : min(start + self.lookahead, len(symbols) - 1)]
            held += [self.ids[s] for s in part if s in self.ids]
            left = len(held)
            if left > 2 * self.lookahead:
                for token in self.merge(held[:]):
                    if left - self.widths[token] < self.lookahead:
                        break
                    yield token
                    left -= self.widths[token]
                held = held[len(held) - left :]
        last = self.ids.get(symbols[-1:] + self.end)
        yield from self.merge(held if last is None else [*held, last])

    def _remember(self, text: str) -> None:
        """Work out the ids, kept as the bytes of 32-bit numbers, of a text without white space or special tokens."""
        known = self.known
        if self.fast and text.isascii() and text.isprintable():
            words = self.fast.findall(text.lower())
            for word in words:
                if word not in known:
                    known[word] = array("i", self.word(word)).tobytes()
            known[text] = b"".join(map(known.__getitem__, words))
        else:
            words = self.split(self.normalize(text))
            known[text] = array("i", [token for symbols, _ in words for token in self.word(symbols)]).tobytes()

    def _plain(self, text: str) -> list[bytes]:
        pieces = [p for p in _SPACE.split(text) if p] if _SEPARATORS.search(text) else text.split()
        new = set(pieces).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known, new = {}, set(pieces)
        for one in new:
            self._remember(one)
        return list(map(self.known.__getitem__, pieces))

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; the strings of special tokens in it become those tokens."""
        found, at = [], 0
        for special in self.any_special.finditer(text):
            found += self._plain(text[at : special.start()])
            found.append(np.int32(self.special[special[0]]).tobytes())
            at = special.end()
        return np.frombuffer(b"".join(found + self._plain(text[at:] if at else text)), np.int32)


class Decoder:
    """Turns ids back into text bit by bit, as the library does for files that name no decoder: with spaces between tokens."""

    def __init__(self, content: str) -> None:
        spec = json.loads(content)
        if spec.get("decoder"):
            raise ValueError("only files without a decoder of their own can be decoded as a stream")
        tokens = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes = {number: token.encode() for token, number in tokens.items()}

    def stream(self, ids: Iterable[np.ndarray]) -> Iterator[str]:
        """The text of each run of ids; a character whose bytes are not complete waits for the next one."""
        state, begun = codecs.getincrementaldecoder("utf-8")("replace"), False
        for run in ids:
            joined = b" ".join(map(self.bytes.__getitem__, run.tolist()))
            yield state.decode(b" " + joined if begun and len(run) else joined)
            begun |= len(run) > 0
        yield state.decode(b"", final=True)

    def decode(self, ids: np.ndarray) -> str:
        return "".join(self.stream(ids[at : at + DECODED] for at in range(0, len(ids), DECODED)))


@lru_cache(maxsize=2)
def codec(content: str) -> tuple[Encoder, Decoder]:
    """One encoder and decoder per process and file, so that pieces are remembered between tasks."""
    return Encoder(content), Decoder(content)


def tokenize(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, token_ids, n_tokens, decoded`` for every document, from the columns ``doc_id`` and ``text``.

    Whole texts are encoded, without tokens for start or end. A null or empty text has no tokens and
    decodes to an empty text. Every row is kept, also without or with a repeated ``doc_id``, and other
    columns are ignored. The tokenizer file is read once where the plan is built and sent along.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = codec(shared.value)
        for batch in texts.chunks(batches, "text", TEXT_BYTES):
            ids = [encoder.encode(text or "") for text in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))),
                    pa.array(np.diff(ends).astype(np.int64)),
                    pa.array(map(decoder.decode, ids), pa.string()),
                ],
                ["doc_id", "token_ids", "n_tokens", "decoded"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, token_ids array<int>, n_tokens long, decoded string"
    return docs.select("doc_id", "text").mapInArrow(run, schema)
