"""SentencePiece models run by the ``tokenizers`` library: encoding, decoding and a parity check.

The model file is a protocol buffer. Its normaliser (character map, dummy prefix, extra white
space), the metaspace marker, the pieces with their scores and the byte fallback are rebuilt as a
``tokenizers`` pipeline, which encodes whole batches on several threads. Unigram models keep their
scores; for BPE models the merges follow from the scores.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2 as proto
from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers

from paddock.llm import texts

MARK = "▁"
#: Texts encoded at a time; their ids and offsets are held in memory together.
TEXT_BYTES = 2 << 20
#: Distinct words that a process remembers with their ids, about 200 bytes each.
REMEMBERED = 400_000
#: New words that are encoded as one text.
JOINED = 64
_WORD = re.compile(" *[^ ]+| +")


def _pieces(model: proto.ModelProto, *kinds: int) -> list[str]:
    return [p.piece for p in model.pieces if p.type in kinds]


def _merges(model: proto.ModelProto) -> list[tuple[str, str]]:
    """Pairs of pieces that make another piece, best score of the whole first."""
    kind = proto.ModelProto.SentencePiece
    ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type in (kind.NORMAL, kind.UNUSED)}
    found = []
    for piece in ids:
        score = model.pieces[ids[piece]].score
        for cut in range(1, len(piece)):
            left, right = piece[:cut], piece[cut:]
            if left in ids and right in ids:
                found.append((-score, ids[left], ids[right], left, right))
    return [(left, right) for *_, left, right in sorted(found)]


def parse(content: bytes) -> proto.ModelProto:
    """The message in a SentencePiece model file."""
    model = proto.ModelProto()
    model.ParseFromString(content)
    return model


def build(content: bytes) -> Tokenizer:
    """The ``tokenizers`` equivalent of a SentencePiece model file's content."""
    model = parse(content)
    trainer, spec, kind = model.trainer_spec, model.normalizer_spec, proto.ModelProto.SentencePiece
    if trainer.model_type == trainer.UNIGRAM:
        vocabulary = [(p.piece, p.score) for p in model.pieces]
        core = models.Unigram(vocabulary, unk_id=trainer.unk_id, byte_fallback=trainer.byte_fallback)
    elif trainer.model_type == trainer.BPE:
        core = models.BPE(
            {p.piece: i for i, p in enumerate(model.pieces)},
            _merges(model),
            unk_token=model.pieces[trainer.unk_id].piece,
            fuse_unk=True,
            byte_fallback=trainer.byte_fallback,
        )
    else:
        raise ValueError("only unigram and BPE models can be rebuilt")
    out = Tokenizer(core)

    steps: list = [normalizers.Precompiled(spec.precompiled_charsmap)] if spec.precompiled_charsmap else []
    if spec.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if spec.add_dummy_prefix:
        steps.append(normalizers.Prepend(MARK if spec.escape_whitespaces else " "))
    if spec.escape_whitespaces:
        steps.append(normalizers.Replace(" ", MARK))
    if steps:
        out.normalizer = normalizers.Sequence(steps)
    own = _pieces(model, kind.USER_DEFINED)
    if own:
        out.add_tokens([AddedToken(piece, normalized=True, special=False) for piece in own])

    steps = [decoders.Replace(MARK, " ")] if spec.escape_whitespaces else []
    if trainer.byte_fallback:
        steps.append(decoders.ByteFallback())
    steps.append(decoders.Fuse())
    if spec.add_dummy_prefix:
        steps.append(decoders.Strip(" ", 1, 0))
    out.decoder = decoders.Sequence(steps)
    return out


class Codec:
    """Encodes and decodes lists of texts with a rebuilt model.

    Where no piece crosses into the next word, only distinct words go through the library, several
    threads at a time, and up to ``REMEMBERED`` of them are kept. That gives the same ids as
    encoding whole texts, which is what happens for other models.
    """

    def __init__(self, content: bytes) -> None:
        model = parse(content)
        self.checker = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.whole = build(content)
        self.whole.encode_special_tokens = True
        self.word = Tokenizer(self.whole.model)
        self.word.encode_special_tokens = True
        spec, kind = model.normalizer_spec, proto.ModelProto.SentencePiece
        plain = spec.add_dummy_prefix and spec.escape_whitespaces and not spec.precompiled_charsmap
        crossing = any(MARK in p.piece.lstrip(MARK) or p.type == kind.USER_DEFINED for p in model.pieces)
        self.by_word = plain and not spec.remove_extra_whitespaces and not crossing
        self.pieces = [
            bytes([int(p.piece[3:5], 16)]) if p.type == kind.BYTE else p.piece.replace(MARK, " ").encode()
            for p in model.pieces
        ]
        self.begins = np.array([p.piece.startswith(MARK) for p in model.pieces])
        self.known: dict[str, bytes] = {}

    def encode(self, rows: list[str]) -> list[np.ndarray]:
        """The ids of each text; none for an empty one."""
        if not self.by_word:
            found = self.whole.encode_batch_fast(rows, add_special_tokens=False)
            return [np.array(e.ids if text else [], np.int32) for e, text in zip(found, rows, strict=True)]
        parts = [self._words(text) for text in rows]
        new = set(chain.from_iterable(parts))
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {}
        self._learn(new.difference(self.known))
        known = self.known.__getitem__
        return [np.frombuffer(b"".join(map(known, text)), np.int32) for text in parts]

    def _learn(self, new: set[str]) -> None:
        """Remember the ids of new words. Most are encoded many at a time and told apart by the pieces that begin with a mark."""
        single = [word for word in new if not word or " " in word]
        joined = list(new.difference(single))
        blocks = [MARK + MARK.join(joined[at : at + JOINED]) for at in range(0, len(joined), JOINED)]
        alone = [MARK + word.replace(" ", MARK) for word in single]
        found = self.word.encode_batch_fast(blocks + alone, add_special_tokens=False)
        for word, e in zip(single, found[len(blocks) :], strict=True):
            self.known[word] = np.array(e.ids, np.int32).tobytes()
        ids = np.array(list(chain.from_iterable(e.ids for e in found[: len(blocks)])), np.int32)
        cuts = [*(4 * np.flatnonzero(self.begins[ids])).tolist(), 4 * len(ids)]
        content = ids.tobytes()
        for word, start, end in zip(joined, cuts[:-1], cuts[1:], strict=True):
            self.known[word] = content[start:end]

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        """The text of each list of ids."""
        if not self.by_word:
            return self.whole.decode_batch([x.tolist() for x in ids], skip_special_tokens=False)
        piece = self.pieces.__getitem__
        return [b"".join(map(piece, x.tolist())).decode("utf-8", "replace")[1:] for x in ids]

    @staticmethod
    def _words(text: str) -> list[str]:
        """The words of a text, each without the one space before it; further spaces stay with the next word."""
        if not text:
            return []
        if text[0] == " " or "  " in text or MARK in text:
            return [part[1:] for part in _WORD.findall(" " + text.replace(MARK, " "))]
        return text.split(" ")


@lru_cache(maxsize=2)
def codec(content: bytes) -> Codec:
    """One codec per process and model, so that its words are remembered between tasks."""
    return Codec(content)


def tokenize(docs: DataFrame, model_path: str, threads: int = 2) -> DataFrame:
    """``doc_id, token_ids, n_tokens, round_trip, parity`` for every document.

    ``round_trip`` says whether decoding the ids gives the text back, and ``parity`` whether the
    sentencepiece library gives the same ids; another split of the same text only shows there. Whole
    texts are encoded, without start or end tokens; a null text counts as empty and has no tokens. The model file is read once where the plan is built and
    sent along, so executors need no copy.
    """
    with open(model_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["RAYON_NUM_THREADS"], os.environ["TOKENIZERS_PARALLELISM"] = str(threads), "true"
        own = codec(shared.value)
        for batch in texts.chunks(batches, "text", TEXT_BYTES):
            rows = [text or "" for text in batch.column("text").to_pylist()]
            ids = own.encode(rows)
            sizes = np.array([len(x) for x in ids], np.int32)
            ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            same = [own.checker.encode(text) == found.tolist() for text, found in zip(rows, ids, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).astype(np.int32))),
                    pa.array(sizes),
                    pa.array([a == b for a, b in zip(own.decode(ids), rows, strict=True)], pa.bool_()),
                    pa.array(same, pa.bool_()),
                ],
                ["doc_id", "token_ids", "n_tokens", "round_trip", "parity"],
            )

    schema = "doc_id long, token_ids array<int>, n_tokens int, round_trip boolean, parity boolean"
    return docs.select("doc_id", "text").mapInArrow(run, schema)
