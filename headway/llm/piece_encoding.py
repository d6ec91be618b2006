"""Token ids of whole texts under a SentencePiece merge vocabulary, and the texts of token ids.

Merging pairs by priority looks at a word again after every merge. Here a word is read once from
left to right: an Aho-Corasick automaton gives the longest piece that starts at a position, which is
tried first, and it may follow the piece before it only if merging the two pieces' text from
single characters gives back exactly those two. When nothing fits, the position is marked as failed
in a bit field and the last piece is replaced by a shorter one. A sequence in which all neighbours
are compatible is the sequence that merging would give.

Words repeat, so each task remembers the ids of those it has met, up to a fixed number.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.sources.tables import data_table

SPACE = "▁"
#: Pairs of pieces that a process remembers.
PAIRS = 400_000
#: Words that it remembers, and the longest one. The process keeps this memory while it works on other jobs.
WORDS, WORD_LENGTH = 400_000, 40


@dataclass
class Vocabulary:
    """Pieces with their ids and merge priorities, and the ids of the 256 single bytes."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        """Read a model; only merge models with byte fallback and plain normalisation will do."""
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size, probe = model.get_piece_size(), "  a\tﬁＡ  \n "
        ordinary = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if model.normalize(probe) != SPACE + probe.replace(" ", SPACE) or not all(map(model.is_byte, byte_ids)):
            raise ValueError("the model must have byte fallback and leave texts as they are")
        pieces = {model.id_to_piece(i): i for i in ordinary}
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("a piece of the model spans a space between words")
        return cls(pieces, {p: model.get_score(i) for p, i in pieces.items()}, byte_ids)


class Encoder:
    """Encodes and decodes with a vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        # Blanks stand for themselves here, so that most words take one byte per character.
        self.ids = {p.replace(SPACE, " "): i for p, i in vocabulary.ids.items()}
        self.scores = {p.replace(SPACE, " "): s for p, s in vocabulary.scores.items()}
        self.byte_ids = vocabulary.byte_ids
        self.pieces = {i: p for p, i in self.ids.items()}
        self.bytes = {i: b for b, i in enumerate(self.byte_ids)}
        self.starts = ahocorasick.Automaton()
        for piece in self.ids:
            if len(piece) > 1:
                self.starts.add_word(piece, len(piece) - 1)
        self.starts.make_automaton()
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 1, -1) if p[:n] in self.ids), p[0]) for p in self.ids if len(p) > 1}
        inner = re.escape("".join(sorted({c for p in self.ids if len(p) > 1 for c in p} - {" "})))
        # No piece reaches over the end of such a part.
        self.parts = re.compile(f" *[{inner}]+| +|." if inner else " +|.", re.DOTALL)
        self.reach = max(map(len, self.ids), default=1)
        self.longest = _Remembering(self.longest_piece, PAIRS)
        self.following = _Remembering(self.longest_following, PAIRS)

    def merged(self, text: str) -> list[str]:
        """What merging neighbours by priority, the leftmost first, makes of a short text."""
        out, score, none = list(text), self.scores.get, float("-inf")
        scores = [score(a + b, none) for a, b in zip(out, out[1:])]
        while scores and (best := max(scores)) > none:
            at = scores.index(best)
            out[at : at + 2] = [out[at] + out[at + 1]]
            del scores[at]
            if at:
                scores[at - 1] = score(out[at - 1] + out[at], none)
            if at < len(scores):
                scores[at] = score(out[at] + out[at + 1], none)
        return out

    def longest_piece(self, start: str) -> str:
        """The longest piece that ``start`` begins with, or its first character."""
        return next((start[:n] for n in range(len(start), 1, -1) if start[:n] in self.ids), start[:1])

    def longest_following(self, pair: tuple[str, str]) -> str:
        """The longest start of the pair's second piece that may follow the first, or nothing.

        An empty first piece stands for the start of the text.
        """
        left, piece = pair
        if not piece or self.merged(left + piece) == ([left, piece] if left else [piece]):
            return piece
        return self.following[left, self.shorter.get(piece, "")]

    def split(self, part: str) -> list[str]:
        """The pieces of a part of a text."""
        following, shorter, longest, prefix, reach = self.following, self.shorter, self.longest, self.starts.longest_prefix, self.reach
        out: list[str] = []
        at, end, failed, left = 0, len(part), 0, ""
        while at < end:
            ahead = part[at : at + reach]
            piece = following[left, longest[ahead[: prefix(ahead) or 1]]]
            while True:
                while failed and piece and failed >> at + len(piece) & 1:
                    piece = following[left, shorter.get(piece, "")]
                if piece:
                    break
                if not out:
                    return self.merged(part)
                failed |= 1 << at
                piece = out.pop()
                at -= len(piece)
                left = out[-1] if out else ""
                piece = following[left, shorter.get(piece, "")]
            out.append(piece)
            at += len(piece)
            left = piece
        return out

    def part_ids(self, part: str) -> list[int]:
        pieces = self.split(part)
        try:
            return [self.ids[p] for p in pieces]
        except KeyError:
            return [i for p in pieces for i in ([self.ids[p]] if p in self.ids else [self.byte_ids[b] for b in p.replace(" ", SPACE).encode()])]

    def encode(self, text: str) -> list[int]:
        """The ids of a text, without begin or end marks."""
        return [i for part in self.cut(text) for i in self.part_ids(part)]

    def cut(self, text: str) -> list[str]:
        return self.parts.findall(f" {text}".replace(SPACE, " ")) if text else []

    def surface(self, ids: list[int]) -> str:
        """The text of ids in the middle of a sequence; each byte that is part of no character gives U+FFFD."""
        try:
            return "".join([self.pieces[i] for i in ids])
        except KeyError:
            out: list[str] = []
        pending = bytearray()
        for i in ids:
            if i in self.bytes:
                pending.append(self.bytes[i])
                continue
            if pending:
                out.append(_characters(pending))
                pending = bytearray()
            out.append(self.pieces.get(i, ""))
        return ("".join(out) + _characters(pending)).replace(SPACE, " ")

    def decode(self, ids: list[int]) -> str:
        """The text of a whole sequence of ids."""
        text = self.surface(ids)
        return text[1:] if ids and self.pieces.get(ids[0], "").startswith(" ") else text


def _characters(data: bytes) -> str:
    out = ""
    while data:
        try:
            return out + data.decode()
        except UnicodeDecodeError as e:
            out += data[: e.start].decode() + "\ufffd"
            data = data[e.start + 1 :]
    return out


class _Remembering(dict):
    """What ``make`` gives for each key, kept for short ones up to ``most`` keys.

    The keys are in two halves. When the newer half is full the older one is forgotten, except for
    the keys that were used in the meantime.
    """

    def __init__(self, make, most: int):
        super().__init__()
        self.make, self.half, self.older = make, most // 2, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(key) <= WORD_LENGTH:
            if len(self) >= self.half:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


@lru_cache(maxsize=1)
def _remembering(vocabulary, as_text: bool) -> tuple[Encoder, _Remembering]:
    """An encoder and what it has found so far; later tasks of the same process go on with it."""
    encoder = Encoder(vocabulary.value)

    def known(part: str) -> tuple:
        ids = encoder.part_ids(part)
        text = encoder.surface(ids)
        # Nearly all parts come back as they were; one string then serves as key and value.
        return (",".join(map(str, ids)) if as_text else ids), len(ids), part if text == part else text

    return encoder, _Remembering(known, WORDS)


def _encoded(vocabulary, as_text: bool):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, parts = _remembering(vocabulary, as_text)
        for batch in batches:
            for begin in range(0, len(batch), 500):
                rows = batch.slice(begin, 500)
                ids, counts, texts = [], [], []
                for text in rows.column(1).to_pylist():
                    found = [parts[p] for p in encoder.cut(text or "")]
                    tokens, sizes, surfaces = zip(*found) if found else ((), (), ())
                    ids.append(",".join(tokens) if as_text else [i for t in tokens for i in t])
                    counts.append(sum(sizes))
                    texts.append("".join(surfaces).removeprefix(" "))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(counts, pa.int64()), pa.array(ids, pa.string() if as_text else pa.list_(pa.int32())), pa.array(texts, pa.string())],
                    ["doc_id", "n_tokens", "ids", "decoded"],
                )

    return of


def encode_documents(docs: DataFrame, model_file: str, as_text: bool = False) -> DataFrame:
    """``(doc_id, n_tokens, ids, decoded)`` for every row of ``docs(doc_id, text)``.

    ``ids`` are the token ids of the whole text without begin or end marks, an array or, with
    ``as_text``, decimal numbers joined by commas; ``decoded`` is the text that these ids stand
    for. A null or empty text has no ids and decodes to an empty text; repeated rows are encoded
    each; other columns are ignored. The model is read once, where the job is planned.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary.load(model_file))
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, n_tokens long, ids {'string' if as_text else 'array<int>'}, decoded string"
    return docs.select("doc_id", "text").mapInArrow(_encoded(vocabulary, as_text), schema)


def document_tokens(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Number and digest of the token ids of each text of ``documents``, and of the decoded text."""
    found = encode_documents(data_table(spark, data_dir, "documents"), model_file or default_model(), as_text=True)
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def default_model() -> str:
    """The 32,000-piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
