"""Encoding and decoding with SentencePiece models on the tokenizers library.

The model file's protobuf is read directly. From it come the normaliser, the
marker for spaces, the scores or merges and the byte fallback. Texts of a batch
are encoded together by several threads.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

from traptally.llm.textblocks import in_small_batches, utf8_buffers

SPACE = "▁"
# Values of the fields "type" of a piece and "model_type" of the trainer.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2
# Words whose ids a worker remembers, about 150 bytes each.
KNOWN_WORDS = 1_000_000


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protobuf message; fixed-width values stay bytes."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = varint()
        kind = key & 7
        if kind == 0:
            yield key >> 3, varint()
            continue
        size = {1: 8, 5: 4}.get(kind) or varint()
        yield key >> 3, data[at:at + size]
        at += size


def _word_starts(data: np.ndarray, texts_at: np.ndarray) -> np.ndarray:
    """Where words start in the UTF-8 bytes of marked texts, and the end: at each text and each run of markers."""
    first, second, third = SPACE.encode()
    at = np.flatnonzero(data == first)
    at = at[(data[at + 1] == second) & (data[at + 2] == third)]
    starts = np.zeros(len(data) + 1, bool)
    starts[at[np.diff(at, prepend=-9) != 3]] = True
    starts[texts_at] = True
    return np.flatnonzero(starts)


@dataclass
class PieceModel:
    """What a model file says: pieces with score and type, and how texts are normalised."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    add_dummy_prefix: bool = True
    remove_extra_whitespaces: bool = True
    escape_whitespaces: bool = True
    treat_whitespace_as_suffix: bool = False

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        model = cls()
        for number, value in _fields(data):
            if number == 1:
                piece = dict(_fields(value))
                score = float(np.frombuffer(piece[2], "<f4")[0]) if 2 in piece else 0.0
                model.pieces.append((piece[1].decode(), score, piece.get(3, NORMAL)))
            elif number == 2:
                trainer = dict(_fields(value))
                model.kind = trainer.get(3, UNIGRAM)
                model.byte_fallback = bool(trainer.get(35, 0))
                model.treat_whitespace_as_suffix = bool(trainer.get(24, 0))
            elif number == 3:
                rules = dict(_fields(value))
                model.charsmap = rules.get(2, b"")
                model.add_dummy_prefix = bool(rules.get(3, 1))
                model.remove_extra_whitespaces = bool(rules.get(4, 1))
                model.escape_whitespaces = bool(rules.get(5, 1))
        return model


def _merges(pieces: list[tuple[str, float, int]]) -> list[tuple[str, str]]:
    """Every way to join two pieces into a third, in the order of the third's score."""
    vocab = {piece: i for i, (piece, _, kind) in enumerate(pieces) if kind in (NORMAL, USER_DEFINED, UNUSED)}
    found = []
    for piece, i in vocab.items():
        splits = [(piece[:k], piece[k:]) for k in range(1, len(piece)) if piece[:k] in vocab and piece[k:] in vocab]
        found += [(-pieces[i][1], i, vocab[a], vocab[b], a, b) for a, b in splits]
    return [(a, b) for *_, a, b in sorted(found)]


class PieceCodec:
    """Encodes and decodes like the SentencePiece model in ``data``.

    With ``verify``, every text is encoded by the SentencePiece library too, as
    it came, and every new word (or text, where words can't be told apart) is
    decoded again; a difference is an error.
    """

    def __init__(self, data: bytes, verify: bool = False):
        self.reference = SentencePieceProcessor(model_proto=data) if verify else None
        self.model = m = PieceModel.parse(data)
        if m.kind not in (UNIGRAM, BPE) or not m.escape_whitespaces or m.treat_whitespace_as_suffix:
            raise ValueError("only unigram and BPE models that mark the space before a word are supported")
        names = [piece for piece, _, _ in m.pieces]
        unknown = next(i for i, (_, _, kind) in enumerate(m.pieces) if kind == UNKNOWN)
        if m.kind == UNIGRAM:
            core = models.Unigram([(p, s) for p, s, _ in m.pieces], unk_id=unknown, byte_fallback=m.byte_fallback)
        else:
            core = models.BPE({p: i for i, p in enumerate(names)}, _merges(m.pieces), unk_token=names[unknown],
                              fuse_unk=True, byte_fallback=m.byte_fallback)
        self.tokenizer = Tokenizer(core)
        self.normalizer = normalizers.Precompiled(m.charsmap) if m.charsmap else None
        # No piece continues past the end of a word, so runs of markers with their word are encoded apart.
        self.by_word = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p, _, kind in m.pieces if kind in (NORMAL, USER_DEFINED))
        if self.by_word:
            self.tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{SPACE}*[^{SPACE}]+|{SPACE}+"), "isolated")
        self.bytes = {i: int(p[3:5], 16) for i, (p, _, kind) in enumerate(m.pieces) if kind == BYTE}
        self.silent = {i for i, (_, _, kind) in enumerate(m.pieces) if kind == CONTROL}
        self.unknown = unknown
        self.marked = np.array([p.startswith(SPACE) for p in names])
        self.plain = np.array([kind in (NORMAL, USER_DEFINED, UNUSED) for _, _, kind in m.pieces])
        self.texts = [p.replace(SPACE, " ") for p in names]
        self.known: dict[str, bytes] = {}

    def normalized(self, text: str) -> str:
        if self.normalizer:
            text = self.normalizer.normalize_str(text)
        if self.model.remove_extra_whitespaces:
            text = re.sub(" +", " ", text.strip(" "))
        return (SPACE if self.model.add_dummy_prefix and text else "") + text.replace(" ", SPACE)

    def _learn(self, words: list[str]) -> None:
        """Encode new words. Joined into a few texts they take half the time, and several threads share them."""
        alone = re.compile(f"[^{SPACE}]|{SPACE}(?:{SPACE}|$)").match  # their first token can't be told by its marker
        joined, rest = [], []
        for word in words:
            (rest if alone(word) else joined).append(word)
        parts = [joined[i:i + 20_000] for i in range(0, len(joined), 20_000)]
        for part, found in zip(parts, self.tokenizer.encode_batch_fast(["".join(p) for p in parts], add_special_tokens=False), strict=True):
            ids = np.array(found.ids, np.int32)
            self._check_decoding("".join(part), ids)
            ends = np.append(np.flatnonzero(self.marked[ids])[1:], len(ids)) * 4
            data, start = ids.tobytes(), 0
            for text, end in zip(part, ends.tolist(), strict=True):
                self.known[text] = data[start:end]
                start = end
        for text, found in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False), strict=True):
            ids = np.array(found.ids, np.int32)
            if text == SPACE:  # no text is a single marker, but one can end with it
                before = f"{SPACE}a"
                self._check_decoding(before + text, np.append(self.tokenizer.encode(before, add_special_tokens=False).ids, ids))
            else:
                self._check_decoding(text, ids)
            self.known[text] = ids.tobytes()

    def _check_decoding(self, marked: str, ids: np.ndarray) -> None:
        """With ``verify``, check that the ids of a normalised text decode to it."""
        if self.reference and self.decode(ids) != marked.replace(SPACE, " ")[self.model.add_dummy_prefix:]:
            raise ValueError("the rebuilt tokenizer differs from the model")

    def _compare(self, text: str, ids: np.ndarray) -> None:
        """Check the ids of a whole text, as it came before normalising."""
        if not np.array_equal(self.reference.encode(text, out_type="numpy"), ids):
            raise ValueError("the rebuilt normalizer or tokenizer differs from the model")

    def encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text. With ``verify``, all of them are compared with those of the library."""
        found = self._encode_batch(texts)
        if self.reference:
            for text, ids in zip(texts, found, strict=True):
                self._compare(text, ids)
        return found

    def _encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        """Each different word of the batch is looked up once, and encoded if it wasn't met before."""
        marked = [self.normalized(text) for text in texts]
        if not self.by_word:
            whole = [np.array(e.ids, np.int32) for e in self.tokenizer.encode_batch_fast(marked, add_special_tokens=False)]
            for text, ids in zip(marked, whole, strict=True):
                self._check_decoding(text, ids)
            return whole
        data, texts_at = utf8_buffers(pa.array(marked, pa.large_string()))
        words_at = _word_starts(data, texts_at)
        words = pa.LargeStringArray.from_buffers(len(words_at) - 1, pa.py_buffer(words_at), pa.py_buffer(data)).dictionary_encode()
        different = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        self._learn([w for w in different if w not in self.known])
        encoded = pa.array([self.known[w] for w in different], pa.large_binary()).take(words.indices)
        ids, ids_at = utf8_buffers(encoded)
        ends = ids_at[np.searchsorted(words_at, texts_at)] // 4
        return np.split(ids.view(np.int32), ends[1:-1]) if texts else []

    def decode(self, ids: list[int] | np.ndarray) -> str:
        """The text of token ids: bytes are joined, markers become spaces and the one put in front goes."""
        ids = np.asarray(ids, np.int64)
        if self.plain[ids].all():
            text = "".join(map(self.texts.__getitem__, ids.tolist()))
            return text[1:] if self.model.add_dummy_prefix and text.startswith(" ") else text
        out, pending = [], bytearray()
        for i in ids.tolist():
            if i in self.bytes:
                pending.append(self.bytes[i])
                continue
            if pending:
                out.append(pending.decode("utf-8", "replace"))
                pending.clear()
            if i not in self.silent:
                out.append(" ⁇ " if i == self.unknown else self.model.pieces[i][0])
        text = "".join(out) + pending.decode("utf-8", "replace")
        text = text.replace(SPACE, " ")
        return text[1:] if self.model.add_dummy_prefix and text.startswith(" ") else text


@lru_cache(maxsize=2)
def codec(data: bytes, verify: bool = False) -> PieceCodec:
    return PieceCodec(data, verify)


def read_model(path: str) -> bytes:
    """The bytes of a model file, to be passed on to the tasks."""
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: bytes, keep: list[str], verify: bool = False) -> DataFrame:
    """The columns ``keep`` and ``ids``, the token ids of each row's whole ``text``; a null text has none.

    ``verify`` makes each task compare the ids of all its texts with those of the SentencePiece library.
    """
    carried = in_small_batches(docs).select(*[c for c in keep if c != "ids"], F.col("text").alias("_text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 1000):
                batch = whole.slice(first, 1000)
                found = codec(shared.value, verify).encode_batch([t.as_py() or "" for t in batch.column(batch.num_columns - 1)])
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *found])))
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], ids], names=[*batch.schema.names[:-1], "ids"])

    return carried.mapInArrow(encode, StructType([*carried.schema.fields[:-1], StructField("ids", ArrayType(IntegerType()))]))


def decode_ids(encoded: DataFrame, model: bytes) -> DataFrame:
    """Replace the column ``ids`` by ``text``; null ids give an empty text."""
    kept = [c for c in encoded.columns if c not in ("ids", "text")]
    carried = encoded.select(*kept, "ids")
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([codec(shared.value).decode(ids.as_py() or []) for ids in batch.column(len(kept))], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=[*kept, "text"])

    return carried.mapInArrow(decode, StructType([*carried.schema.fields[:-1], StructField("text", StringType())]))
