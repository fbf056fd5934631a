"""SentencePiece encoding and decoding with byte-pair merges done for many words at once.

A text is cut where no piece of the vocabulary can span the cut, which for common
models means before spaces and around characters that never merge. The distinct
words of a batch become one flat array of symbols. Each round looks up the rank
of every neighbouring pair, takes the least rank of each word, merges that
pair's leftmost occurrence in all words at the same time and closes the gaps.
Finished words leave; the rounds end when no pair is left. This is the order in
which the library merges, so the ids are the same.
"""

from __future__ import annotations

import heapq
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from matchlake.sources.tables import read_table

MODEL_NAME = "piece_bpe_32k.model"
_SPACE = "▁"
#: Words with more symbols are merged with a heap, since each costs as many rounds as merges.
_LONG_WORD = 400
#: Distinct words whose ids a task remembers.
_REMEMBERED = 500_000
#: Characters or ids worked on at a time.
_PART = 1 << 19
_NONE = np.iinfo(np.int32).max


def _ragged(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The indices ``start[i] .. start[i] + size[i]`` of all ``i``, one run after the other."""
    to = np.cumsum(size)
    return np.arange(to[-1] if len(to) else 0) + np.repeat(start - (to - size), size)


class PieceCodec:
    """Encoder and decoder for one byte-pair model with byte fallback and a leading space.

    Symbols are piece ids; characters that occur only inside pieces get ids after the last piece.
    """

    def __init__(self, model: bytes) -> None:
        lib = SentencePieceProcessor(model_proto=model)
        n = lib.vocab_size()
        names = [lib.id_to_piece(i) for i in range(n)]
        special = [lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i) for i in range(n)]
        self.end_id = lib.eos_id()
        self.byte_ids = np.array([lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        if not all(lib.is_byte(int(i)) for i in self.byte_ids):
            raise ValueError("the model has no byte fallback")
        pieces = {p: i for i, p in enumerate(names) if not special[i]}
        inner = sorted({c for p in pieces if len(p) > 1 for c in p})
        self.symbols = dict(pieces)
        for c in inner:
            self.symbols.setdefault(c, n + len(self.symbols))
        self.lone = {i: c for c, i in self.symbols.items() if i >= n}
        self.base = max(self.symbols.values()) + 1
        self.symbol_of = np.full(0x110000, -1, np.int64)
        for p, i in self.symbols.items():
            if len(p) == 1:
                self.symbol_of[ord(p)] = i

        scores = {p: lib.get_score(i) for p, i in pieces.items() if len(p) > 1}
        rank = {s: r for r, s in enumerate(sorted(set(scores.values()), reverse=True))}
        pairs = {self.symbols[p[:k]] * self.base + self.symbols[p[k:]]: (rank[s], pieces[p])
                 for p, s in scores.items() for k in range(1, len(p)) if p[:k] in self.symbols and p[k:] in self.symbols}
        self.pairs = pairs
        self.pair_index = pd.Index(np.fromiter(pairs, np.int64, len(pairs)))
        ranked = np.array([*pairs.values(), (_NONE, 0)], np.int64)  # the last row answers for unknown pairs
        self.pair_rank, self.pair_piece = ranked[:, 0].copy(), ranked[:, 1].copy()

        merging = "".join(map(re.escape, (c for c in inner if c != _SPACE)))
        spans_space = any(_SPACE in p.lstrip(_SPACE) for p in pieces)
        self.words = re.compile(rf"[{merging}{_SPACE}]+|." if spans_space else
                                rf"{_SPACE}*[{merging}]+|{_SPACE}+|.", re.DOTALL)

        self.surface = [b"" if lib.is_control(i) else " ⁇ ".encode() if lib.is_unknown(i)
                        else bytes([int(p[3:5], 16)]) if lib.is_byte(i) else p.replace(_SPACE, " ").encode()
                        for i, p in enumerate(names)]
        self.surface_size = np.array([len(b) for b in self.surface])
        self.surface_start = np.cumsum(self.surface_size) - self.surface_size
        self.surface_data = np.frombuffer(b"".join(self.surface), np.uint8)
        self.opens_with_space = np.array([not special[i] and p.startswith(_SPACE) for i, p in enumerate(names)])
        self._forget()

    def _forget(self) -> None:
        self.known: defaultdict[str, int] = defaultdict()
        self.known.default_factory = self.known.__len__
        self.known_start, self.known_size = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.known_ids = np.zeros(0, np.int32)

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Merge one word, keeping its pairs in a heap by rank and place."""
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        heap: list[tuple[int, int, int, int, int]] = []

        def offer(i: int) -> None:
            if 0 <= i and after[i] < len(symbols):
                left, right = symbols[i], symbols[after[i]]
                if found := self.pairs.get(left * self.base + right):
                    heapq.heappush(heap, (found[0], i, left, right, found[1]))

        for i in range(len(symbols) - 1):
            offer(i)
        while heap:
            _, i, left, right, piece = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != left or j >= len(symbols) or symbols[j] != right:
                continue
            symbols[i], symbols[j] = piece, -1
            after[i] = after[j]
            if after[j] < len(symbols):
                before[after[j]] = i
            offer(before[i])
            offer(i)
        return [s for s in symbols if s >= 0]

    def _merge(self, flat: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Final symbols of words given one after the other, and their new sizes."""
        number = np.arange(len(size))
        done_at, done_size, done_flat = [], [], []
        while len(number):
            begin = np.cumsum(size) - size
            rank = np.full(len(flat), _NONE)
            found = self.pair_index.get_indexer(flat[:-1] * self.base + flat[1:])
            rank[:-1] = self.pair_rank[found]
            rank[begin + size - 1] = _NONE  # the last symbol of a word has no right neighbour in it
            least = np.minimum.reduceat(rank, begin)
            at = np.flatnonzero((rank == np.repeat(least, size)) & (rank < _NONE))
            owner = np.searchsorted(begin, at, "right") - 1
            first = np.diff(owner, prepend=-1) > 0
            at, owner = at[first], owner[first]

            done = least == _NONE
            leaving = np.repeat(done, size)
            done_at.append(number[done])
            done_size.append(size[done])
            done_flat.append(flat[leaving])
            flat[at] = self.pair_piece[found[at]]
            leaving[at + 1] = True
            size[owner] -= 1
            flat, size, number = flat[~leaving], size[~done], number[~done]
        order = np.argsort(np.concatenate(done_at))
        size = np.concatenate(done_size)
        start = np.cumsum(size) - size
        return np.concatenate(done_flat)[_ragged(start[order], size[order])], size[order]

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new words."""
        size = np.fromiter(map(len, words), np.int64, len(words))
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        flat = self.symbol_of[points]
        unknown = flat < 0
        flat[unknown] = -1 - points[unknown].astype(np.int64)
        if (size > _LONG_WORD).any():
            merged = [self._merge_long(x.tolist()) if len(x) > _LONG_WORD else x.tolist()
                      for x in np.split(flat, np.cumsum(size)[:-1])]
            size = np.array([len(m) for m in merged])
            flat = np.array([s for m in merged for s in m], np.int64)
        flat, size = self._merge(flat, size)
        spell = np.flatnonzero((flat < 0) | (flat >= len(self.surface)))
        if len(spell):
            # Characters without a piece become the ids of their bytes.
            chars = [self.lone[s] if s >= 0 else chr(-1 - s) for s in flat[spell].tolist()]
            spelled = [self.byte_ids[list(c.encode())] for c in chars]
            width = np.ones(len(flat), np.int64)
            width[spell] = [len(x) for x in spelled]
            flat = np.repeat(flat, width)
            flat[_ragged((np.cumsum(width) - width)[spell], width[spell])] = np.concatenate(spelled)
            size = np.add.reduceat(width, np.cumsum(size) - size)
        self.known_start = np.append(self.known_start, len(self.known_ids) + np.cumsum(size) - size)
        self.known_size = np.append(self.known_size, size)
        self.known_ids = np.append(self.known_ids, flat.astype(np.int32))

    def encode(self, texts: list[str | None], end: bool = True) -> pa.ListArray:
        """Ids of each text, with the end id last if ``end``. None reads as empty."""
        if len(self.known) > _REMEMBERED:
            self._forget()
        words = [self.words.findall(_SPACE + t.replace(" ", _SPACE)) if t else [] for t in texts]
        count = np.array([len(w) for w in words])
        before = len(self.known)
        code = np.fromiter(map(self.known.__getitem__, chain.from_iterable(words)), np.int64, int(count.sum()))
        if len(self.known) > before:
            self._learn(list(self.known)[before:])
        size = self.known_size[code]
        ids = self.known_ids[_ragged(self.known_start[code], size)]
        ends = np.concatenate(([0], np.cumsum(size)))[np.concatenate(([0], np.cumsum(count)))]
        if end:
            ids = np.insert(ids, ends[1:], self.end_id)
            ends = ends + np.arange(len(ends))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))

    def decode(self, ids: pa.ListArray) -> list[str]:
        """The text of each id list; a NULL list gives an empty text.

        One leading space is dropped, and bytes that form no character become U+FFFD.
        """
        size = np.array(ids.value_lengths().fill_null(0), np.int64)
        flat = np.array(ids.flatten(), np.int64)
        width = self.surface_size[flat]
        data = self.surface_data[_ragged(self.surface_start[flat], width)].tobytes()
        ends = np.concatenate(([0], np.cumsum(width)))[np.concatenate(([0], np.cumsum(size)))]
        # The first id that gives any text decides about the leading space.
        shown = np.flatnonzero(width)
        first = np.searchsorted(np.cumsum(width)[shown], ends[:-1], "right")
        out = []
        for i, (a, b) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())):
            skip = a < b and self.opens_with_space[flat[shown[first[i]]]]
            text = data[a + skip: b]
            try:
                out.append(text.decode())
            except UnicodeDecodeError:
                out.append("".join("�" if 0xDC80 <= ord(c) <= 0xDCFF else c
                                   for c in text.decode(errors="surrogateescape")))
        return out


def _parts(sizes: np.ndarray) -> Iterator[slice]:
    """Runs of rows whose sizes add up to about ``_PART``; a larger row is a run of its own."""
    group = np.cumsum(sizes) // _PART
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
    return (slice(a, b) for a, b in zip(edges, edges[1:]) if a < b)


def read_model(folder: str | None = None, name: str = MODEL_NAME) -> bytes:
    """The model file ``name`` in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def _encode_parts(batch: pa.RecordBatch, codec: PieceCodec) -> Iterator[tuple[pa.Array, pa.ListArray]]:
    """Document ids and piece ids of a batch, a bounded number of characters at a time."""
    texts = batch.column("text")
    for part in _parts(np.array(pc.utf8_length(texts).fill_null(0), np.int64)):
        yield batch.column("doc_id")[part], codec.encode(texts[part].to_pylist())


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id`` and ``ids``, the text's ids with the end id last, for every row of ``docs``.

    NULL and empty texts give the end id alone. Other columns are ignored and
    repeated rows are encoded as often. ``model`` travels with the tasks, so
    executors need no file.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model)
        for batch in batches:
            for rows in _encode_parts(batch, codec):
                yield pa.RecordBatch.from_arrays(list(rows), ["doc_id", "ids"])

    kind = docs.select("doc_id").schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>")


def encode_and_decode(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``ids`` as :func:`encode_texts` gives them and ``text``, decoded from these ids.

    Both steps share one Python process and one codec per task, which takes
    half the memory of :func:`decode_ids` behind :func:`encode_texts`.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model)
        for batch in batches:
            for doc_id, ids in _encode_parts(batch, codec):
                yield pa.RecordBatch.from_arrays(
                    [doc_id, ids, pa.array(codec.decode(ids), pa.string())], ["doc_id", "ids", "text"])

    kind = docs.select("doc_id").schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>, text string")


def decode_ids(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with ``text``, the text that the ids spell."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model)
        for batch in batches:
            for part in _parts(np.array(batch.column("ids").value_lengths().fill_null(0))):
                rows = [c[part] for c in batch.columns]
                yield pa.RecordBatch.from_arrays(
                    [*rows, pa.array(codec.decode(rows[1]), pa.string())], ["doc_id", "ids", "text"])

    columns = encoded.select("doc_id", "ids")
    kind = columns.schema["doc_id"].dataType.simpleString()
    return columns.mapInArrow(run, f"doc_id {kind}, ids array<int>, text string")


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and digest of the ids of every row of ``documents``, and the digest of the text decoded from them."""
    return piece_digests(read_table(spark, sf_dir, "documents"), read_model())


def piece_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` for every row of ``docs``."""
    spelled = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encode_and_decode(docs, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(spelled, 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
