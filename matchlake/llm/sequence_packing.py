"""Documents as token sequences of one fixed length, packed with little padding.

Texts are tokenized and cut into pieces of at most one sequence. Only the number of
pieces of each length is needed to plan the packing: lengths are placed from the longest
to the shortest, each piece into the emptiest sequence that has room for it. Sequences
with the same lengths in them are one pattern with a count, so the plan takes no longer
for more documents. Every piece has a rank among those of its length, and the plan says
which sequence takes it.
"""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from matchlake.llm.text_arrays import Texts, span_hashes, text_chunks
from matchlake.plans.common import run_dir
from matchlake.sources.tables import read_table

SIZE, END_ID = 2048, 1

# Kinds of bytes: white space, letter, digit, sign, anything else. Apostrophes begin endings such
# as 's, and bars stand in the names of special tokens, so neither counts as a sign.
_BLANK, _LETTER, _DIGIT, _SIGN, _OTHER = range(5)
_KIND = np.full(256, _OTHER, np.uint8)
_KIND[[0x20, *range(0x09, 0x0E)]] = _BLANK
_KIND[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = _LETTER
_KIND[range(0x30, 0x3A)] = _DIGIT
_KIND[[x for x in range(0x21, 0x7F) if not chr(x).isalnum() and chr(x) not in "'|"]] = _SIGN
#: Neighbours that are never in one token, so that a text can be cut between them.
_APART = np.zeros((5, 5), bool)
_APART[_BLANK, :] = _APART[:, _BLANK] = True
_APART[[_LETTER, _LETTER, _DIGIT, _DIGIT, _DIGIT, _SIGN, _SIGN],
       [_DIGIT, _SIGN, _LETTER, _DIGIT, _SIGN, _LETTER, _DIGIT]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Words that the tokenizer's own clean-up leaves as they are: lower-case Latin letters.
_PLAIN = re.compile("[a-zß-öø-ÿ]+").fullmatch

#: Text tokenized together, and different words remembered by a task.
_TOGETHER, _REMEMBERED = 1 << 21, 1 << 20


class WordTokenizer:
    """Token ids of texts under a tokenizer that drops white space and keeps words and signs apart.

    The ids equal those of the tokenizer itself. Each different word is
    tokenized once and remembered.
    """

    def __init__(self, model: str):
        self.whole = Tokenizer.from_str(model)
        self.plain = Tokenizer(self.whole.model)
        self.plain.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.last = np.zeros(self.whole.get_vocab_size(), bool)
        self.last[[i for token, i in self.whole.get_vocab().items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.keys, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.first, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        """Tokenize ``words`` and remember them under ``keys``."""
        plain = np.array([_PLAIN(w) is not None for w in words], bool)
        order = np.concatenate((np.flatnonzero(plain), np.flatnonzero(~plain)))
        lines = [" ".join([words[i] for i in order[a: min(a + 1000, plain.sum())]]) for a in range(0, plain.sum(), 1000)]
        ids = np.array([i for e in self.plain.encode_batch_fast(lines) for i in e.ids], np.uint32)
        others = [e.ids for e in self.whole.encode_batch_fast(
            [words[i] for i in order[plain.sum():]], add_special_tokens=False)]
        ends = np.concatenate((np.flatnonzero(self.last[ids]) + 1, len(ids) + np.cumsum([len(x) for x in others], dtype=np.int64)))
        self.ids = np.concatenate((self.ids, ids, np.array([i for x in others for i in x], np.uint32)))
        known = len(self.first) - 1
        self.first = np.concatenate((self.first, self.first[-1] + ends))
        by_key = np.argsort(keys[order])
        keys = keys[order][by_key]
        at = np.searchsorted(self.keys, keys)
        self.keys, self.place = np.insert(self.keys, at, keys), np.insert(self.place, at, known + by_key)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the bounds of each text among them."""
        data = texts.data
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        raw = data.tobytes()
        if b"<|" not in raw:  # names of special tokens are told apart by case
            data = _LOWER[data]
            raw = data.tobytes()
        kind = _KIND[data]
        apart = _APART[kind[:-1], kind[1:]]
        inner = texts.ends[(texts.ends > 0) & (texts.ends < len(data))]
        apart[inner - 1] = True
        start = np.flatnonzero(np.concatenate(([True], apart)) & (kind != _BLANK))
        end = np.flatnonzero(np.concatenate((apart, [True])) & (kind != _BLANK)) + 1
        key, first, word = np.unique(span_hashes(data, start, end), return_index=True, return_inverse=True)

        if len(self.keys) > _REMEMBERED:
            self._forget()
        new = first[~np.isin(key, self.keys, assume_unique=True)]
        if len(new):
            self._learn(span_hashes(data, start[new], end[new]),
                        [raw[a:b].decode() for a, b in zip(start[new].tolist(), end[new].tolist())])
        place = self.place[np.searchsorted(self.keys, key)][word]
        size = np.diff(self.first)[place]
        after = np.concatenate(([0], np.cumsum(size)))
        ids = self.ids[np.repeat(self.first[place] - after[:-1], size) + np.arange(after[-1])]
        return ids, after[np.searchsorted(start, texts.ends)]


@lru_cache(1)
def word_tokenizer(model: str) -> WordTokenizer:
    """The tokenizer of this Python worker, which keeps its words from task to task."""
    return WordTokenizer(model)


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer's description; ``path`` defaults to the word tokenizer in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def token_pieces(docs: DataFrame, tokenizer: str, size: int = SIZE, end_id: int = END_ID) -> DataFrame:
    """Token ids of every text of ``docs`` and an end id, in pieces of at most ``size`` ids.

    Returns ``doc_id``, ``start`` (ids of the document before the piece),
    ``length``, ``doc_tokens`` and ``ids``, the piece as little-endian unsigned
    32-bit integers. A NULL or empty text has the end id only. Other columns are
    ignored; rows that repeat an id are tokenized each on their own.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer)
        for batch in batches:
            for texts in text_chunks(batch.column("text"), _TOGETHER):
                ids, bounds = words.encode(texts)
                ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
                tokens = np.diff(bounds) + 1
                pieces = -(-tokens // size)
                text = np.repeat(np.arange(len(texts)), pieces)
                start = size * (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
                length = np.minimum(size, tokens[text] - start)
                offsets = np.concatenate(([0], np.cumsum(4 * length))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(texts.first + text)), pa.array(start), pa.array(length),
                     pa.array(tokens[text]),
                     pa.Array.from_buffers(pa.binary(), len(text), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])],
                    ["doc_id", "start", "length", "doc_tokens", "ids"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, start long, length long, doc_tokens long, ids binary")


def plan_patterns(counts: dict[int, int], size: int) -> Counter[tuple[int, ...]]:
    """Patterns of lengths that fit in ``size`` together, and how many sequences have each.

    ``counts`` has the number of pieces of each length. The longest come first,
    and each goes to the emptiest sequence with room, or to a new one.
    """
    filled: dict[int, Counter] = defaultdict(Counter)  # patterns by the sum of their lengths
    for length in sorted(counts, reverse=True):
        left = counts[length]
        for total in range(size - length + 1):
            while left and filled.get(total):
                pattern, many = filled[total].popitem()
                taken = min(many, left)
                if many > taken:
                    filled[total][pattern] = many - taken
                filled[total + length][(*pattern, length)] += taken
                left -= taken
        each = size // length
        for times, many in ((each, left // each), (left % each, 1)):
            if times and many:
                filled[times * length][(length,) * times] += many
    return sum(filled.values(), Counter())


class Slots:
    """Places in the planned sequences for every length and rank."""

    def __init__(self, counts: dict[int, int], size: int):
        ranges = defaultdict(list)
        sequence = 0
        for pattern, many in sorted(plan_patterns(counts, size).items(), reverse=True):
            offset = 0
            for length in pattern:
                ranges[length].append((many, sequence, offset))
                offset += length
            sequence += many
        rows = [(length, *r) for length in sorted(ranges) for r in ranges[length]]
        length, many, self.sequence, self.offset = np.array(rows, np.int64).reshape(-1, 4).T
        self.first = np.cumsum(many) - many
        self.base = np.zeros(size + 1, np.int64)  # ranks of shorter lengths before those of each
        starts = np.flatnonzero(np.diff(length, prepend=-1))
        self.base[length[starts]] = self.first[starts]

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and ranks."""
        at = self.base[length] + rank
        slot = np.searchsorted(self.first, at, "right") - 1
        return self.sequence[slot] + at - self.first[slot], self.offset[slot]


def pack(pieces: DataFrame, size: int = SIZE) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in sequences of at most ``size``.

    Each piece has a ``length`` from 1 to ``size``. Pieces in one sequence follow
    each other without a gap. All other columns are kept, but any that are
    named like the two new ones are replaced. Repeated rows are packed each on
    their own; an empty table gives an empty one. The pieces are written once,
    numbered within their task, so a lost executor changes no place.
    """
    spark, path = pieces.sparkSession, f"{run_dir(pieces.sparkSession, 'packing')}/pieces"
    pieces = pieces.drop("sequence_id", "offset")
    columns = pieces.columns

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add the task and how many pieces of the same length it had before."""
        task, had = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for batch in batches:
            length = batch.column("length").to_numpy(zero_copy_only=False)
            order = np.argsort(length, kind="stable")
            new = np.bincount(length, minlength=size + 1)
            nth = np.empty(len(length), np.int64)
            nth[order] = np.arange(len(length)) - np.repeat(np.cumsum(new) - new, new)
            nth += had[length]
            had += new
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(length), task)), pa.array(nth)], [*columns, "_task", "_nth"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    pieces.mapInArrow(number, f"{kinds}, _task long, _nth long").write.parquet(path)
    numbered = spark.read.parquet(path)
    per_task = numbered.groupBy("length", "_task").agg(F.count(F.lit(1)).alias("n"))
    # At most one row for each length.
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = spark.sparkContext.broadcast(Slots(counts, size))
    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("length", "_task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, nth, before = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "_nth", "_before"))
            found = slots.value.find(length, before + nth)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in columns], *map(pa.array, found)], [*columns, "sequence_id", "offset"])

    return numbered.join(before, ["length", "_task"]).mapInArrow(place, f"{kinds}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pieces of every row of ``documents`` and their places in sequences of 2048 tokens."""
    pieces = token_pieces(read_table(spark, sf_dir, "documents"), read_tokenizer())
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
