"""Text scores of a word-pair language model with deleted interpolation.

The probability of a word after another mixes the share of the pair among all
pairs of the first word with the probability of the single word, which in turn
mixes the word's share of all words with a uniform one for words never seen. How
much a pair is worth depends on how often its first word was seen, so each bucket
of frequencies has its own weight. Weights are learned by expectation-maximisation
over all counted tokens, each taken out of the counts it is judged by.

Every word and every pair is counted. Texts are read in blocks of some megabytes.
A block asks for each of its different words and pairs once: their sorted hashes
are cut into ranges, and each range of the hash space adds up what all blocks
counted there and answers every block in the order it asked. So neither hashes nor
texts are shuffled with the counts, and a frequent word is one question per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.labelled import fold
from matchlake.llm.text_arrays import multipliers, text_chunks, words_of
from matchlake.plans.common import run_dir
from matchlake.sources.tables import read_table

FOLDS, HELD_OUT = 7, 2
#: Bytes of text in a block, and bytes of text for each range of hashes. Results don't depend on them.
BLOCK_BYTES, RANGE_BYTES = 1 << 23, 1 << 24

_END = np.uint64(0)
_FIRST, _SECOND = multipliers(2, seed=201)
_BUCKETS, _ROUNDS = 64, 200
_WORDS, _PAIRS = 0, 1


def _bucket(n: np.ndarray) -> np.ndarray:
    """Bucket of words seen ``n`` times: the binary digits of ``n + 1``, less one."""
    return np.frexp(np.asarray(n, np.float64) + 1)[1] - 1


def _packed(values: np.ndarray) -> bytes:
    """Integers, compressed byte place by byte place, so that leading zeros take no room."""
    places = np.ascontiguousarray(values, "<u8").view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(places.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    places = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(places.T).view("<u8").ravel()


@dataclass
class Tokens:
    """Lower-cased words of some texts as hashes, an end after each text, and the hash of each with the one before.

    ``size`` counts the tokens of each text, and ``first`` says where it begins.
    """

    key: np.ndarray
    pair: np.ndarray
    size: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Tokens:
        keys, sizes = [], []
        for texts in text_chunks(column):
            words = words_of(texts, lower=True)
            keys.append(np.insert(words.key, words.bounds[1:], _END))
            sizes.append(np.diff(words.bounds) + 1)
        key, size = np.concatenate(keys), np.concatenate(sizes)
        before = np.roll(key, 1)  # The end of the last text comes before the first.
        return cls(key, before * _FIRST + key * _SECOND, size, np.cumsum(size) - size)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_chunks(batch.column("text"), BLOCK_BYTES):
            yield batch.slice(texts.first, len(texts))


@dataclass
class Model:
    """Sums over all words, the weight of single words, and the weight of pairs for each bucket of first words."""

    tokens: int
    distinct: int
    single: float
    pair: np.ndarray

    def word(self, n: np.ndarray) -> np.ndarray:
        """Probability of a word seen ``n`` times, whatever is before it."""
        return n * (self.single / max(1, self.tokens)) + (1 - self.single) / (self.distinct + 1)

    def chance(self, n: np.ndarray, before_n: np.ndarray, key_n: np.ndarray) -> np.ndarray:
        """Probability of a word after another, by the counts of the pair and of both."""
        weight = self.pair[_bucket(before_n)]
        return weight * n / np.maximum(1, before_n) + (1 - weight) * self.word(key_n)


@dataclass
class Corpus:
    """Blocks of texts (``block``, ``rows``), the counts each asked for, and a model that knows no pairs yet.

    ``doc_id`` is the type of the texts' ids.
    """

    blocks: DataFrame
    answers: DataFrame
    model: Model
    doc_id: str


def _ask(ranges: int):
    """Each block's different words and pairs, and how often its training texts have them."""
    starts = np.array([(i << 64) // ranges for i in range(ranges)], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            tokens, name = Tokens.of(block.column("text")), block.column("row")[0].as_py()
            training = np.repeat(np.array(block.column("training"), bool), tokens.size)
            rows = []
            for kind, hashes in ((_WORDS, tokens.key), (_PAIRS, tokens.pair)):
                asked, at = np.unique(hashes, return_inverse=True)
                n = np.bincount(at, training, len(asked)).astype(np.uint64)
                part = np.searchsorted(starts, asked, "right") - 1
                cuts = np.flatnonzero(np.diff(part, prepend=-1, append=ranges))
                rows += [(name, kind, int(part[a]), _packed(np.diff(asked[a:b], prepend=np.uint64(0))), _packed(n[a:b]))
                         for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["block", "kind", "part", "steps", "n"])

    return run


def _answer(asked: pa.Table) -> pa.Table:
    """All blocks' counts of one range added up, for each block in the order it asked.

    The first row also says how many words (``many``) have each count (``seen``).
    """
    keys = [np.cumsum(_unpacked(x), dtype=np.uint64) for x in asked["steps"].to_pylist()]
    n = np.concatenate([_unpacked(x) for x in asked["n"].to_pylist()])
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(at, n, len(distinct)).astype(np.int64)
    ends = np.cumsum([len(x) for x in keys])
    words = total[total > 0] if asked["kind"][0].as_py() == _WORDS else total[:0]
    seen, many = (x.tolist() for x in np.unique(words, return_counts=True))
    rest = [None] * (len(keys) - 1)
    return pa.table({
        "block": asked["block"], "kind": asked["kind"], "part": asked["part"],
        "total": pa.array([_packed(total[x]) for x in np.split(at, ends[:-1])], pa.binary()),
        "seen": pa.array([seen, *rest], pa.list_(pa.int64())), "many": pa.array([many, *rest], pa.list_(pa.int64()))})


def learn_weights(ratio: np.ndarray, tokens: np.ndarray, bucket: np.ndarray, buckets: int) -> np.ndarray:
    """For each bucket the weight of the first of two estimates that makes the tokens likeliest.

    ``ratio`` is the first estimate over the second, for groups of so many ``tokens``.
    """
    weights = np.full(buckets, 0.5)
    total = np.bincount(bucket, tokens, buckets)
    for _ in range(_ROUNDS):
        part = weights[bucket] * ratio
        # One token spread evenly keeps weights between 0 and 1.
        weights = (np.bincount(bucket, tokens * part / (part + 1 - weights[bucket]), buckets) + 0.5) / (total + 1)
    return weights


def count_corpus(docs: DataFrame, training: Column) -> Corpus:
    """Counts of all words and pairs of ``docs`` in the texts for which ``training`` is true.

    ``docs`` is read several times and must give the same rows in the same
    order each time, as a written table does.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "word-counts")
    rows = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"),
                       F.monotonically_increasing_id().alias("row"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rows.mapInArrow(_ask(size // RANGE_BYTES + 1), "block long, kind long, part long, steps binary, n binary").groupBy(
        "kind", "part").applyInArrow(
        _answer, "block long, kind long, part long, total binary, seen array<long>, many array<long>").write.parquet(folder)
    answers = spark.read.parquet(folder)

    counts = answers.select(F.explode(F.arrays_zip("seen", "many")).alias("x")).groupBy("x.seen").agg(
        F.sum("x.many").alias("many")).toPandas()
    n, many = counts["seen"].to_numpy(np.int64), counts["many"].to_numpy(np.int64)
    tokens, distinct = int((n * many).sum()), int(many.sum())
    single = learn_weights((n - 1) / max(1, tokens - 1) * (distinct + 1), n * many, np.zeros(len(n), int), 1)[0]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, block.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_batch(block)
            yield pa.RecordBatch.from_arrays(
                [block.column("row")[:1], pa.array([sink.getvalue().to_pybytes()])], ["block", "rows"])

    return Corpus(rows.mapInArrow(pack, "block long, rows binary"), answers.select("block", "kind", "part", "total"),
                  Model(tokens, distinct, float(single), np.zeros(_BUCKETS)), rows.schema["doc_id"].dataType.simpleString())


@dataclass
class Counted:
    """A block's rows and tokens; of its different pairs, the counts of the pair and of both words.

    ``at`` says which pair each token ends.
    """

    rows: pa.Table
    tokens: Tokens
    at: np.ndarray
    n: np.ndarray
    before_n: np.ndarray
    key_n: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, answers: pa.Table) -> Counted:
        rows = pa.ipc.open_stream(block["rows"][0].as_buffer()).read_all()
        tokens = Tokens.of(rows["text"])
        parts = sorted(zip(*(answers[c].to_pylist() for c in ("kind", "part", "total"))))
        words, pairs = (np.concatenate([_unpacked(x) for k, _, x in parts if k == kind]).astype(np.int64)
                        for kind in (_WORDS, _PAIRS))
        word_n = words[np.unique(tokens.key, return_inverse=True)[1]]
        _, first, at = np.unique(tokens.pair, return_index=True, return_inverse=True)
        return cls(rows, tokens, at, pairs, word_n[first - 1], word_n[first])


def _with_counts(corpus: Corpus, run, schema: str) -> DataFrame:
    return corpus.blocks.groupBy("block").cogroup(corpus.answers.groupBy("block")).applyInArrow(
        lambda block, answers: run(Counted.of(block, answers)), schema)


def train(corpus: Corpus) -> Model:
    """The model of all training texts of ``corpus``."""
    model = corpus.model

    def judge(block: Counted) -> pa.Table:
        """Tokens of training texts by bucket and by how much likelier the pair makes them than the word alone."""
        training = np.repeat(np.array(block.rows["training"], bool), block.tokens.size)
        times = np.bincount(block.at, training, len(block.n))
        own = times > 0
        times, n, before_n, key_n = (x[own] for x in (times, block.n, block.before_n, block.key_n))
        ratio = (n - 1) / np.maximum(1, before_n - 1) / model.word(key_n - 1)
        # Pairs whose estimates differ by under a tenth are summed up together.
        step = np.floor(np.log(ratio + 1e-9) * 10).astype(np.int64)
        group, at = np.unique(_bucket(before_n) + _BUCKETS * step, return_inverse=True)
        tokens, ratios = (np.bincount(at, x, len(group)).astype(float) for x in (times, times * ratio))
        return pa.table({"bucket": group % _BUCKETS, "step": group // _BUCKETS, "tokens": tokens, "ratio": ratios})

    alike = _with_counts(corpus, judge, "bucket long, step long, tokens double, ratio double").groupBy("bucket", "step").agg(
        F.sum("tokens").alias("tokens"), (F.sum("ratio") / F.sum("tokens")).alias("ratio")).toPandas()
    learned = learn_weights(alike["ratio"].to_numpy(float), alike["tokens"].to_numpy(float),
                            alike["bucket"].to_numpy(int), _BUCKETS)
    weights = np.where(np.isin(np.arange(_BUCKETS), alike["bucket"]), learned, 0.0)
    return Model(model.tokens, model.distinct, model.single, weights)


def score_texts(corpus: Corpus, model: Model) -> DataFrame:
    """Scores of every row of ``corpus`` under ``model``, as base-10 logarithms of the text's probability.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those
    counted in training), ``base_score`` (single words, one added to each count)
    and ``score`` (the model). NULL and empty texts consist of an end. Rows that
    repeat an id are scored each on their own; no rows give no rows.
    """
    unseen = float(np.log10(model.tokens + model.distinct + 1))

    def score(block: Counted) -> pa.Table:
        parts = ((block.key_n > 0).astype(np.int64), np.log10(block.key_n + 1) - unseen,
                 np.log10(model.chance(block.n, block.before_n, block.key_n)))
        known, base, full = (np.add.reduceat(x[block.at], block.tokens.first) for x in parts)
        return pa.table({"doc_id": block.rows["doc_id"], "n_tokens": block.tokens.size, "n_known": known,
                         "base_score": base, "score": full})

    return _with_counts(
        corpus, score, f"doc_id {corpus.doc_id}, n_tokens long, n_known long, base_score double, score double")


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of every row of ``documents``; one fold in seven is held out of the counts."""
    held_out = fold("doc_id", FOLDS) == HELD_OUT
    corpus = count_corpus(read_table(spark, sf_dir, "documents"), ~held_out)
    model = train(corpus)
    return score_texts(corpus, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
