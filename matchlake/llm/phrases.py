"""Phrases whose words occur together more often than by chance.

Only phrases that occur often enough matter, but most runs of words are rare, too many
to be counted by name. So runs are first counted by hash in Misra-Gries summaries, one for
each range of hashes. A summary that is full lowers all its counts together and drops
those at zero. With more room than its occurrences divided by the threshold it loses less
than the threshold, so every frequent run survives. Words come first, then pairs, then
longer runs, each only where all its parts survived. A last pass counts the survivors
exactly, by their text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.llm.text_arrays import Texts, mix, multipliers, span_hashes, text_chunks
from matchlake.plans.common import run_dir
from matchlake.sources.tables import read_table

LONGEST, LEAST, TOP = 5, 100, 2000
UNKNOWN = "und"

_GAP = np.zeros(256, bool)
_GAP[[0x20, 0x09]] = True
_END = np.zeros(256, bool)
_END[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BEFORE, _NEXT = multipliers(2, seed=301)

#: Text that is read together, runs that are counted together, and the most entries a summary should need.
_TOGETHER, _RUNS, _ENTRIES = 1 << 22, 1 << 22, 1 << 20
#: Summaries tell runs apart by so many bits of their hashes, and filters have so many places.
#: Runs that share a key or a place can only add to those counted exactly; none is lost.
_KEY_BITS, _BITS = 48, 1 << 26
#: One in so many occurrences of a frequent run gives its text.
_NAMING = 64


def short(hashes: np.ndarray) -> np.ndarray:
    """The first bits of each hash."""
    return hashes >> np.uint64(64 - _KEY_BITS)


def passes(filter_: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether a filter has the places of these hashes set."""
    place = short(hashes) & np.uint64(_BITS - 1)
    return filter_[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1


def pack_sorted(keys: np.ndarray) -> bytes:
    """Sorted keys as the steps between them, lowest bytes first, which compresses well."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel(), dtype=np.uint64)


class Runs:
    """The words of some texts, lower-cased, and hashes of the runs they begin.

    Words are separated by blanks and tabs; a run ends at a punctuation mark or
    a line's end. Texts of different languages share no hashes.
    """

    def __init__(self, texts: Texts, languages: np.ndarray):
        self.data = _LOWER[texts.data]
        end = _END[self.data]
        filled = ~(end | _GAP[self.data])
        edge = np.zeros(len(filled) + 1, bool)
        edge[texts.ends] = True
        joined = filled[1:] & filled[:-1] & ~edge[1:-1] if len(filled) else filled
        self.start = np.flatnonzero(filled & np.concatenate(([True], ~joined))[:len(filled)])
        self.end = np.flatnonzero(filled & np.concatenate((~joined, [True]))[:len(filled)]) + 1
        self.text = np.searchsorted(texts.ends, self.start, "right") - 1
        self.piece = np.cumsum(end | edge[:-1])[self.start]
        self.language = languages[self.text]
        self.word = mix(span_hashes(self.data, self.start, self.end) + self.language)

    def possible(self, longest: int, filters: dict[int, np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length, where runs begin whose parts all pass the ``filters``, and their hashes.

        Before each word is a run of no words, which is the same for all of a language.
        """
        yield 0, np.arange(len(self.word)), self.language
        run, passed = self.word, np.ones(len(self.word), bool)
        for length in range(1, longest + 1):
            if length > 1:
                run = mix(run[:-1] * _BEFORE + self.word[length - 1:] * _NEXT)
                passed = passed[:-1] & passed[1:] & (self.piece[length - 1:] == self.piece[:len(run)])
            at = np.flatnonzero(passed)
            if length in filters:
                at = at[passes(filters[length], run[at])]
                passed = np.zeros(len(run), bool)
                passed[at] = True
            yield length, at, run[at]

    def phrase(self, at: int, length: int) -> str:
        """The words of a run with one blank between them."""
        return b" ".join([self.data[a:b].tobytes() for a, b in zip(self.start[at: at + length], self.end[at: at + length])]).decode()


def runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Runs, list[str], np.ndarray]]:
    """Runs of the texts in ``batches``, with the names of the languages and each text's place among them."""
    for batch in batches:
        language = pc.fill_null(batch.column("lang"), UNKNOWN).dictionary_encode()
        names, which = language.dictionary.to_pylist(), language.indices.to_numpy()
        hashes = np.array([xxhash.xxh3_64_intdigest(name) for name in names], np.uint64)
        for texts in text_chunks(batch.column("text"), _TOGETHER):
            which_here = which[texts.first: texts.first + len(texts)]
            yield Runs(texts, hashes[which_here]), names, which_here


class Summary:
    """Misra-Gries counts: each is too low by at most ``lost``, and what is missing occurred ``lost`` times at most.

    ``lost`` stays below ``least``: should the capacity be too small for that, the summary grows.
    """

    def __init__(self, capacity: int | None, least: int):
        self.capacity, self.least, self.lost = capacity, least, 0
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        keys, counts = np.concatenate((self.keys, keys)), np.concatenate((self.counts, counts))
        order = np.argsort(keys, kind="stable")
        first = np.flatnonzero(np.concatenate(([True], np.diff(keys[order]) > 0)))
        self.keys, self.counts = keys[order][first], np.add.reduceat(counts[order], first)
        over = len(self.keys) - self.capacity if self.capacity else 0
        if over > 0:
            lowered = int(np.partition(self.counts, over - 1)[over - 1])
            if self.lost + lowered >= self.least:
                return
            self.lost += lowered
            kept = self.counts > lowered
            self.keys, self.counts = self.keys[kept], self.counts[kept] - lowered

    def frequent(self) -> tuple[np.ndarray, np.ndarray]:
        """Keys that may have occurred ``least`` times, and their counts."""
        kept = self.counts + self.lost >= self.least
        return self.keys[kept], self.counts[kept]


def _summarise(docs: DataFrame, lengths: range, filters: dict[int, np.ndarray], parts: int, capacity: int | None,
               least: int) -> DataFrame:
    """``key`` and ``n`` of all runs of these lengths that occur ``least`` times or more, and of few others.

    Without a ``capacity``, counts are exact and keys are whole hashes.
    """
    shared, bits = docs.sparkSession.sparkContext.broadcast(filters), _KEY_BITS if capacity else 64
    shift = np.uint64(bits + 1 - parts.bit_length())

    def counted(found: list[np.ndarray]) -> pa.RecordBatch:
        """Counted hashes, one row for each range of them."""
        keys, counts = np.unique(np.concatenate(found) >> np.uint64(64 - bits), return_counts=True)
        bounds = np.searchsorted(keys >> shift, np.arange(parts + 1, dtype=np.uint64))
        rows = [(part, pack_sorted(keys[a:b]), counts[a:b].astype(np.uint32).tobytes())
                for part, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if b > a]
        return pa.RecordBatch.from_arrays(
            [pa.array([row[i] for row in rows], t) for i, t in enumerate((pa.int64(), pa.binary(), pa.binary()))],
            ["part", "keys", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for runs, _, _ in runs_of(batches):
            for length, _, keys in runs.possible(lengths[-1], shared.value):
                if length in lengths:
                    found.append(keys)
                    size += len(keys)
            if size >= _RUNS:
                yield counted(found)
                found, size = [], 0
        if found:
            yield counted(found)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries: dict[int, Summary] = {}
        for batch in batches:
            for part, keys, counts in zip(*[column.to_pylist() for column in batch.columns]):
                summary = summaries.setdefault(part, Summary(capacity, least))
                summary.merge(unpack_sorted(keys), np.frombuffer(counts, np.uint32).astype(np.int64))
        for summary in summaries.values():
            keys, counts = summary.frequent()
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])

    return docs.select("lang", "text").mapInArrow(count, "part long, keys binary, counts binary").repartition(
        parts, "part").mapInArrow(merge, "key long, n long")


def _filter(keys: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with the place of every ``key``, a shortened hash, set."""
    place = F.col("key").bitwiseAND(F.lit(_BITS - 1)) + 1
    rows = keys.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    out = np.zeros(_BITS // 8, np.uint8)
    for row in rows:
        bits = np.frombuffer(row["bits"], np.uint8)
        out[(row["bucket"] - 1) * len(bits): row["bucket"] * len(bits)] = bits
    return out


def _name(docs: DataFrame, keys: DataFrame, longest: int, filters: dict[int, np.ndarray], one_in: int) -> DataFrame:
    """``key``, ``lang``, ``phrase`` and ``words`` of the runs in ``keys``, from one in so many of their occurrences."""
    wanted = _filter(keys.select(F.shiftrightunsigned("key", 64 - _KEY_BITS).alias("key")))
    shared = docs.sparkSession.sparkContext.broadcast((filters, wanted))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters, wanted = shared.value
        seen, turn = np.zeros(0, np.uint64), 0
        for runs, names, which in runs_of(batches):
            rows = []
            for length, at, hashes in runs.possible(longest, filters):
                at, hashes, turn = at[turn % one_in:: one_in], hashes[turn % one_in:: one_in], turn + 1
                hashes, first = np.unique(hashes, return_index=True)
                new = passes(wanted, hashes) & ~np.isin(hashes, seen, assume_unique=True)
                seen = np.concatenate((seen, hashes[new]))
                rows += [(key, names[which[runs.text[i]]], runs.phrase(i, length), length)
                         for key, i in zip(hashes[new].view(np.int64).tolist(), at[first[new]].tolist())]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.string(), pa.int32()))],
                    ["key", "lang", "phrase", "words"])

    return docs.select("lang", "text").mapInArrow(run, "key long, lang string, phrase string, words int")


def frequent_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``n`` of every run of up to ``longest`` words that occurs ``least`` times.

    The phrase of no words stands for the number of all words of a language.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "phrases")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # A word and what parts it from the next take two bytes at least, which bounds the occurrences to count.
    entries = size // 2 * max(1, longest - 2) // least + 1
    parts = 1 << max(6, (entries // _ENTRIES).bit_length())
    filters: dict[int, np.ndarray] = {}
    for lengths in (range(1, 2), range(2, 3), range(3, longest + 1)):
        if lengths and lengths[0] <= longest:
            found = _filter(_summarise(docs, lengths, filters, parts, 2 * entries // parts + 1, least))
            filters = filters | {length: found for length in lengths}

    _summarise(docs, range(longest + 1), filters, parts, None, least).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    # Most runs get their text from a few occurrences; the others are looked up once more, in all of them.
    _name(docs, counts, longest, filters, _NAMING).write.parquet(f"{folder}/names")
    missing = counts.join(spark.read.parquet(f"{folder}/names"), "key", "left_anti")
    _name(docs, missing, longest, filters, 1).write.mode("append").parquet(f"{folder}/names")
    names = spark.read.parquet(f"{folder}/names").dropDuplicates(["key"])
    return counts.join(names, "key").select("lang", "phrase", "words", "n")


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language in ``docs`` (``lang``, ``text``) whose words belong together most.

    A phrase of 2 to ``longest`` words that occurs ``a`` times, ``least`` or more, is
    cut in two where that gives the lowest score: 1000 ``a`` times the number
    ``n`` of all words, divided by the occurrences ``l`` and ``r`` of its parts.
    Among equal scores the shortest first part counts. Phrases that only occur
    inside a longer one are left out. Returns ``lang``, ``rank``, ``phrase``,
    ``a``, ``l``, ``r``, ``n`` and ``score``, ordered by score, occurrences and text.

    A NULL language is ``und``. NULL and empty texts have no words; repeated rows
    count each. An empty table gives no rows; other columns are ignored.
    """
    spark, path = docs.sparkSession, f"{run_dir(docs.sparkSession, 'phrases')}/frequent"
    frequent_phrases(docs, least, longest).write.parquet(path)
    counts = spark.read.parquet(path)
    phrases = counts.where("words > 1")

    # A run is as frequent as a longer one around it only if it is as frequent as one with one word more.
    longer = phrases.where("words > 2").select(
        "lang", F.explode(F.array(F.expr("substring_index(phrase, ' ', words - 1)"),
                                  F.expr("substring_index(phrase, ' ', 1 - words)"))).alias("phrase"), "n")
    alone = phrases.join(longer, ["lang", "phrase", "n"], "left_anti")

    cuts = alone.withColumnRenamed("n", "a").withColumn("k", F.explode(F.expr("sequence(1, words - 1)"))).withColumns({
        "left": F.expr("substring_index(phrase, ' ', k)"), "right": F.expr("substring_index(phrase, ' ', k - words)")})
    for part, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    cuts = cuts.join(counts.where("words = 0").select("lang", "n"), "lang")
    whole = {c: F.col(c).cast("decimal(19, 0)") for c in "alrn"}
    scored = cuts.withColumns({"above": whole["a"] * whole["n"], "below": whole["l"] * whole["r"]}).withColumn(
        "score", F.expr("(above * 1000) div below"))
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return best.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first 2000 phrases of each language in ``documents``."""
    return collocations(read_table(spark, sf_dir, "documents"))
