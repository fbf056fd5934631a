"""Quality rules: word and line counts, and compression ratios held against limits for the text's length.

Repetitive text compresses too well and random characters too badly. What is
normal depends on the length, since a compressor learns a text as it goes; so
each length has its own band of ratios. Whole texts and fixed pieces of them
are measured, which finds a bad stretch in an otherwise normal text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from matchlake.llm.text_arrays import Texts, text_chunks, windows, words_of
from matchlake.sources.tables import read_table


@dataclass(frozen=True)
class Bands:
    """Allowed ratios of size to compressed size, given at some sizes in bytes and interpolated between.

    The defaults hold European prose at zstandard level 3. Texts shorter than
    the first size have no band.
    """

    sizes: tuple[int, ...] = (128, 256, 512, 1024, 2048, 4096, 8192, 16384, 32768, 131072)
    least: tuple[float, ...] = (1.00, 1.20, 1.36, 1.50, 1.55, 1.60, 1.60, 1.60, 1.60, 1.60)
    most: tuple[float, ...] = (1.85, 1.95, 2.08, 2.22, 2.32, 2.42, 2.50, 2.60, 2.72, 2.90)
    piece_bytes: int = 4096
    bad_pieces: float = 0.25

    def outside(self, size: int, ratio: float) -> bool:
        at = np.log2(self.sizes)
        return size >= self.sizes[0] and not (
            np.interp(np.log2(size), at, self.least) <= ratio <= np.interp(np.log2(size), at, self.most))


FEWEST_WORDS = 20
MOST_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_BLANK_BYTES = b" \t\n\v\f\r"

MEASURES = pa.schema([
    ("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()), ("n_dup_lines", pa.int64()),
    ("n_repeat_words", pa.int64()), ("ratio", pa.float64()), ("bad_piece_share", pa.float64()),
    ("base_failed", pa.bool_()), ("kept", pa.bool_())])


def _repeated_words(runs: np.ndarray) -> int:
    """Words inside windows that occur twice or more; ``runs`` has the windows' hashes in order."""
    order = np.argsort(runs)
    same = runs[order][1:] == runs[order][:-1]
    if not same.any():
        return 0
    again = np.zeros(len(runs) + REPEAT_WINDOW, np.int64)
    found = np.zeros(len(runs), bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    again[: len(runs)] += found
    again[REPEAT_WINDOW:] -= found
    return int(np.count_nonzero(np.cumsum(again)))


def _repeated_lines(text: bytes) -> int:
    lines = [x for x in text.split(b"\n") if x.strip(_BLANK_BYTES)]
    return len(lines) - len(set(lines))


def measure(texts: Texts, bands: Bands, compressor: zstandard.ZstdCompressor) -> pa.RecordBatch:
    """One row of ``MEASURES`` for each text."""
    words = words_of(texts)
    n_words = np.diff(words.bounds)
    runs = windows(words.key, REPEAT_WINDOW)
    # Code points begin at every byte that doesn't continue one.
    starts = np.concatenate(([0], np.cumsum((texts.data & 0xC0) != 0x80)))
    chars = np.concatenate(([0], np.cumsum(starts[words.end] - starts[words.start])))[words.bounds]
    symbols = np.concatenate(([0], np.cumsum(_SYMBOL[texts.data])))[texts.ends]

    rows = []
    for i in range(len(texts)):
        text = texts.data[texts.ends[i]: texts.ends[i + 1]].tobytes()
        first, last = int(words.bounds[i]), int(words.bounds[i + 1])
        repeated = _repeated_words(runs[first: last - REPEAT_WINDOW + 1]) if last - first > REPEAT_WINDOW else 0
        ratio, pieces = (len(text) / len(compressor.compress(text)) if text else 1.0), []
        if len(text) > bands.piece_bytes:
            # The last piece ends with the text and may overlap the one before.
            last_at = len(text) - bands.piece_bytes
            for at in (*range(0, last_at, bands.piece_bytes), last_at):
                piece = text[at: at + bands.piece_bytes]
                pieces.append(bands.outside(len(piece), len(piece) / len(compressor.compress(piece))))
        bad = sum(pieces) / len(pieces) if pieces else 0.0
        failed = last - first < FEWEST_WORDS or 100 * repeated > MOST_REPEATED_PERCENT * (last - first)
        rows.append((_repeated_lines(text), repeated, ratio, bad, failed,
                     not failed and not bands.outside(len(text), ratio) and bad <= bands.bad_pieces))
    return pa.RecordBatch.from_arrays(
        [pa.array(x, t) for x, t in zip((n_words, np.diff(chars), np.diff(symbols), *zip(*rows)), MEASURES.types)],
        schema=MEASURES)


def _measured(bands: Bands) -> Callable[[pa.Array], pa.Table]:
    compressor = zstandard.ZstdCompressor(level=3)
    return lambda column: pa.Table.from_batches(
        [measure(t, bands, compressor) for t in text_chunks(column)], MEASURES)


def judge_quality(docs: DataFrame, bands: Bands = Bands()) -> DataFrame:
    """``doc_id`` and the measures of every row's ``text``.

    ``kept`` is false for texts of fewer than 20 words, for those with over
    30 % of their words in repeated 8-word runs (``base_failed``), and for those
    whose ratios leave the bands. NULL and empty texts have no words and are not
    kept. Other columns are ignored, and equal rows get equal results.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measured = _measured(bands)
        for batch in batches:
            rows = measured(batch.column("text")).add_column(0, "doc_id", batch.column("doc_id"))
            yield from rows.combine_chunks().to_batches()

    kind = docs.select("doc_id").schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
             "ratio double, bad_piece_share double, base_failed boolean, kept boolean")


def keep_good(docs: DataFrame, bands: Bands = Bands()) -> DataFrame:
    """The rows of ``docs`` whose text :func:`judge_quality` keeps, all columns unchanged."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measured = _measured(bands)
        for batch in batches:
            yield batch.filter(measured(batch.column("text")).column("kept").combine_chunks())

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures and verdict for every row of ``documents``."""
    return judge_quality(read_table(spark, sf_dir, "documents"))
