"""Text quality from how well two dictionaries compress a text.

One zstandard dictionary holds pieces of texts labelled good, the other pieces
of texts labelled bad. A text that resembles the good ones becomes smaller with
the first. The difference of the two sizes over their sum, together with the
compressed size per byte, which separates repetition, goes through a logistic
curve fitted on labelled texts that are in neither dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.labelled import fold, labelled_texts, logistic, probability
from matchlake.sources.tables import read_table

#: Labelled texts used for training, at most about this many.
TRAINING_TEXTS = 6000
FOLDS, HELD_OUT = 4, 2
GOOD_FROM = 0.7

_DICTIONARY_BYTES, _PIECE_BYTES, _LEVEL = 112 << 10, 600, 3
#: Bytes that every compressed frame has besides its content.
_FRAME = 6


@dataclass
class Model:
    """Dictionary content from bad and good texts, and the weights of the logistic curve."""

    bad: bytes
    good: bytes
    weights: np.ndarray

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is good; None reads as empty."""
        return probability(np.column_stack([sizes(texts, self.bad, self.good), np.ones(len(texts))]) @ self.weights)


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    words = zstandard.ZstdCompressionDict(content or b"\n" * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(level=_LEVEL)
    return zstandard.ZstdCompressor(level=_LEVEL, dict_data=words, write_content_size=False, write_dict_id=False)


def sizes(texts: list[str | None], bad: bytes, good: bytes) -> np.ndarray:
    """For each text the normalised difference of its two compressed sizes, and the good one per byte."""
    with_bad, with_good = _compressor(bad), _compressor(good)
    out = np.zeros((len(texts), 2))
    for i, text in enumerate(texts):
        data = (text or "").encode() + b"\n"
        b, g = (len(c.compress(data)) - _FRAME for c in (with_bad, with_good))
        out[i] = (b - g) / (b + g + 8), g / len(data)
    return out


def train(texts: list[str], labels: np.ndarray) -> Model:
    """A model from texts labelled 1 (good) or 0; every other text goes into a dictionary."""
    def content(kind: int) -> bytes:
        pieces = (t.encode()[:_PIECE_BYTES] for t, k in zip(texts[::2], labels[::2]) if k == kind)
        return b"\n".join(pieces)[:_DICTIONARY_BYTES]

    bad, good = content(0), content(1)
    return Model(bad, good, logistic(sizes(texts[1::2], bad, good), labels[1::2]))


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is likelier good) of every row of ``docs``.

    Whole texts are compressed. NULL and empty texts have the same score. Other
    columns are ignored; equal texts have equal scores.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.score(batch.column("text").to_pylist()))], ["doc_id", "score"])

    kind = docs.select("doc_id").schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every row of ``documents``; the documents of one fold in four are held out of training."""
    docs, held_out = read_table(spark, sf_dir, "documents"), fold("doc_id", FOLDS) == HELD_OUT
    labels = read_table(spark, sf_dir, "labels").where(~held_out)
    texts, good = labelled_texts(docs, labels, "quality", TRAINING_TEXTS)
    model = train(texts.to_pylist(), good)
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
