"""Toxic texts by a support vector machine on a string-subsequence kernel with Nyström landmarks.

The kernel compares words by the letter triples they hold in order, gaps
allowed: a triple counts less for every letter skipped. An insult with letters
inserted still shares most triples with the plain one; signs and digits inside
a word are passed over, and letters standing alone in a row are read as one word.

Texts are read word by word, so insults made of several ordinary words are not
recognised. A toxic text need hold only one toxic word, so the machine is trained in
turns: the worst words of each toxic text, those at least half as bad as its
very worst, against the worst of the clean ones, found with the machine of the
turn before. Each toxic word is also shown with a letter inserted. Kernel values with landmark
words, whitened by the landmarks' own kernel matrix, are its inputs.

The kernel is an inner product of triple weights, so the trained machine folds
into one table with a weight for each triple, and scoring a word is a sum.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.labelled import fold, labelled_texts, logistic, probability
from matchlake.llm.text_arrays import Texts, span_hashes, text_chunks
from matchlake.sources.tables import read_table

#: Labelled texts used for training, at most about this many.
TRAINING_TEXTS = 6000
FOLDS = 5

_REACH, _DECAY = 5, 0.8
_PLACES = [(a, b, np.float32(_DECAY ** (b - 2))) for b in range(2, _REACH + 1) for a in range(1, b)]
_TRIPLES = 1 << 15
_LANDMARKS = 150
_TURNS, _WORST = 4, 4

# Letter codes: 0 ends a word, 1 to 26 are a to z, 27 to 31 stand for the last
# byte of other letters with upper and lower case alike, 255 is passed over.
_LETTER = np.full(256, 255, np.uint8)
_LETTER[[0x20, *range(0x09, 0x0E)]] = 0
_LETTER[97:123] = _LETTER[65:91] = np.arange(1, 27)
_LETTER[0x80:0xC0] = 27 + (np.arange(64) & 31) % 5


@dataclass
class Letters:
    """Letter codes of some texts with a 0 before, between and after words.

    Word ``i`` is ``code[start[i]: end[i]]``, both zeros included, in text ``text[i]``.
    """

    code: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray


def letters_of(texts: Texts) -> Letters:
    code = np.insert(_LETTER[texts.data], texts.ends, 0)
    border = np.zeros(len(code), bool)
    border[texts.ends + np.arange(len(texts.ends))] = True
    keep = code != 255
    code, border = code[keep], border[keep]
    keep = np.ones(len(code), bool)
    keep[1:] = (code[1:] != 0) | (code[:-1] != 0) | border[1:]
    code, border = code[keep], border[keep]
    # A blank between two letters that stand alone is dropped.
    alone = np.zeros(len(code), bool)
    alone[2:-2] = (code[:-4] == 0) & (code[4:] == 0) & (code[1:-3] != 0) & (code[3:-1] != 0)
    keep = ~(alone & (code == 0) & ~border)
    code, border = code[keep], border[keep]
    zeros = np.flatnonzero(code == 0)
    filled = np.diff(zeros) > 1
    return Letters(code, zeros[:-1][filled], zeros[1:][filled] + 1, (np.cumsum(border) - 1)[zeros[:-1][filled]])


def _norms(longest: int) -> np.ndarray:
    """Length of the triple vector of a word by its number of codes, were all its triples different."""
    size = np.arange(longest + 1)
    return np.sqrt(sum(np.maximum(size - b, 0) * w * w for _, b, w in _PLACES) + 1e-9)


def _triples(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word number, triple and weight of all triples in ``words``, in order of word."""
    flat, size = np.frombuffer(b"".join(words), np.uint8).astype(np.int64), np.array([len(w) for w in words])
    word = np.repeat(np.arange(len(words)), size)
    norm = _norms(int(size.max()))[size]
    found = []
    for a, b, weight in _PLACES:
        at = np.flatnonzero(word[:-b] == word[b:])
        found.append((word[at], flat[at] << 10 | flat[at + a] << 5 | flat[at + b], weight / norm[word[at]]))
    word, triple, weight = map(np.concatenate, zip(*found))
    order = np.argsort(word, kind="stable")
    return word[order], triple[order], weight[order]


def word_scores(letters: Letters, table: np.ndarray) -> np.ndarray:
    """Weighted sum of each word's triples, over the word's norm."""
    code = letters.code.astype(np.uint16)
    if not len(letters.start):
        return np.zeros(0)
    ends = np.concatenate(([0], np.cumsum(code == 0)))
    total = np.zeros(len(code), np.float32)
    high, middle = code << np.uint16(10), code << np.uint16(5)
    for a, b, weight in _PLACES:
        n = len(code) - b
        if n > 0:
            inside = ends[b: b + n] == ends[1: n + 1]  # no word ends between the first and last letter
            total[:n] += table.take(high[:n] | middle[a: a + n] | code[b:]) * (inside * weight)
    # Triples are summed where they begin; the last code of a word begins the next one.
    sums = np.concatenate(([0.0], np.cumsum(total, dtype=np.float64)))
    size = letters.end - letters.start
    return (sums[letters.end - 1] - sums[letters.start]) / _norms(int(size.max()))[size]


def _score_list(words: list[bytes], table: np.ndarray) -> np.ndarray:
    """:func:`word_scores` of words given as their codes."""
    end = np.cumsum([len(w) for w in words])
    start = np.concatenate(([0], end[:-1]))
    return word_scores(Letters(np.frombuffer(b"".join(words), np.uint8), start, end, np.zeros(len(end), int)), table)


@dataclass
class Model:
    """Weight of each triple, the machine's constant, and slope and constant of the probability."""

    table: np.ndarray
    constant: float
    slope: float
    shift: float

    def score(self, texts: Texts) -> np.ndarray:
        """Probability that each text is toxic, by its worst word."""
        letters = letters_of(texts)
        worst = np.full(len(texts), -1.0)
        np.maximum.at(worst, letters.text, word_scores(letters, self.table) + self.constant)
        return probability(self.slope * worst + self.shift)


def _support_vectors(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss; the last column of ``x`` is constant."""
    w, penalty = np.zeros(x.shape[1]), np.diag([*np.ones(x.shape[1] - 1), 1e-3])
    root = np.sqrt(2 * weight).astype(np.float32)
    for _ in range(30):
        wrong = np.flatnonzero(y * (x @ w.astype(np.float32)) < 1)
        left, right = penalty.copy(), np.zeros(x.shape[1])
        for rows in np.array_split(wrong, 1 + len(wrong) // 2000):
            part = x[rows] * root[rows, None]
            left += part.T @ part
            right += part.T @ (root[rows] * y[rows])
        new = np.linalg.solve(left, right)
        if np.abs(new - w).max() < 1e-5:
            break
        w = new
    return w


def _insert_letter(word: bytes, i: int) -> bytes:
    """``word`` with one more letter inside; ``i`` picks letter and place."""
    at = 2 + i % max(1, len(word) - 3)
    return word[:at] + bytes([1 + i * 7 % 26]) + word[at:]


def train(texts: list[str] | pa.Array, labels: np.ndarray) -> Model:
    """A model from texts labelled 1 (toxic) or 0.

    Without words of both kinds the model gives every text the share of toxic ones.
    """
    codes, begins, ends, keys, bounds, at = [], [], [], [], [0], 0
    for part in text_chunks(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())):
        letters = letters_of(part)
        codes.append(letters.code)
        begins.append(letters.start + at)
        ends.append(letters.end + at)
        keys.append(span_hashes(letters.code, letters.start, letters.end))
        bounds += (bounds[-1] + np.searchsorted(letters.text, np.arange(1, len(part) + 1))).tolist()
        at += len(letters.code)
    # Different words are told apart by hash, and read from where they first occur.
    _, first, number = np.unique(np.concatenate([np.zeros(0, np.uint64), *keys]), return_index=True, return_inverse=True)
    seen = [np.unique(number[a:b]) for a, b in zip(bounds, bounds[1:])]
    del keys, number
    toxic = labels > 0
    share = toxic.mean() if len(labels) else 0.0
    known = [i for i, w in enumerate(seen) if len(w)]
    if not any(toxic[i] for i in known) or all(toxic[i] for i in known):
        return Model(np.zeros(_TRIPLES, np.float32), 0.0, 0.0, float(np.log((share + 1e-3) / (1 - share + 1e-3))))

    def texts_with(kind: np.ndarray) -> np.ndarray:
        return np.bincount(np.concatenate([w for w, k in zip(seen, kind) if k]), minlength=len(first))

    bad, good = texts_with(toxic), texts_with(~toxic)
    expected = (bad + good) * share
    telling = (bad - expected) / np.sqrt(expected + 1)
    order = np.concatenate([np.argsort(-telling, kind="stable")[:_LANDMARKS],
                            np.argsort(-good, kind="stable")[:_LANDMARKS]])
    data = np.concatenate(codes).tobytes()
    begin, end = np.concatenate(begins)[first], np.concatenate(ends)[first]
    del codes, begins, ends

    def spelled(numbers: np.ndarray) -> list[bytes]:
        return [data[a:b] for a, b in zip(begin[numbers].tolist(), end[numbers].tolist())]

    word, triple, weight = _triples(spelled(np.unique(order)))
    # Only triples that occur in landmarks get a row of inputs; the last row is for all others.
    used, column = np.unique(triple, return_inverse=True)
    row_of = np.full(_TRIPLES, len(used))
    row_of[used] = np.arange(len(used))
    landmarks = np.zeros((word[-1] + 1, len(used) + 1), np.float32)
    np.add.at(landmarks, (word, column), weight)
    size, turn = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    kept = size > 1e-6
    inputs = landmarks.T @ (turn[:, kept] / np.sqrt(size[kept])).astype(np.float32)
    del landmarks

    value = telling
    for _ in range(_TURNS):
        worst = [w[np.argsort(-value[w], kind="stable")[:_WORST]] for w in seen]
        worst = [w[value[w] >= value[w[:1]] / 2] if k else w for w, k in zip(worst, toxic)]
        y = np.repeat(np.where(toxic, 1.0, -1.0), [len(w) for w in worst])
        chosen = spelled(np.concatenate(worst))
        disguised = [_insert_letter(w, i) for i, (w, k) in enumerate(zip(chosen, y)) if k > 0]
        chosen, y = chosen + disguised, np.append(y, np.ones(len(disguised)))
        x = np.ones((len(chosen), inputs.shape[1] + 1), np.float32)
        for at in range(0, len(chosen), 200):
            x[at: at + 200, :-1] = _features(chosen[at: at + 200], inputs, row_of)
        w = _support_vectors(x, y, np.where(y > 0, np.sqrt((y < 0).sum() / (y > 0).sum()), 1.0))
        table = (inputs @ w[:-1]).astype(np.float32)[row_of]
        value = np.concatenate([_score_list(spelled(part), table) for part in np.array_split(
            np.arange(len(first)), 1 + len(first) // 20_000)]) + w[-1]
    top = np.array([value[w].max() if len(w) else -1.0 for w in seen])
    slope, shift = logistic(top[:, None], labels)
    return Model(table, float(w[-1]), float(slope), float(shift))


def _features(words: list[bytes], inputs: np.ndarray, row_of: np.ndarray) -> np.ndarray:
    """The machine's inputs for each word."""
    word, triple, weight = _triples(words)
    return np.add.reduceat(inputs[row_of[triple]] * weight[:, None].astype(np.float32),
                           np.searchsorted(word, np.arange(len(words))), axis=0)


def _scorer(model: Model) -> Callable[[pa.Array], np.ndarray]:
    return lambda column: np.concatenate([np.zeros(0), *map(model.score, text_chunks(column))])


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is likelier toxic) of every row of ``docs``.

    Whole texts are read. NULL, empty and wordless texts all get one low score.
    Other columns are ignored; equal texts have equal scores.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = _scorer(model)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(score(batch.column("text")))], ["doc_id", "score"])

    kind = docs.select("doc_id").schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def drop_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs`` scored below 0.5, all columns unchanged."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = _scorer(model)
        for batch in batches:
            yield batch.filter(pa.array(score(batch.column("text")) < 0.5))

    return docs.mapInArrow(run, docs.schema)


def train_on(docs: DataFrame, labels: DataFrame) -> Model:
    """A model from labelled documents outside fold 0 of five."""
    return train(*labelled_texts(docs, labels.where(fold("doc_id", FOLDS) != 0), "toxic", TRAINING_TEXTS))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every row of ``documents``; the documents of fold 0 are held out of training."""
    docs = read_table(spark, sf_dir, "documents")
    scored = score_toxicity(docs, train_on(docs, read_table(spark, sf_dir, "labels")))
    return scored.select("doc_id", (fold("doc_id", FOLDS) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
