"""Language of web pages from their text, their markup, their address and their neighbours.

Byte trigrams of the visible text give a likelihood for each language, trained
on documents of known language. To it come the language that the markup
declares, the ending of the host name, and what other pages of the host are in.
How far each can be trusted is counted over all pages: a declared ``en`` weighs
little if pages that declare it are often in something else. A host's shares
are smoothed with those of its domain, and the domain's with those of all
pages, so a host with few pages says little of its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.lineage import cut_lineage
from matchlake.llm.labelled import hashed_sample
from matchlake.llm.text_arrays import Texts, text_chunks
from matchlake.llm.url_filter import address_parts
from matchlake.sources.tables import read_table

#: Documents of known language used for training, at most about this many.
TRAINING_TEXTS = 4000

_CELLS = 1 << 16
#: Neighbouring trigrams share two bytes, so each counts as a third of an observation.
_EVIDENCE = 1 / 3
#: Pages whose worth the shares of the wider group have in a host's or domain's shares.
_PRIOR_PAGES = 5.0
_HIDDEN = re.compile(r"<(script|style)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)|<[^>]*>|&#?\w+;", re.DOTALL | re.IGNORECASE)
_DECLARED = re.compile(r"<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})\b", re.IGNORECASE)


def _trigrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text number and table cell of every byte trigram, A-Z lower-cased."""
    data = texts.data.astype(np.uint32)
    data += np.where((data >= 65) & (data <= 90), np.uint32(32), np.uint32(0))
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    code = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761) >> np.uint32(16)
    text = np.repeat(np.arange(len(texts)), np.diff(texts.ends))
    inside = text[:-2] == text[2:]
    return text[:-2][inside], code[inside].astype(np.int64)


def train(texts: list[str], languages: list[str]) -> tuple[list[str], np.ndarray]:
    """The languages in order, and the log-probability of each trigram cell in each of them."""
    names = sorted(set(languages))
    counts = np.ones((len(names), _CELLS))
    number = np.array([names.index(x) for x in languages], np.int64)
    for part in text_chunks(pa.array(texts, pa.string())):
        text, cell = _trigrams(part)
        np.add.at(counts, (number[part.first + text], cell), 1)
    return names, np.log(counts / counts.sum(axis=1, keepdims=True))


def text_evidence(texts: Texts, table: np.ndarray) -> np.ndarray:
    """Log-likelihood of each text in each language."""
    text, cell = _trigrams(texts)
    return np.column_stack([np.bincount(text, row[cell], len(texts)) for row in table]) * _EVIDENCE


def _shares(counts: list[Column], wider: list[Column]) -> list[Column]:
    """Shares of the languages in a group's counts, smoothed with those of the wider group."""
    total = reduce(Column.__add__, counts)
    return [(n + _PRIOR_PAGES * w) / (total + _PRIOR_PAGES) for n, w in zip(counts, wider)]


def identify_languages(pages: DataFrame, names: list[str], table: np.ndarray) -> DataFrame:
    """``page_id``, ``language``, ``probability``, ``text_language`` and ``declared`` for every row of ``pages``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.
    A NULL page or url gives no evidence and leaves the decision to the rest; ties
    go to the language first in the alphabet. ``text_language`` is NULL without
    text, ``declared`` without a declaration. Repeated rows get equal results.
    An empty table gives no rows. If ``names`` is empty, as after training on no
    documents, all columns but ``page_id`` are NULL.
    """
    host, _ = address_parts(F.col("url"))
    kind = pages.select("page_id").schema["page_id"].dataType.simpleString()
    if not names:
        nothing = {"language": "string", "probability": "double", "text_language": "string", "declared": "string"}
        return pages.select("page_id", *[F.lit(None).cast(type_).alias(name) for name, type_ in nothing.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            html = [h or "" for h in batch.column("html").to_pylist()]
            declared = [m[1].lower() if (m := _DECLARED.search(h)) else None for h in html]
            visible = pa.array([" ".join(_HIDDEN.sub(" ", h).split()) for h in html], pa.string())
            found = np.concatenate([np.zeros((0, len(names))), *(text_evidence(t, table) for t in text_chunks(visible))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("host"), pa.array(declared, pa.string()),
                 pa.array(list(found), pa.list_(pa.float64()))], ["page_id", "host", "declared", "text"])

    read = cut_lineage(pages.select("page_id", host.alias("host"), "html").mapInArrow(
        run, f"page_id {kind}, host string, declared string, text array<double>").withColumns({
            "ending": F.substring_index("host", ".", -1), "domain": F.substring_index("host", ".", -2)}))
    each = range(len(names))
    best = F.array_max("text")
    weights = [F.exp(F.col("text")[i] - best) for i in each]
    by_text = {f"n{i}": w / reduce(Column.__add__, weights) for i, w in enumerate(weights)}
    counted = read.withColumns(by_text)

    def counts(*keys: str, prefix: str) -> DataFrame:
        return counted.groupBy(*keys).agg(*[F.sum(f"n{i}").alias(f"{prefix}{i}") for i in each])

    every = counts(prefix="all").first()
    total = sum(every[i] or 0 for i in each)
    shares = [F.lit(((every[i] or 0) + 1) / (total + len(names))) for i in each]

    def given(key: str, prefix: str) -> DataFrame:
        """How likely a value of ``key`` is in each language, as a logarithm."""
        return counts(key, prefix="c").select(key, *[
            F.log((F.col(f"c{i}") + 0.1) / ((every[i] or 0) + 1)).alias(f"{prefix}{i}") for i in each])

    domains = counts("domain", prefix="d")
    domains = domains.select("domain", *[s.alias(f"d{i}") for i, s in enumerate(
        _shares([F.col(f"d{i}") for i in each], shares))])
    hosts = counts("host", "domain", "ending", prefix="h").join(domains, "domain").join(given("ending", "e"), "ending")
    hosts = hosts.select("host", *[(F.log(s) + F.col(f"e{i}")).alias(f"h{i}") for i, s in enumerate(
        _shares([F.col(f"h{i}") for i in each], [F.col(f"d{i}") for i in each]))])

    joined = read.join(hosts, "host").join(given("declared", "m").dropna(subset=["declared"]), "declared", "left")
    scores = F.array(*[F.col("text")[i] + F.col(f"h{i}") + F.coalesce(F.col(f"m{i}"), F.lit(0.0)) for i in each])
    language = F.array(*map(F.lit, names))
    top = F.array_max("scores")
    return joined.select("page_id", "declared", "text", scores.alias("scores")).select(
        "page_id", language[F.array_position("scores", top).cast("int") - 1].alias("language"),
        (1 / reduce(Column.__add__, [F.exp(F.col("scores")[i] - top) for i in each])).alias("probability"),
        F.when(best < 0, language[F.array_position("text", best).cast("int") - 1]).alias("text_language"), "declared")


def page_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every row of ``pages``, with the text model trained on ``documents``."""
    known = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang").dropna()
    rows = hashed_sample(known, "doc_id", TRAINING_TEXTS).toPandas().sort_values(["doc_id", "text"])
    names, table = train(rows["text"].tolist(), rows["lang"].tolist())
    return identify_languages(read_table(spark, sf_dir, "pages"), names, table)
