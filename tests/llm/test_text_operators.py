"""Text operators against plain Python on small rows made up for the tests, odd rows included."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from matchlake.llm import (
    compression_classifier, compression_rules, embedding_neardup, interpolated_lm, language_id, ngram_join,
    piece_codec, source_mix, toxicity, url_filter)
from matchlake.llm.links import components
from matchlake.llm.text_arrays import text_chunks, words_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")
NAMES = ["river", "stone", "light", "garden", "paper", "window", "silver", "market", "winter", "bridge", "letter", "music"]


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(NAMES) + r.choice(["", "s", "ed", "ing", ",", "."]) for _ in range(n))


def documents(spark, rows):
    """Documents with a column that shares its name with a result column."""
    return spark.createDataFrame([(i, t, s, "x") for i, t, s in rows],
                                 "doc_id long, text string, source string, score string")


ODD = [(1, None, "b"), (2, "", None), (3, " \n\t ", "b"), (4, "one", "a"), (5, "one", "a"), (5, "one", "a"),
       (6, prose(1, 30_000), "c"), (7, "\x00 é 漢字 😀", None)]


@pytest.fixture(scope="module")
def odd(spark):
    return documents(spark, ODD)


@pytest.fixture(scope="module")
def none(spark):
    return documents(spark, [])


def test_words_are_found_in_any_chunking():
    texts = [t for _, t, _ in ODD] + [" a  b c\x0bd ", "x" * 100]
    for size in (1, 20, 1 << 17):
        found = []
        for part in text_chunks(pa.array(texts), size):
            w = words_of(part)
            found += [[part.data[a:b].tobytes().decode() for a, b in zip(w.start[i:j], w.end[i:j])]
                      for i, j in zip(w.bounds[:-1], w.bounds[1:])]
        assert found == [WORD.findall(t or "") for t in texts]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 60), (None, 3)], "a long, b long")
    got = {r.node: r.root for r in components(links, "a", "b").collect()}
    assert got == {**{i: 1 for i in range(2, 41)}, 60: 50}


def brute_classes(rows):
    sets = {}
    for i, t, _ in rows:
        w = WORD.findall((t or "").lower())
        sets.setdefault(i, {tuple(w[k: k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    root = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    return {i: (len(s), root[i]) for i, s in sets.items()}


def test_jaccard_classes_equal_brute_force(spark):
    rows = list(ODD)
    for k in range(12):
        words = prose(k, 80).split()
        for c in range(6):  # copies that drift apart, some beyond the threshold
            rows.append((100 + 10 * k + c, " ".join(words[: 80 - 3 * c] + [f"new{k}{j}" for j in range(c)]), "a"))
    result = ngram_join.near_duplicate_classes(documents(spark, rows))
    got = [(r.doc_id, (r.n_shingles, r.component_id)) for r in result.collect()]
    assert len(got) == len(rows)
    assert dict(got) == brute_classes(rows)


def test_large_cells_are_joined_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", 200)
    words = prose(3, 70).split()
    rows = [(i, " ".join(words + [f"end{i}"]), "a") for i in range(1, 30)]
    got = ngram_join.near_duplicate_classes(documents(spark, rows)).collect()
    assert {r.component_id for r in got} == {1} and len(got) == 29


def test_one_row_of_each_class_stays(odd, none):
    kept = ngram_join.keep_one_per_class(odd)
    assert kept.columns == odd.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 4, 6, 7]
    assert ngram_join.keep_one_per_class(none).count() == 0


def test_quality_measures_and_verdicts(spark, none):
    repeated = "the same eight words come again and again\n" * 20
    r = random.Random(1)
    noise = "".join(chr(r.randrange(0x4E00, 0x9000)) if r.random() < 0.9 else " " for _ in range(6000))
    docs = documents(spark, [*ODD, (20, repeated, "a"), (21, noise, "a"), (22, "# a|b " * 10, "a")])
    got = {r.doc_id: r for r in compression_rules.judge_quality(docs).collect()}
    assert (got[20].n_words, got[20].n_dup_lines, got[20].n_repeat_words, got[20].kept) == (160, 19, 160, False)
    assert (got[22].n_symbols, got[22].word_chars) == (20, 40)
    assert got[21].base_failed is False and got[21].kept is False
    assert got[7].word_chars == 5 and got[1].n_words == got[2].n_words == got[3].n_words == 0
    assert compression_rules.keep_good(docs).columns == docs.columns
    assert compression_rules.judge_quality(none).count() == 0


def test_quality_measures_the_end_of_a_text(spark):
    # Made-up words that compress like prose, then random characters after the last full piece.
    r = random.Random(2)
    words = ["".join(r.choice("etaoinshrdlu") for _ in range(r.randint(2, 9))) for _ in range(600)]
    good = " ".join(r.choice(words) for _ in range(1500))
    noise = "".join(chr(r.randrange(59, 123)) for _ in range(2500))
    docs = documents(spark, [(1, good[:4096], "a"), (2, good[:6596], "a"), (3, good[:4096] + noise, "a")])
    got = {i.doc_id: i for i in compression_rules.judge_quality(docs).collect()}
    assert got[1].kept and got[2].kept and not compression_rules.Bands().outside(6596, got[3].ratio)
    assert got[3].bad_piece_share == 0.5 and not got[3].kept


def test_toxicity_tolerates_disguises(spark, odd, none):
    # Made-up training sentences: one insult among ordinary words.
    texts = [prose(i, 12) + (" you idiot" if i % 4 == 0 else " you friend") for i in range(200)]
    model = toxicity.train(texts, np.array([float(i % 4 == 0) for i in range(200)]))
    plain, dotted, spaced, inserted, clean = (
        s for part in text_chunks(pa.array([f"{prose(999, 9)} {x}" for x in
                                            ("idiot", "i.d.i.o.t", "i d i o t", "idxiot", "friend")]))
        for s in model.score(part))
    assert min(plain, dotted, spaced, inserted) > 0.5 > clean
    assert toxicity.score_toxicity(odd, model).where("score < 0.5").count() == len(ODD)
    assert toxicity.drop_toxic(none, model).count() == 0
    assert toxicity.train([], np.zeros(0)).score(next(text_chunks(pa.array(["a"])))).shape == (1,)


def test_piece_codec_equals_the_library(spark, odd, none):
    model = piece_codec.read_model()
    library, codec, r = SentencePieceProcessor(model_proto=model), piece_codec.PieceCodec(model), random.Random(4)
    texts = [t or "" for _, t, _ in ODD] + ["a" * 3000, "</s> <0x0A>", "  two  spaces ▁ "] + [
        "".join(r.choice("aeinrst  \n.é漢😀▁") for _ in range(r.randint(0, 300))) for _ in range(100)]
    ids = codec.encode(texts)
    assert ids.to_pylist() == library.encode(texts, add_eos=True)
    assert codec.decode(ids) == library.decode(ids.to_pylist())
    assert piece_codec.piece_digests(odd, model).where("n_tokens = 1").count() == 2
    one_pass, two_passes = (sorted(x.collect(), key=str) for x in (
        piece_codec.encode_and_decode(odd, model), piece_codec.decode_ids(piece_codec.encode_texts(odd, model), model)))
    assert one_pass == two_passes and len(one_pass) == len(ODD)
    assert piece_codec.piece_digests(none, model).count() == 0


def test_source_mix_reaches_its_targets(spark, odd, none):
    rows = [(i, prose(i, 10 + i % 90), "hot" if i % 3 else ["b", "a", None][i // 3 % 3]) for i in range(900)]
    got = source_mix.mix_sources(documents(spark, rows)).toPandas()
    assert len(got) == 900 and (got["taken"] <= 2 * got["size"]).all()
    by = got.groupby("source_size").agg({"taken": "sum", "target": "first"})
    assert (abs(by["taken"] / by["target"] - 1) < 0.02).all()
    assert abs(by["target"].sum() / got["size"].sum() - 1.5) < 1e-6
    assert source_mix.mix_sources(odd).where("size = 0 AND taken = 0").count() == 3
    assert source_mix.mix_sources(none).count() == 0
    assert source_mix.repeat_documents(odd).columns == odd.columns


def test_small_sources_reach_their_targets_beside_a_large_one(spark):
    # Few slots for many words, as in a large corpus; the small sources are far below one slot's words.
    rows = [(i, prose(i, 2000), "large") for i in range(200)] + [(1000 + i, prose(i, 10), f"small{i % 3}") for i in range(12)]
    got = source_mix.mix_sources(documents(spark, rows), slots=256).toPandas()
    by = got.groupby(got["doc_id"].where(got["doc_id"] >= 1000, -1) % 3 + 3 * (got["doc_id"] < 1000)).agg(
        {"taken": "sum", "target": "first"})
    assert len(by) == 4 and (by["taken"] == np.ceil(by["target"])).all()
    assert got.loc[got["doc_id"] >= 1000, "slot"].notna().all()
    assert source_mix.repeat_documents(documents(spark, rows)).where("doc_id >= 1000").count() == 24


def test_source_mix_follows_its_schedule(spark, monkeypatch):
    rows = [(i, prose(i, 30), "ab"[i % 2]) for i in range(200)]
    docs = documents(spark, rows)
    whole = source_mix.mix_sources(docs, slots=256).toPandas()
    mixed = [r.source for r in source_mix.repeat_documents(docs, slots=256).collect()]
    # Source a has three times the weight of b until it is used up twice; any stretch holds both.
    assert all({"a", "b"} == set(mixed[i: i + 20]) for i in range(0, len(mixed) - 20, 20))
    schedule = source_mix.schedule
    monkeypatch.setattr(source_mix, "schedule", lambda *args: schedule(*args).where("turn % 2 = 0"))
    half = source_mix.mix_sources(docs, slots=256).toPandas()
    assert half["taken"].sum() == pytest.approx(whole["taken"].sum() / 2, rel=0.03)


def test_compression_classifier_on_held_out_texts(odd, none):
    texts = [prose(i, 60) if i % 3 else "*** ".join(prose(i, 60).upper().split()) for i in range(400)]
    labels = np.array([float(bool(i % 3)) for i in range(400)])
    model = compression_classifier.train(texts[:300], labels[:300])
    assert ((model.score(texts[300:]) >= 0.7) == labels[300:]).mean() > 0.95
    assert compression_classifier.score_quality(odd, model).where("score BETWEEN 0 AND 1").count() == len(ODD)
    assert compression_classifier.score_quality(none, model).count() == 0


def test_url_rules_and_classifier(spark):
    urls = ["http://WWW.Example.com/en/1?x", "http://m.example.com/en/1", "https://a.com/x#y", "https://x.net/fr/2",
            "https://casino-bonus.example.org/en/3", "https://quiet-garden.example.org/en/3", None, "nothing", "http://acom/"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(
        pages, url_filter.train(*url_filter.labelled_addresses()), url_filter.RULES).collect()}
    assert got[0] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert got[1][2:] == ("example.com/en/", "block") and got[2] == ("a.com", "/x", "com/", "allow")
    assert got[3][2:] == ("net/fr/", "block")
    assert got[4][2:] == (None, "block") and got[5][2:] == (None, "allow")
    assert got[6] == got[7] == ("", "", None, "allow") and got[8][2] is None


def test_language_evidence_outside_the_text(spark):
    names, table = language_id.train(["the thing and the other thing"] * 3 + ["der die das und nicht"] * 3, ["en"] * 3 + ["de"] * 3)
    page = "<html lang='{}'><script>the the</script><p>{}</p></html>"
    rows = [(i, "http://a.de/x", page.format("de", "und das nicht der")) for i in range(20)]
    rows += [(50, "http://b.com/", page.format("en", "and the other thing")), (51, "http://a.de/y", None), (52, None, None),
             (53, "http://a.de/z", page.format("de", ""))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in language_id.identify_languages(pages, names, table).collect()}
    assert len(got) == 24 and got[0].language == got[51].language == got[53].language == "de"
    assert got[50].language == "en" and got[51].text_language is None and got[53].declared == "de"


def test_languages_without_training_texts_or_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.de/", "<p>und</p>"), (1, None, None)], "page_id long, url string, html string")
    names, table = language_id.train([], [])
    assert [tuple(r) for r in language_id.identify_languages(pages, names, table).collect()] == [(1, None, None, None, None)] * 2
    assert language_id.identify_languages(pages.limit(0), names, table).count() == 0
    names, table = language_id.train(["und"], ["de"])
    assert language_id.identify_languages(pages.limit(0), names, table).count() == 0


def test_vector_classes_equal_brute_force(spark):
    r = np.random.default_rng(5)
    base = r.standard_normal((30, 16))
    vectors = [b + r.standard_normal(16) * 0.06 * k for b in base for k in range(5)] + [base[0], base[0]]
    rows = [(i, [float(x) for x in v], i % 5 // 4) for i, v in enumerate(vectors)]
    odd_rows = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, rows[0][1], None), (904, [], 0), (905, [None, 1.0], 0)]
    table = spark.createDataFrame(rows + odd_rows, "vec_id long, embedding array<float>, label int")
    got = {x.vec_id: x for x in embedding_neardup.near_duplicate_vectors(table).collect()}
    assert len(got) == len(rows) + 6 and all(got[i].n_links == 0 and got[i].kept for i in range(900, 906))
    unit = np.array([np.float32(v) for v in vectors], np.float64)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    close = (unit @ unit.T >= 0.98) & np.equal.outer([x[2] for x in rows], [x[2] for x in rows])
    assert [got[i].n_links for i in range(len(rows))] == (close.sum(axis=1) - 1).tolist()


def test_interpolated_scores(spark, none):
    rows = [(i, prose(i, 40), "a") for i in range(300)] + ODD
    docs = documents(spark, rows)
    corpus = interpolated_lm.count_corpus(docs, F.lit(True))
    got = interpolated_lm.score_texts(corpus, interpolated_lm.train(corpus)).toPandas()
    every = [w for _, t, _ in rows for w in [*WORD.findall((t or "").lower()), None]]
    n = {w: every.count(w) for w in set(every)}
    want = sum(math.log10((n[w] + 1) / (len(every) + len(n) + 1)) for w in [*WORD.findall(prose(0, 40)), None])
    assert len(got) == len(rows) and (got["n_known"] == got["n_tokens"]).all()
    assert got.loc[got["doc_id"] == 0, "base_score"].item() == pytest.approx(want)
    assert np.isfinite(got["score"]).all()
    corpus = interpolated_lm.count_corpus(docs, F.lit(None).cast("boolean"))
    unseen = interpolated_lm.score_texts(corpus, interpolated_lm.train(corpus))
    assert unseen.where("n_known = 0 AND score <= 0").count() == len(rows)
    corpus = interpolated_lm.count_corpus(none, F.lit(True))
    assert interpolated_lm.score_texts(corpus, interpolated_lm.train(corpus)).count() == 0


@pytest.mark.parametrize("size", [200, 1 << 23])
def test_every_pair_counts_and_probabilities_add_up(spark, monkeypatch, size):
    monkeypatch.setattr(interpolated_lm, "BLOCK_BYTES", size)
    monkeypatch.setattr(interpolated_lm, "RANGE_BYTES", 4 * size)
    texts = [prose(i, 30) for i in range(60)]
    new = [*texts[:5], "river never seen stone river never", ""]
    rows = [(i, t, "a") for i, t in enumerate(texts)] + [(100 + i, t, "b") for i, t in enumerate(new)]
    corpus = interpolated_lm.count_corpus(documents(spark, rows), F.col("source") == "a")
    model = interpolated_lm.train(corpus)
    runs = [[None, *t.split(), None] for t in texts]
    words, pairs = Counter(w for r in runs for w in r[1:]), Counter(p for r in runs for p in itertools.pairwise(r))
    assert (model.tokens, model.distinct) == (words.total(), len(words)) and 0 < model.single < 1

    def chance(before, word):
        weight = model.pair[(words[before] + 1).bit_length() - 1]
        alone = model.single * words[word] / words.total() + (1 - model.single) / (len(words) + 1)
        return weight * pairs[before, word] / max(1, words[before]) + (1 - weight) * alone

    for before in words:
        assert sum(chance(before, w) for w in [*words, "never seen"]) == pytest.approx(1)
    got = interpolated_lm.score_texts(corpus, model).where("doc_id >= 100").collect()
    want = [sum(math.log10(chance(*p)) for p in itertools.pairwise([None, *t.split(), None])) for t in new]
    assert [r.score for r in sorted(got, key=lambda r: r.doc_id)] == pytest.approx(want)


def test_data_folder_scores_held_out_labels(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    for run, label in ((toxicity.document_toxicity, "toxic"), (compression_classifier.document_scores, "quality")):
        joined = run(spark, folder).join(labels, "doc_id").where("held_out")
        assert joined.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] > 0.88
