"""Sequence packing, phrase mining and conversation repair against plain Python on small rows made up for the tests."""

import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from matchlake.llm import conversation_repair, phrases, sequence_packing
from matchlake.llm.text_arrays import text_chunks

# Texts that tokenizers treat specially: endings after apostrophes, names of special tokens, marks that combine.
ODD_TEXTS = [
    None, "", " \n\t ", "one", "one", "it's 'tis 're5 'sand !!'s ,'s don't", "café, CafÉ! İstanbul ΣΣΣ é x ≠",
    "a<|endoftext|>b <|ENDOFTEXT|>", "2023-01-05T10:20 a1b2 ...!!! \x00 \x1c \x85 \xa0x　y", "漢字仮名 😀, «»,. …,a",
    "x" * 5000, "garden, river. " * 3000]


def documents(spark, rows):
    """Documents with columns that share their names with result columns."""
    return spark.createDataFrame([(i, text, lang, "x", 7) for i, (text, lang) in enumerate(rows)],
                                 "doc_id long, text string, lang string, phrase string, offset int")


# Packing -------------------------------------------------------------------------------------


@pytest.fixture(scope="module")
def model():
    return sequence_packing.read_tokenizer()


def test_word_by_word_ids_equal_the_tokenizers(model):
    r = random.Random(5)
    signs = list("abcXYZ 's't.,!?|<>-0123456789\n\téÉ́Σ一😀²_\x00\x1f\xa0")
    texts = ODD_TEXTS + ["".join(r.choice(signs) for _ in range(r.randint(0, 60))) for _ in range(3000)]
    want = [e.ids for e in Tokenizer.from_str(model).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    for size in (100, 1 << 20):
        words, got = sequence_packing.WordTokenizer(model), []
        for part in text_chunks(pa.array(texts), size):
            ids, bounds = words.encode(part)
            got += [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
        assert got == want


def test_pieces_hold_every_id_once_and_fill_sequences_without_gaps(spark, model):
    docs = documents(spark, [(t, None) for t in ODD_TEXTS])
    docs = docs.union(docs.where("doc_id = 5"))
    pieces = sequence_packing.pack(sequence_packing.token_pieces(docs, model, size=256), size=256).toPandas()
    tokenizer = Tokenizer.from_str(model)
    want = Counter()
    for row in docs.collect():
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1]
        want.update((row["doc_id"], at, tuple(ids[at: at + 256]), len(ids)) for at in range(0, len(ids), 256))
    assert want == Counter(
        (p.doc_id, p.start, tuple(np.frombuffer(p.ids, "<u4").tolist()), p.doc_tokens) for p in pieces.itertuples())
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        ends = sequence["length"].cumsum()
        assert sequence["offset"].tolist() == [0, *ends[:-1]] and ends.iloc[-1] <= 256
    assert sequence_packing.pack(sequence_packing.token_pieces(documents(spark, []), model)).count() == 0


def pack_one_by_one(counts, size):
    """Fill of every sequence when pieces are placed one at a time."""
    filled = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        room = [i for i, total in enumerate(filled) if total + length <= size]
        if room:
            filled[min(room, key=filled.__getitem__)] += length
        else:
            filled.append(length)
    return sorted(filled)


def test_patterns_equal_placing_pieces_one_by_one():
    r = random.Random(6)
    for _ in range(100):
        counts = {r.randint(1, 40): r.randint(1, 30) for _ in range(r.randint(0, 12))}
        patterns = sequence_packing.plan_patterns(counts, 40)
        placed = Counter()
        for pattern, many in patterns.items():
            placed.update({length: n * many for length, n in Counter(pattern).items()})
        assert placed == Counter(counts)
        assert sorted(sum(p) for p in patterns.elements()) == pack_one_by_one(counts, 40)


def test_one_very_common_length_is_spread_over_its_slots(spark):
    pieces = spark.range(5000).selectExpr("id", "if(id % 3 = 0, 60, id % 7 + 1) AS length")
    packed = sequence_packing.pack(pieces.repartition(6), size=100).toPandas()
    assert len(packed) == packed["id"].nunique() == 5000
    assert packed.groupby("sequence_id")["length"].sum().max() <= 100
    assert not packed.duplicated(["sequence_id", "offset"]).any()


# Phrases -------------------------------------------------------------------------------------


def mine(rows, least, longest=5, top=2000):
    """All phrases by counting every run of words."""
    counts, words = Counter(), Counter()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            counts.update((lang, tuple(found[i:j])) for i in range(len(found))
                          for j in range(i + 1, min(i + longest, len(found)) + 1))
    frequent = {k: n for k, n in counts.items() if n >= least and len(k[1]) > 1}
    inside = {(lang, run[i:j]) for (lang, run), n in frequent.items() for i in range(len(run))
              for j in range(i + 2, len(run) + 1) if j - i < len(run) and n >= counts[lang, run[i:j]]}
    ranked = defaultdict(list)
    for (lang, run), a in frequent.items():
        if (lang, run) not in inside:
            score, k = min((1000 * a * words[lang] // (counts[lang, run[:k]] * counts[lang, run[k:]]), k)
                           for k in range(1, len(run)))
            ranked[lang].append((-score, -a, " ".join(run).encode(), counts[lang, run[:k]], counts[lang, run[k:]]))
    return {(lang, rank, phrase.decode(), -a, left, right, words[lang], -score) for lang, found in ranked.items()
            for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1)}


def test_collocations_equal_counting_every_run(spark):
    r = random.Random(7)
    names = ["the", "The", "new", "river", "york", "Paper", "é", "a", "漢", "\xa0", "light house keeper", "b  c\td"]
    signs = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\x0b", "! "]
    rows = [("".join(r.choice(names[: r.randint(2, 12)]) + r.choice(signs) for _ in range(r.randint(0, 80))),
             r.choice(["en", "en", "en", None, "und", "fr"])) for _ in range(300)]
    rows += [(None, "en"), ("", None), ("so so so so so so so so so so", "xx"), ("new york " * 20_000, "en")] + rows[:3]
    docs = documents(spark, rows).repartition(5)
    for least, top in ((8, 2000), (3, 25)):
        assert {tuple(x) for x in phrases.collocations(docs, least, top=top).collect()} == mine(rows, least, top=top)
    assert phrases.collocations(documents(spark, [])).count() == 0


def test_summaries_keep_every_frequent_key():
    r = np.random.default_rng(8)
    keys = np.minimum(r.zipf(1.3, 60_000), 1 << 40).astype(np.uint64)
    least = 100
    summary = phrases.Summary(len(keys) // least + 1, least)
    for part in np.array_split(keys, 37):
        summary.merge(*np.unique(part, return_counts=True))
        assert len(summary.keys) <= summary.capacity
    true = dict(zip(*np.unique(keys, return_counts=True)))
    assert 0 < summary.lost < least
    assert {k for k, n in true.items() if n >= least} <= set(summary.frequent()[0].tolist())
    assert all(n <= true[k] <= n + summary.lost for k, n in zip(summary.keys, summary.counts))


# Conversations -------------------------------------------------------------------------------

NEXT = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}


def every_repair(turns):
    """The cheapest repair, and the first in alphabetical order, of all with few insertions."""
    best = []

    def go(i, last, cost, letters, inserted):
        if best and cost > best[0][0]:
            return
        if i == len(turns) and last in ("", "a"):
            best[:] = [min([*best, (cost, letters)])]
        if inserted < 2 * len(turns) + 2:
            for role in "ua":
                if (last, role) in NEXT:
                    go(i, role, cost + 2, letters + "I", inserted + 1)
        if i < len(turns):
            initial, delete, cut = turns[i]
            go(i + 1, last, cost + 3, letters + "D", inserted)
            if not delete:
                for role, letter, more in ((initial, "K", 0), ("u", "R", 2), ("a", "R", 2)):
                    if (last, role) in NEXT:
                        go(i + 1, role, cost + more + cut, letters + letter, inserted)

    go(0, "", 0, "", 0)
    return best[0]


@pytest.mark.parametrize("block", [2, 64])
def test_edits_are_the_first_of_the_cheapest(monkeypatch, block):
    monkeypatch.setattr(conversation_repair, "_BLOCK", block)
    r = random.Random(9)
    for _ in range(700):
        turns = [(r.choice(["s", "u", "a", " ", ""]), r.random() < 0.2, r.random() < 0.2) for _ in range(r.randint(0, 5))]
        assert conversation_repair.cheapest_edits(turns) == every_repair(turns)


def test_long_conversations_do_not_depend_on_blocks(monkeypatch):
    r = random.Random(10)
    turns = [(r.choice("suauaua"), r.random() < 0.1, r.random() < 0.1) for _ in range(1500)]
    want = conversation_repair.cheapest_edits(turns)
    monkeypatch.setattr(conversation_repair, "_BLOCK", 2000)
    assert conversation_repair.cheapest_edits(turns) == want


def test_conversations_are_repaired(spark):
    # Chat turns made up for the test.
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "Why?"), (2, 0, "user", "Why?"), (2, 3, "assistant", "It rai"),
        (3, None, None, None), (3, 5, "user", " \n"),
        (4, 0, "assistant", "So."), (4, 1, "assistant", "And so."),
        (5, 0, "user", "Long. " * 50_000),
        (None, 0, "user", "Who?"), (None, 1, "assistant", "Nobody.")]
    frame = spark.createDataFrame([(*row, "x") for row in rows], "conv_id long, turn long, role string, text string, cost string")
    got = {r["conv_id"]: r for r in conversation_repair.repair(frame).collect()}
    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    assert {k: tuple(r[n] for n in numbers) for k, r in got.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 0, 1, 1, 1, 4, "KDK"),
        3: (0, 2, 0, 0, 1, 6, "DD"),
        4: (0, 0, 0, 0, 1, 2, "RK"),
        5: (0, 0, 0, 0, 0, 2, "KI"),
        None: (0, 0, 0, 0, 0, 0, "KK")}
    turns = {k: [tuple(t) for t in r["turns"]] for k, r in got.items()}
    assert turns[2] == [("user", "Why?"), ("assistant", "It rai")] and turns[3] == []
    assert turns[4] == [("user", "So."), ("assistant", "And so.")]
    assert turns[5] == [("user", "Long. " * 50_000), ("assistant", "")]
    assert conversation_repair.repair(frame.limit(0)).count() == 0


def test_applied_edits_always_give_a_wellformed_conversation():
    r = random.Random(11)
    for n in itertools.chain(range(8), [70] * 5):
        turns = [(r.choice(["system", "user", "assistant", " "]), r.choice(["", "Yes.", "No", str(i)])) for i in range(n)]
        result = conversation_repair.repair_turns(range(n), turns)
        assert re.fullmatch("(s?(ua)+)?", "".join(t["role"][0] for t in result["turns"]))
