"""Repair of chat conversations with the fewest and cheapest edits.

A well-formed conversation may open with a system turn and then alternates between
user and assistant, ending with the assistant; it may also be empty. Turns can be
kept, given another role or deleted, and empty turns can be inserted. Every edit has
a cost and a letter. Edits form a graph without cycles whose nodes are a turn and the
role before it. The weight of a path is one integer: its high digits are the cost, and
its low digits are the letters of the edits, each at its own place, with zeros after the
last. So the smallest integer is the cheapest repair, and among equally cheap ones the
first in alphabetical order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\v\f\r"
USER, ASSISTANT = "user", "assistant"

#: Letters of the edits in alphabetical order: delete, insert, keep, change the role.
_LETTERS = " DIKR"
_DELETE, _INSERT, _KEEP, _REROLE = range(1, 5)
_COSTS = {_DELETE: 3, _INSERT: 2, _KEEP: 0, _REROLE: 2}
#: What may follow: from the initial of the last role (none at the start) by the initial of the next one.
_NEXT = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}
_ENDS = ("", "a")

#: Turns whose letters stay digits of the weights; earlier letters that all paths share become text.
_BLOCK = 64


def _insert(best: dict[str, tuple[int, int]], edit) -> None:
    """Add paths that go on with an inserted user turn, then with an inserted assistant turn.

    More than two inserted turns in one place would lead back to a role that was reached for less.
    """
    for role in "ua":
        paths = [edit(best[last], _INSERT) for last in tuple(best) if (last, role) in _NEXT]
        best[role] = min(paths + [best[role]] if role in best else paths)


def _block(paths: dict[str, tuple[int, str]], turns: Sequence[tuple[str, bool, bool]]) -> dict[str, tuple[int, str]]:
    """Carry ``paths`` (cost and open letters by last role) over ``turns``."""
    places = max(len(letters) for _, letters in paths.values()) + 3 * len(turns) + 2

    def edit(path: tuple[int, int], letter: int, more: int = 0) -> tuple[int, int]:
        weight, place = path
        return weight + (_COSTS[letter] + more << 3 * places) + (letter << 3 * (places - place - 1)), place + 1

    best = {}
    for last, (cost, letters) in paths.items():
        digits = int("".join(str(_LETTERS.index(x)) for x in letters) or "0", 8)
        best[last] = (cost << 3 * places) + (digits << 3 * (places - len(letters))), len(letters)
    _insert(best, edit)
    for initial, delete, cut in turns:
        found: dict[str, list[tuple[int, int]]] = {last: [edit(path, _DELETE)] for last, path in best.items()}
        if not delete:
            for last, path in best.items():
                if (last, initial) in _NEXT:
                    found.setdefault(initial, []).append(edit(path, _KEEP, cut))
                role = "a" if last == "u" else "u"
                found.setdefault(role, []).append(edit(path, _REROLE, cut))
        best = {last: min(ways) for last, ways in found.items()}
        _insert(best, edit)

    def read(weight: int, place: int) -> tuple[int, str]:
        digits = format(weight & (1 << 3 * places) - 1, "o").zfill(places)[:place]
        return weight >> 3 * places, "".join(_LETTERS[int(x)] for x in digits)

    return {last: read(*path) for last, path in best.items()}


def cheapest_edits(turns: Sequence[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Cost and letters of the cheapest repair.

    Each turn is the initial of its role, whether it must be deleted, and
    whether keeping it costs one more.
    """
    paths, settled = {"": (0, "")}, []
    for at in range(0, max(1, len(turns)), _BLOCK):
        paths = _block(paths, turns[at: at + _BLOCK])
        # An insertion and a deletion lead from any role into what follows another one.
        most = min(paths.values())[0] + _COSTS[_INSERT] + _COSTS[_DELETE]
        paths = {last: path for last, path in paths.items() if path[0] <= most}
        shared = commonprefix([letters for _, letters in paths.values()])
        settled.append(shared)
        paths = {last: (cost, letters[len(shared):]) for last, (cost, letters) in paths.items()}
    cost, letters = min(paths[last] for last in _ENDS if last in paths)
    return cost, "".join(settled) + letters


_remembered_edits = lru_cache(1 << 16)(cheapest_edits)


def apply_edits(turns: Sequence[tuple[str, str]], letters: str) -> list[tuple[str, str]]:
    """Role and text of the turns that ``letters`` make of ``turns``."""
    out, rest = [], iter(turns)
    for letter in letters:
        role, text = (None, "") if letter == "I" else next(rest)
        if letter == "D":
            continue
        if letter != "K":
            role = ASSISTANT if out and out[-1][0][:1] == "u" else USER
        out.append((role, text))
    return out


def repair_turns(numbers: Sequence[int | None], turns: Sequence[tuple[str, str]]) -> dict:
    """Faults and repair of one conversation, given its turn numbers, roles and texts in order."""
    counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    seen, judged = set(), []
    for turn in turns:
        text = turn[1].rstrip(BLANKS)
        fault = ("blank" if not text else "duplicate" if turn in seen
                 else "truncated" if text[-1] not in ".!?" else None)
        if fault:
            counts[fault] += 1
        seen.add(turn)
        judged.append((turn[0][:1], fault in ("blank", "duplicate"), fault == "truncated"))
    initials = [x[0] for x in judged]
    known = {n for n in numbers if n is not None}
    cost, letters = (_remembered_edits if len(judged) <= 32 else cheapest_edits)(tuple(judged))
    return {
        "gaps": max(known) - min(known) + 1 - len(known) if known else 0, **counts,
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost, "audit": letters,
        "turns": [{"role": role, "text": text} for role, text in apply_edits(turns, letters)]}


def repair(conversations: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``) with its repair.

    Returns ``gaps`` (turn numbers missing between the first and the last), the
    number of turns that are ``blank``, a ``duplicate`` of an earlier one or
    ``truncated`` (they don't end in ``.``, ``!`` or ``?``), each turn counted for
    its first fault, ``illegal`` (neighbours whose roles may not follow each
    other), ``cost``, ``audit`` (D, I, K and R for delete, insert, keep and change
    the role) and ``turns``, the repaired conversation.

    Turns are taken by number, NULL first, and those with the same number by
    role and text. A NULL role or text reads as one blank. Repeated rows are
    duplicates. An empty table gives no rows; other columns are ignored. A
    conversation is one training example and is repaired in one task, so it must
    fit there; time and memory grow in proportion to its length.
    """
    kind = conversations.schema["conv_id"].dataType.simpleString()
    blank = F.lit(" ")
    rows = conversations.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", blank).alias("role"),
        F.coalesce("text", blank).alias("text"))
    rows = rows.repartition("conv_id").sortWithinPartitions(
        F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(), "role", "text")
    columns = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
               "turns array<struct<role: string, text: string>>")
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    types = [*[pa.int64()] * 6, pa.string(), pa.list_(turn)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_type = None

        def every_row() -> Iterator[tuple]:
            nonlocal id_type
            for batch in batches:
                id_type = batch.schema.field("conv_id").type
                yield from zip(*[column.to_pylist() for column in batch.columns])

        def batch_of(done: list[dict]) -> pa.RecordBatch:
            names = list(done[0])
            return pa.RecordBatch.from_arrays(
                [pa.array([x[name] for x in done], type_) for name, type_ in zip(names, [id_type, *types])], names)

        done, size = [], 0
        for conv_id, group in groupby(every_row(), key=lambda row: row[0]):
            group = list(group)
            done.append({"conv_id": conv_id, **repair_turns([x[1] for x in group], [x[2:] for x in group])})
            size += len(group)
            if size > 10_000:
                yield batch_of(done)
                done, size = [], 0
        if done:
            yield batch_of(done)

    return rows.mapInArrow(run, f"conv_id {kind}, {columns}")
