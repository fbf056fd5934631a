"""Keys that repeat and references that lead nowhere, tested over all warehouse tables at once."""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Table, column and kind of id of every key that must not repeat. References look for their kind here.
KEYS = [
    ("fact_matches", "match_id", "match"), ("fact_match_goalscorers", "goal_id", "goal"),
    ("fact_match_player_lineups", "player_lineup_id", "lineup"), ("fact_match_cards", "card_id", "card"),
    ("dim_teams", "id", "team"), ("dim_players", "player_id", "player"), ("dim_coaches", "coach_id", "coach"),
]
REFERENCES = [
    ("fact_match_goalscorers", "match_id", "match"), ("fact_match_player_lineups", "match_id", "match"),
    ("fact_match_cards", "match_id", "match"),
    ("fact_matches", "home_team_id", "team"), ("fact_matches", "away_team_id", "team"),
    ("dim_players", "last_known_team_id", "team"), ("dim_coaches", "last_known_team_id", "team"),
    ("fact_matches", "home_coach_id", "coach"), ("fact_matches", "away_coach_id", "coach"),
    ("fact_match_goalscorers", "scorer_player_id", "player"), ("fact_match_goalscorers", "assist_player_id", "player"),
    ("fact_match_player_lineups", "player_id", "player"), ("fact_match_cards", "player_id", "player"),
]
_TEXT_IDS = ("goal", "lineup", "card")


def _id(table: DataFrame, column: str, kind: str) -> tuple[Column, Column]:
    """The id in ``column`` as the integer ``id``, so that '07' and 7 are the same, or else as ``text``."""
    value = F.col(column)
    if kind in _TEXT_IDS:
        number = F.lit(None).cast("bigint")
    elif isinstance(table.schema[column].dataType, T.IntegralType):
        return value.cast("bigint").alias("id"), F.lit(None).cast("string").alias("text")
    else:
        number = value.cast("string").try_cast("bigint")
    return number.alias("id"), F.when(number.isNull(), value.cast("string")).alias("text")


def integrity_tests(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per test: ``table_name``, ``column_name``, ``test``, ``rows_checked`` and ``rows_failed``.

    ``unique`` fails all rows whose value occurs more than once, ``reference``
    those whose value is missing from the table it names. NULLs aren't checked.

    Every row gives its ids, each tagged with the test it belongs to. One grouping
    by id then counts them for all tests at once, in each task before the shuffle,
    so an id that many rows name costs one row for each task.
    """
    # The tests of a kind of id are numbered, its key first.
    numbered = [(*test, number) for _, _, kind in KEYS
                for number, test in enumerate([t for t in KEYS + REFERENCES if t[2] == kind])]
    ids = []
    for name, table in tables.items():
        tagged = [F.struct(F.lit(kind).alias("kind"), F.lit(number).alias("number"), *_id(table, column, kind))
                  for table_name, column, kind, number in numbered if table_name == name]
        ids.append(table.select(F.inline(F.array(*tagged))).where("id IS NOT NULL OR text IS NOT NULL"))
    stacked = ids[0]
    for more in ids[1:]:
        stacked = stacked.unionByName(more)
    numbers = range(1 + max(number for *_, number in numbered))
    per_id = stacked.groupBy("kind", "id", "text").agg(*[F.count_if(F.col("number") == i).alias(f"n{i}") for i in numbers])
    counts = per_id.groupBy("kind").agg(
        *[F.sum(f"n{i}").alias(f"checked{i}") for i in numbers],
        *[F.sum(F.when(F.col("n0") == 0 if i else F.col("n0") > 1, F.col(f"n{i}")).otherwise(0)).alias(f"failed{i}")
          for i in numbers],
    ).select("kind", F.inline(F.array(*[
        F.struct(F.lit(i).alias("number"), F.col(f"checked{i}").alias("checked"), F.col(f"failed{i}").alias("failed"))
        for i in numbers])))
    names = stacked.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                 F.lit("reference" if number else "unique").alias("test"), F.lit(kind).alias("kind"),
                 F.lit(number).alias("number")) for table, column, kind, number in numbered])))
    return names.join(counts, ["kind", "number"], "left").select(
        "table_name", "column_name", "test", F.coalesce("checked", F.lit(0)).alias("rows_checked"),
        F.coalesce("failed", F.lit(0)).alias("rows_failed"))


def flag_failures(results: DataFrame) -> DataFrame:
    """``results``, with a warning that names the tests that failed."""
    failed = results.where("rows_failed > 0").orderBy("table_name", "column_name").collect()
    if failed:
        warnings.warn("warehouse tests failed: " + ", ".join(
            f"{r['table_name']}.{r['column_name']} {r['test']} ({r['rows_failed']} rows)" for r in failed), stacklevel=2)
    return results
