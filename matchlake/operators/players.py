"""What every player did in a season, from lineups, substitutions, goals and cards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake import schema
from matchlake.functions.columns import blank_to_null
from matchlake.operators import models as M

#: Counted once per match, and counted every time.
APPEARANCES = ["starts", "substitute_appearances"]
EVENTS = ["goals", "penalties", "own_goals", "assists", "yellow_cards", "red_cards"]


def player_events(current: DataFrame) -> DataFrame:
    """``match_id``, ``player_id`` and ``event``, one row for each name in :data:`APPEARANCES` and :data:`EVENTS`."""
    def event(player: str, name: str | Column) -> Column:
        return F.struct(F.col(player).alias("player_id"), (F.lit(name) if isinstance(name, str) else name).alias("event"))

    lineups = M.fact_match_player_lineups(current).where("player_type = 'STARTING'")
    changes = F.array(*[F.col("substitutions")[side] for side in schema.SIDES])
    substitutes = current.select(
        blank_to_null(F.col("match_id")).cast("bigint").alias("match_id"), F.explode(changes).alias("side")).select(
        "match_id", F.inline("side")).withColumn("player_id", F.expr("try_cast(substitution_player_id AS bigint)"))
    goals, own = M.fact_match_goalscorers(current), F.col("is_own_goal")
    cards = M.fact_match_cards(current)
    parts = [
        (lineups, [event("player_id", "starts")]),
        (substitutes, [event("player_id", "substitute_appearances")]),
        (goals, [event("scorer_player_id", F.when(own, "own_goals").otherwise("goals")),
                 event("scorer_player_id", F.when(~own & F.col("is_penalty_kick"), "penalties")),
                 event("assist_player_id", "assists")]),
        (cards, [event("player_id", F.when(F.col("card") == "yellow card", "yellow_cards")
                       .when(F.col("card") == "red card", "red_cards"))]),
    ]
    first, *rest = [df.select("match_id", F.inline(F.array(*events))) for df, events in parts]
    for part in rest:
        first = first.unionByName(part)
    return first.where("player_id IS NOT NULL AND event IS NOT NULL")


def player_stats(current: DataFrame, facts: DataFrame, players: DataFrame) -> DataFrame:
    """Season record of every player: one row per ``league_id``, ``league_year`` and ``player_id`` with any event.

    ``facts`` has one row per match. Events are folded to one row per match and
    player before they meet the matches, which also counts each appearance once.
    """
    def count(name: str) -> Column:
        return F.count_if(F.col("event") == name)

    per_match = player_events(current).groupBy("match_id", "player_id").agg(
        *[F.least(count(name), F.lit(1)).alias(name) for name in APPEARANCES], *[count(name).alias(name) for name in EVENTS])
    season = ["league_id", "league_year"]
    totals = per_match.join(facts.select("match_id", *season), "match_id").groupBy(*season, "player_id").agg(
        *[F.sum(name).alias(name) for name in [*APPEARANCES, *EVENTS]])
    return totals.join(players.select("player_id", "player_name"), "player_id", "left").select(
        *season, "player_id", "player_name", *APPEARANCES, *EVENTS)
