"""Current record of each match: the row that landed last."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.columns import blank_to_null
from matchlake.operators.relational import first_row_per_key


def keep_lists(feed: DataFrame, lists: Sequence[str]) -> DataFrame:
    """``feed`` without its nested lists, except those named in ``lists``.

    Lists make up most of a record. Dropping them before the current record is
    chosen keeps them out of the scan and the shuffle. Lineup lists are named
    ``coach``, ``starting_lineups`` and ``substitutes``.
    """
    feed = feed.drop(*{"goalscorer", "cards", "substitutions"}.difference(lists))
    players = [name for name in ("starting_lineups", "substitutes", "coach") if name in lists]
    if not players:
        return feed.drop("lineup")
    return feed.withColumn("lineup", F.struct(*[
        F.struct(*[F.col(f"lineup.{side}.{name}") for name in players]).alias(side) for side in ("home", "away")]))


def current_records(feed: DataFrame, tiebreak: Sequence[Column] = ()) -> DataFrame:
    """Per ``match_id`` the row with the latest ``received_at``.

    Rows equal in ``match_id`` and ``received_at`` are copies in the landed
    feed, so the choice is unique there; other inputs pass ``tiebreak``.
    """
    return first_row_per_key(feed, ["match_id"], [F.col("received_at").desc(), *tiebreak])


def latest_match_snapshot(feed: DataFrame) -> DataFrame:
    """One row per match: its last-landed row's state and how many rows it has.

    A single aggregation by ``match_id`` with partial aggregation on the map
    side: ``max_by`` keeps the latest row's fields and ``count`` the rows.
    """
    state = F.struct(
        "received_at",
        "batch_id",
        blank_to_null(F.col("match_status")).alias("match_status"),
        blank_to_null(F.col("match_hometeam_score")).alias("home_score"),
        blank_to_null(F.col("match_awayteam_score")).alias("away_score"),
    )
    return (
        feed.groupBy("match_id")
        .agg(F.max_by(state, F.col("received_at")).alias("s"), F.count(F.lit(1)).alias("row_count"))
        .select("match_id", "s.*", "row_count")
    )
