"""Team strength from results, by Elo ratings."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators.reports import FINISHED


def team_ratings(facts: DataFrame, start: float = 1500.0, step: float = 20.0, scale: float = 400.0) -> DataFrame:
    """``league_id``, ``team_id``, ``matches``, ``last_match_date`` and ``rating`` of every team with a rated match.

    ``facts`` has one row per match. Finished matches of two different teams are
    replayed by date, each league by itself. All matches of a date use the
    ratings before it, and what the home team wins the away team loses.

    A rating depends on all earlier matches of the league, so a league is
    replayed in one task. It streams through in order of date with five narrow
    columns, and only one rating per team is kept.
    """
    rated = facts.where(
        (F.col("match_status") == FINISHED) & F.col("league_id").isNotNull() & F.col("match_date").isNotNull()
        & (F.col("home_team_id") != F.col("away_team_id"))
    ).select("league_id", "match_date", "home_team_id", "away_team_id",
             F.when(F.col("outcome") == "HW", 1.0).when(F.col("outcome") == "D", 0.5).when(F.col("outcome") == "AW", 0.0)
             .alias("result")).where("result IS NOT NULL")

    def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
        for league, matches in groupby(rows, key=lambda row: row[0]):
            rating, played, last = defaultdict(lambda: start), defaultdict(int), {}
            for date, day in groupby(matches, key=lambda row: row[1]):
                change = defaultdict(float)
                for _, _, home, away, result in day:
                    expected = 1 / (1 + 10 ** ((rating[away] - rating[home]) / scale))
                    change[home] += step * (result - expected)
                    change[away] -= step * (result - expected)
                    for team in (home, away):
                        played[team] += 1
                        last[team] = date
                for team, by in change.items():
                    rating[team] += by
            teams = list(last)
            yield pa.RecordBatch.from_arrays(
                [pa.array([league] * len(teams), pa.int64()), pa.array(teams, pa.int64()),
                 pa.array([played[t] for t in teams], pa.int64()), pa.array([last[t] for t in teams], pa.date32()),
                 pa.array([rating[t] for t in teams])],
                ["league_id", "team_id", "matches", "last_match_date", "rating"])

    # Teams and results are sorted too, so that sums of a day don't depend on the order of rows.
    return rated.repartition("league_id").sortWithinPartitions(*rated.columns).mapInArrow(
        replay, "league_id long, team_id long, matches long, last_match_date date, rating double")
