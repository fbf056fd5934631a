"""Head-to-head standings, ratings, integrity tests and the nightly run on seasons made up for the tests."""

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from matchlake.operators import models as M
from matchlake.operators import reports as R
from matchlake.operators.integrity import KEYS, REFERENCES, flag_failures, integrity_tests
from matchlake.operators.ratings import team_ratings
from tests.season import feed, records

NAMES = {1: "Alder", 2: "Birch", 3: "Cedar", 4: "Dune", 5: "Elm"}


def season(spark, results, **kw):
    """Current records of a season with these (date, home, away, home score, away score)."""
    matches = [(str(i), date, "1", "Finished", h, NAMES[h], a, NAMES[a], str(hs), str(as_), "")
               for i, (date, h, a, hs, as_) in enumerate(results, 1)]
    return feed(spark, records(matches, [], [], [], **kw))


def test_three_level_teams_are_ranked_by_their_own_matches(spark):
    day = "2023-01-01"
    current = season(spark, [
        # Alder, Birch and Cedar beat each other in a circle, Birch by most; all three have 6 points.
        (day, 1, 2, 1, 0), (day, 2, 3, 3, 0), (day, 3, 1, 2, 1),
        # Alder's high win over Dune doesn't count between them.
        (day, 1, 4, 9, 0), (day, 2, 4, 1, 0), (day, 4, 3, 0, 1),
    ])
    rows = R.head_to_head_table(M.fact_matches(current), M.dim_teams(current)).orderBy("position").collect()
    assert [(r["team_name"], r["points"], r["h2h_points"], r["h2h_goal_difference"], r["h2h_goals_scored"]) for r in rows] == [
        ("Birch", 6, 3, 2, 3), ("Alder", 6, 3, 0, 2), ("Cedar", 6, 3, -2, 2), ("Dune", 0, 0, 0, 0)]


def test_ratings_equal_a_plain_replay(spark):
    results = [("2023-01-02", 1, 2, 2, 0), ("2023-01-01", 2, 3, 1, 1), ("2023-01-02", 1, 3, 0, 1), ("2023-01-09", 4, 1, 0, 3),
               ("2023-01-09", 2, 2, 1, 0)]
    facts = M.fact_matches(season(spark, results), one_coach=True)
    rating = dict.fromkeys((1, 2, 3, 4), 1500.0)
    for date in sorted({r[0] for r in results}):
        before = dict(rating)
        for when, home, away, hs, as_ in results:
            if when == date and home != away:
                won = (hs > as_) + (hs == as_) / 2 - 1 / (1 + 10 ** ((before[away] - before[home]) / 400))
                rating[home] += 20 * won
                rating[away] -= 20 * won
    got = {r["team_id"]: r for r in team_ratings(facts.repartition(3)).collect()}
    assert {t: r["rating"] for t, r in got.items()} == pytest.approx(rating)
    assert sum(r["rating"] for r in got.values()) == pytest.approx(4 * 1500)
    assert (got[1]["matches"], got[1]["last_match_date"]) == (3, dt.date(2023, 1, 9))
    assert team_ratings(facts.limit(0)).count() == 0


def test_planted_faults_in_the_warehouse_are_found(spark):
    tables = M.build_models(feed(spark))
    results = integrity_tests(tables)
    assert results.count() == len(KEYS) + len(REFERENCES) == 20
    before = {tuple(r)[:3]: tuple(r)[3:] for r in results.collect()}
    tables["dim_teams"] = tables["dim_teams"].where("id != 4")
    tables["dim_coaches"] = tables["dim_coaches"].union(tables["dim_coaches"].limit(1))
    tables["fact_match_cards"] = tables["fact_match_cards"].withColumn("match_id", F.expr("if(match_id = 104, 999, match_id)"))
    after = {tuple(r)[:3]: tuple(r)[3:] for r in integrity_tests(tables).collect()}
    changed = {k: v for k, v in after.items() if v != before[k]}
    assert changed == {
        ("dim_teams", "id", "unique"): (3, 0), ("fact_matches", "home_team_id", "reference"): (6, 1),
        ("fact_matches", "away_team_id", "reference"): (6, 1), ("dim_coaches", "coach_id", "unique"): (3, 2),
        ("dim_coaches", "last_known_team_id", "reference"): (3, 0),
        ("fact_match_cards", "match_id", "reference"): (5, 1)}
    with pytest.warns(UserWarning, match=r"dim_coaches.coach_id unique \(2 rows\)"):
        flag_failures(integrity_tests(tables))


def test_integrity_tests_shuffle_ids_once_and_compare_them_as_integers(spark):
    tables = M.build_models(feed(spark))
    for team, failed in (("01", 0), (" 1", 0), ("one", 2)):
        tables["dim_coaches"] = tables["dim_coaches"].withColumn("last_known_team_id", F.lit(team))
        found = integrity_tests(tables).where("table_name = 'dim_coaches' AND column_name = 'last_known_team_id'")
        assert [tuple(r)[3:] for r in found.collect()] == [(2, failed)]
    plan = integrity_tests(tables)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"hashpartitioning\([^)]*\bid#", plan)) == 1
