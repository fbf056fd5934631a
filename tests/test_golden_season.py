"""The hand-worked mini-season: every model and report, rows in report order."""

import pytest

from matchlake.operators import models as M
from matchlake.operators import reports as R
from matchlake.operators.current import current_records
from tests.season import feed


@pytest.fixture(scope="module")
def built(spark):
    cur = current_records(feed(spark))
    return M.build_models(cur), cur


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_fact_matches(built):
    m, _ = built
    fm = m["fact_matches"].orderBy("match_id")
    assert rows(fm, "match_id", "outcome") == [
        (101, "HW"), (102, "D"), (103, "AW"), (104, "AW"), (105, "D"), (106, None)]
    coaches = {r["match_id"]: (r["home_coach_id"], r["away_coach_id"]) for r in fm.collect()}
    assert coaches[101] == (901, 902) and coaches[104] == (None, 901) and coaches[102] == (None, None)
    assert {r["match_time"] for r in fm.collect()} == {"15:00:00"}
    assert m["fact_matches"].schema["match_date"].dataType.simpleString() == "date"


def test_goals_cards_lineups(built):
    m, _ = built
    g = {r["goal_id"]: r for r in m["fact_match_goalscorers"].collect()}
    assert len(g) == 8
    pen = g["101-21-1 - 1"]
    assert (pen.is_penalty_kick, pen.is_home_goal, pen.goal_time, pen.goal_stoppage_time, pen.half) == (
        True, False, 45, 2, 1)
    og = g["101-22-2 - 1"]
    assert (og.is_own_goal, og.goal_time, og.goal_stoppage_time, og.is_stoppage_time_goal, og.half) == (
        True, 90, 4, True, 2)
    assert sum(r.is_own_goal for r in g.values()) == 1
    cards = m["fact_match_cards"].collect()
    assert len(cards) == 5
    assert "101-22-90+1-red card" in {c.card_id for c in cards}
    blank = [c for c in cards if c.time == "70"][0]
    assert blank.card_id is None and blank.player_id is None
    lu = m["fact_match_player_lineups"].collect()
    assert len(lu) == 11
    assert sum(r.player_type == "STARTING" for r in lu) == 8
    assert sum(r.is_home_lineup for r in lu) == 5


def test_dimensions(built):
    m, _ = built
    assert rows(m["dim_teams"].orderBy("id"), "id", "team_name") == [
        (1, "Alder"), (2, "Birch"), (3, "Cedar"), (4, "Dune")]
    assert rows(m["dim_players"].orderBy("player_id"), "player_id", "player_name", "last_known_shirt_number",
                "last_known_team_id") == [
        (11, "Ash", 9, 1), (12, "Avery", 20, 3), (21, "Bay", 10, 2), (22, "Abbot", 4, 2), (31, "Cox", 7, 3)]
    assert rows(m["dim_coaches"].orderBy("coach_id"), "coach_id", "coach_name", "last_known_team_id") == [
        (901, "Kerr", "3"), (902, "Lowe", "2")]


STANDING = ("position", "team_name", "matches_played", "won", "draw", "lost", "goals_scored",
            "goals_conceded", "points")


def test_league_table_per_side_rules(built):
    m, _ = built
    t = R.league_table(m["fact_matches"], m["dim_teams"]).orderBy("position")
    assert rows(t, *STANDING) == [
        (1, "Cedar", 3, 1, 1, 1, 2, 3, None),
        (2, "Alder", 3, 2, 0, 1, 4, 2, 6),
        (3, "Birch", 3, 0, 2, 1, 2, 3, 2),
    ]


def test_league_table_complete(built):
    m, _ = built
    t = R.league_table(m["fact_matches"], m["dim_teams"], complete=True).orderBy("position")
    assert rows(t, *STANDING) == [
        (1, "Alder", 3, 2, 0, 1, 4, 2, 6),
        (2, "Cedar", 3, 1, 1, 1, 2, 3, 4),
        (3, "Birch", 3, 0, 2, 1, 2, 3, 2),
        (4, "Dune", 1, 0, 1, 0, 0, 0, 1),
    ]


def test_other_reports_in_order(built):
    m, _ = built
    fm, teams = m["fact_matches"], m["dim_teams"]
    assert rows(R.away_goals(fm, teams), "team_name", "goals") == [("Alder", 2), ("Cedar", 2), ("Birch", 1)]
    assert rows(R.referee_cards(fm, m["fact_match_cards"]), "referee", "count") == [
        ("Ames", 2), ("Boyd", 1), (None, 1)]
    top = R.top_scorers(fm, m["fact_match_goalscorers"], m["dim_players"], teams)
    assert rows(top, "player_name", "team_name", "goals") == [("Ash", "Alder", 2), ("Bay", "Birch", 2),
                                                              ("Avery", "Cedar", 1)]


def test_by_season_splits_a_copied_season(spark):
    from tests.season import MATCHES, GOALS, CARDS, LINEUPS, records

    def shift(rows, k=0):
        return [(str(int(r[0]) + 100),) + tuple(r[1:]) for r in rows]

    recs = records() + records(shift(MATCHES), shift(GOALS), shift(CARDS), shift(LINEUPS), league_year="2023/2024")
    cur = current_records(feed(spark, recs))
    m = M.build_models(cur)
    pooled = R.league_table(m["fact_matches"], m["dim_teams"], complete=True)
    alder = [r for r in pooled.collect() if r.team_name == "Alder"][0]
    assert (alder.won, alder.points) == (4, 12)
    per = R.league_table(m["fact_matches"], m["dim_teams"], by=R.SEASON, complete=True)
    assert per.count() == 8
    assert {r.league_year for r in per.where("position = 1").collect()} == {"2022/2023", "2023/2024"}
    inv = R.league_table_invariants(per).collect()
    assert all(r.ok for r in inv)
