"""Edge semantics: casts, minute splits, id preferences, response acceptance, JSON paths."""

import pytest
from pyspark.sql import functions as F

from matchlake.functions.columns import kickoff_time, strict_integer
from matchlake.operators import models as M
from matchlake.operators.current import current_records
from matchlake.sources import responses as S
from tests.season import LINEUPS, feed, records


def test_strict_integer_and_kickoff(spark):
    df = spark.createDataFrame([(" 12 ",), ("+7",), (None,), ("-3",)], "t string")
    assert [r[0] for r in df.select(strict_integer(F.col("t"))).collect()] == [12, 7, None, -3]
    times = spark.createDataFrame([("15:00",), ("09:05",), ("21:30:15",), (None,)], "t string")
    assert [r[0] for r in times.select(kickoff_time(F.col("t"))).collect()] == [
        "15:00:00", "09:05:00", "21:30:15", None]
    for bad in ("Final", "1.5", ""):  # not integer text
        with pytest.raises(Exception):
            spark.createDataFrame([(bad,)], "t string").select(strict_integer(F.col("t"))).collect()
    with pytest.raises(Exception):
        spark.createDataFrame([("25:61",)], "t string").select(kickoff_time(F.col("t"))).collect()


def _goals_with(spark, goal_rows):
    recs = records(goals=goal_rows)
    return M.fact_match_goalscorers(current_records(feed(spark, recs)))


def test_minute_split_and_own_goal_marker(spark):
    g = [("101", "90+", "home", "11", "Ash", "", "1 - 0", "", "2nd Half"),
         ("101", "", "home", "12", "Abbot (o.g.)", "", "2 - 0", "", "")]
    out = {r.score: r for r in _goals_with(spark, g).collect()}
    assert (out["1 - 0"].goal_time, out["1 - 0"].goal_stoppage_time, out["1 - 0"].is_stoppage_time_goal) == (
        90, None, False)
    blank = out["2 - 0"]
    assert (blank.goal_time, blank.goal_stoppage_time, blank.is_stoppage_time_goal) == (None, None, False)
    assert blank.is_own_goal is False  # "(o.g.)" is not the marker
    with pytest.raises(Exception):
        _goals_with(spark, [("101", "+3", "home", "11", "Ash", "", "1 - 0", "", "")]).collect()


def test_both_side_ids(spark):
    recs = records()
    recs[0]["goalscorer"][0]["away_scorer_id"] = "99"
    recs[0]["cards"][0]["away_player_id"] = "98"
    cur = current_records(feed(spark, recs))
    goal = M.fact_match_goalscorers(cur).where("score = '1 - 0' and match_id = 101").first()
    card = M.fact_match_cards(cur).where("time = '20'").first()
    assert goal.scorer_player_id == 11 and card.player_id == 98


def test_round_text_fails_the_fact_table(spark):
    recs = records()
    recs[0]["match_round"] = "Final"
    with pytest.raises(Exception):
        M.fact_matches(current_records(feed(spark, recs))).collect()


def test_two_home_coaches(spark):
    recs = records()
    recs[0]["lineup"]["home"]["coach"].append(
        {"lineup_player": "Moss", "lineup_number": "", "lineup_position": "", "player_key": "903"})
    cur = current_records(feed(spark, recs))
    assert M.fact_matches(cur).count() == 7
    one = M.fact_matches(cur, one_coach=True)
    assert one.count() == 6
    assert one.where("match_id = 101").first().home_coach_id == 901


def test_current_record_is_the_last_landed(spark):
    import datetime as dt

    old = records(received=dt.datetime(2023, 1, 1))
    new = records(received=dt.datetime(2023, 2, 1))
    new[0]["match_hometeam_score"] = "5"
    cur = current_records(feed(spark, old + new + new[:1]))
    assert cur.count() == 6
    assert cur.where("match_id = '101'").first().match_hometeam_score == "5"


def test_shirt_number_tie_is_stable_under_repartitioning(spark):
    lu = LINEUPS + [("104", "home", "substitutes", "11", "Ash", "19", "0")]
    cur = current_records(feed(spark, records(lineups=lu)))
    for n in (1, 3, 7):
        p = M.dim_players(cur.repartition(n)).where("player_id = 11").first()
        # Ties compare the number as text by code point: "19" sorts before "9".
        assert p.last_known_shirt_number == 19


BODIES = [  # made up for the test
    (1, 200, '[{"match_id": "1", "match_round": 3, "venue": {"city": "X"}}, {"match_id": "2", "substitutions": []}]'),
    (2, 200, '[{"match_id": "3"'),
    (3, 200, '{"error": 404, "message": "none"}'),
    (4, 429, "Too Many Requests"),
    (5, 200, "[]"),
    (6, 503, "<html><body>503</body></html>"),
]


def _responses(spark):
    import datetime as dt

    rows = [(rid, rid * 10, 152, "2022-01-01", "2022-02-01", dt.datetime(2022, 1, rid), code, body)
            for rid, code, body in BODIES]
    return spark.createDataFrame(
        rows, "response_id bigint, window_id bigint, league_id bigint, date_from string, date_to string, "
              "requested_at timestamp, status_code int, body string")


def test_response_classification(spark):
    c = S.classify_responses(_responses(spark))
    got = {r.response_id: (r.reason, r.record_count) for r in c.collect()}
    assert got == {1: ("ok", 2), 2: ("malformed", None), 3: ("not_array", None),
                   4: ("http_status", None), 5: ("ok", 0), 6: ("http_status", None)}


def test_record_decoding_and_paths(spark):
    recs = S.decode_records(S.classify_responses(_responses(spark)))
    typed = S.typed_records(recs, ["response_id", "element_index"]).orderBy("element_index").collect()
    assert [(r.match_id, r.match_round, r.substitutions) for r in typed] == [("1", "3", None), ("2", None, None)]
    structure = S.record_structure(recs)
    from matchlake.plans.responses import leaf_path_summary

    leaves = {r.path: (r.kinds, r.is_list, r.record_count) for r in leaf_path_summary(structure).collect()}
    assert leaves == {
        "match_id": ("string", False, 2), "match_round": ("number", False, 1),
        "venue.city": ("string", False, 1), "substitutions": ("array", True, 1),
    }


def test_staging_split_keeps_unknown_fields(spark):
    from matchlake.plans.responses import staging_tables

    recs = S.decode_records(S.classify_responses(_responses(spark)))
    tables = staging_tables(recs)
    m = tables["matches"]
    assert "venue_city" in m.columns and "substitutions" not in tables
    assert {r.match_id: r.venue_city for r in m.collect()} == {"1": "X", "2": None}
    assert tables["goalscorer"].count() == 0
