"""Windowed fetch, record checks, partition refresh, collation and the distinct-player sketch."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from matchlake.operators import models as M
from matchlake.operators import reports as R
from matchlake.operators.current import current_records
from matchlake.plans import fetching, responses
from matchlake.sources import windowed
from tests.season import feed, records

RESPONSES_DDL = ("response_id bigint, window_id bigint, league_id bigint, date_from string, date_to string, "
                 "requested_at timestamp, status_code int, body string")
PLAN_DDL = "window_id bigint, league_id bigint, date_from string, date_to string"


def _folder(spark, folder, responses_rows, plan_rows):
    spark.createDataFrame(responses_rows, RESPONSES_DDL).coalesce(1).write.parquet(f"{folder}/api_responses.parquet")
    spark.createDataFrame(plan_rows, PLAN_DDL).coalesce(1).write.parquet(f"{folder}/fetch_plan.parquet")


def _t(i):
    return dt.datetime(2023, 1, 1, 0, i)


def test_windowed_source_retries_and_fails_a_window_without_accepted_try(spark, scratch):
    ok = json.dumps([{"match_id": "1", "league_id": "152", "match_date": "2023-01-01"},
                     {"match_id": "2", "league_id": 152, "match_date": ""}])
    rows = [(1, 10, 152, "a", "b", _t(1), 503, "busy"), (2, 10, 152, "a", "b", _t(2), 200, ok),
            (3, 11, 152, "a", "b", _t(3), 200, '{"error": 1}')]
    plan = [(10, 152, "a", "b"), (12, 152, "a", "b")]
    _folder(spark, f"{scratch}/good", rows[:2], plan)
    df = fetching.feed_windowed_source(spark, f"{scratch}/good")
    got = sorted((r.window_id, r.response_id, r.element_index, r.match_id, r.league_id, r.match_date)
                 for r in df.collect())
    assert got == [(10, 2, 0, "1", "152", "2023-01-01"), (10, 2, 1, "2", "152", "")]
    _folder(spark, f"{scratch}/bad", rows, [(10, 152, "a", "b"), (11, 152, "a", "b")])
    with pytest.raises(Exception) as err:
        fetching.feed_windowed_source(spark, f"{scratch}/bad").collect()
    assert "window 11" in str(err.value)


def test_a_window_opens_only_its_own_replies(spark, scratch):
    rows = [(i, i % 3, 152, "a", "b", _t(9 - i), 200, str(i)) for i in range(9)]
    transport = windowed.record_replies(spark.createDataFrame(rows, RESPONSES_DDL), f"{scratch}/replies")
    window = windowed.Window(1, 152, "a", "b")
    assert [r.response_id for r in transport.tries(window)] == [7, 4, 1]
    files = spark.read.parquet(f"{scratch}/replies/window_id=1")
    assert files.count() == 3 and list(transport.tries(windowed.Window(5, 152, "a", "b"))) == []


def test_cast_checks_and_drift_on_made_up_records(spark, scratch):
    recs = [  # made-up records with a bad round, time and date
        {"match_id": "1", "match_round": "Final", "match_time": "25:61", "match_date": "2022-02-30",
         "match_hometeam_score": " 2 ", "lineup": []},
        {"match_id": "2", "match_round": 3, "match_time": "15:00", "match_date": "2022-02-28",
         "extra": {"note": "x"}},
    ]
    _folder(spark, f"{scratch}/in", [(1, 1, 152, "a", "b", _t(1), 200, json.dumps(recs))], [(1, 152, "a", "b")])
    root = f"{scratch}/in"
    bad = {(r.match_id, r.column_name, r.value) for r in responses.staging_cast_quarantine(spark, root).collect()}
    assert bad == {("1", "match_round", "Final"), ("1", "match_time", "25:61"), ("1", "match_date", "2022-02-30")}
    drift = {(r.path, r.issue): r.record_count for r in responses.feed_schema_drift(spark, root).collect()}
    assert drift[("extra", "undeclared")] == 1 and drift[("extra.note", "undeclared")] == 1
    assert drift[("lineup", "kind")] == 1 and drift[("match_round", "kind")] == 1
    assert drift[("lineup", "missing")] == 1 and drift[("goalscorer", "missing")] == 2


def test_length_check_counts_code_points(spark, scratch):
    recs = [{"match_id": "1", "match_stadium": "Ø" * 256, "match_referee": "r" * 255}]  # made-up values
    _folder(spark, f"{scratch}/in", [(1, 1, 152, "a", "b", _t(1), 200, json.dumps(recs))], [(1, 152, "a", "b")])
    rows = responses.staging_length_check(spark, f"{scratch}/in").collect()
    assert [(r.table_name, r.column_name, r.match_id, r.length) for r in rows] == [
        ("matches", "match_stadium", "1", 256)]
    with pytest.raises(Exception):
        responses.extract_load(spark, f"{scratch}/in", f"{scratch}/staging", max_length=255)


def test_unicode_collation_changes_the_cut(spark):
    from tests.season import LINEUPS

    goals = [("101", "12", "home", "11", "Ash", "", "1 - 0", "", "1st Half"),
             ("102", "30", "home", "21", "Bay", "", "1 - 0", "", "1st Half"),
             ("102", "77", "away", "31", "Cox", "", "1 - 1", "", "2nd Half")]
    names = {"11": "Zed", "21": "de Gea", "31": "Ødegaard"}  # made-up player names
    lineups = [(m, s, l, k, names.get(k, n), num, pos) for (m, s, l, k, n, num, pos) in LINEUPS]
    cur = current_records(feed(spark, records(goals=goals, lineups=lineups)))
    m = M.build_models(cur)
    args = (m["fact_matches"], m["fact_match_goalscorers"], m["dim_players"], m["dim_teams"])
    plain = [r.player_name for r in R.top_scorers(*args, k=10).collect()]
    uca = [r.player_name for r in R.top_scorers(*args, k=10, collation="UNICODE").collect()]
    assert plain[:3] == ["Zed", "de Gea", "Ødegaard"]
    assert uca[:3] == ["de Gea", "Ødegaard", "Zed"]


def test_distinct_player_estimate_within_five_percent(spark, data_dir):
    from matchlake.plans import landed

    root = f"{data_dir}/sf0.01"
    est = {(r.league_id, r.league_year): r.players_estimate
           for r in landed.approx_distinct_players_by_season(spark, root).collect()}
    cur = current_records(landed.read_feed(spark, root))
    s = M.stacked_lists(cur, M.LINEUP_LISTS, {"league_id": F.col("league_id"), "league_year": F.col("league_year")})
    exact = {(r.league_id, r.league_year): r.n for r in s.groupBy("league_id", "league_year").agg(
        F.count_distinct(F.nullif(F.col("e")["player_key"], F.lit(""))).alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_only_one_complete_array_is_accepted(spark):
    from matchlake.sources.responses import classify_responses

    # Made-up bodies: whole arrays, and arrays or values with something behind them.
    bodies = ['[{"a": 1}, {"b": "x"}]', " [] ", '[{"a": 1}] [{"a": 2}]', '[{"a": 1}]garbage]', "404 not found", "[1], [2]",
              '{"error": 404}', '[{"a": 1}', "", None, '[{"a": 1, "a": 2}, {"b": 3}]']
    rows = spark.createDataFrame([(i, 200, b) for i, b in enumerate(bodies)], "response_id int, status_code int, body string")
    got = {r.response_id: (r.reason, r.record_count)
           for r in classify_responses(rows).select("response_id", "reason", "record_count").collect()}
    assert [got[i] for i in range(len(bodies))] == [
        ("ok", 2), ("ok", 0), *[("malformed", None)] * 4, ("not_array", None), *[("malformed", None)] * 3, ("ok", 2)]
