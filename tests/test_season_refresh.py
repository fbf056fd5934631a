"""The whole run over a small table folder of made-up provider responses."""

import datetime as dt
import json

import pytest

from matchlake.plans import refresh
from tests.season import records


def _write_folder(spark, folder, recs):
    bodies = []
    for i in range(0, len(recs), 2):
        chunk = [{k: v for k, v in r.items() if k not in ("batch_id", "received_at")} for r in recs[i:i + 2]]
        bodies.append(json.dumps(chunk))
    bodies.append('{"error": 404, "message": "No event found"}')  # made-up provider error
    rows = [(i + 1, 1, 152, "2022-08-01", "2023-06-01", dt.datetime(2023, 6, 1, 0, i), 200, b)
            for i, b in enumerate(bodies)]
    rows.append((len(rows) + 1, 1, 152, "2022-08-01", "2023-06-01", dt.datetime(2023, 6, 2), 503, "<html>busy</html>"))
    spark.createDataFrame(
        rows, "response_id bigint, window_id bigint, league_id bigint, date_from string, date_to string, "
              "requested_at timestamp, status_code int, body string",
    ).coalesce(1).write.parquet(f"{folder}/api_responses.parquet")
    spark.createDataFrame([(1, 152, "2022-08-01", "2023-06-01")],
                          "window_id bigint, league_id bigint, date_from string, date_to string") \
        .coalesce(1).write.parquet(f"{folder}/fetch_plan.parquet")


def test_refresh_from_responses(spark, scratch):
    _write_folder(spark, f"{scratch}/in", records())
    out = {(r.kind, r.name): r.row_count for r in refresh.season_refresh(spark, f"{scratch}/in", f"{scratch}/out").collect()}
    assert out[("staging", "matches")] == 6 and out[("staging", "goalscorer")] == 8
    assert out[("model", "fact_matches")] == 6
    assert out[("report", "league_table")] == 3 and out[("report", "top_scorers")] == 3
    table = refresh.read_report(spark, f"{scratch}/out/reports/league_table",
                                "position bigint, team_name string, matches_played bigint, won bigint, draw bigint, "
                                "lost bigint, goals_scored bigint, goals_conceded bigint, points bigint").collect()
    assert [(r.position, r.team_name, r.points) for r in table] == [(1, "Cedar", None), (2, "Alder", 6), (3, "Birch", 2)]


def test_cast_failures_are_quarantined_or_stop_the_run(spark, scratch):
    recs = records()
    recs[5]["match_round"] = "Final"
    recs[3]["goalscorer"][0]["time"] = "+3"  # made-up bad values
    recs[0]["lineup"]["home"]["substitutes"][0]["lineup_number"] = "x"
    _write_folder(spark, f"{scratch}/in", recs)
    with pytest.raises(Exception):
        refresh.season_refresh(spark, f"{scratch}/in", f"{scratch}/strict", quarantine_casts=False)
    out = {(r.kind, r.name): r.row_count for r in
           refresh.season_refresh(spark, f"{scratch}/in", f"{scratch}/lenient").collect()}
    assert out[("staging", "matches")] == 6 and out[("model", "fact_matches")] == 3
    assert {kind for kind, _ in out} == {"staging", "model", "report"}
    bad = spark.read.parquet(f"{scratch}/lenient/cast_quarantine").collect()
    assert sorted((r.match_id, r.column_name, r.value) for r in bad) == [
        ("101", "substitutes.lineup_number", "x"), ("104", "goalscorer.time", ""), ("106", "match_round", "Final")]
