"""Landing replies and planning the next fetch, with replies made up for the tests."""

import datetime as dt
import json

from matchlake.plans import fetching
from matchlake.sources.windowed import Reply
from tests.season import feed

PLAN = "window_id long, league_id long, date_from string, date_to string"


def reply(response_id, window_id, status, body):
    return (response_id, window_id, 7, "2024-01-01", "2024-01-31", dt.datetime(2024, 2, 1, 0, response_id), status, body)


class Scripted:
    """Stands in for the HTTP client: busy once, then one match."""

    def tries(self, window):
        yield Reply(None, 503, "busy")
        yield Reply(None, 200, json.dumps([{"match_id": str(window.window_id)}]))


def test_requests_are_sent_by_tasks(spark, scratch):
    plan = spark.createDataFrame([(i, 7, "2024-01-01", "2024-01-31") for i in range(5)], PLAN)
    states = fetching.fetch_and_load(spark, plan, fetching.over_http(Scripted(), 2), scratch).collect()
    assert {tuple(r) for r in states} == {(i, 2, "loaded", 1) for i in range(5)}


def test_windows_are_fetched_again_for_a_reason(spark, scratch):
    matches = [("1", "7", "2024-01-31", ""), ("2", "7", "2024-02-01", "Half Time"), ("3", "07", "2024-01-01", None),
               ("4", "7", "2024-01-15", "Finished"), ("5", "8", "2024-01-15", ""), ("6", None, "2024-01-15", ""),
               ("7", "7", "soon", ""), ("8", "7", "2024-01-20", "")]
    columns = feed(spark).schema
    rows = [{f.name: None for f in columns} | {
        "match_id": i, "league_id": league, "match_date": date, "match_status": status, "batch_id": 1,
        "received_at": dt.datetime(2024, 1, 2)} for i, league, date, status in matches]
    spark.createDataFrame([tuple(r[f.name] for f in columns) for r in rows], columns).write.parquet(f"{scratch}/match_feed.parquet")
    final = json.dumps([{"match_id": "8", "league_id": "7", "match_date": "2024-01-20", "match_status": "Finished"}])
    spark.createDataFrame([reply(1, 1, 200, final), reply(2, 2, 429, "slow down"), reply(3, 3, 200, "[]")], fetching.REPLY
                          ).write.parquet(f"{scratch}/api_responses.parquet")
    spark.createDataFrame([
        (1, 7, "2024-01-01", "2024-01-31"), (2, 7, "2024-01-31", "2024-02-01"), (3, 7, "2024-01-02", "2024-01-30"),
        (4, 9, "2024-01-01", "2024-12-31"), (5, 8, "2023-12-31", "2024-03-01")], PLAN).write.parquet(f"{scratch}/fetch_plan.parquet")
    plan = fetching.refetch_plan(spark, scratch)
    assert {(r["window_id"], r["reason"], r["open_matches"]) for r in plan.collect()} == {
        (1, "open", 2), (2, "failed", 2), (4, "untried", 0), (5, "untried", 1)}
    assert "CartesianProduct" not in plan._jdf.queryExecution().toString()
