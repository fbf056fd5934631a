"""How much the loads move: whole records go through a shuffle or onto disk only where they are needed."""

import json
from matchlake.sources import responses as S
from tests.season import feed, records


def _table_folder(spark, scratch: str) -> str:
    """The mini-season as landed feed, and one made-up response that repeats a match with a later score."""
    later = {"match_id": "101", "match_status": "Finished", "match_hometeam_score": "3", "league_id": "152",
             "league_year": "2022/2023"}
    feed(spark).write.parquet(f"{scratch}/match_feed.parquet")
    spark.sql("SELECT 1L response_id, 1L window_id, 152L league_id, timestamp'2023-07-01' requested_at, 200 status_code").selectExpr(
        "*", f"'{json.dumps([later])}' AS body").write.parquet(f"{scratch}/api_responses.parquet")
    return scratch


def test_decoding_parses_a_body_in_one_place(spark, scratch):
    decoded = S.decode_records(S.classify_responses(spark.read.parquet(f"{_table_folder(spark, scratch)}/api_responses.parquet")))
    plan = decoded._jdf.queryExecution().optimizedPlan().toString()
    assert "Filter" not in plan.split("Generate", 1)[1]
