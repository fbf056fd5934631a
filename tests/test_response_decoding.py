"""Response bodies and records that are easily misread; all are made up for the tests."""

import datetime as dt
import json

from matchlake.plans import responses as P
from matchlake.sources import responses as S
from matchlake.sources.windowed import Reply, accepted_records

BODIES = {
    1: "[{'match_id': '1'}]",
    2: '[{"match_id": NaN}]',
    3: '[{"match_id": "3", "x": [-Infinity]}]',
    4: '[{"match_id": "a", "match_round": 4, "match_id": "4", "venue": {"city": "Y"}}]',
    5: '[{"match_id": "5", "match_round": [1, 2], "match_stadium": {"name": "X"}, "match_referee": "[none]", "cards": "x"}]',
    6: '[{"match_id": "6"}, null, 7, "text"]',
    7: '[{"match_id": "7"}] ',
    8: '[{"match_id": "8"}],',
}


def responses(spark, bodies):
    return spark.createDataFrame(
        [(i, i, 1, "2024-01-01", "2024-01-31", dt.datetime(2024, 1, 1), 200, body) for i, body in bodies.items()],
        "response_id long, window_id long, league_id long, date_from string, date_to string, requested_at timestamp, "
        "status_code int, body string")


def test_both_decoders_accept_the_same_bodies(spark):
    found = {r["response_id"]: r["record_count"] for r in S.classify_responses(responses(spark, BODIES)).collect()}
    records = {i: accepted_records(Reply(i, 200, body)) for i, body in BODIES.items()}
    assert found == {i: None if r is None else len(r) for i, r in records.items()}
    assert [i for i, n in found.items() if n is None] == [1, 2, 3, 8]


def test_no_record_is_emptied(spark):
    classified = S.classify_responses(responses(spark, BODIES))
    rows = S.typed_records(S.decode_records(classified), ["response_id", "element_index"]).collect()
    typed = {(r["response_id"], r["element_index"]): r for r in rows}
    assert {k: r["match_id"] for k, r in typed.items()} == {
        (4, 0): "4", (5, 0): "5", (6, 0): "6", (6, 1): None, (6, 2): None, (6, 3): None, (7, 0): "7"}
    assert typed[4, 0]["match_round"] == "4"
    odd = typed[5, 0]
    assert (odd["match_round"], odd["match_stadium"], odd["match_referee"], odd["cards"]) == (None, None, "[none]", None)
    unread = [(r["response_id"], r["element_index"], json.loads(r["text"])["venue"]) for r in S.unread_records(classified).collect()]
    assert unread == [(4, 0, {"city": "Y"})]


def test_every_field_of_records_and_elements_is_profiled(spark, scratch):
    records = [
        {"match_id": "1", "venue": {"city": "Ab", "size": 10}, "cards": [{"card": "red", "by": {"id": 7}}, {"card": ""}],
         "tags": ["x", "x", None, "yyy"], "goalscorer": []},
        {"match_id": "", "late": True, "it's": "q", "cards": [{"card": "red", "seen": [1]}, 5], "odds": [{"home": 1.5}],
         "tags": {"main": "z"}},
    ]
    responses(spark, {1: json.dumps(records)}).write.parquet(f"{scratch}/api_responses.parquet")
    got = {(r[0], r[1]): tuple(r)[2:] for r in P.staging_column_profile(spark, scratch).collect()}
    assert got == {
        ("matches", "match_id"): (2, 1, 1, 1), ("matches", "venue_city"): (2, 1, 1, 2), ("matches", "venue_size"): (2, 1, 1, 2),
        ("matches", "late"): (2, 1, 1, 4), ("matches", "it's"): (2, 1, 1, 1), ("matches", "tags_main"): (2, 1, 1, 1),
        ("cards", "card"): (4, 2, 1, 3), ("cards", "by_id"): (4, 1, 1, 1), ("cards", "value"): (4, 1, 1, 1),
        ("cards", "match_id"): (4, 2, 1, 1), ("tags", "value"): (4, 3, 2, 3), ("tags", "match_id"): (4, 4, 1, 1),
        ("odds", "home"): (1, 1, 1, 3), ("odds", "match_id"): (1, 0, 0, None)}
