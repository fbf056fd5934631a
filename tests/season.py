"""A six-match mini-season with hand-worked results, built as landed feed rows.

All names and ids are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from matchlake import schema

TEAMS = {1: "Alder", 2: "Birch", 3: "Cedar", 4: "Dune"}

# match_id, date, round, status, home id, home name, away id, away name, home score, away score, referee
MATCHES = [
    ("101", "2022-08-06", "1", "Finished", 1, "Alder", 2, "Birch", "2", "1", "Ames"),
    ("102", "2022-08-13", "2", "Finished", 2, "Birch", 3, "Cedar", "1", "1", "Boyd"),
    ("103", "2022-11-05", "14", "Finished", 3, "Cedar", 1, "Alder", "0", "2", "Ames"),
    ("104", "2022-11-12", "15", "Finished", 1, "Alder FC", 3, "Cedar", "0", "1", ""),
    ("105", "2023-01-07", "16", "Finished", 4, "Dune", 2, "Birch", "0", "0", "Boyd"),
    ("106", "2023-01-14", "17", "Postponed", 2, "Birch", 4, "Dune", "", "", "Cole"),
]

# match_id, time, side, scorer id, scorer, assist id, score, info, half
GOALS = [
    ("101", "12", "home", "11", "Ash", "12", "1 - 0", "", "1st Half"),
    ("101", "45+2", "away", "21", "Bay", "", "1 - 1", "Penalty", "1st Half"),
    ("101", "90+4", "home", "22", "Abbot (o.g)", "", "2 - 1", "", "2nd Half"),
    ("102", "30", "home", "21", "Bay", "", "1 - 0", "", "1st Half"),
    ("102", "77", "away", "31", "Cox", "", "1 - 1", "", "2nd Half"),
    ("103", "5", "away", "11", "Ash", "", "0 - 1", "", "1st Half"),
    ("103", "60", "away", "12", "Avery", "11", "0 - 2", "", "2nd Half"),
    ("104", "88", "away", "12", "Avery", "", "0 - 1", "", "2nd Half"),
]

# match_id, time, side, player id, card, half
CARDS = [
    ("101", "20", "home", "11", "yellow card", "1st Half"),
    ("101", "90+1", "away", "22", "red card", "2nd Half"),
    ("102", "50", "home", "21", "yellow card", "2nd Half"),
    ("102", "70", "away", "", "yellow card", "2nd Half"),
    ("104", "15", "away", "12", "yellow card", "1st Half"),
]

# match_id, side, list, player key, name, number, position
LINEUPS = [
    ("101", "home", "starting_lineups", "11", "Ash", "9", "1"),
    ("101", "home", "substitutes", "12", "Avery", "14", "0"),
    ("101", "away", "starting_lineups", "21", "Bay", "10", "1"),
    ("101", "away", "substitutes", "22", "Abbot", "4", "0"),
    ("102", "home", "starting_lineups", "21", "Bay", "10", "1"),
    ("102", "away", "starting_lineups", "31", "Cox", "7", "1"),
    ("103", "home", "starting_lineups", "31", "Cox", "7", "1"),
    ("103", "away", "starting_lineups", "11", "Ash", "9", "1"),
    ("103", "away", "substitutes", "12", "Avery", "14", "0"),
    ("104", "home", "starting_lineups", "11", "Ash", "9", "1"),
    ("104", "away", "starting_lineups", "12", "Avery", "20", "1"),
    ("101", "home", "coach", "901", "Kerr", "", ""),
    ("101", "away", "coach", "902", "Lowe", "", ""),
    ("104", "away", "coach", "901", "Kerr", "", ""),
]


def _goal(side: str, sid: str, scorer: str, aid: str, **kw) -> dict:
    g = {f: "" for f in schema.GOAL_FIELDS}
    g.update(kw)
    g[f"{side}_scorer"], g[f"{side}_scorer_id"], g[f"{side}_assist_id"] = scorer, sid, aid
    return g


def _card(side: str, pid: str, **kw) -> dict:
    c = {f: "" for f in schema.CARD_FIELDS}
    c.update(kw)
    c[f"{side}_player_id"] = pid
    c[f"{side}_fault"] = "someone" if pid else ""
    return c


def records(matches=MATCHES, goals=GOALS, cards=CARDS, lineups=LINEUPS, league_year="2022/2023",
            received=dt.datetime(2023, 6, 1)) -> list[dict]:
    out = []
    for i, (mid, date, rnd, status, hid, hname, aid, aname, hs, as_, ref) in enumerate(matches):
        r = {f: "" for f in schema.MATCH_SCALARS}
        r.update(
            match_id=mid, country_id="1", country_name="Testland", league_id="152", league_name="Test League",
            league_year=league_year, match_date=date, match_status=status, match_time="15:00",
            match_hometeam_id=str(hid), match_hometeam_name=hname, match_awayteam_id=str(aid),
            match_awayteam_name=aname, match_hometeam_score=hs, match_awayteam_score=as_, match_round=rnd,
            match_referee=ref, team_home_badge=f"badge-{hid}", team_away_badge=f"badge-{aid}",
            match_hometeam_ft_score=hs, match_awayteam_ft_score=as_,
        )
        r["match_live"] = "0"
        r["batch_id"] = i + 1
        r["received_at"] = received
        r["goalscorer"] = [
            _goal(side, sid, name, ast, time=t, score=sc, info=info, score_info_time=half)
            for (m, t, side, sid, name, ast, sc, info, half) in goals if m == mid
        ]
        r["cards"] = [
            _card(side, pid, time=t, card=card, score_info_time=half)
            for (m, t, side, pid, card, half) in cards if m == mid
        ]
        r["substitutions"] = {"home": [], "away": []}
        lineup = {s: {n: [] for n in schema.LINEUP_LISTS} for s in schema.SIDES}
        for (m, side, lst, key, name, num, pos) in lineups:
            if m == mid:
                lineup[side][lst].append(
                    {"lineup_player": name, "lineup_number": num, "lineup_position": pos, "player_key": key})
        r["lineup"] = lineup
        out.append(r)
    return out


def feed(spark: SparkSession, recs: list[dict] | None = None) -> DataFrame:
    return spark.createDataFrame(recs if recs is not None else records(), schema.LANDED)
