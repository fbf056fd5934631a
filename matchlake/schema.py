"""Declared shape of a match record as the feed delivers it.

Every scalar is text; lists are arrays of structs of text. The landed table
``match_feed`` carries the same record plus the landing columns ``batch_id`` and
``received_at``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Scalar fields of a match record, in feed order.
MATCH_SCALARS = [
    "match_id", "country_id", "country_name", "league_id", "league_name", "league_year",
    "match_date", "match_status", "match_time",
    "match_hometeam_id", "match_hometeam_name", "match_hometeam_score",
    "match_awayteam_id", "match_awayteam_name", "match_awayteam_score",
    "match_hometeam_halftime_score", "match_awayteam_halftime_score",
    "match_hometeam_extra_score", "match_awayteam_extra_score",
    "match_hometeam_penalty_score", "match_awayteam_penalty_score",
    "match_hometeam_ft_score", "match_awayteam_ft_score",
    "match_hometeam_system", "match_awayteam_system",
    "match_live", "match_round", "match_stadium", "match_referee",
    "team_home_badge", "team_away_badge",
]

GOAL_FIELDS = [
    "time", "home_scorer", "home_scorer_id", "home_assist", "home_assist_id", "score",
    "away_scorer", "away_scorer_id", "away_assist", "away_assist_id", "info", "score_info_time",
]
CARD_FIELDS = [
    "time", "home_fault", "card", "away_fault", "info", "home_player_id", "away_player_id",
    "score_info_time",
]
SUBSTITUTION_FIELDS = ["time", "substitution", "substitution_player_id"]
LINEUP_FIELDS = ["lineup_player", "lineup_number", "lineup_position", "player_key"]

SIDES = ("home", "away")
LINEUP_LISTS = ("starting_lineups", "substitutes", "coach")


def _text_struct(fields: list[str]) -> T.StructType:
    return T.StructType([T.StructField(f, T.StringType()) for f in fields])


GOAL = _text_struct(GOAL_FIELDS)
CARD = _text_struct(CARD_FIELDS)
SUBSTITUTION = _text_struct(SUBSTITUTION_FIELDS)
LINEUP_PLAYER = _text_struct(LINEUP_FIELDS)

LINEUP_SIDE = T.StructType([T.StructField(n, T.ArrayType(LINEUP_PLAYER)) for n in LINEUP_LISTS])

RECORD = T.StructType(
    [T.StructField(f, T.StringType()) for f in MATCH_SCALARS]
    + [
        T.StructField("goalscorer", T.ArrayType(GOAL)),
        T.StructField("cards", T.ArrayType(CARD)),
        T.StructField(
            "substitutions",
            T.StructType([T.StructField(s, T.ArrayType(SUBSTITUTION)) for s in SIDES]),
        ),
        T.StructField("lineup", T.StructType([T.StructField(s, LINEUP_SIDE) for s in SIDES])),
    ]
)

LANDING = [T.StructField("batch_id", T.LongType()), T.StructField("received_at", T.TimestampType())]

# Landed record: match_id, then the landing columns, then the rest of the record.
LANDED = T.StructType([RECORD["match_id"], *LANDING, *[f for f in RECORD.fields if f.name != "match_id"]])

# Staging child tables, by list path.
CHILD_PATHS = [
    ("goalscorer",),
    ("cards",),
    ("substitutions", "home"),
    ("substitutions", "away"),
    *[("lineup", s, n) for s in SIDES for n in LINEUP_LISTS],
]
CHILD_TABLES = ["_".join(p) for p in CHILD_PATHS]
STAGING_TABLES = ["matches", *CHILD_TABLES]


def record_ddl() -> str:
    """The record type as a DDL string, for variant and JSON casts."""
    return RECORD.simpleString()


def declared_kinds() -> dict[str, str]:
    """Declared JSON kind of every path of a record, keys joined with '.'.

    Objects are ``object``, lists ``array`` and scalars ``string``.
    """
    out: dict[str, str] = {}

    def walk(st: T.StructType, prefix: str) -> None:
        for f in st.fields:
            p = f"{prefix}{f.name}"
            if isinstance(f.dataType, T.StructType):
                out[p] = "object"
                walk(f.dataType, p + ".")
            elif isinstance(f.dataType, T.ArrayType):
                out[p] = "array"
            else:
                out[p] = "string"

    walk(RECORD, "")
    return out
