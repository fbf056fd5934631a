"""Warehouse models built from the current match records.

Each model is a function of the current records (match-shaped nested rows,
one per match) and returns a typed DataFrame. Text is blank-nulled before it
is cast, and every cast is strict: invalid text fails the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.columns import blank_to_null, kickoff_time, strict_date, strict_integer
from matchlake.operators.relational import first_row_per_key

OWN_GOAL_MARKER = "(o.g)"
PENALTY = "Penalty"
FIRST_HALF = "1st Half"
SECOND_HALF = "2nd Half"

# Scores of fact_matches: output stem and feed field stem.
SCORE_FIELDS = [
    ("score", "score"),
    ("ht_score", "halftime_score"),
    ("et_score", "extra_score"),
    ("penalty_score", "penalty_score"),
    ("ft_score", "ft_score"),
]


def _t(name: str) -> Column:
    return blank_to_null(F.col(name))


def _long(name: str, c: Column | None = None) -> Column:
    return strict_integer(_t(name) if c is None else c, "bigint", name)


def _half(c: Column) -> Column:
    return F.when(c == FIRST_HALF, F.lit(1)).when(c == SECOND_HALF, F.lit(2)).cast("int")


def _outcome(home: Column, away: Column) -> Column:
    return F.when(home == away, F.lit("D")).when(home > away, F.lit("HW")).when(home < away, F.lit("AW"))


def fact_matches(current: DataFrame, one_coach: bool = False) -> DataFrame:
    """Typed match facts with both coach ids and the outcome.

    By default a side with two coaches gives two rows (one per pairing) and a
    side with none gives one row with a NULL coach id. ``one_coach=True``
    keeps the lowest coach id per side, so each match gives one row.
    """
    def coach_key(side: str) -> Column:
        return F.col("lineup")[side]["coach"]

    if one_coach:
        def lowest(side: str) -> Column:
            return F.array_min(F.transform(
                coach_key(side),
                lambda x: strict_integer(blank_to_null(x["player_key"]), "bigint", f"{side} coach player_key"),
            ))
        base = current.withColumn("_hc", lowest("home")).withColumn("_ac", lowest("away"))
    else:
        base = (
            current.withColumn("_h", F.explode_outer(coach_key("home")))
            .withColumn("_a", F.explode_outer(coach_key("away")))
            .withColumn("_hc", strict_integer(blank_to_null(F.col("_h")["player_key"]), "bigint", "home coach"))
            .withColumn("_ac", strict_integer(blank_to_null(F.col("_a")["player_key"]), "bigint", "away coach"))
        )
    cols: list[Column] = [
        _long("match_id").alias("match_id"),
        _long("country_id").alias("country_id"),
        _long("league_id").alias("league_id"),
        _t("match_status").alias("match_status"),
        strict_date(_t("match_date"), "match_date").alias("match_date"),
        kickoff_time(_t("match_time")).alias("match_time"),
        _long("match_hometeam_id").alias("home_team_id"),
        _long("match_awayteam_id").alias("away_team_id"),
    ]
    for out, feed in SCORE_FIELDS:
        for side in ("home", "away"):
            cols.append(_long(f"match_{side}team_{feed}").alias(f"{side}_team_{out}"))
    cols += [
        _t("match_hometeam_system").alias("home_team_system"),
        _t("match_awayteam_system").alias("away_team_system"),
        _long("match_round").alias("match_round"),
        _t("match_stadium").alias("stadium"),
        _t("match_referee").alias("referee"),
        _t("league_year").alias("league_year"),
        F.col("_hc").alias("home_coach_id"),
        F.col("_ac").alias("away_coach_id"),
    ]
    return base.select(*cols).withColumn(
        "outcome", _outcome(F.col("home_team_score"), F.col("away_team_score"))
    )


def fact_match_goalscorers(current: DataFrame, own_goal_marker: str = OWN_GOAL_MARKER) -> DataFrame:
    """One row per goal element, with scorer, assist, minute split and flags."""
    g = current.select(F.col("match_id").alias("_mid"), F.inline("goalscorer"))
    mid = blank_to_null(F.col("_mid"))
    home_id, away_id = _t("home_scorer_id"), _t("away_scorer_id")
    scorer = F.coalesce(home_id, away_id)
    assist = F.coalesce(_t("home_assist_id"), _t("away_assist_id"))
    time = _t("time")
    before = F.split_part(time, F.lit("+"), F.lit(1))
    after = F.nullif(F.split_part(time, F.lit("+"), F.lit(2)), F.lit(""))
    own = F.coalesce(
        _t("home_scorer").contains(own_goal_marker) | _t("away_scorer").contains(own_goal_marker),
        F.lit(False),
    )
    return g.select(
        F.concat(mid, F.lit("-"), scorer, F.lit("-"), _t("score")).alias("goal_id"),
        strict_integer(mid, "bigint", "match_id").alias("match_id"),
        strict_integer(scorer, "bigint", "scorer id").alias("scorer_player_id"),
        strict_integer(assist, "bigint", "assist id").alias("assist_player_id"),
        _t("score").alias("score"),
        own.alias("is_own_goal"),
        F.coalesce(_t("info") == PENALTY, F.lit(False)).alias("is_penalty_kick"),
        strict_integer(before, "int", "goal time").alias("goal_time"),
        strict_integer(after, "int", "goal stoppage time").alias("goal_stoppage_time"),
        after.isNotNull().alias("is_stoppage_time_goal"),
        F.when(home_id.isNotNull(), F.lit(True)).when(away_id.isNotNull(), F.lit(False)).alias("is_home_goal"),
        _half(_t("score_info_time")).alias("half"),
    )


def stacked_lists(current: DataFrame, lists: list[tuple[str, str, str]], extra: dict[str, Column]) -> DataFrame:
    """Elements of several lineup lists in one pass: (side, list, tag) per list.

    ``extra`` maps output names to record-level columns carried along.
    """
    tagged = F.array(*[
        F.struct(
            F.col("lineup")[side][lst].alias("elems"),
            F.lit(tag).alias("tag"),
            F.lit(side == "home").alias("is_home"),
        )
        for side, lst, tag in lists
    ])
    return (
        current.select(*[c.alias(n) for n, c in extra.items()], F.inline(tagged))
        .select(*extra, "tag", "is_home", F.explode("elems").alias("e"))
    )


LINEUP_LISTS = [
    ("home", "starting_lineups", "STARTING"),
    ("away", "starting_lineups", "STARTING"),
    ("home", "substitutes", "SUBSTITUTE"),
    ("away", "substitutes", "SUBSTITUTE"),
]
COACH_LISTS = [("home", "coach", "COACH"), ("away", "coach", "COACH")]


def fact_match_player_lineups(current: DataFrame) -> DataFrame:
    """Every starting and substitute list element, tagged by type and side."""
    s = stacked_lists(current, LINEUP_LISTS, {"match_id": F.col("match_id")})
    mid = blank_to_null(F.col("match_id"))
    key = blank_to_null(F.col("e")["player_key"])
    return s.select(
        F.concat(mid, F.lit("-"), key).alias("player_lineup_id"),
        strict_integer(mid, "bigint", "match_id").alias("match_id"),
        strict_integer(key, "bigint", "player_key").alias("player_id"),
        strict_integer(blank_to_null(F.col("e")["lineup_position"]), "int", "lineup_position").alias("lineup_position"),
        F.col("tag").alias("player_type"),
        F.col("is_home").alias("is_home_lineup"),
    )


def fact_match_cards(current: DataFrame) -> DataFrame:
    """One row per card element; the away player id wins when both are filled."""
    c = current.select(F.col("match_id").alias("_mid"), F.inline("cards"))
    mid = blank_to_null(F.col("_mid"))
    player = F.coalesce(_t("away_player_id"), _t("home_player_id"))
    return c.select(
        F.concat(mid, F.lit("-"), player, F.lit("-"), _t("time"), F.lit("-"), _t("card")).alias("card_id"),
        strict_integer(mid, "bigint", "match_id").alias("match_id"),
        strict_integer(player, "bigint", "card player id").alias("player_id"),
        _t("card").alias("card"),
        _half(_t("score_info_time")).alias("half"),
        _t("time").alias("time"),
    )


def team_variants(current: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Both sides of every record as (team_id, team_name, badge, country_id, country_name, match_date).

    Columns named in ``keep`` are carried along unchanged in front.
    """
    keep = list(keep)

    def side(s: str) -> Column:
        return F.struct(
            _t(f"match_{s}team_id").alias("team_id"),
            _t(f"match_{s}team_name").alias("team_name"),
            _t(f"team_{s}_badge").alias("badge"),
        )
    return current.select(
        *keep,
        _t("country_id").alias("_cid"), _t("country_name").alias("country_name"),
        _t("match_date").alias("match_date"), F.inline(F.array(side("home"), side("away"))),
    ).select(
        *keep,
        strict_integer(F.col("team_id"), "int", "team id").alias("team_id"),
        "team_name", "badge",
        strict_integer(F.col("_cid"), "int", "country_id").alias("country_id"),
        "country_name", "match_date",
    )


TEAM_VARIANT = ["team_id", "team_name", "badge", "country_id", "country_name"]


def team_variant_dates(current: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """First match date of every team variant, per ``by`` group when given.

    A partially aggregated group-by: each task reduces its own rows to one row
    per variant before anything is exchanged.
    """
    return (team_variants(current, by).groupBy(*by, *TEAM_VARIANT)
            .agg(F.min("match_date").alias("first_date")))


def earliest_team_variant(dates: DataFrame) -> DataFrame:
    """dim_teams from variant first dates (several rows of one variant are merged first)."""
    v = dates.groupBy(*TEAM_VARIANT).agg(F.min("first_date").alias("first_date"))
    best = first_row_per_key(v, ["team_id"], [
        F.col("first_date").asc_nulls_last(),
        F.col("team_name").asc_nulls_last(),
        F.col("badge").asc_nulls_last(),
        F.col("country_id").asc_nulls_last(),
        F.col("country_name").asc_nulls_last(),
    ])
    return best.select(F.col("team_id").alias("id"), "team_name", "badge", "country_id", "country_name")


def dim_teams(current: DataFrame) -> DataFrame:
    """One row per team id with the variant of its earliest appearance.

    Variants are first reduced to their first date by a partially aggregated
    group-by; only then is the earliest one picked per id.
    """
    return earliest_team_variant(team_variant_dates(current))


def _person_variants(current: DataFrame, lists: list[tuple[str, str, str]], with_number: bool) -> DataFrame:
    s = stacked_lists(
        current, lists,
        {"_home": _t("match_hometeam_id"), "_away": _t("match_awayteam_id"), "match_date": _t("match_date")},
    )
    cols = [
        blank_to_null(F.col("e")["player_key"]).alias("player_key"),
        blank_to_null(F.col("e")["lineup_player"]).alias("lineup_player"),
    ]
    if with_number:
        cols.append(blank_to_null(F.col("e")["lineup_number"]).alias("lineup_number"))
    cols += [F.when(F.col("is_home"), F.col("_home")).otherwise(F.col("_away")).alias("team"), "match_date"]
    return s.select(*cols)


def _latest_variant(variants: DataFrame, attrs: list[str]) -> DataFrame:
    v = variants.groupBy("player_key", *attrs).agg(F.max("match_date").alias("last_date"))
    return first_row_per_key(
        v, ["player_key"], [F.col("last_date").desc_nulls_first(), *[F.col(a).asc_nulls_last() for a in attrs]]
    )


def player_variants(current: DataFrame) -> DataFrame:
    """Every starter and substitute element as (player_key, lineup_player, lineup_number, team, match_date)."""
    return _person_variants(current, LINEUP_LISTS, with_number=True)


def dim_players(current: DataFrame) -> DataFrame:
    """One row per player key text with the variant of its latest appearance."""
    best = _latest_variant(player_variants(current), ["lineup_player", "lineup_number", "team"])
    return best.select(
        strict_integer(F.col("player_key"), "bigint", "player_key").alias("player_id"),
        F.col("lineup_player").alias("player_name"),
        strict_integer(F.col("lineup_number"), "int", "lineup_number").alias("last_known_shirt_number"),
        strict_integer(F.col("team"), "bigint", "team id").alias("last_known_team_id"),
    )


def dim_coaches(current: DataFrame) -> DataFrame:
    """One row per coach key text with the name and team text of its latest appearance."""
    best = _latest_variant(_person_variants(current, COACH_LISTS, with_number=False), ["lineup_player", "team"])
    return best.select(
        strict_integer(F.col("player_key"), "bigint", "coach player_key").alias("coach_id"),
        F.col("lineup_player").alias("coach_name"),
        F.col("team").alias("last_known_team_id"),
    )


MODELS = {
    "fact_matches": fact_matches,
    "fact_match_goalscorers": fact_match_goalscorers,
    "fact_match_player_lineups": fact_match_player_lineups,
    "fact_match_cards": fact_match_cards,
    "dim_teams": dim_teams,
    "dim_players": dim_players,
    "dim_coaches": dim_coaches,
}


def build_models(current: DataFrame, one_coach: bool = False,
                 own_goal_marker: str = OWN_GOAL_MARKER) -> dict[str, DataFrame]:
    """All seven warehouse models over the same current records."""
    return {
        "fact_matches": fact_matches(current, one_coach=one_coach),
        "fact_match_goalscorers": fact_match_goalscorers(current, own_goal_marker),
        "fact_match_player_lineups": fact_match_player_lineups(current),
        "fact_match_cards": fact_match_cards(current),
        "dim_teams": dim_teams(current),
        "dim_players": dim_players(current),
        "dim_coaches": dim_coaches(current),
    }
