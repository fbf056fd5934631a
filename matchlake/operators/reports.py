"""Reports over the warehouse models: standings, away goals, cards, scorers.

Every report takes ``by``: the group columns of fact_matches to compute it
per group (``("league_id", "league_year")`` for one table per league and
season) instead of pooling all matches. Text order is by code point unless a
Spark ``collation`` such as ``UNICODE`` is given. Every aggregation runs
before the join to the small team or player dimension, so only one row per
team (or per match) takes part in the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.columns import sort_key
from matchlake.operators.relational import rank_rows, top_rows_per_key

FINISHED = "Finished"
SEASON = ("league_id", "league_year")

STANDING_COLUMNS = ["team_name", "matches_played", "won", "draw", "lost", "goals_scored",
                    "goals_conceded", "points"]


def _team_views(facts: DataFrame, status: str, by: Sequence[str],
                max_round: Column | None = None, extra: Sequence[str] = ()) -> DataFrame:
    """Each finished fact row seen from both teams: one row per (row, side)."""
    f = facts.where(F.col("match_status") == status)
    if max_round is not None:
        f = f.where(max_round)

    def view(home: bool) -> Column:
        own, opp = ("home", "away") if home else ("away", "home")
        res = F.when(F.col("outcome") == ("HW" if home else "AW"), F.lit("W")).when(
            F.col("outcome") == "D", F.lit("D")
        ).when(F.col("outcome") == ("AW" if home else "HW"), F.lit("L"))
        return F.struct(
            F.col(f"{own}_team_id").alias("team_id"),
            F.col(f"{opp}_team_id").alias("opponent_id"),
            F.lit(home).alias("is_home"),
            F.col(f"{own}_team_score").alias("gf"),
            F.col(f"{opp}_team_score").alias("ga"),
            res.alias("res"),
        )

    return f.select(*by, *extra, F.inline(F.array(view(True), view(False))))


def _standing_order(collation: str | None) -> list[Column]:
    return [
        sort_key(F.col("points"), descending=True),
        sort_key(F.col("goals_scored") - F.col("goals_conceded"), descending=True),
        sort_key(F.col("goals_scored"), descending=True),
        sort_key(F.col("goals_conceded")),
        sort_key(F.col("won"), descending=True),
        sort_key(F.col("team_name"), collation=collation),
        sort_key(F.col("team_id")),
    ]


def _per_side_totals(views: DataFrame, keys: Sequence[str], win: int, draw: int) -> DataFrame:
    """Per-side sums added together; a side without a win or draw has NULL points."""
    aggs: list[Column] = []
    for side, flag in (("h", F.col("is_home")), ("a", ~F.col("is_home"))):
        aggs += [
            F.count_if(flag).alias(f"{side}_played"),
            F.count_if(flag & (F.col("res") == "W")).alias(f"{side}_won"),
            F.count_if(flag & (F.col("res") == "D")).alias(f"{side}_draw"),
            F.count_if(flag & (F.col("res") == "L")).alias(f"{side}_lost"),
            F.sum(F.when(flag, F.col("gf"))).alias(f"{side}_goals_scored"),
            F.sum(F.when(flag, F.col("ga"))).alias(f"{side}_goals_conceded"),
            F.sum(F.when(flag & (F.col("res") == "W"), F.lit(win)).when(
                flag & (F.col("res") == "D"), F.lit(draw)).cast("long")).alias(f"{side}_points"),
        ]
    t = views.groupBy(*keys, "team_id").agg(*aggs).where((F.col("h_played") > 0) & (F.col("a_played") > 0))
    both = ["played", "won", "draw", "lost", "goals_scored", "goals_conceded", "points"]
    return t.select(
        *keys, "team_id",
        *[(F.col(f"h_{c}") + F.col(f"a_{c}")).alias("matches_played" if c == "played" else c) for c in both],
    )


def _complete_totals(views: DataFrame, keys: Sequence[str], win: int, draw: int) -> DataFrame:
    """Totals over both sides: a loss is 0 points and one-sided teams are kept."""
    t = views.groupBy(*keys, "team_id").agg(
        F.count(F.lit(1)).alias("matches_played"),
        F.count_if(F.col("res") == "W").alias("won"),
        F.count_if(F.col("res") == "D").alias("draw"),
        F.count_if(F.col("res") == "L").alias("lost"),
        F.coalesce(F.sum("gf"), F.lit(0)).cast("long").alias("goals_scored"),
        F.coalesce(F.sum("ga"), F.lit(0)).cast("long").alias("goals_conceded"),
    )
    return t.withColumn("points", (F.col("won") * win + F.col("draw") * draw).cast("long"))


def _team_names(teams: DataFrame, id_col: str = "team_id") -> DataFrame:
    return teams.select(F.col("id").cast("bigint").alias(id_col), "team_name")


def complete_standings(facts: DataFrame, teams: DataFrame, by: Sequence[str] = SEASON) -> DataFrame:
    """The corrected standings of :func:`league_table` with the ``team_id`` of every row."""
    totals = _complete_totals(_team_views(facts, FINISHED, by), by, 3, 1)
    return rank_rows(totals.join(_team_names(teams), "team_id"), by, _standing_order(None), "position")


def _same(a: DataFrame, b: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Join condition on equal ``columns``, NULL equal to NULL."""
    return [a[c].eqNullSafe(b[c]) for c in columns]


def head_to_head_table(facts: DataFrame, teams: DataFrame, by: Sequence[str] = SEASON) -> DataFrame:
    """Corrected standings in which matches between teams level on points come before all others.

    Teams of a group with equal points form a set. Points, goal difference and
    goals scored in the matches between teams of one set decide first, then the
    usual order. The comparison is made once for each set. Matches are summed up
    per pair of teams before the pairs meet the standings.
    """
    by = list(by)
    totals = complete_standings(facts, teams, by).drop("position")
    points = F.when(F.col("res") == "W", 3).when(F.col("res") == "D", 1).otherwise(0)
    pairs = _team_views(facts, FINISHED, by).where("team_id != opponent_id").groupBy(*by, "team_id", "opponent_id").agg(
        F.sum(points).alias("p"), F.coalesce(F.sum("gf"), F.lit(0)).alias("gf"), F.coalesce(F.sum("ga"), F.lit(0)).alias("ga"))
    own = totals.select(*by, "team_id", "points")
    other = totals.select(*by, F.col("team_id").alias("opponent_id"), F.col("points").alias("opponent_points"))
    level = pairs.join(own, _same(pairs, own, [*by, "team_id"])).select(pairs["*"], own["points"])
    level = level.join(other, _same(level, other, [*by, "opponent_id"])).where("points = opponent_points").select(level["*"])
    inside = level.groupBy(*by, "team_id").agg(
        F.sum("p").alias("h2h_points"), F.sum(F.col("gf") - F.col("ga")).alias("h2h_goal_difference"),
        F.sum("gf").alias("h2h_goals_scored"))
    decisive = ["h2h_points", "h2h_goal_difference", "h2h_goals_scored"]
    table = totals.join(inside, _same(totals, inside, [*by, "team_id"]), "left").select(
        totals["*"], *[F.coalesce(inside[c], F.lit(0)).alias(c) for c in decisive])
    first, *rest = _standing_order(None)
    order = [first, *[F.col(c).desc() for c in decisive], *rest]
    return rank_rows(table, by, order, "position").select(*by, "position", *STANDING_COLUMNS, *decisive)


def league_table(facts: DataFrame, teams: DataFrame, win: int = 3, draw: int = 1,
                 status: str = FINISHED, by: Sequence[str] = (), complete: bool = False,
                 collation: str | None = None) -> DataFrame:
    """Standings: position, team_name, played, won, draw, lost, goals, points.

    By default per-side sums are added: a side
    without any win or draw makes the points NULL (and sorts first), and a
    team needs finished rows on both sides. ``complete=True`` counts a loss
    as 0 points and keeps one-sided teams. Teams without a dimension row are
    left out. ``position`` restarts in every ``by`` group.
    """
    by = list(by)
    views = _team_views(facts, status, by)
    totals = (_complete_totals if complete else _per_side_totals)(views, by, win, draw)
    named = totals.join(_team_names(teams), "team_id")
    ranked = rank_rows(named, by, _standing_order(collation), "position")
    return ranked.select(*by, "position", *STANDING_COLUMNS)


def league_table_as_of_round(facts: DataFrame, teams: DataFrame, win: int = 3, draw: int = 1,
                             status: str = FINISHED, by: Sequence[str] = SEASON,
                             collation: str | None = None) -> DataFrame:
    """Corrected standings of every group after each of its rounds.

    Stats are first reduced to one row per (group, team, round). For every
    round ``r`` of a group, each team that has played by ``r`` gets a row
    with its running totals: the team's rounds are joined to the group's
    later rounds (one output row per pair, which is the size of the result),
    and a running sum over the team's own rounds fills in the totals.
    """
    by = list(by)
    views = _team_views(facts, status, by, F.col("match_round").isNotNull(), ["match_round"])
    per_round = views.groupBy(*by, "team_id", "match_round").agg(
        F.count(F.lit(1)).alias("p"),
        F.count_if(F.col("res") == "W").alias("w"),
        F.count_if(F.col("res") == "D").alias("d"),
        F.count_if(F.col("res") == "L").alias("l"),
        F.coalesce(F.sum("gf"), F.lit(0)).cast("long").alias("gs"),
        F.coalesce(F.sum("ga"), F.lit(0)).cast("long").alias("gc"),
    )
    rounds = per_round.select(*by, F.col("match_round").alias("r")).distinct()
    first = per_round.groupBy(*by, "team_id").agg(F.min("match_round").alias("first_round"))
    cond = [first[k].eqNullSafe(rounds[k]) for k in by] + [rounds["r"] >= first["first_round"]]
    zero = F.lit(0).cast("long")
    grid = first.join(rounds, cond).select(
        *[first[k] for k in by], "team_id", F.col("r").alias("match_round"),
        *[zero.alias(c) for c in ("p", "w", "d", "l", "gs", "gc")],
    )
    filled = grid.unionByName(per_round).groupBy(*by, "team_id", "match_round").agg(
        *[F.sum(c).alias(c) for c in ("p", "w", "d", "l", "gs", "gc")]
    )
    w = Window.partitionBy(*by, "team_id").orderBy("match_round").rowsBetween(Window.unboundedPreceding, 0)
    running = filled.select(
        *by, "team_id", "match_round",
        F.sum("p").over(w).alias("matches_played"),
        F.sum("w").over(w).alias("won"),
        F.sum("d").over(w).alias("draw"),
        F.sum("l").over(w).alias("lost"),
        F.sum("gs").over(w).alias("goals_scored"),
        F.sum("gc").over(w).alias("goals_conceded"),
    ).withColumn("points", (F.col("won") * win + F.col("draw") * draw).cast("long"))
    named = running.join(_team_names(teams), "team_id")
    ranked = rank_rows(named, [*by, "match_round"], _standing_order(collation), "position")
    return ranked.select(*by, "match_round", "position", *STANDING_COLUMNS)


def away_goals(facts: DataFrame, teams: DataFrame, status: str = FINISHED, by: Sequence[str] = (),
               collation: str | None = None) -> DataFrame:
    """Away goals per team name over finished matches, most first.

    Goals are summed per away team id first, then named and summed per name,
    so ids sharing a name merge. With ``by``, ``rank`` numbers each group.
    """
    by = list(by)
    per_id = (
        facts.where(F.col("match_status") == status)
        .groupBy(*by, "away_team_id")
        .agg(F.sum("away_team_score").alias("goals"))
    )
    named = per_id.join(_team_names(teams, "away_team_id"), "away_team_id")
    g = named.groupBy(*by, "team_name").agg(F.sum("goals").cast("long").alias("goals"))
    order = [sort_key(F.col("goals"), descending=True), sort_key(F.col("team_name"), collation=collation)]
    if not by:
        return g.orderBy(*order).select("team_name", "goals")
    return rank_rows(g, by, order, "rank").select(*by, "team_name", "goals", "rank")


def referee_cards(facts: DataFrame, cards: DataFrame, by: Sequence[str] = (),
                  collation: str | None = None) -> DataFrame:
    """Cards with an id per referee over all matches, most first.

    Cards are counted per match before the join, so the join sees one row per
    match with cards; a match row repeated by extra coaches repeats its count.
    """
    by = list(by)
    per_match = cards.groupBy("match_id").agg(F.count("card_id").alias("n"))
    j = facts.select(*by, "match_id", "referee").join(per_match, "match_id")
    g = j.groupBy(*by, "referee").agg(F.sum("n").cast("long").alias("count"))
    order = [sort_key(F.col("count"), descending=True), sort_key(F.col("referee"), collation=collation)]
    if not by:
        return g.orderBy(*order).select("referee", "count")
    return rank_rows(g, by, order, "rank").select(*by, "referee", "count", "rank")


def top_scorers(facts: DataFrame, goals: DataFrame, players: DataFrame, teams: DataFrame,
                max_round: int = 14, k: int = 3, by: Sequence[str] = (),
                collation: str | None = None) -> DataFrame:
    """The ``k`` leading scorers through ``max_round``, own goals excluded.

    Goals are credited to the scorer's last known team and grouped by
    (player_name, team_name). Ties at the cut are broken by name and team and
    then cut. With ``by``, ``rank`` 1..k per group.
    """
    by = list(by)
    per_match = (
        goals.where(~F.col("is_own_goal"))
        .groupBy("match_id", "scorer_player_id")
        .agg(F.count("goal_id").alias("n"))
    )
    m = facts.where(F.col("match_round") <= max_round).select(*by, "match_id")
    j = (
        per_match.join(m, "match_id")
        .join(players.select(F.col("player_id").alias("scorer_player_id"), "player_name", "last_known_team_id"),
              "scorer_player_id")
        .join(_team_names(teams, "last_known_team_id"), "last_known_team_id")
    )
    g = j.groupBy(*by, "player_name", "team_name").agg(F.sum("n").cast("long").alias("goals"))
    order = [
        sort_key(F.col("goals"), descending=True),
        sort_key(F.col("player_name"), collation=collation),
        sort_key(F.col("team_name"), collation=collation),
    ]
    if not by:
        return g.orderBy(*order).limit(k).select("player_name", "team_name", "goals")
    return top_rows_per_key(g, by, order, k).select(*by, "rank", "player_name", "team_name", "goals")


def league_season_totals(facts_one: DataFrame, goals: DataFrame, cards: DataFrame,
                         by: Sequence[str] = SEASON) -> DataFrame:
    """Volume per group: matches, finished, goals, own goals, cards, red cards, teams.

    Goals and cards are counted per match first and joined to the one-row-per
    -match facts, so each child table is scanned and shuffled once.
    """
    by = list(by)
    g = goals.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("g"), F.count_if(F.col("is_own_goal")).alias("og"))
    c = cards.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("c"), F.count_if(F.col("card") == "red card").alias("rc"))
    m = facts_one.select(*by, "match_id", "match_status", "home_team_id", "away_team_id")
    j = m.join(g, "match_id", "left").join(c, "match_id", "left")
    per_group = j.groupBy(*by).agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("match_status") == FINISHED).alias("finished"),
        F.coalesce(F.sum("g"), F.lit(0)).cast("long").alias("goals"),
        F.coalesce(F.sum("og"), F.lit(0)).cast("long").alias("own_goals"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("cards"),
        F.coalesce(F.sum("rc"), F.lit(0)).cast("long").alias("red_cards"),
    )
    team_ids = m.select(*by, F.explode(F.array("home_team_id", "away_team_id")).alias("t")).where(
        F.col("t").isNotNull()
    ).groupBy(*by).agg(F.count_distinct("t").alias("teams"))
    cond = [per_group[k].eqNullSafe(team_ids[k]) for k in by]
    out = per_group.join(team_ids, cond, "left").select(
        *[per_group[k] for k in by], "matches", "finished", "goals", "own_goals", "cards", "red_cards",
        F.coalesce(team_ids["teams"], F.lit(0)).cast("long").alias("teams"),
    )
    return out


def league_table_invariants(table: DataFrame, by: Sequence[str] = SEASON) -> DataFrame:
    """Balance of corrected standings per group; ``ok`` is false when it does not hold."""
    by = list(by)
    s = table.groupBy(*by).agg(*[F.sum(c).cast("long").alias(c) for c in
                                 ("won", "lost", "draw", "goals_scored", "goals_conceded", "points")])
    ok = (
        (F.col("won") == F.col("lost"))
        & (F.col("draw") % 2 == 0)
        & (F.col("goals_scored") == F.col("goals_conceded"))
        & (F.col("points") == F.col("won") * 3 + F.col("draw"))
    )
    return s.select(*by, "won", "lost", "draw", "goals_scored", "goals_conceded", "points",
                    F.coalesce(ok, F.lit(False)).alias("ok"))
