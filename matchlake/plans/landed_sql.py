"""Reference SQL (DuckDB dialect) for jobs of :mod:`matchlake.plans.landed`."""

from matchlake.plans.warehouse_sql import CURRENT_RECORDS

LATEST_MATCH_SNAPSHOT = """
SELECT match_id, received_at, batch_id, nullif(match_status, '') AS match_status,
       nullif(match_hometeam_score, '') AS home_score, nullif(match_awayteam_score, '') AS away_score,
       count(*) OVER (PARTITION BY match_id) AS row_count
FROM match_feed
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY received_at DESC) = 1
"""

COACH_COUNT_AUDIT = f"""
WITH {CURRENT_RECORDS}
SELECT match_id, coalesce(len(lineup.home.coach), 0) AS home_coaches, coalesce(len(lineup.away.coach), 0) AS away_coaches,
       CAST(greatest(1, coalesce(len(lineup.home.coach), 0)) * greatest(1, coalesce(len(lineup.away.coach), 0)) AS BIGINT) AS fact_rows
FROM cur
WHERE coalesce(len(lineup.home.coach), 0) <> 1 OR coalesce(len(lineup.away.coach), 0) <> 1
"""


TEAM_NAME_VARIANTS = f"""
WITH {CURRENT_RECORDS},
tv AS (
  SELECT CAST(nullif(match_hometeam_id, '') AS INTEGER) AS team_id, nullif(match_hometeam_name, '') AS team_name,
         nullif(team_home_badge, '') AS badge, CAST(nullif(country_id, '') AS INTEGER) AS country_id,
         nullif(country_name, '') AS country_name, nullif(match_date, '') AS d FROM cur
  UNION ALL
  SELECT CAST(nullif(match_awayteam_id, '') AS INTEGER), nullif(match_awayteam_name, ''), nullif(team_away_badge, ''),
         CAST(nullif(country_id, '') AS INTEGER), nullif(country_name, ''), nullif(match_date, '') FROM cur
)
SELECT team_id, team_name, badge, country_id, country_name, CAST(min(d) AS DATE) AS first_date,
       CAST(max(d) AS DATE) AS last_date, count(*) AS appearances
FROM tv GROUP BY ALL
"""

PLAYER_TEAM_HISTORY = f"""
WITH {CURRENT_RECORDS},
pv AS (
""" + " UNION ALL ".join(
    f"""SELECT nullif(p.player_key, '') AS k, nullif(match_{side}team_id, '') AS team, nullif(match_date, '') AS d
    FROM (SELECT match_{side}team_id, match_date, unnest(lineup.{side}.{lst}) AS p FROM cur)"""
    for side in ("home", "away") for lst in ("starting_lineups", "substitutes")
) + """)
SELECT CAST(k AS BIGINT) AS player_id, CAST(team AS BIGINT) AS team_id, CAST(min(d) AS DATE) AS first_date,
       CAST(max(d) AS DATE) AS last_date, count(*) AS appearances
FROM pv GROUP BY k, team
"""

MATCH_STATUS_HISTORY = """
WITH s AS (
  SELECT DISTINCT match_id, received_at, nullif(match_status, '') AS match_status,
         nullif(match_hometeam_score, '') AS home_score, nullif(match_awayteam_score, '') AS away_score
  FROM match_feed
),
f AS (
  SELECT *, lag(match_status) OVER w AS ps, lag(home_score) OVER w AS ph, lag(away_score) OVER w AS pa,
         lag(received_at) OVER w AS pt
  FROM s WINDOW w AS (PARTITION BY match_id ORDER BY received_at)
),
starts AS (
  SELECT * FROM f
  WHERE pt IS NULL OR ps IS DISTINCT FROM match_status OR ph IS DISTINCT FROM home_score
     OR pa IS DISTINCT FROM away_score
)
SELECT match_id, received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY match_id ORDER BY received_at) AS valid_to,
       match_status, home_score, away_score
FROM starts
"""

FEED_DUPLICATE_SNAPSHOTS = """
WITH r AS (
  SELECT match_id, count(*) AS rows, count(DISTINCT received_at) AS landings FROM match_feed GROUP BY 1 HAVING count(*) > 1
),
d AS (
  SELECT match_id, count(*) AS distinct_records FROM (
    SELECT DISTINCT * EXCLUDE (batch_id, received_at) FROM match_feed) GROUP BY 1
),
a AS (SELECT match_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM match_feed) GROUP BY 1)
SELECT r.match_id, r.rows, d.distinct_records, r.rows - a.distinct_rows AS exact_copies, r.landings
FROM r JOIN d USING (match_id) JOIN a USING (match_id)
"""

STAGING_GOALSCORER = """
SELECT 'goalscorer' AS table_name, nullif(g.time, '') AS time, nullif(g.home_scorer, '') AS home_scorer,
  nullif(g.home_scorer_id, '') AS home_scorer_id, nullif(g.home_assist, '') AS home_assist,
  nullif(g.home_assist_id, '') AS home_assist_id, nullif(g.score, '') AS score, nullif(g.away_scorer, '') AS away_scorer,
  nullif(g.away_scorer_id, '') AS away_scorer_id, nullif(g.away_assist, '') AS away_assist,
  nullif(g.away_assist_id, '') AS away_assist_id, nullif(g.info, '') AS info,
  nullif(g.score_info_time, '') AS score_info_time, nullif(match_id, '') AS match_id
FROM (SELECT match_id, unnest(goalscorer) AS g FROM match_feed)
"""

STAGING_LINEUPS = " UNION ALL ".join(
    f"""SELECT 'lineup_{side}_{lst}' AS table_name, nullif(p.lineup_player, '') AS lineup_player,
      nullif(p.lineup_number, '') AS lineup_number, nullif(p.lineup_position, '') AS lineup_position,
      nullif(p.player_key, '') AS player_key, nullif(match_id, '') AS match_id
    FROM (SELECT match_id, unnest(lineup.{side}.{lst}) AS p FROM match_feed)"""
    for side in ("home", "away") for lst in ("starting_lineups", "substitutes")
)

# The streamed current state ends equal to the last-landed row of each match.
STREAMING_MATCH_STATE = """
SELECT match_id, received_at, batch_id, nullif(match_status, '') AS match_status,
       nullif(match_hometeam_score, '') AS home_score, nullif(match_awayteam_score, '') AS away_score
FROM match_feed
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY received_at DESC) = 1
"""


def _child_sql(table: str, path: str, fields: list[str]) -> str:
    cols = ", ".join(f"nullif(e.{f}, '') AS {f}" for f in fields)
    return (f"SELECT '{table}' AS table_name, {cols}, nullif(match_id, '') AS match_id "
            f"FROM (SELECT match_id, unnest({path}) AS e FROM match_feed)")


_LINEUP_FIELDS = ["lineup_player", "lineup_number", "lineup_position", "player_key"]

STAGING_CARDS = _child_sql("cards", "cards", [
    "time", "home_fault", "card", "away_fault", "info", "home_player_id", "away_player_id", "score_info_time"])

STAGING_COACHES = " UNION ALL ".join(
    _child_sql(f"lineup_{s}_coach", f"lineup.{s}.coach", _LINEUP_FIELDS) for s in ("home", "away"))

STAGING_SUBSTITUTIONS = " UNION ALL ".join(
    _child_sql(f"substitutions_{s}", f"substitutions.{s}", ["time", "substitution", "substitution_player_id"])
    for s in ("home", "away"))

# Every non-list leaf of the landed rows, blanks as NULL; landing columns as they are.
_PARENT_TEXT = [
    "country_id", "country_name", "league_id", "league_name", "league_year", "match_date", "match_status",
    "match_time", "match_hometeam_id", "match_hometeam_name", "match_hometeam_score", "match_awayteam_id",
    "match_awayteam_name", "match_awayteam_score", "match_hometeam_halftime_score",
    "match_awayteam_halftime_score", "match_hometeam_extra_score", "match_awayteam_extra_score",
    "match_hometeam_penalty_score", "match_awayteam_penalty_score", "match_hometeam_ft_score",
    "match_awayteam_ft_score", "match_hometeam_system", "match_awayteam_system", "match_live", "match_round",
    "match_stadium", "match_referee", "team_home_badge", "team_away_badge",
]
FEED_FLATTEN_PARENT = ("SELECT nullif(match_id, '') AS match_id, batch_id, received_at, "
                       + ", ".join(f"nullif({c}, '') AS {c}" for c in _PARENT_TEXT) + " FROM match_feed")

_CHILD_PATHS = [("goalscorer", "goalscorer"), ("cards", "cards"),
                ("substitutions_home", "substitutions.home"), ("substitutions_away", "substitutions.away")] + [
    (f"lineup_{s}_{n}", f"lineup.{s}.{n}") for s in ("home", "away")
    for n in ("starting_lineups", "substitutes", "coach")]

FEED_EXPLODE_CHILDREN = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(coalesce(sum(len({p})), 0) AS BIGINT) AS row_count FROM match_feed"
    for t, p in _CHILD_PATHS)

# Per table, the rows of the first batch that holds each match.
STAGING_INCREMENTAL_APPEND = (
    "WITH f AS (SELECT match_id, min(batch_id) AS b FROM match_feed GROUP BY 1) "
    "SELECT 'matches' AS table_name, count(*) AS row_count FROM match_feed m JOIN f "
    "ON m.match_id = f.match_id AND m.batch_id = f.b"
    + "".join(
        f""" UNION ALL SELECT '{t}', count(*) FROM (
          WITH c AS (SELECT match_id, batch_id FROM (SELECT match_id, batch_id, unnest({p}) FROM match_feed)),
          f AS (SELECT match_id, min(batch_id) AS b FROM c GROUP BY 1)
          SELECT 1 FROM c JOIN f ON c.match_id = f.match_id AND c.batch_id = f.b)"""
        for t, p in _CHILD_PATHS)
)
