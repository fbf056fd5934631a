"""DuckDB reference SQL for head-to-head standings and player records."""

from __future__ import annotations

from matchlake.plans import warehouse_sql as W

HEAD_TO_HEAD_TABLE = f"""
WITH {W._MODELS}, games AS (
  SELECT league_id, league_year, home_team_id AS team, away_team_id AS other, home_team_score AS f, away_team_score AS a,
         CASE outcome WHEN 'HW' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS p, outcome = 'HW' AS w, outcome = 'D' AS d, outcome = 'AW' AS l
  FROM fm WHERE match_status = 'Finished'
  UNION ALL
  SELECT league_id, league_year, away_team_id, home_team_id, away_team_score, home_team_score,
         CASE outcome WHEN 'AW' THEN 3 WHEN 'D' THEN 1 ELSE 0 END, outcome = 'AW', outcome = 'D', outcome = 'HW'
  FROM fm WHERE match_status = 'Finished'
), base AS (
  SELECT league_id, league_year, t.id, t.team_name, count(*) AS played, count_if(w) AS won, count_if(d) AS draw,
         count_if(l) AS lost, coalesce(sum(f), 0) AS scored, coalesce(sum(a), 0) AS conceded, sum(p) AS points
  FROM games JOIN teams t ON t.id = games.team GROUP BY ALL
), inside AS (
  SELECT x.league_id, x.league_year, x.id, sum(g.p) AS p, coalesce(sum(g.f), 0) AS f, coalesce(sum(g.a), 0) AS a
  FROM games g
  JOIN base x ON x.id = g.team AND {W._season_join("x", "g")}
  JOIN base y ON y.id = g.other AND {W._season_join("y", "g")}
  WHERE x.points = y.points AND x.id != y.id GROUP BY ALL
), joined AS (
  SELECT b.*, coalesce(i.p, 0) AS hp, coalesce(i.f - i.a, 0) AS hd, coalesce(i.f, 0) AS hf
  FROM base b LEFT JOIN inside i ON i.id = b.id AND {W._season_join("i", "b")}
)
SELECT league_id, league_year,
  row_number() OVER (PARTITION BY league_id, league_year ORDER BY points DESC, hp DESC, hd DESC, hf DESC,
    scored - conceded DESC, scored DESC, conceded, won DESC, team_name NULLS LAST, id) AS position,
  team_name, played, won, draw, lost, CAST(scored AS BIGINT), CAST(conceded AS BIGINT), CAST(points AS BIGINT),
  CAST(hp AS BIGINT), CAST(hd AS BIGINT), CAST(hf AS BIGINT)
FROM joined
"""

PLAYER_SEASON_STATS = f"""
WITH {W._MODELS}, {W.GOALS_BODY}, {W.CARDS_BODY}, {W.DIM_PLAYERS_BODY},
events AS (
  SELECT match_id, scorer_player_id AS player, CASE WHEN is_own_goal THEN 'own' ELSE 'goal' END AS what FROM goals
  UNION ALL SELECT match_id, scorer_player_id, 'penalty' FROM goals WHERE is_penalty_kick AND NOT is_own_goal
  UNION ALL SELECT match_id, assist_player_id, 'assist' FROM goals
  UNION ALL SELECT match_id, player_id, card FROM cards WHERE card IN ('yellow card', 'red card')
  UNION ALL SELECT DISTINCT CAST(match_id AS BIGINT), CAST(nullif(p.player_key, '') AS BIGINT), 'start'
    FROM (SELECT match_id, unnest(lineup.home.starting_lineups || lineup.away.starting_lineups) AS p FROM cur)
  UNION ALL SELECT DISTINCT CAST(match_id AS BIGINT), CAST(nullif(s.substitution_player_id, '') AS BIGINT), 'change'
    FROM (SELECT match_id, unnest(substitutions.home || substitutions.away) AS s FROM cur)
), seasons AS (SELECT DISTINCT match_id, league_id, league_year FROM fm)
SELECT league_id, league_year, player, any_value(player_name), count_if(what = 'start'), count_if(what = 'change'),
  count_if(what = 'goal'), count_if(what = 'penalty'), count_if(what = 'own'), count_if(what = 'assist'),
  count_if(what = 'yellow card'), count_if(what = 'red card')
FROM events JOIN seasons USING (match_id) LEFT JOIN players ON players.player_id = events.player
WHERE player IS NOT NULL GROUP BY league_id, league_year, player
"""
