-- Both sides' season points and recent form as of kick-off.
WITH {team_rows},
f AS (
    SELECT team_id, season, datetime,
        row_number() OVER o AS pos,
        CAST(sum(pts) OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS season_points,
        sum(pts) OVER (o ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) / 3.0 AS avgn_points,
        sum(scored) OVER (o ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) / 3.0 AS avgn_scored_goals,
        sum(missed) OVER (o ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) / 3.0 AS avgn_missed_goals
    FROM teams
    WINDOW o AS (PARTITION BY team_id, season ORDER BY datetime NULLS FIRST, h_a NULLS FIRST, scored NULLS FIRST, missed NULLS FIRST, xG NULLS FIRST, xGA NULLS FIRST, npxG NULLS FIRST, npxGA NULLS FIRST, deep NULLS FIRST, deep_allowed NULLS FIRST, xpts NULLS FIRST, result NULLS FIRST, pts NULLS FIRST, npxGD NULLS FIRST, ppda_att NULLS FIRST, ppda_def NULLS FIRST, ppda_allowed_att NULLS FIRST, ppda_allowed_def NULLS FIRST, team NULLS FIRST, league NULLS FIRST)
),
sides AS (
    SELECT fixture_id, 'home' AS side, home_team_id AS team_id, CAST(strptime(kickoff, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS k FROM fixtures
    UNION ALL
    SELECT fixture_id, 'away', away_team_id, CAST(strptime(kickoff, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) FROM fixtures
),
cand AS (
    SELECT s.fixture_id, s.side, f.*,
        row_number() OVER (PARTITION BY s.fixture_id, s.side ORDER BY f.datetime DESC, f.season DESC, f.pos DESC) AS r
    FROM sides s JOIN f ON f.team_id = s.team_id AND f.datetime < s.k
),
last AS (SELECT * FROM cand WHERE r = 1)
SELECT x.fixture_id, x.home_team_id, x.away_team_id,
    h.season_points AS home_season_points, h.avgn_points AS home_avgn_points,
    h.avgn_scored_goals AS home_avgn_scored_goals, h.avgn_missed_goals AS home_avgn_missed_goals,
    a.season_points AS away_season_points, a.avgn_points AS away_avgn_points,
    a.avgn_scored_goals AS away_avgn_scored_goals, a.avgn_missed_goals AS away_avgn_missed_goals
FROM fixtures x
LEFT JOIN last h ON h.fixture_id = x.fixture_id AND h.side = 'home'
LEFT JOIN last a ON a.fixture_id = x.fixture_id AND a.side = 'away'
