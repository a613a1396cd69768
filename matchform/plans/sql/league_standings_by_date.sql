-- League table after each match day of every league season.
WITH {team_rows},
days AS (SELECT DISTINCT league, season, match_date AS standing_date FROM teams),
sides AS (SELECT DISTINCT league, season, team_id FROM teams),
grid AS (
    SELECT s.league, s.season, d.standing_date, s.team_id
    FROM sides s JOIN days d ON s.league = d.league AND s.season = d.season
),
tot AS (
    SELECT g.league, g.season, g.standing_date, g.team_id,
        CAST(count(t.team_id) AS INTEGER) AS played,
        CAST(coalesce(sum(t.pts), 0) AS BIGINT) AS points,
        CAST(coalesce(sum(t.scored), 0) AS BIGINT) AS goals_for,
        CAST(coalesce(sum(t.missed), 0) AS BIGINT) AS goals_against
    FROM grid g LEFT JOIN teams t
      ON t.league = g.league AND t.season = g.season AND t.team_id = g.team_id AND t.match_date <= g.standing_date
    GROUP BY g.league, g.season, g.standing_date, g.team_id
)
SELECT *, CAST(row_number() OVER (PARTITION BY league, season, standing_date
    ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC, team_id) AS INTEGER) AS rank
FROM tot
