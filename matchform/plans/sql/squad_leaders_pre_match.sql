-- Highest season goals and assists of any one player before each match.
WITH {roster_rows},
m AS (
    SELECT DISTINCT r.matchId, r.team_id, d.match_day,
        CAST(CASE WHEN month(d.match_day) >= 8 THEN year(d.match_day) ELSE year(d.match_day) - 1 END AS INTEGER) AS season
    FROM r_rows r JOIN r_days d USING (matchId)
),
pm AS (
    SELECT r.player_id, m.team_id, m.season, m.match_day, m.matchId, sum(r.goals) AS g, sum(r.assists) AS a
    FROM r_rows r JOIN m ON r.matchId = m.matchId AND r.team_id = m.team_id
    GROUP BY ALL
)
SELECT m.matchId, m.team_id, m.match_day AS match_date,
    CAST(coalesce((
        SELECT max(tot) FROM (
            SELECT sum(p.g) AS tot FROM pm p
            WHERE p.team_id = m.team_id AND p.season = m.season
              AND (p.match_day < m.match_day OR (p.match_day = m.match_day AND p.matchId < m.matchId))
            GROUP BY p.player_id)), 0) AS BIGINT) AS top_goals,
    CAST(coalesce((
        SELECT max(tot) FROM (
            SELECT sum(p.a) AS tot FROM pm p
            WHERE p.team_id = m.team_id AND p.season = m.season
              AND (p.match_day < m.match_day OR (p.match_day = m.match_day AND p.matchId < m.matchId))
            GROUP BY p.player_id)), 0) AS BIGINT) AS top_assists
FROM m
