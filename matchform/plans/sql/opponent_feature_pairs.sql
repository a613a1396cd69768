-- The other row of the same match: team, side, points and goals.
WITH {team_rows}, {roster_rows},
j AS (
    SELECT t.*, i.matchId
    FROM teams t LEFT JOIN r_ids i ON t.team_id = i.team_id AND t.match_date = i.match_date
),
p AS (
    SELECT *,
        CASE WHEN matchId IS NULL THEN 0 ELSE count(*) OVER (PARTITION BY matchId) END AS n,
        row_number() OVER q AS k,
        lead(team_id) OVER q AS l_team, lag(team_id) OVER q AS g_team,
        lead(h_a) OVER q AS l_ha, lag(h_a) OVER q AS g_ha,
        lead(pts) OVER q AS l_pts, lag(pts) OVER q AS g_pts,
        lead(scored) OVER q AS l_sc, lag(scored) OVER q AS g_sc
    FROM j
    WINDOW q AS (PARTITION BY matchId ORDER BY team_id, h_a)
)
SELECT team_id, datetime, h_a, matchId,
    CASE WHEN n = 2 THEN (CASE WHEN k = 1 THEN l_team ELSE g_team END) END AS opp_team_id,
    CASE WHEN n = 2 THEN (CASE WHEN k = 1 THEN l_ha ELSE g_ha END) END AS opp_h_a,
    CASE WHEN n = 2 THEN (CASE WHEN k = 1 THEN l_pts ELSE g_pts END) END AS opp_pts,
    CASE WHEN n = 2 THEN (CASE WHEN k = 1 THEN l_sc ELSE g_sc END) END AS opp_scored
FROM p
