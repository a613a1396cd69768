-- Starters of each match and team, what they did earlier in the season, and how many started the team's last match.
WITH {roster_rows},
m AS (
    SELECT DISTINCT r.matchId, r.team_id, d.match_day,
        CASE WHEN month(d.match_day) >= 8 THEN year(d.match_day) ELSE year(d.match_day) - 1 END AS season
    FROM r_rows r JOIN r_days d USING (matchId)
),
n AS (
    SELECT *, row_number() OVER (PARTITION BY team_id, season ORDER BY match_day, matchId) AS match_no FROM m
),
s AS (
    SELECT DISTINCT r.player_id, n.* FROM r_rows r JOIN n USING (matchId, team_id) WHERE r.positionOrder <> 17
),
played AS (
    SELECT r.player_id, r.matchId, d.match_day, d.season, sum(r.time) AS minutes, sum(coalesce(r.xG, 0) + coalesce(r.xA, 0)) AS threat
    FROM r_rows r JOIN (SELECT DISTINCT matchId, match_day, season FROM m) d USING (matchId)
    GROUP BY ALL
),
form AS (
    SELECT player_id, matchId,
        coalesce(sum(minutes) OVER w, 0) AS minutes, coalesce(sum(threat) OVER w, 0) AS threat
    FROM played
    WINDOW w AS (PARTITION BY player_id, season ORDER BY match_day, matchId ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT n.matchId, n.team_id, n.match_day AS match_date,
    count(s.player_id) AS starters,
    CAST(coalesce(sum(f.minutes), 0) AS BIGINT) AS prior_minutes,
    coalesce(sum(CASE WHEN f.minutes > 0 THEN 90 * f.threat / f.minutes END), 0) AS threat_per90,
    CASE WHEN any_value(n.match_no) > 1 THEN count(b.player_id) END AS returning_starters
FROM n
LEFT JOIN s ON s.matchId = n.matchId AND s.team_id = n.team_id
LEFT JOIN form f ON f.player_id = s.player_id AND f.matchId = s.matchId
LEFT JOIN s b ON b.player_id = s.player_id AND b.team_id = s.team_id AND b.season = s.season AND b.match_no = s.match_no - 1
GROUP BY n.matchId, n.team_id, n.match_day
