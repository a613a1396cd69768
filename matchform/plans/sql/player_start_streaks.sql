-- Longest run of consecutive team matches started per player, team and season.
WITH {roster_rows},
s AS (
    SELECT *, CAST(CASE WHEN month(match_date) >= 8 THEN year(match_date) ELSE year(match_date) - 1 END AS INTEGER) AS season
    FROM r_rows
),
tm AS (
    SELECT DISTINCT r.team_id, r.matchId, d.match_day,
        CAST(CASE WHEN month(d.match_day) >= 8 THEN year(d.match_day) ELSE year(d.match_day) - 1 END AS INTEGER) AS season
    FROM r_rows r JOIN r_days d USING (matchId)
),
num AS (
    SELECT *, row_number() OVER (PARTITION BY team_id, season ORDER BY match_day, matchId) AS match_no FROM tm
),
cnt AS (SELECT team_id, season, CAST(count(*) AS INTEGER) AS team_matches FROM tm GROUP BY team_id, season),
st AS (
    SELECT DISTINCT s.player_id, s.team_id, n.season, n.match_no
    FROM s JOIN num n ON s.team_id = n.team_id AND s.matchId = n.matchId
    WHERE s.positionOrder <> 17
),
isl AS (
    SELECT *, match_no - row_number() OVER (PARTITION BY player_id, team_id, season ORDER BY match_no) AS island FROM st
),
runs AS (SELECT player_id, team_id, season, island, count(*) AS len FROM isl GROUP BY ALL),
pp AS (SELECT player_id, team_id, season, sum(len) AS starts, max(len) AS longest FROM runs GROUP BY ALL),
players AS (SELECT DISTINCT player_id, team_id, season FROM s)
SELECT p.player_id, p.team_id, p.season, c.team_matches,
    CAST(coalesce(pp.starts, 0) AS INTEGER) AS starts,
    CAST(coalesce(pp.longest, 0) AS INTEGER) AS longest_start_streak
FROM players p
LEFT JOIN pp USING (player_id, team_id, season)
LEFT JOIN cnt c USING (team_id, season)
