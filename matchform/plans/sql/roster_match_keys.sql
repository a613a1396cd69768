-- Teams and earliest date of every roster match.
WITH {roster_rows}
SELECT DISTINCT r.matchId, r.team_id, d.match_day AS match_date
FROM r_rows r JOIN r_days d USING (matchId)
