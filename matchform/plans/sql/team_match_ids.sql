-- Roster match id of each team row, by team and day.
WITH {team_rows}, {roster_rows}
SELECT t.team_id, t.team, t.datetime, t.h_a, t.scored, t.missed, i.matchId
FROM teams t LEFT JOIN r_ids i ON t.team_id = i.team_id AND t.match_date = i.match_date
