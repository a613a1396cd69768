-- One row per substitution.
WITH {roster_rows}
SELECT o.id AS off_id, o.roster_in AS on_id, o.matchId, o.team_id, o.player_id AS off_player_id,
    n.player_id AS on_player_id, o.time AS minute
FROM r_rows o LEFT JOIN r_rows n ON n.id = o.roster_in
WHERE o.roster_in <> 0
