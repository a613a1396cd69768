-- One row per roster id with its typed match date.
WITH {roster_rows}
SELECT id, goals, own_goals, shots, xG, time, player_id, team_id, position, player, h_a,
    yellow_card, red_card, roster_in, roster_out, key_passes, assists, xA, xGChain, xGBuildup,
    positionOrder, date, homeScore, awayScore, matchId, match_date
FROM r_rows
