-- Stored player snapshots against league totals rebuilt from rosters, one row per differing field.
WITH {team_rows}, {roster_rows},
tl AS (SELECT DISTINCT team_id, match_date, league FROM teams),
rl AS (
    SELECT r.*, tl.league,
        CAST(CASE WHEN month(r.match_date) >= 8 THEN year(r.match_date) ELSE year(r.match_date) - 1 END AS INTEGER) AS season
    FROM r_rows r JOIN tl ON r.team_id = tl.team_id AND r.match_date = tl.match_date
),
stored AS (SELECT DISTINCT ON (league, season, id) * FROM player_seasons ORDER BY league, season, id),
rebuilt AS (
    SELECT league, season, player_id AS id,
        CAST(count(*) AS DOUBLE) AS appearances, CAST(sum(time) AS DOUBLE) AS minutes,
        CAST(sum(goals) AS DOUBLE) AS goals, CAST(sum(assists) AS DOUBLE) AS assists,
        CAST(sum(shots) AS DOUBLE) AS shots, CAST(sum(key_passes) AS DOUBLE) AS key_passes,
        CAST(sum(yellow_card) AS DOUBLE) AS yellow_cards, CAST(sum(red_card) AS DOUBLE) AS red_cards,
        coalesce(sum(xG), 0.0) AS xG, coalesce(sum(xA), 0.0) AS xA
    FROM rl WHERE league IN (SELECT DISTINCT league FROM stored)
    GROUP BY league, season, player_id
),
b AS (
    SELECT coalesce(s.league, r.league) AS league, coalesce(s.season, r.season) AS season, coalesce(s.id, r.id) AS id,
        s.player_name, s.id IS NOT NULL AS has_s, r.id IS NOT NULL AS has_r,
        CAST(s.games AS DOUBLE) AS s_games, CAST(s.time AS DOUBLE) AS s_time, CAST(s.goals AS DOUBLE) AS s_goals,
        CAST(s.assists AS DOUBLE) AS s_assists, CAST(s.shots AS DOUBLE) AS s_shots,
        CAST(s.key_passes AS DOUBLE) AS s_key_passes, CAST(s.yellow_cards AS DOUBLE) AS s_yellow_cards,
        CAST(s.red_cards AS DOUBLE) AS s_red_cards, CAST(s.xG AS DOUBLE) AS s_xG, CAST(s.xA AS DOUBLE) AS s_xA,
        r.appearances, r.minutes, r.goals, r.assists, r.shots, r.key_passes, r.yellow_cards, r.red_cards, r.xG, r.xA
    FROM stored s FULL OUTER JOIN rebuilt r ON s.league = r.league AND s.season = r.season AND s.id = r.id
),
l AS (
    SELECT league, season, id, player_name, 'row' AS field,
        CASE WHEN has_s THEN 1.0 END AS stored, CASE WHEN has_r THEN 1.0 END AS rebuilt FROM b
    UNION ALL SELECT league, season, id, player_name, 'games', s_games, appearances FROM b
    UNION ALL SELECT league, season, id, player_name, 'time', s_time, minutes FROM b
    UNION ALL SELECT league, season, id, player_name, 'goals', s_goals, goals FROM b
    UNION ALL SELECT league, season, id, player_name, 'assists', s_assists, assists FROM b
    UNION ALL SELECT league, season, id, player_name, 'shots', s_shots, shots FROM b
    UNION ALL SELECT league, season, id, player_name, 'key_passes', s_key_passes, key_passes FROM b
    UNION ALL SELECT league, season, id, player_name, 'yellow_cards', s_yellow_cards, yellow_cards FROM b
    UNION ALL SELECT league, season, id, player_name, 'red_cards', s_red_cards, red_cards FROM b
    UNION ALL SELECT league, season, id, player_name, 'xG', s_xG, xG FROM b
    UNION ALL SELECT league, season, id, player_name, 'xA', s_xA, xA FROM b
)
SELECT league, season, id, player_name, field, stored, rebuilt,
    CASE WHEN field = 'row' AND stored IS NULL THEN 'missing_in_snapshot'
         WHEN field = 'row' AND rebuilt IS NULL THEN 'missing_in_rosters'
         ELSE 'differs' END AS status
FROM l
WHERE CASE WHEN field = 'row' THEN stored IS NULL OR rebuilt IS NULL
           ELSE stored IS NOT NULL AND rebuilt IS NOT NULL AND abs(stored - rebuilt) > 1e-6 END
