-- Stored player seasons against totals of the league matches in the rosters, one row per differing field.
WITH {team_rows}, {roster_rows},
sides AS (SELECT DISTINCT matchId, team_id FROM r_rows),
counted AS (
    SELECT DISTINCT d.matchId, l.league,
        CAST(year(d.match_day) - CASE WHEN month(d.match_day) >= 8 THEN 0 ELSE 1 END AS INTEGER) AS season
    FROM r_days d CROSS JOIN (SELECT DISTINCT league FROM player_seasons) l
    WHERE d.match_day IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM sides s WHERE s.matchId = d.matchId AND NOT EXISTS (
            SELECT 1 FROM teams t WHERE t.team_id = s.team_id AND t.match_date = d.match_day AND t.league = l.league))
),
old AS (
    UNPIVOT (
        SELECT DISTINCT ON (league, season, id) league, season, id, player_name,
            COLUMNS(['games', 'time', 'goals', 'assists', 'shots', 'key_passes', 'yellow_cards', 'red_cards', 'xG', 'xA', 'xGChain', 'xGBuildup'])::DOUBLE
        FROM player_seasons
    ) ON COLUMNS(* EXCLUDE (league, season, id, player_name)) INTO NAME field VALUE stored
),
new AS (
    UNPIVOT (
        SELECT c.league, c.season, r.player_id AS id,
            count(*)::DOUBLE AS games, coalesce(sum(time), 0)::DOUBLE AS time, coalesce(sum(goals), 0)::DOUBLE AS goals,
            coalesce(sum(assists), 0)::DOUBLE AS assists, coalesce(sum(shots), 0)::DOUBLE AS shots,
            coalesce(sum(key_passes), 0)::DOUBLE AS key_passes, coalesce(sum(yellow_card), 0)::DOUBLE AS yellow_cards,
            coalesce(sum(red_card), 0)::DOUBLE AS red_cards, coalesce(sum(xG), 0)::DOUBLE AS xG,
            coalesce(sum(xA), 0)::DOUBLE AS xA, coalesce(sum(xGChain), 0)::DOUBLE AS xGChain,
            coalesce(sum(xGBuildup), 0)::DOUBLE AS xGBuildup
        FROM r_rows r JOIN counted c USING (matchId)
        WHERE (c.league, c.season) IN (SELECT (league, season) FROM player_seasons)
        GROUP BY ALL
    ) ON COLUMNS(* EXCLUDE (league, season, id)) INTO NAME field VALUE rebuilt
)
SELECT league, season, id, player_name, field, stored, rebuilt,
    CASE WHEN stored IS NULL THEN 'not_stored' WHEN rebuilt IS NULL THEN 'not_rebuilt' ELSE 'differs' END AS status
FROM old FULL JOIN new USING (league, season, id, field)
WHERE coalesce(abs(stored - rebuilt) > 5e-7, TRUE)
