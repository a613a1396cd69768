-- Home and away outcome rates and goals per league season.
WITH {team_rows}
SELECT league, season, count(*) AS matches,
    100.0 * avg(CASE WHEN scored > missed THEN 1.0 ELSE 0.0 END) AS home_win_pct,
    100.0 * avg(CASE WHEN scored = missed THEN 1.0 ELSE 0.0 END) AS draw_pct,
    100.0 * avg(CASE WHEN scored < missed THEN 1.0 ELSE 0.0 END) AS away_win_pct,
    avg(scored) AS avg_home_goals,
    avg(missed) AS avg_away_goals
FROM teams WHERE h_a = 'h'
GROUP BY league, season
