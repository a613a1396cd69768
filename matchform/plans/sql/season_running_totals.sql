-- Points and goals accumulated before each match of a team season.
WITH {team_rows}
SELECT team_id, season, datetime, h_a, scored, missed,
    CAST(coalesce(sum(pts) OVER e, 0) AS BIGINT) AS season_points,
    CAST(coalesce(sum(scored) OVER e, 0) AS BIGINT) AS scored_goals_season,
    CAST(coalesce(sum(missed) OVER e, 0) AS BIGINT) AS missed_goals_season
FROM teams
WINDOW e AS (PARTITION BY team_id, season ORDER BY datetime NULLS FIRST, h_a NULLS FIRST, scored NULLS FIRST, missed NULLS FIRST, xG NULLS FIRST, xGA NULLS FIRST, npxG NULLS FIRST, npxGA NULLS FIRST, deep NULLS FIRST, deep_allowed NULLS FIRST, xpts NULLS FIRST, result NULLS FIRST, pts NULLS FIRST, npxGD NULLS FIRST, ppda_att NULLS FIRST, ppda_def NULLS FIRST, ppda_allowed_att NULLS FIRST, ppda_allowed_def NULLS FIRST, team NULLS FIRST, league NULLS FIRST
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
