-- Points and goals over the previous three matches of the season, over three.
WITH {team_rows}
SELECT team_id, season, datetime, h_a, scored, missed,
    coalesce(sum(pts) OVER l3, 0) / 3.0 AS avgn_points,
    coalesce(sum(scored) OVER l3, 0) / 3.0 AS avgn_scored_goals,
    coalesce(sum(missed) OVER l3, 0) / 3.0 AS avgn_missed_goals
FROM teams
WINDOW l3 AS (PARTITION BY team_id, season ORDER BY datetime NULLS FIRST, h_a NULLS FIRST, scored NULLS FIRST, missed NULLS FIRST, xG NULLS FIRST, xGA NULLS FIRST, npxG NULLS FIRST, npxGA NULLS FIRST, deep NULLS FIRST, deep_allowed NULLS FIRST, xpts NULLS FIRST, result NULLS FIRST, pts NULLS FIRST, npxGD NULLS FIRST, ppda_att NULLS FIRST, ppda_def NULLS FIRST, ppda_allowed_att NULLS FIRST, ppda_allowed_def NULLS FIRST, team NULLS FIRST, league NULLS FIRST
              ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
