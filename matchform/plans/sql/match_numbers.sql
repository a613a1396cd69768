-- Chronological number of each match in its team season.
WITH {team_rows}
SELECT team_id, season, datetime, h_a, scored, missed,
    CAST(row_number() OVER (PARTITION BY team_id, season ORDER BY datetime NULLS FIRST, h_a NULLS FIRST, scored NULLS FIRST, missed NULLS FIRST, xG NULLS FIRST, xGA NULLS FIRST, npxG NULLS FIRST, npxGA NULLS FIRST, deep NULLS FIRST, deep_allowed NULLS FIRST, xpts NULLS FIRST, result NULLS FIRST, pts NULLS FIRST, npxGD NULLS FIRST, ppda_att NULLS FIRST, ppda_def NULLS FIRST, ppda_allowed_att NULLS FIRST, ppda_allowed_def NULLS FIRST, team NULLS FIRST, league NULLS FIRST) AS INTEGER) AS match_number
FROM teams
