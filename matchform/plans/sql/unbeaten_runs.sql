-- Longest run without defeat per team season.
WITH {team_rows},
o AS (
    SELECT team_id, season, datetime,
        CASE WHEN scored >= missed THEN 1 ELSE 0 END AS ub,
        row_number() OVER (PARTITION BY team_id, season ORDER BY datetime NULLS FIRST, h_a NULLS FIRST, scored NULLS FIRST, missed NULLS FIRST, xG NULLS FIRST, xGA NULLS FIRST, npxG NULLS FIRST, npxGA NULLS FIRST, deep NULLS FIRST, deep_allowed NULLS FIRST, xpts NULLS FIRST, result NULLS FIRST, pts NULLS FIRST, npxGD NULLS FIRST, ppda_att NULLS FIRST, ppda_def NULLS FIRST, ppda_allowed_att NULLS FIRST, ppda_allowed_def NULLS FIRST, team NULLS FIRST, league NULLS FIRST) AS rn
    FROM teams
),
isl AS (
    SELECT *, rn - sum(ub) OVER (PARTITION BY team_id, season ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
    FROM o
),
runs AS (
    SELECT team_id, season, island, count(*) AS len, min(rn) AS first_rn,
        arg_min(datetime, rn) AS run_start, arg_max(datetime, rn) AS run_end
    FROM isl WHERE ub = 1 GROUP BY team_id, season, island
),
best AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY team_id, season ORDER BY len DESC, first_rn) AS k FROM runs
    ) WHERE k = 1
),
m AS (SELECT team_id, season, CAST(count(*) AS INTEGER) AS matches FROM teams GROUP BY team_id, season)
SELECT m.team_id, m.season, m.matches,
    CAST(coalesce(b.len, 0) AS INTEGER) AS longest_unbeaten, b.run_start, b.run_end
FROM m LEFT JOIN best b USING (team_id, season)
