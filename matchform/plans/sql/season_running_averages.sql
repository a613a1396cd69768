-- Season-to-date averages before each match.
WITH {team_rows},
w AS (
    SELECT *, count(*) OVER e AS nb,
        coalesce(sum(pts) OVER e, 0) AS s1, coalesce(sum(scored) OVER e, 0) AS s2,
        coalesce(sum(missed) OVER e, 0) AS s3, coalesce(sum(xG) OVER e, 0) AS s4,
        coalesce(sum(xGA) OVER e, 0) AS s5, coalesce(sum(ppda_att) OVER e, 0) AS s6,
        coalesce(sum(ppda_def) OVER e, 0) AS s7, coalesce(sum(ppda_allowed_att) OVER e, 0) AS s8,
        coalesce(sum(ppda_allowed_def) OVER e, 0) AS s9, coalesce(sum(deep) OVER e, 0) AS s10,
        coalesce(sum(deep_allowed) OVER e, 0) AS s11
    FROM teams
    WINDOW e AS (PARTITION BY team_id, season ORDER BY datetime NULLS FIRST, h_a NULLS FIRST, scored NULLS FIRST, missed NULLS FIRST, xG NULLS FIRST, xGA NULLS FIRST, npxG NULLS FIRST, npxGA NULLS FIRST, deep NULLS FIRST, deep_allowed NULLS FIRST, xpts NULLS FIRST, result NULLS FIRST, pts NULLS FIRST, npxGD NULLS FIRST, ppda_att NULLS FIRST, ppda_def NULLS FIRST, ppda_allowed_att NULLS FIRST, ppda_allowed_def NULLS FIRST, team NULLS FIRST, league NULLS FIRST
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT team_id, season, datetime, h_a, scored, missed,
    CASE WHEN nb > 0 THEN s1 / nb ELSE 0.0 END AS avg_season_points,
    CASE WHEN nb > 0 THEN s2 / nb ELSE 0.0 END AS avg_scored_goals_season,
    CASE WHEN nb > 0 THEN s3 / nb ELSE 0.0 END AS avg_missed_goals_season,
    CASE WHEN nb > 0 THEN s4 / nb ELSE 0.0 END AS avg_xG_season,
    CASE WHEN nb > 0 THEN s5 / nb ELSE 0.0 END AS avg_xGA_season,
    CASE WHEN nb > 0 THEN s6 / nb ELSE 0.0 END AS avg_ppda_att,
    CASE WHEN nb > 0 THEN s7 / nb ELSE 0.0 END AS avg_ppda_def,
    CASE WHEN nb > 0 THEN s8 / nb ELSE 0.0 END AS avg_ppda_allowed_att,
    CASE WHEN nb > 0 THEN s9 / nb ELSE 0.0 END AS avg_ppda_allowed_def,
    CASE WHEN nb > 0 THEN s10 / nb ELSE 0.0 END AS avg_deep,
    CASE WHEN nb > 0 THEN s11 / nb ELSE 0.0 END AS avg_deep_allowed
FROM w
