-- The feature table as the legacy pandas implementation computed it (copies kept, misaligned shift, own values as opponent columns).
WITH {roster_rows},
t AS (
    SELECT
        TRY_CAST(regexp_extract(source_path, '^(?:.*/)?([^/]+)/([0-9]+)-([^/]+)\.csv$', 2) AS BIGINT) AS team_id,
        NULLIF(regexp_extract(source_path, '^(?:.*/)?([^/]+)/([0-9]+)-([^/]+)\.csv$', 3), '') AS team,
        NULLIF(regexp_extract(source_path, '^(?:.*/)?([^/]+)/([0-9]+)-([^/]+)\.csv$', 1), '') AS league,
        CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
             THEN CAST(try_strptime(date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS datetime,
        h_a, xG, xGA, npxG, npxGA, deep, deep_allowed, scored, missed, xpts, result,
        wins, draws, loses, pts, npxGD,
        ppda.att AS ppda_att, ppda.def AS ppda_def, ppda_allowed.att AS ppda_allowed_att, ppda_allowed.def AS ppda_allowed_def
    FROM team_matches
),
t2 AS (
    SELECT *, CAST(datetime AS DATE) AS match_date,
        CAST(CASE WHEN month(datetime) >= 8 THEN year(datetime) ELSE year(datetime) - 1 END AS INTEGER) AS season,
        CAST(CASE WHEN h_a = 'h' THEN 1 ELSE 0 END AS INTEGER) AS h_a_boolean
    FROM t WHERE team_id IS NOT NULL AND datetime IS NOT NULL
),
j AS (SELECT t2.*, i.matchId FROM t2 LEFT JOIN r_ids i ON t2.team_id = i.team_id AND t2.match_date = i.match_date),
w AS (
    SELECT *, row_number() OVER o AS pos, count(*) OVER (PARTITION BY team_id, season) AS k,
        CASE WHEN pts IS NOT NULL THEN sum(pts) OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS p_season_points, CASE WHEN scored IS NOT NULL THEN sum(scored) OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS p_scored_goals_season, CASE WHEN missed IS NOT NULL THEN sum(missed) OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS p_missed_goals_season, CASE WHEN pts IS NOT NULL THEN sum(pts) OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END / row_number() OVER o AS p_avg_season_points, CASE WHEN scored IS NOT NULL THEN sum(scored) OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END / row_number() OVER o AS p_avg_scored_goals_season, CASE WHEN missed IS NOT NULL THEN sum(missed) OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END / row_number() OVER o AS p_avg_missed_goals_season, CASE WHEN xG IS NOT NULL THEN sum(xG) OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END / row_number() OVER o AS p_avg_xG_season, CASE WHEN xGA IS NOT NULL THEN sum(xGA) OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END / row_number() OVER o AS p_avg_xGA_season, CASE WHEN ppda_att IS NOT NULL THEN sum(ppda_att) OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END / row_number() OVER o AS p_avg_ppda_att, CASE WHEN ppda_def IS NOT NULL THEN sum(ppda_def) OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END / row_number() OVER o AS p_avg_ppda_def, CASE WHEN ppda_allowed_att IS NOT NULL THEN sum(ppda_allowed_att) OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END / row_number() OVER o AS p_avg_ppda_allowed_att, CASE WHEN ppda_allowed_def IS NOT NULL THEN sum(ppda_allowed_def) OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END / row_number() OVER o AS p_avg_ppda_allowed_def, CASE WHEN deep IS NOT NULL THEN sum(deep) OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END / row_number() OVER o AS p_avg_deep, CASE WHEN deep_allowed IS NOT NULL THEN sum(deep_allowed) OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END / row_number() OVER o AS p_avg_deep_allowed, sum(pts) OVER (o ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) / 3.0 AS p_avgn_points, sum(scored) OVER (o ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) / 3.0 AS p_avgn_scored_goals, sum(missed) OVER (o ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) / 3.0 AS p_avgn_missed_goals
    FROM j
    WINDOW o AS (PARTITION BY team_id, season ORDER BY match_date NULLS FIRST, datetime NULLS FIRST, h_a NULLS FIRST, scored NULLS FIRST, missed NULLS FIRST, xG NULLS FIRST, xGA NULLS FIRST, npxG NULLS FIRST, npxGA NULLS FIRST, deep NULLS FIRST, deep_allowed NULLS FIRST, xpts NULLS FIRST, result NULLS FIRST, pts NULLS FIRST, npxGD NULLS FIRST, ppda_att NULLS FIRST, ppda_def NULLS FIRST, ppda_allowed_att NULLS FIRST, ppda_allowed_def NULLS FIRST, team NULLS FIRST, league NULLS FIRST)
),
s AS (
    SELECT team_id, team, league, season, datetime, match_date, h_a_boolean, matchId, h_a, xG, xGA, npxG, npxGA, deep, deep_allowed, scored, missed, xpts, result, wins, draws, loses, pts, npxGD, ppda_att, ppda_def, ppda_allowed_att, ppda_allowed_def,
        CAST(CASE WHEN season BETWEEN 2014 AND 2021 THEN (CASE WHEN pos = 1 THEN 0 WHEN pos >= k - 1 THEN NULL ELSE p_season_points END) END AS BIGINT) AS season_points, CAST(CASE WHEN season BETWEEN 2014 AND 2021 THEN (CASE WHEN pos = 1 THEN 0 WHEN pos >= k - 1 THEN NULL ELSE p_avg_season_points END) END AS DOUBLE) AS avg_season_points, CAST(CASE WHEN season BETWEEN 2014 AND 2021 THEN (CASE WHEN pos = 1 THEN 0 WHEN pos >= k - 1 THEN NULL ELSE p_scored_goals_season END) END AS BIGINT) AS scored_goals_season, CAST(CASE WHEN season BETWEEN 2014 AND 2021 THEN (CASE WHEN pos = 1 THEN 0 WHEN pos >= k - 1 THEN NULL ELSE p_avg_scored_goals_season END) END AS DOUBLE) AS avg_scored_goals_season, CAST(CASE WHEN season BETWEEN 2014 AND 2021 THEN (CASE WHEN pos = 1 THEN 0 WHEN pos >= k - 1 THEN NULL ELSE p_missed_goals_season END) END AS BIGINT) AS missed_goals_season, CAST(CASE WHEN season BETWEEN 2014 AND 2021 THEN (CASE WHEN pos = 1 THEN 0 WHEN pos >= k - 1 THEN NULL ELSE p_avg_missed_goals_season END) END AS DOUBLE) AS avg_missed_goals_season, CAST(CASE WHEN season BETWEEN 2014 AND 2021 THEN (CASE WHEN pos = 1 THEN 0 WHEN pos >= k - 1 THEN NULL ELSE p_avg_xG_season END) END AS DOUBLE) AS avg_xG_season, CAST(CASE WHEN season BETWEEN 2014 AND 2021 THEN (CASE WHEN pos = 1 THEN 0 WHEN pos >= k - 1 THEN NULL ELSE p_avg_xGA_season END) END AS DOUBLE) AS avg_xGA_season, CAST(CASE WHEN season BETWEEN 2014 AND 2021 THEN (CASE WHEN pos = 1 THEN 0 WHEN pos >= k - 1 THEN NULL ELSE p_avgn_points END) END AS DOUBLE) AS avgn_points, CAST(CASE WHEN season BETWEEN 2014 AND 2021 THEN (CASE WHEN pos = 1 THEN 0 WHEN pos >= k - 1 THEN NULL ELSE p_avgn_scored_goals END) END AS DOUBLE) AS avgn_scored_goals, CAST(CASE WHEN season BETWEEN 2014 AND 2021 THEN (CASE WHEN pos = 1 THEN 0 WHEN pos >= k - 1 THEN NULL ELSE p_avgn_missed_goals END) END AS DOUBLE) AS avgn_missed_goals, CAST(CASE WHEN season BETWEEN 2014 AND 2021 THEN (CASE WHEN pos = 1 THEN 0 WHEN pos >= k - 1 THEN NULL ELSE p_avg_ppda_att END) END AS DOUBLE) AS avg_ppda_att, CAST(CASE WHEN season BETWEEN 2014 AND 2021 THEN (CASE WHEN pos = 1 THEN 0 WHEN pos >= k - 1 THEN NULL ELSE p_avg_ppda_def END) END AS DOUBLE) AS avg_ppda_def, CAST(CASE WHEN season BETWEEN 2014 AND 2021 THEN (CASE WHEN pos = 1 THEN 0 WHEN pos >= k - 1 THEN NULL ELSE p_avg_ppda_allowed_att END) END AS DOUBLE) AS avg_ppda_allowed_att, CAST(CASE WHEN season BETWEEN 2014 AND 2021 THEN (CASE WHEN pos = 1 THEN 0 WHEN pos >= k - 1 THEN NULL ELSE p_avg_ppda_allowed_def END) END AS DOUBLE) AS avg_ppda_allowed_def, CAST(CASE WHEN season BETWEEN 2014 AND 2021 THEN (CASE WHEN pos = 1 THEN 0 WHEN pos >= k - 1 THEN NULL ELSE p_avg_deep END) END AS DOUBLE) AS avg_deep, CAST(CASE WHEN season BETWEEN 2014 AND 2021 THEN (CASE WHEN pos = 1 THEN 0 WHEN pos >= k - 1 THEN NULL ELSE p_avg_deep_allowed END) END AS DOUBLE) AS avg_deep_allowed
    FROM w
)
SELECT team_id, regexp_extract(team, '^[^-.]*') AS team, league, season, datetime, match_date, h_a_boolean, matchId, h_a, xG, xGA, npxG, npxGA, deep, deep_allowed, scored, missed, xpts, result, wins, draws, loses, pts, npxGD, ppda_att, ppda_def, ppda_allowed_att, ppda_allowed_def, season_points, avg_season_points, scored_goals_season, avg_scored_goals_season, missed_goals_season, avg_missed_goals_season, avg_xG_season, avg_xGA_season, avgn_points, avgn_scored_goals, avgn_missed_goals, avg_ppda_att, avg_ppda_def, avg_ppda_allowed_att, avg_ppda_allowed_def, avg_deep, avg_deep_allowed,
    CASE WHEN matchId IS NOT NULL THEN season_points END AS season_points_adv, CASE WHEN matchId IS NOT NULL THEN scored_goals_season END AS scored_goals_season_adv, CASE WHEN matchId IS NOT NULL THEN missed_goals_season END AS missed_goals_season_adv, CASE WHEN matchId IS NOT NULL THEN avg_ppda_att END AS avg_ppda_att_adv, CASE WHEN matchId IS NOT NULL THEN avg_ppda_def END AS avg_ppda_def_adv, CASE WHEN matchId IS NOT NULL THEN avg_ppda_allowed_att END AS avg_ppda_allowed_att_adv, CASE WHEN matchId IS NOT NULL THEN avg_ppda_allowed_def END AS avg_ppda_allowed_def_adv, CASE WHEN matchId IS NOT NULL THEN avg_deep END AS avg_deep_adv, CASE WHEN matchId IS NOT NULL THEN avg_deep_allowed END AS avg_deep_allowed_adv, CASE WHEN matchId IS NOT NULL THEN avgn_scored_goals END AS avgn_scored_goals_adv, CASE WHEN matchId IS NOT NULL THEN avgn_points END AS avgn_points_adv, CASE WHEN matchId IS NOT NULL THEN avgn_missed_goals END AS avgn_missed_goals_adv
FROM s
