-- Match feature table: distinct team rows, roster match ids, pre-match
-- season totals, averages and form, and the other row's values per match.
WITH raw AS (
    SELECT DISTINCT * FROM team_matches
),
t AS (
    SELECT
        TRY_CAST(regexp_extract(source_path, '^(?:.*/)?([^/]+)/([0-9]+)-([^/]+)\.csv$', 2) AS BIGINT) AS team_id,
        regexp_extract(source_path, '^(?:.*/)?([^/]+)/([0-9]+)-([^/]+)\.csv$', 3) AS team,
        regexp_extract(source_path, '^(?:.*/)?([^/]+)/([0-9]+)-([^/]+)\.csv$', 1) AS league,
        CAST(try_strptime(date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS datetime,
        h_a, xG, xGA, npxG, npxGA, deep, deep_allowed, scored, missed, xpts, result,
        wins, draws, loses, pts, npxGD,
        ppda.att AS ppda_att, ppda.def AS ppda_def,
        ppda_allowed.att AS ppda_allowed_att, ppda_allowed.def AS ppda_allowed_def
    FROM raw
),
t2 AS (
    SELECT *,
        CAST(datetime AS DATE) AS match_date,
        CAST(CASE WHEN month(datetime) >= 8 THEN year(datetime) ELSE year(datetime) - 1 END AS INTEGER) AS season,
        CAST(CASE WHEN h_a = 'h' THEN 1 ELSE 0 END AS INTEGER) AS h_a_boolean
    FROM t
    WHERE team_id IS NOT NULL AND datetime IS NOT NULL
),
r AS (
    SELECT matchId, team_id, CAST(try_strptime(date, '%b %d %Y') AS DATE) AS d FROM rosters
),
mdate AS (
    SELECT matchId, min(d) AS match_date FROM r GROUP BY matchId
),
ids AS (
    SELECT r.team_id, m.match_date, max(r.matchId) AS matchId
    FROM r JOIN mdate m USING (matchId)
    GROUP BY r.team_id, m.match_date
),
j AS (
    SELECT t2.*, ids.matchId FROM t2 LEFT JOIN ids USING (team_id, match_date)
),
w AS (
    SELECT *,
        count(*) OVER e AS n_before,
        coalesce(sum(pts) OVER e, 0) AS s_pts,
        coalesce(sum(scored) OVER e, 0) AS s_scored,
        coalesce(sum(missed) OVER e, 0) AS s_missed,
        coalesce(sum(xG) OVER e, 0) AS s_xG,
        coalesce(sum(xGA) OVER e, 0) AS s_xGA,
        coalesce(sum(ppda_att) OVER e, 0) AS s_ppda_att,
        coalesce(sum(ppda_def) OVER e, 0) AS s_ppda_def,
        coalesce(sum(ppda_allowed_att) OVER e, 0) AS s_ppda_allowed_att,
        coalesce(sum(ppda_allowed_def) OVER e, 0) AS s_ppda_allowed_def,
        coalesce(sum(deep) OVER e, 0) AS s_deep,
        coalesce(sum(deep_allowed) OVER e, 0) AS s_deep_allowed,
        coalesce(sum(pts) OVER l3, 0) AS f_pts,
        coalesce(sum(scored) OVER l3, 0) AS f_scored,
        coalesce(sum(missed) OVER l3, 0) AS f_missed
    FROM j
    WINDOW
        o AS (PARTITION BY team_id, season ORDER BY datetime NULLS FIRST, matchId NULLS LAST, h_a NULLS FIRST, scored NULLS FIRST, missed NULLS FIRST, xG NULLS FIRST, xGA NULLS FIRST, npxG NULLS FIRST, npxGA NULLS FIRST, deep NULLS FIRST, deep_allowed NULLS FIRST, xpts NULLS FIRST, result NULLS FIRST, pts NULLS FIRST, npxGD NULLS FIRST, ppda_att NULLS FIRST, ppda_def NULLS FIRST, ppda_allowed_att NULLS FIRST, ppda_allowed_def NULLS FIRST, team NULLS FIRST, league NULLS FIRST),
        e AS (o ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        l3 AS (o ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
),
f AS (
    SELECT
        team_id, team, league, season, datetime, match_date, h_a_boolean, matchId,
        h_a, xG, xGA, npxG, npxGA, deep, deep_allowed, scored, missed, xpts, result,
        wins, draws, loses, pts, npxGD, ppda_att, ppda_def, ppda_allowed_att, ppda_allowed_def,
        CAST(s_pts AS BIGINT) AS season_points,
        CASE WHEN n_before > 0 THEN s_pts / n_before ELSE 0.0 END AS avg_season_points,
        CAST(s_scored AS BIGINT) AS scored_goals_season,
        CASE WHEN n_before > 0 THEN s_scored / n_before ELSE 0.0 END AS avg_scored_goals_season,
        CAST(s_missed AS BIGINT) AS missed_goals_season,
        CASE WHEN n_before > 0 THEN s_missed / n_before ELSE 0.0 END AS avg_missed_goals_season,
        CASE WHEN n_before > 0 THEN s_xG / n_before ELSE 0.0 END AS avg_xG_season,
        CASE WHEN n_before > 0 THEN s_xGA / n_before ELSE 0.0 END AS avg_xGA_season,
        f_pts / 3.0 AS avgn_points,
        f_scored / 3.0 AS avgn_scored_goals,
        f_missed / 3.0 AS avgn_missed_goals,
        CASE WHEN n_before > 0 THEN s_ppda_att / n_before ELSE 0.0 END AS avg_ppda_att,
        CASE WHEN n_before > 0 THEN s_ppda_def / n_before ELSE 0.0 END AS avg_ppda_def,
        CASE WHEN n_before > 0 THEN s_ppda_allowed_att / n_before ELSE 0.0 END AS avg_ppda_allowed_att,
        CASE WHEN n_before > 0 THEN s_ppda_allowed_def / n_before ELSE 0.0 END AS avg_ppda_allowed_def,
        CASE WHEN n_before > 0 THEN s_deep / n_before ELSE 0.0 END AS avg_deep,
        CASE WHEN n_before > 0 THEN s_deep_allowed / n_before ELSE 0.0 END AS avg_deep_allowed
    FROM w
),
p AS (
    SELECT *,
        CASE WHEN matchId IS NULL THEN 0 ELSE count(*) OVER m END AS pair_size,
        row_number() OVER (PARTITION BY matchId ORDER BY team_id, h_a) AS pair_pos
    FROM f
    WINDOW m AS (PARTITION BY matchId)
)
SELECT
    team_id, team, league, season, datetime, match_date, h_a_boolean, matchId,
    h_a, xG, xGA, npxG, npxGA, deep, deep_allowed, scored, missed, xpts, result,
    wins, draws, loses, pts, npxGD, ppda_att, ppda_def, ppda_allowed_att, ppda_allowed_def,
    season_points, avg_season_points, scored_goals_season, avg_scored_goals_season,
    missed_goals_season, avg_missed_goals_season, avg_xG_season, avg_xGA_season,
    avgn_points, avgn_scored_goals, avgn_missed_goals, avg_ppda_att, avg_ppda_def,
    avg_ppda_allowed_att, avg_ppda_allowed_def, avg_deep, avg_deep_allowed,
    CASE WHEN pair_size = 2 THEN (CASE WHEN pair_pos = 1 THEN lead(season_points) OVER q ELSE lag(season_points) OVER q END) END AS season_points_adv,
    CASE WHEN pair_size = 2 THEN (CASE WHEN pair_pos = 1 THEN lead(scored_goals_season) OVER q ELSE lag(scored_goals_season) OVER q END) END AS scored_goals_season_adv,
    CASE WHEN pair_size = 2 THEN (CASE WHEN pair_pos = 1 THEN lead(missed_goals_season) OVER q ELSE lag(missed_goals_season) OVER q END) END AS missed_goals_season_adv,
    CASE WHEN pair_size = 2 THEN (CASE WHEN pair_pos = 1 THEN lead(avg_ppda_att) OVER q ELSE lag(avg_ppda_att) OVER q END) END AS avg_ppda_att_adv,
    CASE WHEN pair_size = 2 THEN (CASE WHEN pair_pos = 1 THEN lead(avg_ppda_def) OVER q ELSE lag(avg_ppda_def) OVER q END) END AS avg_ppda_def_adv,
    CASE WHEN pair_size = 2 THEN (CASE WHEN pair_pos = 1 THEN lead(avg_ppda_allowed_att) OVER q ELSE lag(avg_ppda_allowed_att) OVER q END) END AS avg_ppda_allowed_att_adv,
    CASE WHEN pair_size = 2 THEN (CASE WHEN pair_pos = 1 THEN lead(avg_ppda_allowed_def) OVER q ELSE lag(avg_ppda_allowed_def) OVER q END) END AS avg_ppda_allowed_def_adv,
    CASE WHEN pair_size = 2 THEN (CASE WHEN pair_pos = 1 THEN lead(avg_deep) OVER q ELSE lag(avg_deep) OVER q END) END AS avg_deep_adv,
    CASE WHEN pair_size = 2 THEN (CASE WHEN pair_pos = 1 THEN lead(avg_deep_allowed) OVER q ELSE lag(avg_deep_allowed) OVER q END) END AS avg_deep_allowed_adv,
    CASE WHEN pair_size = 2 THEN (CASE WHEN pair_pos = 1 THEN lead(avgn_scored_goals) OVER q ELSE lag(avgn_scored_goals) OVER q END) END AS avgn_scored_goals_adv,
    CASE WHEN pair_size = 2 THEN (CASE WHEN pair_pos = 1 THEN lead(avgn_points) OVER q ELSE lag(avgn_points) OVER q END) END AS avgn_points_adv,
    CASE WHEN pair_size = 2 THEN (CASE WHEN pair_pos = 1 THEN lead(avgn_missed_goals) OVER q ELSE lag(avgn_missed_goals) OVER q END) END AS avgn_missed_goals_adv
FROM p
WINDOW q AS (PARTITION BY matchId ORDER BY team_id, h_a)
