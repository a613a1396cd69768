t_raw AS (
    SELECT DISTINCT * FROM team_matches
),
t_parsed AS (
    SELECT
        TRY_CAST(regexp_extract(source_path, '^(?:.*/)?([^/]+)/([0-9]+)-([^/]+)\.csv$', 2) AS BIGINT) AS team_id,
        NULLIF(regexp_extract(source_path, '^(?:.*/)?([^/]+)/([0-9]+)-([^/]+)\.csv$', 3), '') AS team,
        NULLIF(regexp_extract(source_path, '^(?:.*/)?([^/]+)/([0-9]+)-([^/]+)\.csv$', 1), '') AS league,
        CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
             THEN CAST(try_strptime(date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS datetime,
        h_a, xG, xGA, npxG, npxGA, deep, deep_allowed, scored, missed, xpts, result, date,
        wins, draws, loses, pts, npxGD,
        ppda.att AS ppda_att, ppda.def AS ppda_def,
        ppda_allowed.att AS ppda_allowed_att, ppda_allowed.def AS ppda_allowed_def,
        ppda IS NOT NULL AS has_ppda, ppda_allowed IS NOT NULL AS has_ppda_allowed
    FROM t_raw
),
teams AS (
    SELECT *,
        CAST(datetime AS DATE) AS match_date,
        CAST(CASE WHEN month(datetime) >= 8 THEN year(datetime) ELSE year(datetime) - 1 END AS INTEGER) AS season,
        CAST(CASE WHEN h_a = 'h' THEN 1 ELSE 0 END AS INTEGER) AS h_a_boolean
    FROM t_parsed
    WHERE team_id IS NOT NULL AND datetime IS NOT NULL
)
