-- League page rows whose (team_id, date) is not in the stored history, one per key.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS k
        FROM crawl_pages
        WHERE status = 200 AND html IS NOT NULL
          AND regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]+/league/([^/?#]+)/([0-9]+)/?$')
    ) WHERE k = 1
),
p AS (
    SELECT page_id, url,
        regexp_extract(html, '(?s)var\s+teamsData\s*=\s*JSON\.parse\(''(.*?)''\);', 1) AS raw
    FROM latest
    WHERE regexp_matches(html, '(?s)var\s+teamsData\s*=\s*JSON\.parse\(''(.*?)''\);')
),
d AS (
    SELECT page_id, url,
        CAST(array_to_string(list_transform(
            regexp_extract_all(raw, '\\x[0-9A-Fa-f]{2}|[^\\]+|\\'),
            lambda t: CASE WHEN regexp_matches(t, '^\\x[0-9A-Fa-f]{2}$') THEN chr(('0x' || substr(t, 3, 2))::INTEGER) ELSE t END
        ), '') AS JSON) AS j
    FROM p
),
t AS (
    SELECT page_id, url, j -> k AS team FROM d, unnest(json_keys(j)) AS u(k)
),
m AS (
    SELECT page_id, url, team ->> 'id' AS tid, team ->> 'title' AS title,
        unnest(CAST(team -> 'history' AS JSON[])) AS r
    FROM t
),
rows AS (
SELECT page_id,
    TRY_CAST(tid AS BIGINT) AS team_id,
    title AS team,
    url_decode(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]+/league/([^/?#]+)/([0-9]+)/?$', 1)) AS league,
    CAST(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]+/league/([^/?#]+)/([0-9]+)/?$', 2) AS INTEGER) AS season,
    r ->> 'h_a' AS h_a,
    TRY_CAST(r ->> 'xG' AS DOUBLE) AS xG, TRY_CAST(r ->> 'xGA' AS DOUBLE) AS xGA,
    TRY_CAST(r ->> 'npxG' AS DOUBLE) AS npxG, TRY_CAST(r ->> 'npxGA' AS DOUBLE) AS npxGA,
    TRY_CAST(r ->> 'deep' AS DOUBLE) AS deep, TRY_CAST(r ->> 'deep_allowed' AS DOUBLE) AS deep_allowed,
    TRY_CAST(r ->> 'scored' AS INTEGER) AS scored, TRY_CAST(r ->> 'missed' AS INTEGER) AS missed,
    TRY_CAST(r ->> 'xpts' AS DOUBLE) AS xpts, r ->> 'result' AS result, r ->> 'date' AS date,
    TRY_CAST(r ->> 'wins' AS INTEGER) AS wins, TRY_CAST(r ->> 'draws' AS INTEGER) AS draws,
    TRY_CAST(r ->> 'loses' AS INTEGER) AS loses, TRY_CAST(r ->> 'pts' AS INTEGER) AS pts,
    TRY_CAST(r ->> 'npxGD' AS DOUBLE) AS npxGD,
    TRY_CAST(r -> 'ppda' ->> 'att' AS DOUBLE) AS ppda_att, TRY_CAST(r -> 'ppda' ->> 'def' AS DOUBLE) AS ppda_def,
    TRY_CAST(r -> 'ppda_allowed' ->> 'att' AS DOUBLE) AS ppda_allowed_att,
    TRY_CAST(r -> 'ppda_allowed' ->> 'def' AS DOUBLE) AS ppda_allowed_def
FROM m

),
stored AS (
    SELECT DISTINCT TRY_CAST(regexp_extract(source_path, '([0-9]+)-[^/]*\.csv$', 1) AS BIGINT) AS team_id, date
    FROM team_matches
),
fresh AS (
    SELECT r.*, row_number() OVER (PARTITION BY r.team_id, r.date ORDER BY r.page_id DESC) AS kk
    FROM rows r ANTI JOIN stored s ON r.team_id = s.team_id AND r.date = s.date
)
SELECT team_id, team, league, season, h_a, xG, xGA, npxG, npxGA, deep, deep_allowed, scored, missed, xpts,
    result, date, wins, draws, loses, pts, npxGD, ppda_att, ppda_def, ppda_allowed_att, ppda_allowed_def
FROM fresh WHERE kk = 1
