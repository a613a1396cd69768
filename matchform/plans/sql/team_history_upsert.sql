-- Insert and update actions from league page rows against the stored history.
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
{team_rows},
page AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY team_id, date ORDER BY page_id DESC) AS kk FROM rows) WHERE kk = 1
),
per_key AS (
    SELECT p.team_id, p.date,
        bool_or(s.team_id IS NOT NULL) AS stored,
        bool_or(s.team_id IS NOT NULL AND p.h_a IS NOT DISTINCT FROM s.h_a
        AND p.xG IS NOT DISTINCT FROM s.xG
        AND p.xGA IS NOT DISTINCT FROM s.xGA
        AND p.npxG IS NOT DISTINCT FROM s.npxG
        AND p.npxGA IS NOT DISTINCT FROM s.npxGA
        AND p.deep IS NOT DISTINCT FROM s.deep
        AND p.deep_allowed IS NOT DISTINCT FROM s.deep_allowed
        AND p.scored IS NOT DISTINCT FROM s.scored
        AND p.missed IS NOT DISTINCT FROM s.missed
        AND p.xpts IS NOT DISTINCT FROM s.xpts
        AND p.result IS NOT DISTINCT FROM s.result
        AND p.wins IS NOT DISTINCT FROM s.wins
        AND p.draws IS NOT DISTINCT FROM s.draws
        AND p.loses IS NOT DISTINCT FROM s.loses
        AND p.pts IS NOT DISTINCT FROM s.pts
        AND p.npxGD IS NOT DISTINCT FROM s.npxGD
        AND p.ppda_att IS NOT DISTINCT FROM s.ppda_att
        AND p.ppda_def IS NOT DISTINCT FROM s.ppda_def
        AND p.ppda_allowed_att IS NOT DISTINCT FROM s.ppda_allowed_att
        AND p.ppda_allowed_def IS NOT DISTINCT FROM s.ppda_allowed_def) AS equal
    FROM page p LEFT JOIN teams s ON p.team_id = s.team_id AND p.date = s.date
    GROUP BY p.team_id, p.date
)
SELECT CASE WHEN NOT k.stored THEN 'insert' ELSE 'update' END AS action,
    p.team_id, p.date, p.league, p.season, p.h_a, p.xG, p.xGA, p.npxG, p.npxGA, p.deep, p.deep_allowed, p.scored, p.missed, p.xpts, p.result, p.wins, p.draws, p.loses, p.pts, p.npxGD, p.ppda_att, p.ppda_def, p.ppda_allowed_att, p.ppda_allowed_def
FROM per_key k JOIN page p ON p.team_id = k.team_id AND p.date = k.date
WHERE NOT k.stored OR NOT k.equal
