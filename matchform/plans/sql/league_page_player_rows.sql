-- Player season records embedded in league pages.
WITH p AS (
    SELECT page_id, url,
        regexp_extract(html, '(?s)var\s+playersData\s*=\s*JSON\.parse\(''(.*?)''\);', 1) AS raw
    FROM crawl_pages
    WHERE status = 200 AND html IS NOT NULL
      AND regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]+/league/([^/?#]+)/([0-9]+)/?$')
      AND regexp_matches(html, '(?s)var\s+playersData\s*=\s*JSON\.parse\(''(.*?)''\);')
),
d AS (
    SELECT page_id, url,
        CAST(array_to_string(list_transform(
            regexp_extract_all(raw, '\\x[0-9A-Fa-f]{2}|[^\\]+|\\'),
            lambda t: CASE WHEN regexp_matches(t, '^\\x[0-9A-Fa-f]{2}$') THEN chr(('0x' || substr(t, 3, 2))::INTEGER) ELSE t END
        ), '') AS JSON) AS j
    FROM p
),
r AS (
    SELECT page_id, url, unnest(CAST(j AS JSON[])) AS r FROM d
)
SELECT page_id,
    url_decode(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]+/league/([^/?#]+)/([0-9]+)/?$', 1)) AS league,
    CAST(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]+/league/([^/?#]+)/([0-9]+)/?$', 2) AS INTEGER) AS season,
    TRY_CAST(r ->> 'id' AS BIGINT) AS id,
    r ->> 'player_name' AS player_name,
    TRY_CAST(r ->> 'games' AS INTEGER) AS games,
    TRY_CAST(r ->> 'time' AS INTEGER) AS time,
    TRY_CAST(r ->> 'goals' AS INTEGER) AS goals,
    TRY_CAST(r ->> 'xG' AS DOUBLE) AS xG,
    TRY_CAST(r ->> 'assists' AS INTEGER) AS assists,
    TRY_CAST(r ->> 'xA' AS DOUBLE) AS xA,
    TRY_CAST(r ->> 'shots' AS INTEGER) AS shots,
    TRY_CAST(r ->> 'key_passes' AS INTEGER) AS key_passes,
    TRY_CAST(r ->> 'yellow_cards' AS INTEGER) AS yellow_cards,
    TRY_CAST(r ->> 'red_cards' AS INTEGER) AS red_cards,
    r ->> 'position' AS position,
    r ->> 'team_title' AS team_title,
    TRY_CAST(r ->> 'npg' AS INTEGER) AS npg,
    TRY_CAST(r ->> 'npxG' AS DOUBLE) AS npxG,
    TRY_CAST(r ->> 'xGChain' AS DOUBLE) AS xGChain,
    TRY_CAST(r ->> 'xGBuildup' AS DOUBLE) AS xGBuildup
FROM r
