-- Home and away roster players embedded in match pages.
WITH p AS (
    SELECT page_id, url,
        regexp_extract(html, '(?s)var\s+rostersData\s*=\s*JSON\.parse\(''(.*?)''\);', 1) AS raw
    FROM crawl_pages
    WHERE status = 200 AND html IS NOT NULL
      AND regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]+/match/([0-9]+)/?$')
      AND regexp_matches(html, '(?s)var\s+rostersData\s*=\s*JSON\.parse\(''(.*?)''\);')
),
d AS (
    SELECT page_id, url,
        CAST(array_to_string(list_transform(
            regexp_extract_all(raw, '\\x[0-9A-Fa-f]{2}|[^\\]+|\\'),
            lambda t: CASE WHEN regexp_matches(t, '^\\x[0-9A-Fa-f]{2}$') THEN chr(('0x' || substr(t, 3, 2))::INTEGER) ELSE t END
        ), '') AS JSON) AS j
    FROM p
),
s AS (
    SELECT page_id, url, j -> 'h' AS side FROM d WHERE (j -> 'h') IS NOT NULL AND json_type(j -> 'h') = 'OBJECT'
    UNION ALL
    SELECT page_id, url, j -> 'a' FROM d WHERE (j -> 'a') IS NOT NULL AND json_type(j -> 'a') = 'OBJECT'
),
r AS (
    SELECT page_id, url, side -> k AS r FROM s, unnest(json_keys(side)) AS u(k)
)
SELECT page_id,
    TRY_CAST(r ->> 'id' AS BIGINT) AS id,
    TRY_CAST(r ->> 'goals' AS INTEGER) AS goals,
    TRY_CAST(r ->> 'own_goals' AS INTEGER) AS own_goals,
    TRY_CAST(r ->> 'shots' AS INTEGER) AS shots,
    TRY_CAST(r ->> 'xG' AS DOUBLE) AS xG,
    TRY_CAST(r ->> 'time' AS INTEGER) AS time,
    TRY_CAST(r ->> 'player_id' AS BIGINT) AS player_id,
    TRY_CAST(r ->> 'team_id' AS BIGINT) AS team_id,
    r ->> 'position' AS position,
    r ->> 'player' AS player,
    r ->> 'h_a' AS h_a,
    TRY_CAST(r ->> 'yellow_card' AS INTEGER) AS yellow_card,
    TRY_CAST(r ->> 'red_card' AS INTEGER) AS red_card,
    TRY_CAST(r ->> 'roster_in' AS BIGINT) AS roster_in,
    TRY_CAST(r ->> 'roster_out' AS BIGINT) AS roster_out,
    TRY_CAST(r ->> 'key_passes' AS INTEGER) AS key_passes,
    TRY_CAST(r ->> 'assists' AS INTEGER) AS assists,
    TRY_CAST(r ->> 'xA' AS DOUBLE) AS xA,
    TRY_CAST(r ->> 'xGChain' AS DOUBLE) AS xGChain,
    TRY_CAST(r ->> 'xGBuildup' AS DOUBLE) AS xGBuildup,
    TRY_CAST(r ->> 'positionOrder' AS INTEGER) AS positionOrder,
    CAST(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]+/match/([0-9]+)/?$', 1) AS BIGINT) AS matchId
FROM r
