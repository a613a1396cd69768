-- Players listed in the home and away roster blocks of match pages.
WITH p AS (
    SELECT page_id,
        CAST(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]+/match/([0-9]+)/?$', 1) AS BIGINT) AS matchId,
        html
    FROM crawl_pages
    WHERE status = 200 AND html IS NOT NULL
      AND regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]+/match/([0-9]+)/?$')
),
b AS (
    SELECT page_id, matchId, 'h' AS side, regexp_extract(html, '(?s)<div class="roster roster-home">(.*?)</div>', 1) AS block FROM p
    UNION ALL
    SELECT page_id, matchId, 'a', regexp_extract(html, '(?s)<div class="roster roster-away">(.*?)</div>', 1) FROM p
),
l AS (
    SELECT page_id, matchId, side,
        regexp_extract_all(block, '(?s)<label class="player" data-id="([0-9]+)">\s*<span class="player-name">(.*?)</span>\s*<span class="player-position">(.*?)</span>\s*<span class="player-time">(.*?)</span>\s*</label>', 1) AS ids,
        regexp_extract_all(block, '(?s)<label class="player" data-id="([0-9]+)">\s*<span class="player-name">(.*?)</span>\s*<span class="player-position">(.*?)</span>\s*<span class="player-time">(.*?)</span>\s*</label>', 2) AS names,
        regexp_extract_all(block, '(?s)<label class="player" data-id="([0-9]+)">\s*<span class="player-name">(.*?)</span>\s*<span class="player-position">(.*?)</span>\s*<span class="player-time">(.*?)</span>\s*</label>', 3) AS positions,
        regexp_extract_all(block, '(?s)<label class="player" data-id="([0-9]+)">\s*<span class="player-name">(.*?)</span>\s*<span class="player-position">(.*?)</span>\s*<span class="player-time">(.*?)</span>\s*</label>', 4) AS times
    FROM b
),
u AS (
    SELECT page_id, matchId, side, ids, names, positions, times, unnest(range(1, len(ids) + 1)) AS slot FROM l
)
SELECT page_id, matchId, side,
    CAST(ids[slot] AS BIGINT) AS player_id,
    names[slot] AS player_name,
    positions[slot] AS position,
    TRY_CAST(NULLIF(regexp_extract(times[slot], '^\s*([0-9]+)', 1), '') AS INTEGER) AS minutes,
    CAST(slot AS INTEGER) AS slot
FROM u
