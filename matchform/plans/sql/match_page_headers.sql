-- Date, team names and score from the header and breadcrumb of match pages.
WITH p AS (
    SELECT page_id,
        CAST(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]+/match/([0-9]+)/?$', 1) AS BIGINT) AS matchId,
        regexp_extract(html, '(?s)<div class="header-wrapper">(.*?)</div>', 1) AS head,
        regexp_extract(html, '(?s)<ul class="breadcrumb">(.*?)</ul>', 1) AS crumbs
    FROM crawl_pages
    WHERE status = 200 AND html IS NOT NULL
      AND regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]+/match/([0-9]+)/?$')
      AND regexp_matches(html, '(?s)<div class="header-wrapper">(.*?)</div>')
),
q AS (
    SELECT page_id, matchId,
        trim(regexp_replace(regexp_extract_all(crumbs, '(?s)<li[^>]*>(.*?)</li>', 1)[-1], '<[^>]*>', '', 'g')) AS day,
        trim(regexp_replace(regexp_extract(head, '(?s)<span[^>]*>(.*?)</span>', 1), '<[^>]*>', '', 'g')) AS score,
        regexp_extract_all(head, '(?s)<a[^>]*>(.*?)</a>', 1) AS links
    FROM p
)
SELECT page_id, matchId,
    CAST(try_strptime(day, '%b %d %Y') AS DATE) AS match_date,
    trim(regexp_replace(links[1], '<[^>]*>', '', 'g')) AS home_team,
    trim(regexp_replace(links[2], '<[^>]*>', '', 'g')) AS away_team,
    CASE WHEN regexp_matches(regexp_extract(score, '^\s*(\S+)\s*-\s*(\S+)\s*$', 1), '^[0-9]+$')
         THEN TRY_CAST(regexp_extract(score, '^\s*(\S+)\s*-\s*(\S+)\s*$', 1) AS INTEGER) END AS home_goals,
    CASE WHEN regexp_matches(regexp_extract(score, '^\s*(\S+)\s*-\s*(\S+)\s*$', 2), '^[0-9]+$')
         THEN TRY_CAST(regexp_extract(score, '^\s*(\S+)\s*-\s*(\S+)\s*$', 2) AS INTEGER) END AS away_goals
FROM q
