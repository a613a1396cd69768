-- League season pages of the stored leagues and seasons, and the next 999 match ids, not yet fetched.
WITH {team_rows},
lg AS (SELECT DISTINCT league FROM teams),
ss AS (SELECT DISTINCT season FROM teams),
top AS (SELECT coalesce(max(matchId), 0) AS m FROM rosters),
urls AS (
    SELECT 'https://stats.example/league/' || url_encode(league) || '/' || CAST(season AS VARCHAR) AS url,
        'league' AS kind, CAST(season AS BIGINT) AS target
    FROM lg, ss
    UNION ALL
    SELECT 'https://stats.example/match/' || CAST(n AS VARCHAR), 'match', n
    FROM top, range(top.m + 1, top.m + 1000) AS r(n)
)
SELECT url, kind, target FROM urls
WHERE url NOT IN (SELECT url FROM crawl_pages WHERE status = 200)
