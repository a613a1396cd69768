-- Decoded text assigned to teamsData in each fetched page that holds it.
WITH p AS (
    SELECT page_id, url,
        regexp_extract(html, '(?s)var\s+teamsData\s*=\s*JSON\.parse\(''(.*?)''\);', 1) AS raw
    FROM crawl_pages
    WHERE html IS NOT NULL AND regexp_matches(html, '(?s)var\s+teamsData\s*=\s*JSON\.parse\(''(.*?)''\);')
)
SELECT page_id, url,
    array_to_string(list_transform(
        regexp_extract_all(raw, '\\x[0-9A-Fa-f]{2}|[^\\]+|\\'),
        lambda t: CASE WHEN regexp_matches(t, '^\\x[0-9A-Fa-f]{2}$') THEN chr(('0x' || substr(t, 3, 2))::INTEGER) ELSE t END
    ), '') AS payload
FROM p
