-- Per url: latest fetch, number of fetches, whether any fetch succeeded.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS k,
        count(*) OVER (PARTITION BY url) AS fetches,
        bool_or(status = 200) OVER (PARTITION BY url) AS ok
    FROM crawl_pages
)
SELECT url,
    CASE WHEN regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]+(/[^?#]*)', 1) LIKE '/league/%' THEN 'league'
         WHEN regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]+(/[^?#]*)', 1) LIKE '/match/%' THEN 'match'
         ELSE 'other' END AS kind,
    page_id AS latest_page_id, status AS latest_status, fetches, ok
FROM r WHERE k = 1
