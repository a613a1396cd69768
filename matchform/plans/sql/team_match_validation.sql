-- Team rows stored more than once or with contradicting fields.
WITH d AS (
    SELECT source_path, h_a, xG, xGA, npxG, npxGA, deep, deep_allowed, scored, missed, xpts, result, date,
        wins, draws, loses, pts, npxGD, ppda, ppda_allowed, count(*) AS copies
    FROM team_matches GROUP BY ALL
),
r AS (
    SELECT *, list_sort(list_filter([
        CASE WHEN copies > 1 THEN 'duplicate' END,
        CASE WHEN NOT coalesce(regexp_matches(string_split(source_path, '/')[-1], '^[0-9]+-.+\.csv$'), false) THEN 'bad_path' END,
        CASE WHEN NOT coalesce(regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                  AND try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) THEN 'bad_date' END,
        CASE WHEN NOT coalesce(h_a IN ('h', 'a'), false) THEN 'bad_side' END,
        CASE WHEN NOT coalesce(result = CASE WHEN scored > missed THEN 'w' WHEN scored = missed THEN 'd' WHEN scored < missed THEN 'l' END, false) THEN 'result_mismatch' END,
        CASE WHEN NOT coalesce(pts = CASE WHEN scored > missed THEN 3 WHEN scored = missed THEN 1 WHEN scored < missed THEN 0 END, false) THEN 'points_mismatch' END,
        CASE WHEN NOT coalesce(
            wins = CASE WHEN scored > missed THEN 1 WHEN scored = missed THEN 0 WHEN scored < missed THEN 0 END
            AND draws = CASE WHEN scored > missed THEN 0 WHEN scored = missed THEN 1 WHEN scored < missed THEN 0 END
            AND loses = CASE WHEN scored > missed THEN 0 WHEN scored = missed THEN 0 WHEN scored < missed THEN 1 END, false) THEN 'flags_mismatch' END
    ], lambda x: x IS NOT NULL)) AS reasons
    FROM d
)
SELECT source_path, date, h_a, scored, missed, copies, reasons FROM r WHERE len(reasons) > 0
