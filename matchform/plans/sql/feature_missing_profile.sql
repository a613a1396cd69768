-- Missing values per team match column.
WITH f AS (
    SELECT source_path, h_a, xG, xGA, npxG, npxGA, deep, deep_allowed, scored, missed, xpts, result, date,
        wins, draws, loses, pts, npxGD, ppda.att AS ppda_att, ppda.def AS ppda_def,
        ppda_allowed.att AS ppda_allowed_att, ppda_allowed.def AS ppda_allowed_def
    FROM team_matches
),
u AS (
    SELECT 'source_path' AS "column", count(*) FILTER (WHERE source_path IS NULL) AS missing FROM f UNION ALL
    SELECT 'h_a', count(*) FILTER (WHERE h_a IS NULL) FROM f UNION ALL
    SELECT 'xG', count(*) FILTER (WHERE xG IS NULL OR isnan(xG)) FROM f UNION ALL
    SELECT 'xGA', count(*) FILTER (WHERE xGA IS NULL OR isnan(xGA)) FROM f UNION ALL
    SELECT 'npxG', count(*) FILTER (WHERE npxG IS NULL OR isnan(npxG)) FROM f UNION ALL
    SELECT 'npxGA', count(*) FILTER (WHERE npxGA IS NULL OR isnan(npxGA)) FROM f UNION ALL
    SELECT 'deep', count(*) FILTER (WHERE deep IS NULL OR isnan(deep)) FROM f UNION ALL
    SELECT 'deep_allowed', count(*) FILTER (WHERE deep_allowed IS NULL OR isnan(deep_allowed)) FROM f UNION ALL
    SELECT 'scored', count(*) FILTER (WHERE scored IS NULL) FROM f UNION ALL
    SELECT 'missed', count(*) FILTER (WHERE missed IS NULL) FROM f UNION ALL
    SELECT 'xpts', count(*) FILTER (WHERE xpts IS NULL OR isnan(xpts)) FROM f UNION ALL
    SELECT 'result', count(*) FILTER (WHERE result IS NULL) FROM f UNION ALL
    SELECT 'date', count(*) FILTER (WHERE date IS NULL) FROM f UNION ALL
    SELECT 'wins', count(*) FILTER (WHERE wins IS NULL) FROM f UNION ALL
    SELECT 'draws', count(*) FILTER (WHERE draws IS NULL) FROM f UNION ALL
    SELECT 'loses', count(*) FILTER (WHERE loses IS NULL) FROM f UNION ALL
    SELECT 'pts', count(*) FILTER (WHERE pts IS NULL) FROM f UNION ALL
    SELECT 'npxGD', count(*) FILTER (WHERE npxGD IS NULL OR isnan(npxGD)) FROM f UNION ALL
    SELECT 'ppda_att', count(*) FILTER (WHERE ppda_att IS NULL OR isnan(ppda_att)) FROM f UNION ALL
    SELECT 'ppda_def', count(*) FILTER (WHERE ppda_def IS NULL OR isnan(ppda_def)) FROM f UNION ALL
    SELECT 'ppda_allowed_att', count(*) FILTER (WHERE ppda_allowed_att IS NULL OR isnan(ppda_allowed_att)) FROM f UNION ALL
    SELECT 'ppda_allowed_def', count(*) FILTER (WHERE ppda_allowed_def IS NULL OR isnan(ppda_allowed_def)) FROM f
),
n AS (SELECT count(*) AS rows FROM team_matches)
SELECT "column", missing,
    round_even(100.0 * missing / rows, 2) AS missing_pct,
    CAST(row_number() OVER (ORDER BY missing DESC, "column") AS INTEGER) AS rank
FROM u, n
