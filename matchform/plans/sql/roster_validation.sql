-- Roster rows that repeat or break basic rules.
WITH c AS (SELECT id, count(*) AS copies FROM rosters GROUP BY id),
d AS (SELECT DISTINCT * FROM rosters),
ids AS (SELECT DISTINCT matchId, id FROM d),
r AS (
    SELECT d.id, d.matchId, c.copies, list_sort(list_filter([
        CASE WHEN c.copies > 1 THEN 'duplicate' END,
        CASE WHEN NOT coalesce(regexp_matches(d.date, '^(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [1-9][0-9]? [0-9]{4}$')
                  AND try_strptime(d.date, '%b %d %Y') IS NOT NULL, false) THEN 'bad_date' END,
        CASE WHEN NOT coalesce(d.h_a IN ('h', 'a'), false) THEN 'bad_side' END,
        CASE WHEN d.time < 0 OR d.time > 130 THEN 'bad_minutes' END,
        CASE WHEN d.goals > d.shots THEN 'goals_over_shots' END,
        CASE WHEN NOT coalesce(d.position IN ('GK', 'DR', 'DC', 'DL', 'DMR', 'DMC', 'DML', 'MR', 'MC', 'ML',
                                              'AMR', 'AMC', 'AML', 'FWR', 'FW', 'FWL', 'Sub'), false) THEN 'unknown_position' END,
        CASE WHEN (d.roster_in <> 0 AND NOT EXISTS (SELECT 1 FROM ids i WHERE i.matchId = d.matchId AND i.id = d.roster_in))
               OR (d.roster_out <> 0 AND NOT EXISTS (SELECT 1 FROM ids i WHERE i.matchId = d.matchId AND i.id = d.roster_out))
             THEN 'dangling_substitution' END
    ], lambda x: x IS NOT NULL)) AS reasons
    FROM d JOIN c USING (id)
)
SELECT id, matchId, copies, reasons FROM r WHERE len(reasons) > 0
