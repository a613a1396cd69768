-- Cross-entropy and accuracy of the example win model per league and season.
WITH {team_rows},
p AS (
    SELECT league, season, wins,
        greatest(1e-15, least(1 - 1e-15, 1 / (1 + exp(-(-2.2 + 0.9 * npxG + 0.05 * deep + CASE WHEN h_a = 'h' THEN 0.3 ELSE 0 END))))) AS p
    FROM teams WHERE deep IS NOT NULL AND npxG IS NOT NULL
)
SELECT league, season, count(*) AS rows,
    avg(-wins * ln(p) - (1 - wins) * ln(1 - p)) AS cost,
    avg(CASE WHEN (wins = 1) = (p >= 0.5) THEN 1.0 ELSE 0.0 END) AS accuracy
FROM p GROUP BY league, season
