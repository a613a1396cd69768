-- Per-league fit of the example linear goals model.
WITH {team_rows},
g AS (
    SELECT league, scored,
        0.25 + 0.03125 * deep - 0.001953125 * ppda_att + 0.015625 * ppda_def + 0.875 * npxG
            - 0.0625 * (CASE WHEN h_a = 'a' THEN 1 ELSE 0 END) + 0.0625 * (CASE WHEN h_a = 'h' THEN 1 ELSE 0 END) AS predicted
    FROM teams
    WHERE deep IS NOT NULL AND ppda_att IS NOT NULL AND ppda_def IS NOT NULL AND npxG IS NOT NULL AND scored IS NOT NULL
)
SELECT league, count(*) AS rows,
    CASE WHEN var_pop(scored) > 0 THEN 1 - sum((scored - predicted) * (scored - predicted)) / (var_pop(scored) * count(*)) END AS r2
FROM g GROUP BY league
