-- Accuracy of always predicting the most common training outcome.
WITH {feature_table},
ex AS (
    SELECT season, CAST(CASE WHEN pts > 2 THEN 2 ELSE pts END AS INTEGER) AS label
    FROM ft
    WHERE avgn_points IS NOT NULL AND avgn_scored_goals IS NOT NULL AND avgn_missed_goals IS NOT NULL
      AND avgn_points_adv IS NOT NULL AND avgn_scored_goals_adv IS NOT NULL AND avgn_missed_goals_adv IS NOT NULL
      AND pts IS NOT NULL
),
c AS (
    SELECT label, count(*) FILTER (WHERE season <= 2019) AS tr, count(*) FILTER (WHERE season > 2019) AS te
    FROM ex GROUP BY label
),
best AS (SELECT label, tr, te FROM c ORDER BY tr DESC, label ASC LIMIT 1)
SELECT CAST(b.label AS INTEGER) AS majority_label,
    CAST((SELECT sum(tr) FROM c) AS BIGINT) AS train_rows,
    CAST((SELECT sum(te) FROM c) AS BIGINT) AS test_rows,
    b.tr / (SELECT sum(tr) FROM c) AS train_acc,
    b.te / (SELECT sum(te) FROM c) AS test_acc
FROM best b
