-- Form features imputed with fit-season means, min-max scaled, side one-hot encoded.
WITH {feature_table},
fit AS (SELECT * FROM ft WHERE season <= 2019),
s AS (
    SELECT
        avg(avgn_points) AS m1, min(avgn_points) AS l1, max(avgn_points) AS h1,
        avg(avgn_scored_goals) AS m2, min(avgn_scored_goals) AS l2, max(avgn_scored_goals) AS h2,
        avg(avgn_missed_goals) AS m3, min(avgn_missed_goals) AS l3, max(avgn_missed_goals) AS h3,
        avg(avgn_points_adv) AS m4, min(avgn_points_adv) AS l4, max(avgn_points_adv) AS h4,
        avg(avgn_scored_goals_adv) AS m5, min(avgn_scored_goals_adv) AS l5, max(avgn_scored_goals_adv) AS h5,
        avg(avgn_missed_goals_adv) AS m6, min(avgn_missed_goals_adv) AS l6, max(avgn_missed_goals_adv) AS h6,
        list_sort(list(DISTINCT coalesce(h_a, 'missing'))) AS cats
    FROM fit
)
SELECT ft.team_id, ft.datetime, ft.matchId, ft.season,
    CASE WHEN ft.season <= 2019 THEN 'fit' ELSE 'apply' END AS role,
    list_concat([
        CASE WHEN h1 = l1 THEN 0.0 ELSE (coalesce(avgn_points, m1) - l1) / (h1 - l1) END,
        CASE WHEN h2 = l2 THEN 0.0 ELSE (coalesce(avgn_scored_goals, m2) - l2) / (h2 - l2) END,
        CASE WHEN h3 = l3 THEN 0.0 ELSE (coalesce(avgn_missed_goals, m3) - l3) / (h3 - l3) END,
        CASE WHEN h4 = l4 THEN 0.0 ELSE (coalesce(avgn_points_adv, m4) - l4) / (h4 - l4) END,
        CASE WHEN h5 = l5 THEN 0.0 ELSE (coalesce(avgn_scored_goals_adv, m5) - l5) / (h5 - l5) END,
        CASE WHEN h6 = l6 THEN 0.0 ELSE (coalesce(avgn_missed_goals_adv, m6) - l6) / (h6 - l6) END
    ], list_transform(cats, lambda c: CASE WHEN coalesce(ft.h_a, 'missing') = c THEN 1.0 ELSE 0.0 END)) AS features
FROM ft, s
