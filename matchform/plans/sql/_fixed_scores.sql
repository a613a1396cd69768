ex AS (
    SELECT team_id, datetime, matchId, league, season,
        avgn_points AS x1, avgn_scored_goals AS x2, avgn_missed_goals AS x3,
        avgn_points_adv AS x4, avgn_scored_goals_adv AS x5, avgn_missed_goals_adv AS x6,
        CAST(CASE WHEN h_a = 'a' THEN 1 ELSE 0 END AS DOUBLE) AS x7,
        CAST(CASE WHEN h_a = 'h' THEN 1 ELSE 0 END AS DOUBLE) AS x8,
        CAST(CASE WHEN pts > 2 THEN 2 ELSE pts END AS INTEGER) AS label
    FROM ft
    WHERE avgn_points IS NOT NULL AND avgn_scored_goals IS NOT NULL AND avgn_missed_goals IS NOT NULL
      AND avgn_points_adv IS NOT NULL AND avgn_scored_goals_adv IS NOT NULL AND avgn_missed_goals_adv IS NOT NULL
),
hid AS (
    SELECT *,
        greatest(0.125 + 0.5 * x1 + 0.25 * x2 - 0.375 * x3 - 0.5 * x4 - 0.25 * x5 + 0.375 * x6 + 0.125 * x7 + 0.25 * x8, 0.0) AS h1,
        greatest(0.125 - 0.5 * x1 - 0.25 * x2 + 0.375 * x3 + 0.5 * x4 + 0.25 * x5 - 0.375 * x6 + 0.25 * x7 + 0.125 * x8, 0.0) AS h2,
        greatest(0.5 + 0.125 * x1 + 0.125 * x2 + 0.125 * x3 + 0.125 * x4 + 0.125 * x5 + 0.125 * x6 + 0.375 * x7 + 0.375 * x8, 0.0) AS h3
    FROM ex
),
sc AS (
    SELECT *,
        0.0 - 1.0 * h1 + 1.0 * h2 + 0.25 * h3 AS s0,
        0.125 + 0.0 * h1 + 0.0 * h2 + 0.5 * h3 AS s1,
        0.0 + 1.0 * h1 - 1.0 * h2 + 0.25 * h3 AS s2
    FROM hid
),
pr AS (
    SELECT *, CAST(CASE WHEN s0 >= s1 AND s0 >= s2 THEN 0 WHEN s1 >= s2 THEN 1 ELSE 2 END AS INTEGER) AS predicted
    FROM sc
)
