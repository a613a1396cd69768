-- Model rows of the recent-form preset.
WITH {feature_table}
SELECT team_id, datetime, matchId, league, season,
    avgn_points, avgn_scored_goals, avgn_missed_goals,
    avgn_points_adv, avgn_scored_goals_adv, avgn_missed_goals_adv,
    CAST(CASE WHEN h_a = 'a' THEN 1 ELSE 0 END AS INTEGER) AS h_a_a,
    CAST(CASE WHEN h_a = 'h' THEN 1 ELSE 0 END AS INTEGER) AS h_a_h,
    CAST(CASE WHEN pts > 2 THEN 2 ELSE pts END AS INTEGER) AS label
FROM ft
WHERE avgn_points IS NOT NULL AND avgn_scored_goals IS NOT NULL AND avgn_missed_goals IS NOT NULL
  AND avgn_points_adv IS NOT NULL AND avgn_scored_goals_adv IS NOT NULL AND avgn_missed_goals_adv IS NOT NULL
