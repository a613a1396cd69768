-- Season totals of both sides, one slot for each side and season, and the goals scored.
WITH {feature_table},
c AS (SELECT list_sort(list(DISTINCT h_a)) AS sides, list_sort(list(DISTINCT season)) AS seasons FROM ft)
SELECT team_id, datetime, matchId,
    list_concat(
        [CAST(x AS DOUBLE) FOR x IN [season_points, scored_goals_season, missed_goals_season,
                                     season_points_adv, scored_goals_season_adv, missed_goals_season_adv]],
        list_transform(list_filter(sides, lambda s: s IS NOT NULL), lambda s: CASE WHEN h_a = s THEN 1.0 ELSE 0.0 END),
        list_transform(list_filter(seasons, lambda s: s IS NOT NULL), lambda s: CASE WHEN season = s THEN 1.0 ELSE 0.0 END)
    ) AS features,
    CAST(scored AS DOUBLE) AS target
FROM ft, c
WHERE season_points IS NOT NULL AND scored_goals_season IS NOT NULL AND missed_goals_season IS NOT NULL
  AND season_points_adv IS NOT NULL AND scored_goals_season_adv IS NOT NULL AND missed_goals_season_adv IS NOT NULL
