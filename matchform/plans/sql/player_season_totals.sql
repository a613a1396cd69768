-- Season totals per player and team from distinct roster rows.
WITH {roster_rows},
s AS (
    SELECT *, CAST(CASE WHEN month(match_date) >= 8 THEN year(match_date) ELSE year(match_date) - 1 END AS INTEGER) AS season
    FROM r_rows
)
SELECT player_id, team_id, season,
    count(*) AS appearances,
    count(CASE WHEN positionOrder <> 17 THEN 1 END) AS starts,
    CAST(sum(time) AS BIGINT) AS minutes, CAST(sum(goals) AS BIGINT) AS goals,
    CAST(sum(own_goals) AS BIGINT) AS own_goals, CAST(sum(assists) AS BIGINT) AS assists,
    CAST(sum(shots) AS BIGINT) AS shots, CAST(sum(key_passes) AS BIGINT) AS key_passes,
    coalesce(sum(xG), 0.0) AS xG, coalesce(sum(xA), 0.0) AS xA,
    CAST(sum(yellow_card) AS BIGINT) AS yellow_cards, CAST(sum(red_card) AS BIGINT) AS red_cards
FROM s GROUP BY player_id, team_id, season
