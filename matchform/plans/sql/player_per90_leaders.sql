-- Ten best goals plus assists per 90 minutes per season (900+ minutes).
WITH {roster_rows},
s AS (
    SELECT *, CAST(CASE WHEN month(match_date) >= 8 THEN year(match_date) ELSE year(match_date) - 1 END AS INTEGER) AS season
    FROM r_rows
),
p AS (
    SELECT season, player_id, CAST(sum(time) AS BIGINT) AS minutes,
        CAST(sum(goals) AS BIGINT) AS goals, CAST(sum(assists) AS BIGINT) AS assists
    FROM s GROUP BY season, player_id
),
q AS (
    SELECT *, 90.0 * (goals + assists) / minutes AS per90 FROM p WHERE minutes >= 900
),
r AS (
    SELECT *, CAST(rank() OVER (PARTITION BY season ORDER BY per90 DESC) AS INTEGER) AS rank FROM q
)
SELECT season, player_id, minutes, goals, assists, per90, rank FROM r WHERE rank <= 10
