-- Each team's five most recent matches.
WITH {team_rows},
r AS (
    SELECT team_id, team, datetime, h_a, scored, missed, result,
        CAST(rank() OVER (PARTITION BY team_id ORDER BY datetime DESC) AS INTEGER) AS recency
    FROM teams
)
SELECT * FROM r WHERE recency <= 5
