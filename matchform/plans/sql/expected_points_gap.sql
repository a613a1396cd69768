-- Points against expected points per team season, ranked by over-performance.
WITH {team_rows},
agg AS (
    SELECT league, season, team_id, max(team) AS team, CAST(count(*) AS INTEGER) AS played,
        CAST(sum(pts) AS BIGINT) AS points, coalesce(sum(xpts), 0.0) AS xpts
    FROM teams GROUP BY league, season, team_id
)
SELECT league, season, team_id, team, played, points, xpts, points - xpts AS gap,
    (points - xpts) / played AS gap_per_match,
    CAST(row_number() OVER (PARTITION BY league, season ORDER BY points - xpts DESC, team_id) AS INTEGER) AS gap_rank
FROM agg
