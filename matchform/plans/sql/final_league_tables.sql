-- Final table of each league season.
WITH {team_rows},
agg AS (
    SELECT league, season, team_id, max(team) AS team,
        CAST(count(*) AS INTEGER) AS played,
        CAST(sum(CASE WHEN scored > missed THEN 1 ELSE 0 END) AS INTEGER) AS wins,
        CAST(sum(CASE WHEN scored = missed THEN 1 ELSE 0 END) AS INTEGER) AS draws,
        CAST(sum(CASE WHEN scored < missed THEN 1 ELSE 0 END) AS INTEGER) AS losses,
        CAST(sum(scored) AS BIGINT) AS goals_for,
        CAST(sum(missed) AS BIGINT) AS goals_against,
        CAST(sum(pts) AS BIGINT) AS points,
        coalesce(sum(xG), 0.0) AS xg_for,
        coalesce(sum(xGA), 0.0) AS xg_against,
        coalesce(sum(xpts), 0.0) AS xpts_total
    FROM teams GROUP BY league, season, team_id
)
SELECT *, CAST(row_number() OVER (PARTITION BY league, season
    ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC, team_id) AS INTEGER) AS rank
FROM agg
