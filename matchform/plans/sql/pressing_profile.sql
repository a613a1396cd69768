-- Season passes per defensive action, own and conceded, ranked in the league.
WITH {team_rows},
structs AS (
    SELECT league, season, team_id,
        CASE WHEN has_ppda THEN 1 ELSE 0 END AS has_own,
        ppda_att, ppda_def, ppda_allowed_att, ppda_allowed_def
    FROM teams
),
agg AS (
    SELECT league, season, team_id,
        CAST(sum(has_own) AS BIGINT) AS rows_with_ppda,
        sum(ppda_att) AS att, sum(ppda_def) AS def,
        sum(ppda_allowed_att) AS a_att, sum(ppda_allowed_def) AS a_def
    FROM structs GROUP BY league, season, team_id
),
r AS (
    SELECT league, season, team_id, rows_with_ppda,
        CASE WHEN def <> 0 THEN att / def END AS ppda,
        CASE WHEN a_def <> 0 THEN a_att / a_def END AS ppda_allowed
    FROM agg
)
SELECT *, CAST(row_number() OVER (PARTITION BY league, season ORDER BY ppda ASC NULLS LAST, team_id) AS INTEGER) AS press_rank
FROM r
