r_rows AS (
    SELECT *,
        CASE WHEN regexp_matches(date, '^(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [1-9][0-9]? [0-9]{4}$')
             THEN CAST(try_strptime(date, '%b %d %Y') AS DATE) END AS match_date
    FROM (SELECT DISTINCT * FROM rosters)
),
r_days AS (
    SELECT matchId, min(match_date) AS match_day FROM r_rows GROUP BY matchId
),
r_ids AS (
    SELECT r.team_id, d.match_day AS match_date, max(r.matchId) AS matchId
    FROM (SELECT DISTINCT matchId, team_id FROM r_rows) r JOIN r_days d USING (matchId)
    WHERE d.match_day IS NOT NULL
    GROUP BY r.team_id, d.match_day
)
