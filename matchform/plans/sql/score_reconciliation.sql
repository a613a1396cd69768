-- Matches whose score disagrees with player goals, or without a home history row.
WITH {team_rows}, {roster_rows},
m AS (
    SELECT matchId, max(homeScore) AS homeScore, max(awayScore) AS awayScore,
        CAST(coalesce(sum(goals) FILTER (WHERE h_a = 'h'), 0) + coalesce(sum(own_goals) FILTER (WHERE h_a = 'a'), 0) AS BIGINT) AS roster_home_goals,
        CAST(coalesce(sum(goals) FILTER (WHERE h_a = 'a'), 0) + coalesce(sum(own_goals) FILTER (WHERE h_a = 'h'), 0) AS BIGINT) AS roster_away_goals,
        max(team_id) FILTER (WHERE h_a = 'h') AS home, min(match_date) AS day
    FROM r_rows GROUP BY matchId
),
r AS (
    SELECT m.*, list_sort(list_filter([
        CASE WHEN homeScore <> roster_home_goals OR awayScore <> roster_away_goals THEN 'score_mismatch' END,
        CASE WHEN NOT EXISTS (SELECT 1 FROM teams t WHERE t.team_id = m.home AND t.h_a = 'h' AND t.match_date = m.day)
             THEN 'no_history' END
    ], lambda x: x IS NOT NULL)) AS reasons
    FROM m
)
SELECT matchId, homeScore, awayScore, roster_home_goals, roster_away_goals, reasons FROM r WHERE len(reasons) > 0
