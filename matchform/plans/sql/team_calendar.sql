-- Played and upcoming matches of every team, with days since its latest strictly earlier kick-off.
WITH {team_rows},
calendar AS (
    SELECT team_id, team, league, season, datetime AS kickoff, h_a, CAST(NULL AS BIGINT) AS fixture_id, scored, missed, pts
    FROM teams
    UNION ALL
    SELECT home_team_id, home_team, league, season, CAST(kickoff AS TIMESTAMP), 'h', fixture_id, NULL, NULL, NULL FROM fixtures
    UNION ALL
    SELECT away_team_id, away_team, league, season, CAST(kickoff AS TIMESTAMP), 'a', fixture_id, NULL, NULL, NULL FROM fixtures
)
SELECT *,
    CAST(date_diff('day', CAST(max(kickoff) OVER (
        PARTITION BY team_id ORDER BY kickoff RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING
    ) AS DATE), CAST(kickoff AS DATE)) AS INTEGER) AS rest_days
FROM calendar
