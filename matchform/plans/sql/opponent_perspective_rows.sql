-- Each team row as its opponent sees it.
WITH {team_rows}
SELECT team_id, datetime,
    CASE WHEN h_a = 'h' THEN 'a' WHEN h_a = 'a' THEN 'h' END AS h_a,
    deep_allowed AS deep, ppda_allowed_att AS ppda_att, ppda_allowed_def AS ppda_def,
    npxGA AS npxG, missed AS scored
FROM teams
