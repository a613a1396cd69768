-- Position group of each roster row, with the lookup's default.
WITH {roster_rows},
c AS (SELECT id, position, regexp_replace(position, '[RL]$', '') AS position_code FROM r_rows)
SELECT c.id, c.position, c.position_code,
    coalesce(p.macro_position, (SELECT macro_position FROM positions WHERE abbreviation = 'Default')) AS macro_position
FROM c LEFT JOIN positions p ON c.position_code = p.abbreviation
