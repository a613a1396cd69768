-- Ten equal-width right-closed bins per numeric team match column.
WITH f AS (
    SELECT xG, xGA, npxG, npxGA, deep, deep_allowed, scored, missed, xpts, pts, npxGD,
        ppda.att AS ppda_att, ppda.def AS ppda_def,
        ppda_allowed.att AS ppda_allowed_att, ppda_allowed.def AS ppda_allowed_def
    FROM team_matches
),
l AS (
    UNPIVOT (SELECT CAST(COLUMNS(*) AS DOUBLE) FROM f) ON COLUMNS(*) INTO NAME "column" VALUE value
),
v AS (SELECT * FROM l WHERE value IS NOT NULL AND NOT isnan(value)),
s AS (SELECT "column", min(value) AS lo, max(value) AS hi, (max(value) - min(value)) / 10.0 AS w FROM v GROUP BY "column"),
b AS (
    SELECT v."column", s.lo, s.w,
        CASE WHEN s.w = 0 THEN 1
             ELSE least(greatest(CAST(ceil((v.value - s.lo) / s.w) AS INTEGER), 1), 10) END AS g,
        v.value
    FROM v JOIN s USING ("column")
),
fixed AS (
    SELECT "column",
        CASE WHEN w = 0 THEN 1
             WHEN g > 1 AND value <= lo + (g - 1) * w THEN g - 1
             WHEN g < 10 AND value > lo + g * w THEN g + 1
             ELSE g END AS bin
    FROM b
),
c AS (SELECT "column", bin, count(*) AS n FROM fixed GROUP BY ALL),
grid AS (SELECT s."column", s.lo, s.w, CAST(k AS INTEGER) AS bin FROM s, range(1, 11) t(k))
SELECT g."column", g.bin, g.lo + (g.bin - 1) * g.w AS lower, g.lo + g.bin * g.w AS upper,
    CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM grid g LEFT JOIN c USING ("column", bin)
