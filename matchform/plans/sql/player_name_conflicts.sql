-- Players whose stored name text varies, and whether normalising resolves it.
WITH n AS (
    SELECT player_id,
        list_sort(list(DISTINCT player)) AS names,
        list_sort(list(DISTINCT trim(regexp_replace(nfc_normalize(player), '\s+', ' ', 'g')))) AS normalized_names
    FROM rosters
    GROUP BY player_id
)
SELECT player_id, names, normalized_names, len(normalized_names) = 1 AS resolvable
FROM n WHERE len(names) > 1
