-- Class scores of the example outcome network for every model row.
WITH {feature_table}, {fixed_scores}
SELECT team_id, datetime, matchId, [s0, s1, s2] AS scores, predicted, label FROM pr
