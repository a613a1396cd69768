-- Accuracy and cross-entropy of the example outcome network.
WITH {feature_table}, {fixed_scores}
SELECT count(*) AS rows,
    avg(CASE WHEN predicted = label THEN 1.0 ELSE 0.0 END) AS accuracy,
    avg(ln(exp(s0) + exp(s1) + exp(s2)) - CASE label WHEN 0 THEN s0 WHEN 1 THEN s1 ELSE s2 END) AS cross_entropy
FROM pr WHERE label IS NOT NULL
