WITH
-- include: pairs,
judged AS (SELECT 'all' AS name, label, pred, prob AS score FROM pairs),
-- include: metrics
SELECT count(*) FILTER (label = 1) AS n_spam, count(*) FILTER (label = 0) AS n_wanted,
    count(DISTINCT prob) AS n_scores, (SELECT auc FROM metrics) AS auc
FROM pairs
