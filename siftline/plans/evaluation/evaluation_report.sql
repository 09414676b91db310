WITH
-- include: pairs,
judged AS (SELECT out_key AS name, label, pred, prob AS score FROM pairs),
-- include: metrics
SELECT out_key, n_predictions, coalesce(n, 0) AS n_pairs, auc, f1, accuracy
FROM (SELECT out_key, count(*) AS n_predictions FROM predictions GROUP BY 1) LEFT JOIN metrics ON name = out_key
