WITH
-- include: list_items,
texts AS (SELECT list_key, text, true AS collapse, 'models/spam_clf' AS model_dir FROM items WHERE reason IS NULL),
-- include: scores
SELECT list_key, count(*) AS n_written, count(*) AS n_items, sum(pred)::BIGINT AS n_spam, avg(prob) AS mean_prob
FROM scores
GROUP BY list_key
