WITH
-- include: list_items,
texts AS (
    SELECT list_key, pos, id, text, true AS collapse, unnest(['models/spam_clf_prev', 'models/spam_clf']) AS model_dir
    FROM items WHERE reason IS NULL
),
-- include: scores
SELECT list_key, pos, id,
    max(pred) FILTER (model_dir = 'models/spam_clf') AS new_pred,
    max(prob) FILTER (model_dir = 'models/spam_clf_prev') AS old_prob,
    max(prob) FILTER (model_dir = 'models/spam_clf') AS new_prob
FROM scores
GROUP BY list_key, pos, id
HAVING min(pred) <> max(pred)
