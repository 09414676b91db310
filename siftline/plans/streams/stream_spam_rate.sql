WITH
-- include: topic_items,
texts AS (
    SELECT *, true AS collapse, 'models/spam_clf' AS model_dir
    FROM items WHERE reason IS NULL AND epoch_us(arrived_at) - epoch_us(sent_at) <= 3600000000
),
-- include: scores
SELECT to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS hour_start,
    count(*) AS n_records, count(*) FILTER (z > 0) AS n_spam, n_spam / n_records AS spam_share
FROM scores
GROUP BY 1
