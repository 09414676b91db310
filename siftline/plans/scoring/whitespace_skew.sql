WITH
numbered AS MATERIALIZED (SELECT row_number() OVER () AS message, body AS text FROM messages WHERE body IS NOT NULL),
texts AS (
    SELECT *, unnest((SELECT list(model_dir) FROM saved_models)) AS model_dir
    FROM (SELECT *, unnest([true, false]) AS collapse FROM numbered)
),
-- include: scores,
compared AS (
    SELECT model_dir, count(DISTINCT tokens) > 1 AS retokenized, min(pred) <> max(pred) AS flipped,
        max(prob) - min(prob) AS shift
    FROM scores GROUP BY model_dir, message
)
SELECT model_dir, count(shift) AS n_messages, count(*) FILTER (retokenized) AS n_retokenized,
    count(*) FILTER (flipped) AS n_flipped, max(shift) AS max_shift
FROM saved_models LEFT JOIN compared USING (model_dir)
GROUP BY model_dir
