WITH
texts AS (
    SELECT body AS text, true AS collapse, unnest((SELECT list(model_dir) FROM saved_models)) AS model_dir
    FROM messages WHERE body IS NOT NULL
),
-- include: scores,
weighed AS (
    SELECT model_dir, if(weight > 0, 'spam', 'wanted') AS side, token, bucket, weight, count(*) AS n
    FROM terms WHERE weight <> 0 GROUP BY ALL
)
SELECT model_dir, side,
    row_number() OVER (PARTITION BY model_dir, side ORDER BY abs(weight) DESC, n DESC, token)::INT AS place,
    token, bucket, weight, n AS occurrences
FROM weighed
QUALIFY place <= 50
