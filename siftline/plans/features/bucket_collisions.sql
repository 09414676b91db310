WITH
texts AS (SELECT body AS text, true AS collapse FROM messages WHERE body IS NOT NULL),
-- include: tokens,
widths AS (SELECT unnest([16384, 65536, 262144, 1048576]) AS num_features),
loads AS (
    SELECT num_features, count(DISTINCT token) AS tokens, count(*) AS n
    FROM (SELECT *, unnest((SELECT list(num_features) FROM widths)) AS num_features FROM occurrences)
    GROUP BY num_features, hash % num_features
)
SELECT num_features, coalesce(sum(tokens), 0)::BIGINT AS n_tokens, count(tokens) AS buckets_used,
    count(*) FILTER (tokens > 1) AS buckets_shared, coalesce(max(tokens), 0) AS max_load,
    coalesce(sum(n) FILTER (tokens > 1), 0)::BIGINT AS shared_occurrences
FROM widths LEFT JOIN loads USING (num_features)
GROUP BY num_features
