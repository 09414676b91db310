WITH
-- include: pairs,
candidates AS (
    SELECT DISTINCT out_key, prob AS threshold,
        sum(label) OVER whole AS n_spam, sum(1 - label) OVER whole AS n_wanted,
        (n_spam - sum(label) OVER up_to)::BIGINT AS tp, (n_wanted - sum(1 - label) OVER up_to)::BIGINT AS fp
    FROM pairs
    WINDOW whole AS (PARTITION BY out_key), up_to AS (PARTITION BY out_key ORDER BY prob)
)
SELECT out_key, budget_per_mille, threshold, tp, fp, tp / n_spam AS recall
FROM (SELECT *, unnest([1, 10, 50]) AS budget_per_mille FROM candidates)
WHERE n_spam > 0 AND n_wanted > 0 AND 1000 * fp <= budget_per_mille * n_wanted
QUALIFY row_number() OVER (PARTITION BY out_key, budget_per_mille ORDER BY threshold) = 1
