WITH
-- include: pairs,
cells AS (SELECT out_key, label, pred, count(*) AS found FROM pairs WHERE pred IN (0, 1) GROUP BY ALL),
grid AS (
    SELECT out_key, unnest([0, 0, 1, 1]) AS label, unnest([0, 1, 0, 1]) AS pred
    FROM (SELECT DISTINCT out_key FROM cells)
)
SELECT out_key, label, pred, coalesce(found, 0) AS n,
    n / sum(found) OVER (PARTITION BY out_key, label) AS share_of_label,
    n / sum(found) OVER (PARTITION BY out_key, pred) AS share_of_pred
FROM grid LEFT JOIN cells USING (out_key, label, pred)
