-- From judged(name, label, pred, score) to metrics(name, n, auc, f1, accuracy), with the AUC by mid-ranks.
ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY name ORDER BY score) + (count(*) OVER (PARTITION BY name, score) - 1) / 2 AS mid_rank
    FROM judged
),
metrics AS (
    SELECT name, count(*) AS n, count(*) FILTER (label = 1) AS n_spam, n - n_spam AS n_wanted,
        (sum(mid_rank * label) - n_spam * (n_spam + 1) / 2) / nullif(n_spam * n_wanted, 0) AS auc,
        (n_spam * 2 * count(*) FILTER (label = 1 AND pred = 1) / greatest(n_spam + count(*) FILTER (pred = 1), 1)
            + n_wanted * 2 * count(*) FILTER (label = 0 AND pred = 0)
                / greatest(n_wanted + count(*) FILTER (pred = 0), 1)
        ) / n AS f1,
        avg((label = pred)::INT) AS accuracy
    FROM ranked
    GROUP BY name
)
