WITH
binned AS (
    SELECT out_key, date_trunc('week', make_timestamp(epoch_us(ts)))::DATE AS week_start,
        least(floor(10 * prob), 9) AS bin, pred
    FROM predictions WHERE prob BETWEEN 0 AND 1
),
weeks AS (SELECT out_key, week_start, count(*) AS n, avg((pred = 1)::INT) AS spam_share FROM binned GROUP BY ALL),
shares AS (
    SELECT out_key, week_start, n, spam_share, bin, (count(pred) + 0.5) / (n + 5) AS a
    FROM (SELECT *, unnest(range(10)) AS bin FROM weeks) LEFT JOIN binned USING (out_key, week_start, bin)
    GROUP BY out_key, week_start, n, spam_share, bin
)
SELECT out_key, week_start, n, spam_share, sum((a - b) * ln(a / b)) AS psi
FROM (SELECT *, lag(a) OVER (PARTITION BY out_key, bin ORDER BY week_start) AS b FROM shares)
GROUP BY ALL
