WITH
-- include: pairs
SELECT out_key, make_timestamp(epoch_us(ts))::DATE AS score_date, count(*) AS n_pairs,
    count(*) FILTER (label = 1 AND pred = 1) AS tp, count(*) FILTER (label = 0 AND pred = 1) AS fp,
    count(*) FILTER (label = 1 AND pred = 0) AS fn, count(*) FILTER (label = 0 AND pred = 0) AS tn,
    (tp + tn) / n_pairs AS accuracy
FROM pairs
GROUP BY 1, 2
