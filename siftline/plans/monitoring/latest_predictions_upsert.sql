SELECT out_key, id, pos, pred, prob, ts, count(*) OVER (PARTITION BY out_key, id) AS n_scored
FROM predictions
QUALIFY pos = max(pos) OVER (PARTITION BY out_key, id)
