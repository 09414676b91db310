SELECT out_key, id, count(*) AS n_scored, count(*) FILTER (flipped) AS n_flips,
    arg_min(pred, pos) AS first_pred, arg_max(pred, pos) AS last_pred, max(pos) FILTER (flipped) AS last_flip_pos
FROM (SELECT *, pred <> lag(pred) OVER (PARTITION BY out_key, id ORDER BY pos) AS flipped FROM predictions)
GROUP BY out_key, id
HAVING n_flips > 0
