WITH
-- include: pairs
SELECT out_key, least(floor(10 * prob), 9)::INT AS bin, count(*) AS n_pairs, avg(prob) AS mean_prob,
    avg(label) AS spam_rate, avg(-ln(greatest(if(label = 1, prob, 1 - prob), 1e-15))) AS log_loss
FROM pairs
GROUP BY 1, 2
