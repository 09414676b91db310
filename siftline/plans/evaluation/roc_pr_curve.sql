WITH
-- include: pairs
SELECT DISTINCT prob AS threshold,
    sum(label) OVER (ORDER BY prob DESC)::BIGINT AS tp,
    sum(1 - label) OVER (ORDER BY prob DESC)::BIGINT AS fp,
    tp / nullif(sum(label) OVER (), 0) AS tpr,
    fp / nullif(sum(1 - label) OVER (), 0) AS fpr,
    tp / (tp + fp) AS ppv
FROM pairs
