WITH
-- include: logged
SELECT entry_id, model_dir, rows_total, rows_train, rows_test, auc, f1, accuracy,
    if(model_dir IS NULL, NULL, last_value(auc IGNORE NULLS) OVER earlier) AS prev_auc,
    if(model_dir IS NULL, NULL, max(auc) OVER earlier) AS best_auc,
    auc < prev_auc AS regressed
FROM logged
WHERE stage = 'train' AND ok = '1'
WINDOW earlier AS (PARTITION BY model_dir ORDER BY entry_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
