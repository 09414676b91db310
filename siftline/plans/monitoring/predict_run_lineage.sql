WITH
-- include: logged,
trained AS (SELECT * FROM logged WHERE stage = 'train' AND ok = '1')
SELECT run.entry_id, run.model_dir, run.out_key, trained.entry_id AS train_entry_id, trained.auc AS train_auc,
    (epoch_us(run.logged_at) - epoch_us(trained.logged_at)) / 1e6 AS model_age_sec
FROM logged run ASOF LEFT JOIN trained ON run.model_dir = trained.model_dir AND run.entry_id > trained.entry_id
WHERE run.stage = 'predict' AND run.ok = '1'
