WITH
-- include: logged
SELECT make_timestamp(epoch_us(logged_at))::DATE AS log_date, stage,
    count(*) FILTER (ok = '1') AS n_ok, count(*) FILTER (ok <> '1') AS n_failed,
    coalesce(sum(if(stage = 'train', rows_total, "rows")) FILTER (ok = '1'), 0)::BIGINT AS rows_done,
    median(took) FILTER (ok = '1') AS median_sec, max(took) FILTER (ok = '1') AS max_sec
FROM (
    SELECT *, CASE stage WHEN 'train' THEN train_time_sec WHEN 'predict' THEN predict_time_sec END AS took FROM logged
)
GROUP BY 1, 2
