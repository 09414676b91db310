WITH
-- include: logged,
reported AS (
    SELECT out_key, count(*) AS reports, sum("rows")::BIGINT AS claimed
    FROM logged WHERE stage = 'predict' AND ok = '1' AND out_key IS NOT NULL GROUP BY 1
),
held AS (SELECT out_key, count(*) AS n, count(DISTINCT id) AS ids FROM predictions GROUP BY 1)
SELECT out_key, coalesce(reports, 0) AS n_reports, coalesce(claimed, 0) AS rows_reported,
    coalesce(n, 0) AS rows_stored, coalesce(n - ids, 0) AS rows_repeated,
    CASE sign(rows_stored - rows_reported) WHEN 0 THEN 'match' WHEN 1 THEN 'unreported' ELSE 'missing' END AS verdict
FROM reported FULL JOIN held USING (out_key)
