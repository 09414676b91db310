SELECT to_timestamp((floor(epoch(logged_at) / 900) - back) * 900) AS window_start, stage,
    count(*) AS n_events, count(*) FILTER (ok <> '1') AS n_failed, n_failed / n_events AS failed_share
FROM (SELECT *, unnest(range(4)) AS back FROM status_events)
GROUP BY 1, 2
HAVING n_failed >= 3
