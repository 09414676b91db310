WITH
-- include: logged,
failures AS (SELECT entry_id, logged_at, stage, coalesce("key", in_key) AS list_key, error FROM logged WHERE ok <> '1'),
gaps AS (
    SELECT *, epoch_us(logged_at) - lag(epoch_us(logged_at)) OVER in_time > 1800000000 AS opens
    FROM failures WINDOW in_time AS (PARTITION BY stage, list_key ORDER BY logged_at, entry_id)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY stage, list_key ORDER BY logged_at, entry_id) AS episode
    FROM gaps
)
SELECT first(entry_id ORDER BY logged_at, entry_id) AS first_entry_id, stage, list_key,
    min(logged_at) AS started_at, max(logged_at) AS ended_at, count(*) AS n_events,
    first(error ORDER BY logged_at, entry_id) AS first_error
FROM numbered
GROUP BY stage, list_key, episode
