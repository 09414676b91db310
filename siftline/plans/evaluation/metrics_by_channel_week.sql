WITH
texts AS (
    SELECT lower(trim(channel, ' ')) AS channel,
        date_trunc('week', make_timestamp(epoch_us(received_at)))::DATE AS week_start,
        is_spam = 1 AS spam, body AS text, true AS collapse, 'models/spam_clf' AS model_dir
    FROM messages WHERE body IS NOT NULL AND is_spam IN (0, 1)
),
-- include: scores
SELECT ['channel_week', 'channel', 'week', 'all'][grouping(channel, week_start) + 1] AS scope, channel, week_start,
    count(*) FILTER (spam AND z > 0) AS tp, count(*) FILTER (NOT spam AND z > 0) AS fp,
    count(*) FILTER (spam AND z <= 0) AS fn, count(*) FILTER (NOT spam AND z <= 0) AS tn,
    (tp + tn) / count(*) AS accuracy
FROM scores
GROUP BY CUBE (channel, week_start)
HAVING count(*) > 0
