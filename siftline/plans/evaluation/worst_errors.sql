WITH
-- include: pairs,
latest AS (SELECT * FROM pairs QUALIFY pos = max(pos) OVER (PARTITION BY out_key, id))
SELECT out_key, if(label = 0, 'false_alarm', 'missed_spam') AS kind,
    row_number() OVER (PARTITION BY out_key, label ORDER BY if(label = 0, -prob, prob), pos)::INT AS place,
    id, prob, (SELECT min(body) FROM messages WHERE msg_id = id) AS text
FROM latest
WHERE pred = 1 - label
QUALIFY place <= 20
