payloads AS (SELECT DISTINCT * FROM topic_records),
-- include: items
