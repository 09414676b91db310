WITH
-- include: csv_records,
headings AS (
    SELECT upload_id, generate_subscripts(header, 1)::INT AS column_no, unnest(header) AS column_name
    FROM files WHERE NOT open_quote
),
contents AS (
    SELECT upload_id, generate_subscripts(fields, 1)::INT AS column_no, nullif(unnest(fields), '') AS v
    FROM records WHERE len(fields) = len(header)
)
SELECT upload_id, column_no, column_name, count(v) AS n_values,
    CASE WHEN count(v) = 0 THEN 'string'
        WHEN count(v) = count(TRY_CAST(v AS INT)) FILTER (v SIMILAR TO '[+-]?\d+') THEN 'int'
        WHEN count(v) = count(TRY_CAST(v AS BIGINT)) FILTER (v SIMILAR TO '[+-]?\d+') THEN 'bigint'
        WHEN bool_and(v SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 'double'
        WHEN count(v) = count(try_strptime(v, '%Y-%m-%dT%H:%M:%SZ')) FILTER (length(v) = 20) THEN 'timestamp'
        WHEN bool_and(lower(v) IN ('true', 'false')) THEN 'boolean'
        ELSE 'string' END AS inferred_type
FROM headings LEFT JOIN contents USING (upload_id, column_no)
GROUP BY ALL
