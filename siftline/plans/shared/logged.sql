-- The status events with the fields of their messages, null where absent or of another type.
logged AS (
    SELECT entry_id, logged_at, stage, ok,
        CASE WHEN json_type(body, '$.key') = 'VARCHAR'
            THEN body ->> '$.key' END AS "key",
        CASE WHEN json_type(body, '$.in_key') = 'VARCHAR'
            THEN body ->> '$.in_key' END AS "in_key",
        CASE WHEN json_type(body, '$.out_key') = 'VARCHAR'
            THEN body ->> '$.out_key' END AS "out_key",
        CASE WHEN json_type(body, '$.model_dir') = 'VARCHAR'
            THEN body ->> '$.model_dir' END AS "model_dir",
        CASE WHEN json_type(body, '$.error') = 'VARCHAR'
            THEN body ->> '$.error' END AS "error",
        CASE WHEN json_type(body, '$.rows') LIKE '%BIGINT'
            THEN TRY_CAST(body ->> '$.rows' AS BIGINT) END AS "rows",
        CASE WHEN json_type(body, '$.rows_total') LIKE '%BIGINT'
            THEN TRY_CAST(body ->> '$.rows_total' AS BIGINT) END AS "rows_total",
        CASE WHEN json_type(body, '$.rows_train') LIKE '%BIGINT'
            THEN TRY_CAST(body ->> '$.rows_train' AS BIGINT) END AS "rows_train",
        CASE WHEN json_type(body, '$.rows_test') LIKE '%BIGINT'
            THEN TRY_CAST(body ->> '$.rows_test' AS BIGINT) END AS "rows_test",
        CASE WHEN json_type(body, '$.train_time_sec') SIMILAR TO '.*BIGINT|DOUBLE'
            THEN TRY_CAST(body ->> '$.train_time_sec' AS DOUBLE) END AS "train_time_sec",
        CASE WHEN json_type(body, '$.predict_time_sec') SIMILAR TO '.*BIGINT|DOUBLE'
            THEN TRY_CAST(body ->> '$.predict_time_sec' AS DOUBLE) END AS "predict_time_sec",
        CASE WHEN json_type(body, '$.metrics.auc') SIMILAR TO '.*BIGINT|DOUBLE'
            THEN TRY_CAST(body ->> '$.metrics.auc' AS DOUBLE) END AS "auc",
        CASE WHEN json_type(body, '$.metrics.f1') SIMILAR TO '.*BIGINT|DOUBLE'
            THEN TRY_CAST(body ->> '$.metrics.f1' AS DOUBLE) END AS "f1",
        CASE WHEN json_type(body, '$.metrics.accuracy') SIMILAR TO '.*BIGINT|DOUBLE'
            THEN TRY_CAST(body ->> '$.metrics.accuracy' AS DOUBLE) END AS "accuracy"
    FROM (SELECT *, TRY_CAST(msg AS JSON) AS body FROM status_events)
)
