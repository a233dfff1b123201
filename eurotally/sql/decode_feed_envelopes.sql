WITH records AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts,
           CASE WHEN json_valid("value") THEN "value" END AS j
    FROM feed_records
)
SELECT topic, "partition", "offset", ts,
       CASE WHEN topic = 'DBclientIDsInfo' THEN
            CASE WHEN json_type(j, '$.payload.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.payload.id') AS BIGINT)
                 WHEN json_type(j, '$.payload.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.payload.id'), '[+-]?[0-9]+')
                 THEN TRY_CAST(json_extract_string(j, '$.payload.id') AS BIGINT) END END AS client_id,
       CASE WHEN topic = 'DBclientIDsInfo' AND json_type(j, '$.payload.mymanager_id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(j, '$.payload.mymanager_id') AS BIGINT) END AS manager_id,
       CASE WHEN topic = 'DBclientIDsInfo' AND json_type(j, '$.payload.name') = 'VARCHAR'
            THEN json_extract_string(j, '$.payload.name') END AS client_name,
       CASE WHEN topic = 'DBcurrenciesInfo' AND json_type(j, '$.payload.currency') = 'VARCHAR'
            THEN json_extract_string(j, '$.payload.currency') END AS currency,
       CASE WHEN topic = 'DBcurrenciesInfo' AND json_type(j, '$.payload.rate') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(json_extract_string(j, '$.payload.rate') AS DOUBLE) END AS rate
FROM records
WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(j, '$.payload') = 'OBJECT'
