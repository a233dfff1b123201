SELECT client_id, manager_id FROM (
    SELECT client_id, manager_id,
           row_number() OVER (PARTITION BY client_id ORDER BY ts, "partition", "offset") AS nth
    FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts,
                 CASE WHEN json_type(j, '$.payload.id') IN ('BIGINT', 'UBIGINT')
                      THEN TRY_CAST(json_extract_string(j, '$.payload.id') AS BIGINT)
                      WHEN json_type(j, '$.payload.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.payload.id'), '[+-]?[0-9]+')
                      THEN TRY_CAST(json_extract_string(j, '$.payload.id') AS BIGINT) END AS client_id,
                 CASE WHEN json_type(j, '$.payload.mymanager_id') IN ('BIGINT', 'UBIGINT')
                      THEN TRY_CAST(json_extract_string(j, '$.payload.mymanager_id') AS BIGINT) END AS manager_id
          FROM (SELECT *, CASE WHEN json_valid("value") THEN "value" END AS j FROM feed_records)
          WHERE topic = 'DBclientIDsInfo' AND json_type(j) = 'OBJECT' AND json_type(j, '$.payload') = 'OBJECT')
    WHERE client_id IS NOT NULL AND manager_id IS NOT NULL)
WHERE nth = 1
