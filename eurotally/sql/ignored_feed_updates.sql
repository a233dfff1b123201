WITH feed AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts,
           CASE WHEN json_valid("value") THEN "value" END AS j
    FROM feed_records
), clients AS (
    SELECT * FROM (
        SELECT topic, "partition", "offset", ts,
               CASE WHEN json_type(j, '$.payload.id') IN ('BIGINT', 'UBIGINT')
                    THEN TRY_CAST(json_extract_string(j, '$.payload.id') AS BIGINT)
                    WHEN json_type(j, '$.payload.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.payload.id'), '[+-]?[0-9]+')
                    THEN TRY_CAST(json_extract_string(j, '$.payload.id') AS BIGINT) END AS client_id,
               CASE WHEN json_type(j, '$.payload.mymanager_id') IN ('BIGINT', 'UBIGINT')
                    THEN TRY_CAST(json_extract_string(j, '$.payload.mymanager_id') AS BIGINT) END AS manager_id
        FROM feed WHERE topic = 'DBclientIDsInfo' AND json_type(j) = 'OBJECT' AND json_type(j, '$.payload') = 'OBJECT')
    WHERE client_id IS NOT NULL AND manager_id IS NOT NULL
), rates AS (
    SELECT * FROM (
        SELECT topic, "partition", "offset", ts,
               CASE WHEN json_type(j, '$.payload.currency') = 'VARCHAR'
                    THEN json_extract_string(j, '$.payload.currency') END AS currency,
               CASE WHEN json_type(j, '$.payload.rate') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    THEN TRY_CAST(json_extract_string(j, '$.payload.rate') AS DOUBLE) END AS rate
        FROM feed WHERE topic = 'DBcurrenciesInfo' AND json_type(j) = 'OBJECT' AND json_type(j, '$.payload') = 'OBJECT')
    WHERE currency IS NOT NULL AND rate IS NOT NULL
), c_ranked AS (
    SELECT *, first_value(manager_id) OVER w AS kept, row_number() OVER w AS nth
    FROM clients WINDOW w AS (PARTITION BY client_id ORDER BY ts, "partition", "offset")
), r_ranked AS (
    SELECT *, first_value(rate) OVER w AS kept, row_number() OVER w AS nth
    FROM rates WINDOW w AS (PARTITION BY currency ORDER BY ts, "partition", "offset")
)
SELECT topic, "partition", "offset", CAST(client_id AS VARCHAR) AS entity,
       CAST(kept AS DOUBLE) AS kept, CAST(manager_id AS DOUBLE) AS ignored
FROM c_ranked WHERE nth > 1 AND manager_id <> kept
UNION ALL
SELECT topic, "partition", "offset", currency, kept, rate
FROM r_ranked WHERE nth > 1 AND rate <> kept
