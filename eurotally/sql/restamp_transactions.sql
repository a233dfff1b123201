WITH feed AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts,
           CASE WHEN json_valid("value") THEN "value" END AS j
    FROM feed_records
), clients AS (
    SELECT client_id, manager_id FROM (
        SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY ts, "partition", "offset") AS nth
        FROM (SELECT ts, "partition", "offset",
                     CASE WHEN json_type(j, '$.payload.id') IN ('BIGINT', 'UBIGINT')
                          THEN TRY_CAST(json_extract_string(j, '$.payload.id') AS BIGINT)
                          WHEN json_type(j, '$.payload.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.payload.id'), '[+-]?[0-9]+')
                          THEN TRY_CAST(json_extract_string(j, '$.payload.id') AS BIGINT) END AS client_id,
                     CASE WHEN json_type(j, '$.payload.mymanager_id') IN ('BIGINT', 'UBIGINT')
                          THEN TRY_CAST(json_extract_string(j, '$.payload.mymanager_id') AS BIGINT) END AS manager_id
              FROM feed WHERE topic = 'DBclientIDsInfo' AND json_type(j) = 'OBJECT' AND json_type(j, '$.payload') = 'OBJECT')
        WHERE client_id IS NOT NULL AND manager_id IS NOT NULL)
    WHERE nth = 1
), rates AS (
    SELECT currency, rate FROM (
        SELECT *, row_number() OVER (PARTITION BY currency ORDER BY ts, "partition", "offset") AS nth
        FROM (SELECT ts, "partition", "offset",
                     CASE WHEN json_type(j, '$.payload.currency') = 'VARCHAR'
                          THEN json_extract_string(j, '$.payload.currency') END AS currency,
                     CASE WHEN json_type(j, '$.payload.rate') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                          THEN TRY_CAST(json_extract_string(j, '$.payload.rate') AS DOUBLE) END AS rate
              FROM feed WHERE topic = 'DBcurrenciesInfo' AND json_type(j) = 'OBJECT' AND json_type(j, '$.payload') = 'OBJECT')
        WHERE currency IS NOT NULL AND rate IS NOT NULL)
    WHERE nth = 1
)
SELECT t.topic, t."partition", t."offset", t.kind, t.client_id, c.manager_id, t.currency, t."value",
       r.rate, CASE WHEN t.currency = 'Euro' THEN t."value" ELSE t."value" / r.rate END AS eur
FROM tx t JOIN clients c ON c.client_id = t.client_id JOIN rates r ON r.currency = t.currency
WHERE t.currency = 'Euro' OR r.rate <> 0
