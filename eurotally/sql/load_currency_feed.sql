SELECT currency, rate FROM (
    SELECT currency, rate,
           row_number() OVER (PARTITION BY currency ORDER BY ts, "partition", "offset") AS nth
    FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts,
                 CASE WHEN json_type(j, '$.payload.currency') = 'VARCHAR'
                      THEN json_extract_string(j, '$.payload.currency') END AS currency,
                 CASE WHEN json_type(j, '$.payload.rate') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                      THEN TRY_CAST(json_extract_string(j, '$.payload.rate') AS DOUBLE) END AS rate
          FROM (SELECT *, CASE WHEN json_valid("value") THEN "value" END AS j FROM feed_records)
          WHERE topic = 'DBcurrenciesInfo' AND json_type(j) = 'OBJECT' AND json_type(j, '$.payload') = 'OBJECT')
    WHERE currency IS NOT NULL AND rate IS NOT NULL)
WHERE nth = 1
