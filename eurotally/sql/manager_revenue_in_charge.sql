WITH copies AS (
    SELECT DISTINCT "partition", "offset", "timestamp" AS ts,
           CASE WHEN json_type(j, '$.payload.id') IN ('BIGINT', 'UBIGINT')
                     OR (json_type(j, '$.payload.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.payload.id'), '[+-]?[0-9]+'))
                THEN TRY_CAST(json_extract_string(j, '$.payload.id') AS BIGINT) END AS client_id,
           CASE WHEN json_type(j, '$.payload.mymanager_id') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(j, '$.payload.mymanager_id') AS BIGINT) END AS named
    FROM (SELECT *, CASE WHEN json_valid("value") THEN "value" END AS j FROM feed_records)
    WHERE topic = 'DBclientIDsInfo' AND json_type(j) = 'OBJECT' AND json_type(j, '$.payload') = 'OBJECT'
), periods AS (
    SELECT client_id, named, ts AS since, lead(ts) OVER (PARTITION BY client_id ORDER BY ts, "partition", "offset") AS until
    FROM copies WHERE client_id IS NOT NULL AND named IS NOT NULL
), paid AS (
    SELECT p.named, tx.manager_id AS stamped, tx.eur
    FROM (SELECT * FROM tx WHERE kind = 'payment' AND client_id IS NOT NULL) tx
    LEFT JOIN periods p ON p.client_id = tx.client_id AND p.since <= tx.ts AND (p.until IS NULL OR tx.ts < p.until)
)
SELECT manager_id, sum(revenue) AS revenue, sum(booked) AS booked_revenue
FROM (SELECT named AS manager_id, eur AS revenue, 0.0 AS booked FROM paid
      UNION ALL SELECT stamped, 0.0, eur FROM paid)
GROUP BY manager_id
