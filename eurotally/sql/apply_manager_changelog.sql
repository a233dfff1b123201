WITH updates AS (
    SELECT TRY_CAST(json_extract_string(j, '$.payload.id') AS BIGINT) AS id,
           TRY_CAST(json_extract_string(j, '$.payload.revenue') AS DOUBLE) AS revenue,
           "timestamp" AS ts, "partition", "offset"
    FROM (SELECT *, CASE WHEN json_valid("value") THEN "value" END AS j FROM metric_updates WHERE topic = 'manager')
    WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.payload') = 'OBJECT'
      AND json_type(j, '$.payload.id') IN ('BIGINT', 'UBIGINT')
      AND json_type(j, '$.payload.revenue') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
), latest AS (
    SELECT id, revenue FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts DESC, "partition" DESC, "offset" DESC) AS nth
        FROM updates) WHERE nth = 1
)
SELECT coalesce(m.id, l.id) AS id, m.name,
       CASE WHEN l.id IS NOT NULL THEN l.revenue ELSE 0.0 END AS revenue
FROM account_managers m FULL OUTER JOIN latest l ON l.id = m.id
