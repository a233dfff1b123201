WITH parsed AS (
    SELECT "timestamp" AS ts, "partition", "offset", CASE WHEN json_valid("value") THEN "value" END AS j
    FROM metric_updates WHERE topic = 'results'
), members AS (
    SELECT ts, "partition", "offset", j,
           json_type(j, '$.payload.total_credits') AS t1, json_type(j, '$.payload.total_payments') AS t2,
           json_type(j, '$.payload.total_balance') AS t3, json_type(j, '$.payload.client_w_biggest_debt') AS t4,
           json_type(j, '$.payload.manager_w_biggest_revenue') AS t5
    FROM parsed
    WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.payload') = 'OBJECT'
      AND json_type(j, '$.payload.id') IN ('BIGINT', 'UBIGINT')
      AND TRY_CAST(json_extract_string(j, '$.payload.id') AS BIGINT) = -1
), updates AS (
    SELECT ts, "partition", "offset",
           CASE WHEN t1 IS NOT NULL THEN 'total_credits' WHEN t2 IS NOT NULL THEN 'total_payments'
                WHEN t3 IS NOT NULL THEN 'total_balance' WHEN t4 IS NOT NULL THEN 'client_w_biggest_debt'
                ELSE 'manager_w_biggest_revenue' END AS metric,
           CASE WHEN t1 IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(j, '$.payload.total_credits') AS DOUBLE)
                WHEN t2 IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(j, '$.payload.total_payments') AS DOUBLE)
                WHEN t3 IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(j, '$.payload.total_balance') AS DOUBLE)
                WHEN t4 IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(j, '$.payload.client_w_biggest_debt') AS DOUBLE)
                WHEN t5 IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(j, '$.payload.manager_w_biggest_revenue') AS DOUBLE)
           END AS v
    FROM members
    WHERE (t1 IS NOT NULL)::INT + (t2 IS NOT NULL)::INT + (t3 IS NOT NULL)::INT
        + (t4 IS NOT NULL)::INT + (t5 IS NOT NULL)::INT = 1
), latest AS (
    SELECT metric, v FROM (
        SELECT *, row_number() OVER (PARTITION BY metric ORDER BY ts DESC, "partition" DESC, "offset" DESC) AS nth
        FROM updates WHERE v IS NOT NULL) WHERE nth = 1
)
SELECT CAST(-1 AS BIGINT) AS id,
       (SELECT v FROM latest WHERE metric = 'total_credits') AS total_credits,
       (SELECT v FROM latest WHERE metric = 'total_payments') AS total_payments,
       (SELECT v FROM latest WHERE metric = 'total_balance') AS total_balance,
       (SELECT CAST(v AS BIGINT) FROM latest WHERE metric = 'client_w_biggest_debt') AS client_w_biggest_debt,
       (SELECT CAST(v AS BIGINT) FROM latest WHERE metric = 'manager_w_biggest_revenue') AS manager_w_biggest_revenue
