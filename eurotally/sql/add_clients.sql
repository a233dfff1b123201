WITH reqs AS (
    SELECT request_id, requested_at, name,
           CASE WHEN regexp_full_match(manager, '[+-]?[0-9]+') THEN TRY_CAST(manager AS BIGINT) END AS m
    FROM (SELECT DISTINCT * FROM admin_requests) WHERE action = 'add_client'
), checked AS (
    SELECT r.*, m IN (SELECT id FROM account_managers) AND m IS NOT NULL AS ok FROM reqs r
)
SELECT request_id, coalesce(ok, false) AS accepted,
       CASE WHEN ok THEN coalesce((SELECT max(id) FROM client_accounts), 0)
            + sum(CASE WHEN ok THEN 1 ELSE 0 END) OVER (ORDER BY requested_at, request_id
                                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS id,
       name, CASE WHEN ok THEN m END AS mymanager_id
FROM checked
