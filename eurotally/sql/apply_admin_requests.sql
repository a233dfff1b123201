WITH reqs AS (
    SELECT request_id, requested_at, action, currency,
           CASE WHEN regexp_full_match(manager, '[+-]?[0-9]+') THEN TRY_CAST(manager AS BIGINT) END AS m,
           CASE WHEN regexp_full_match(rate, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                THEN TRY_CAST(trim(rate) AS DOUBLE) END AS r
    FROM (SELECT DISTINCT * FROM admin_requests)
), counted AS (
    SELECT *, sum(CASE WHEN action = 'add_manager' THEN 1 ELSE 0 END)
                  OVER (ORDER BY requested_at, request_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS managers_so_far,
           coalesce((SELECT max(id) FROM account_managers), 0) AS max_m,
           coalesce((SELECT max(id) FROM client_accounts), 0) AS max_c
    FROM reqs
), flagged AS (
    SELECT *,
           action = 'add_client' AND m IS NOT NULL
             AND (m IN (SELECT id FROM account_managers) OR (m > max_m AND m - max_m <= managers_so_far)) AS client_ok,
           action = 'add_currency' AND currency IS NOT NULL AND r IS NOT NULL
             AND currency NOT IN (SELECT currency FROM currency_rates) AS currency_candidate
    FROM counted
), numbered AS (
    SELECT *, sum(CASE WHEN client_ok THEN 1 ELSE 0 END)
                  OVER (ORDER BY requested_at, request_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS clients_so_far,
           row_number() OVER (PARTITION BY action, currency, currency_candidate ORDER BY requested_at, request_id) AS nth
    FROM flagged
)
SELECT request_id, action,
       CASE WHEN action = 'add_manager' THEN true
            WHEN action = 'add_client' THEN coalesce(client_ok, false)
            WHEN action = 'add_currency' THEN coalesce(currency_candidate AND nth = 1, false)
            ELSE false END AS accepted,
       CASE WHEN action = 'add_manager' THEN max_m + managers_so_far
            WHEN action = 'add_client' AND client_ok THEN max_c + clients_so_far END AS assigned_id
FROM numbered
