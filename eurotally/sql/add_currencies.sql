WITH reqs AS (
    SELECT request_id, requested_at, currency,
           CASE WHEN regexp_full_match(rate, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                THEN TRY_CAST(trim(rate) AS DOUBLE) END AS r
    FROM (SELECT DISTINCT * FROM admin_requests) WHERE action = 'add_currency'
), ranked AS (
    SELECT *, currency IS NOT NULL AND r IS NOT NULL
              AND currency NOT IN (SELECT currency FROM currency_rates) AS candidate,
           row_number() OVER (PARTITION BY currency, (currency IS NOT NULL AND r IS NOT NULL)
                              ORDER BY requested_at, request_id) AS nth
    FROM reqs
)
SELECT request_id, coalesce(candidate AND nth = 1, false) AS accepted, currency,
       CASE WHEN candidate AND nth = 1 THEN r END AS rate
FROM ranked
