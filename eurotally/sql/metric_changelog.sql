WITH sums AS (
    SELECT client_id, sum(CASE WHEN kind = 'credit' THEN eur END) AS credits,
           sum(CASE WHEN kind = 'payment' THEN eur END) AS payments
    FROM tx WHERE client_id IS NOT NULL GROUP BY client_id
), bills AS (
    SELECT client_id, arg_max(bill, window_start) AS bill
    FROM (SELECT client_id, time_bucket(INTERVAL 30 SECOND, ts AT TIME ZONE 'UTC') AS window_start,
                 abs(sum(CASE WHEN kind = 'payment' THEN eur END)
                   - sum(CASE WHEN kind = 'credit' THEN eur END)) AS bill
          FROM tx WHERE client_id IS NOT NULL GROUP BY ALL HAVING count(DISTINCT kind) = 2)
    GROUP BY client_id
), counts AS (
    SELECT client_id, arg_max(n, window_start) AS n
    FROM (SELECT client_id, time_bucket(INTERVAL 1 HOUR, ts AT TIME ZONE 'UTC') AS window_start, count(*) AS n
          FROM tx WHERE kind = 'payment' AND client_id IS NOT NULL GROUP BY ALL)
    GROUP BY client_id
), revenue AS (
    SELECT manager_id, sum(CASE WHEN client_id IS NULL THEN 0.0 ELSE eur END) AS revenue
    FROM tx WHERE kind = 'payment' GROUP BY manager_id
), totals AS (
    SELECT sum(CASE WHEN kind = 'credit' THEN eur END) AS c, sum(CASE WHEN kind = 'payment' THEN eur END) AS p FROM tx
)
SELECT 'client' AS topic, client_id AS id, 'credits' AS metric, credits AS "value" FROM sums WHERE credits IS NOT NULL
UNION ALL SELECT 'client', client_id, 'payments', payments FROM sums WHERE payments IS NOT NULL
UNION ALL SELECT 'client', client_id, 'balance', payments - credits FROM sums WHERE payments IS NOT NULL AND credits IS NOT NULL
UNION ALL SELECT 'client', client_id, 'last_month_bill', bill FROM bills
UNION ALL SELECT 'client', client_id, 'payments_made_in_past_hour', CAST(n AS DOUBLE) FROM counts
UNION ALL SELECT 'manager', manager_id, 'revenue', revenue FROM revenue
UNION ALL SELECT 'results', -1, 'total_credits', c FROM totals WHERE c IS NOT NULL
UNION ALL SELECT 'results', -1, 'total_payments', p FROM totals WHERE p IS NOT NULL
UNION ALL SELECT 'results', -1, 'total_balance', p - c FROM totals WHERE p IS NOT NULL AND c IS NOT NULL
UNION ALL SELECT 'results', -1, 'client_w_biggest_debt', CAST(client_id AS DOUBLE)
    FROM (SELECT client_id FROM sums WHERE credits IS NOT NULL AND payments IS NOT NULL
          ORDER BY payments - credits, client_id LIMIT 1)
UNION ALL SELECT 'results', -1, 'manager_w_biggest_revenue', CAST(manager_id AS DOUBLE)
    FROM (SELECT manager_id FROM revenue ORDER BY revenue DESC, manager_id LIMIT 1)
