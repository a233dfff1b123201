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
)
SELECT a.id, a.name,
       coalesce(s.credits, 0.0) AS credits,
       coalesce(s.payments, 0.0) AS payments,
       coalesce(s.payments - s.credits, 0.0) AS balance,
       coalesce(b.bill, 0.0) AS last_month_bill,
       coalesce(c.n, 0) AS payments_made_in_past_hour,
       CASE WHEN m.id IS NOT NULL THEN {'id': m.id, 'name': m.name, 'revenue': coalesce(r.revenue, 0.0)} END AS manager
FROM client_accounts a
LEFT JOIN sums s ON s.client_id = a.id
LEFT JOIN bills b ON b.client_id = a.id
LEFT JOIN counts c ON c.client_id = a.id
LEFT JOIN account_managers m ON m.id = a.mymanager_id
LEFT JOIN revenue r ON r.manager_id = m.id
