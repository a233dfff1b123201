WITH sums AS (
    SELECT client_id, sum(CASE WHEN kind = 'credit' THEN eur END) AS credits,
           sum(CASE WHEN kind = 'payment' THEN eur END) AS payments
    FROM tx WHERE client_id IS NOT NULL GROUP BY client_id
), revenue AS (
    SELECT manager_id, sum(CASE WHEN client_id IS NULL THEN 0.0 ELSE eur END) AS revenue
    FROM tx WHERE kind = 'payment' GROUP BY manager_id
), books AS (
    SELECT a.mymanager_id,
           list({'id': a.id, 'name': a.name, 'credits': coalesce(s.credits, 0.0),
                 'payments': coalesce(s.payments, 0.0),
                 'balance': coalesce(s.payments - s.credits, 0.0)} ORDER BY a.id) AS clients
    FROM client_accounts a LEFT JOIN sums s ON s.client_id = a.id
    WHERE a.mymanager_id IS NOT NULL GROUP BY a.mymanager_id
)
SELECT m.id, m.name, coalesce(r.revenue, 0.0) AS revenue,
       coalesce(b.clients, []) AS clients
FROM account_managers m
LEFT JOIN revenue r ON r.manager_id = m.id
LEFT JOIN books b ON b.mymanager_id = m.id
