WITH sums AS (
    SELECT client_id, sum(CASE WHEN kind = 'credit' THEN eur END) AS credits,
           sum(CASE WHEN kind = 'payment' THEN eur END) AS payments
    FROM tx WHERE client_id IS NOT NULL GROUP BY client_id
)
SELECT m.id AS manager_id, m.name,
       count(a.id) AS n_clients,
       count(s.client_id) AS active_clients,
       coalesce(sum(s.credits), 0.0) AS credits,
       coalesce(sum(s.payments), 0.0) AS payments,
       coalesce(sum(s.payments), 0.0) - coalesce(sum(s.credits), 0.0) AS net_balance
FROM account_managers m
LEFT JOIN client_accounts a ON a.mymanager_id = m.id
LEFT JOIN sums s ON s.client_id = a.id
GROUP BY m.id, m.name
